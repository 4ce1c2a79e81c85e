"""Session settings the jobs rely on.

``prepare(spark)`` is called by every job before it builds a plan.  It pins
the session time zone to UTC (ticks, hours and days are UTC), lets the JSON
variant parser keep the last of repeated members (the wire rule), and turns
on adaptive execution, which re-plans joins and shuffle sizes at run time.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

DEFAULT_CONF = {
    # Streaming state (per-IP panes, de-duplication) off the JVM heap, with
    # incremental checkpoints: the state grows with the number of live IPs.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A store reserves several MB for its logs otherwise, many times what the few keys of one partition take.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Python workers hold a batch several times over, as Arrow data, as Python objects and as results.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows of a shuffle take up to twenty times their compressed size in a hash table or a sort.  Many small partitions,
    # merged up to this size, keep what a task holds the same however much there is to do.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def _workers_can_import(spark: SparkSession) -> None:
    """Let local Python workers import this package from where the driver did.

    Python workers receive the context's environment; in a ``local`` session
    they run on this machine, so the package folder is added to their path.
    On a cluster the package is shipped with the job (``--py-files`` or a
    wheel).
    """
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if here not in paths:
        env["PYTHONPATH"] = os.pathsep.join([here, *paths])


def prepare(spark: SparkSession) -> SparkSession:
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if (spark.sparkContext.master or "").startswith("local"):
        _workers_can_import(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, registry tables and lineage cuts go below it, so
    they survive the loss of any executor.  The setting must be present on a
    cluster; tests set it to a scratch folder of their own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that persist state need a shared folder")
        # A single-machine session: a scratch folder of its own is shared by
        # every task, since they all run on this machine.
        root = tempfile.mkdtemp(prefix="clickrate-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
