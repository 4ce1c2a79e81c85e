"""Publishing keyed records to the click topic: Kafka, or a topic folder of Parquet files.

Records carry ``key`` and ``value`` (strings).  Kafka places equal keys in
one partition by itself.  The folder layout stands for a topic where no
broker is available: one sub-folder per partition (``kafka_partition=<n>``),
the partition chosen from the key, so one IP's lines stay together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrate.operators.events import CLICKS_TOPIC, partition_for_key


def publish(records: DataFrame, servers: str, topic: str = CLICKS_TOPIC) -> None:
    """Write records to a Kafka topic (batch).  Needs the Spark Kafka connector."""
    (
        records.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def publish_stream(records: DataFrame, servers: str, checkpoint: str, topic: str = CLICKS_TOPIC):
    """Continuously write streaming records to a Kafka topic; returns the ``StreamingQuery``."""
    return (
        records.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def with_partition(records: DataFrame, partitions: int = 3) -> DataFrame:
    """Add ``kafka_partition`` from the key, unless the records carry one."""
    if "kafka_partition" in records.columns:
        return records
    return records.withColumn("kafka_partition", partition_for_key(F.col("key"), partitions))


def write_topic_files(records: DataFrame, path: str, partitions: int = 3) -> None:
    """Append records to a topic folder, one sub-folder per partition."""
    with_partition(records, partitions).write.mode("append").partitionBy("kafka_partition").parquet(path)


def write_topic_files_stream(records: DataFrame, path: str, checkpoint: str, partitions: int = 3, trigger: dict | None = None):
    """Stream records into a topic folder (exactly once through the file sink's log)."""
    writer = (
        with_partition(records, partitions)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("kafka_partition")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()
