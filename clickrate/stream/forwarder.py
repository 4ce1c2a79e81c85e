"""The forwarder: finished spool files to the click topic, one keyed record per line.

Each new file in the spool folder is read once; every line, empty ones
included, becomes a record whose key is the IP text the line contains (no
JSON parsing) and whose value is the line unchanged.  The file sink's or
Kafka's checkpoint keeps a restarted forwarder from sending a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrate.operators.events import key_by_ip
from clickrate.sources.topic_sink import publish_stream, write_topic_files_stream
from clickrate.stream.sources import read_spool


def keyed_spool_lines(spark: SparkSession, spool_path: str, max_files: int | None = None) -> DataFrame:
    """Streaming records ``file_name, line_no, key, value, file_time`` of a spool folder."""
    return key_by_ip(read_spool(spark, spool_path, max_files))


def forward_spool(
    spark: SparkSession,
    spool_path: str,
    checkpoint: str,
    topic_path: str | None = None,
    servers: str | None = None,
    partitions: int = 3,
    trigger: dict | None = None,
):
    """Start forwarding; to Kafka when ``servers`` is given, else to the topic folder."""
    records = keyed_spool_lines(spark, spool_path)
    if servers:
        return publish_stream(records, servers, checkpoint)
    return write_topic_files_stream(records, topic_path, checkpoint, partitions, trigger)
