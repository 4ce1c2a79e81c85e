"""Jobs over spool lines: decoding, per-file statistics and forwarding to the topic.

A spool file holds one site's wire lines; a file picked up twice repeats
every line, so lines are identified by ``(file_name, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrate.operators import events as ev
from clickrate.sources import tables

LINE_ID = ["file_name", "line_no"]


def spool_lines_once(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.spool_lines(spark, folder)
    return ev.drop_copies(lines, LINE_ID, lines)


def decode_spool_lines(lines: DataFrame) -> DataFrame:
    """Valid events of spool lines, the file's appearance as arrival time."""
    decoded = ev.valid_events(ev.decode_lines(lines))
    return decoded.select(
        "file_name", "line_no", "event_type", "ip", "event_time", "url", F.col("file_time").alias("arrival_time")
    )


def decode_spool_events(spark: SparkSession, folder: str) -> DataFrame:
    return decode_spool_lines(spool_lines_once(spark, folder))


def spool_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    decoded = ev.decode_lines(spool_lines_once(spark, folder))
    valid_time = F.when(F.col("is_valid"), F.col("event_time"))
    stats = decoded.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("is_valid"), 1)).alias("valid_lines"),
        F.min(valid_time).alias("first_event_time"),
        F.max(valid_time).alias("last_event_time"),
        F.max("file_time").alias("file_time"),
    )
    wait = (F.unix_micros("file_time") - F.unix_micros("first_event_time")) / F.lit(1_000_000.0)
    return stats.select(
        "file_name",
        F.substring_index("file_name", "_", 1).alias("site"),
        "lines",
        "valid_lines",
        "first_event_time",
        "last_event_time",
        "file_time",
        wait.alias("max_buffer_s"),
    )


def keyed_records(lines: DataFrame, partitions: int = 3) -> DataFrame:
    """Spool lines as topic records: key from the line text, partition from the key."""
    keyed = ev.key_by_ip(lines)
    return keyed.withColumn("kafka_partition", ev.partition_for_key(F.col("key"), partitions))


def forward_spool_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    records = keyed_records(spool_lines_once(spark, folder))
    return records.select("file_name", "line_no", "key", "value", "kafka_partition")
