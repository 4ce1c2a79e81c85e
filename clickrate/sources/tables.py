"""Batch readers for the tables a deployment keeps in one folder.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``.  Column
selection and filters written after these readers reach the Parquet scan
(``ReadSchema`` and ``PushedFilters`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrate.session import prepare

TOPIC_RECORDS_SCHEMA = (
    "kafka_offset bigint, topic string, kafka_partition int, key string, "
    "value string, broker_time timestamp"
)
ARCHIVED_EVENTS_SCHEMA = (
    "ip string, event_type string, event_time timestamp, url string, arrival_time timestamp"
)
SPOOL_LINES_SCHEMA = "file_name string, line_no int, value string, file_time timestamp"
BOT_REGISTRY_SCHEMA = (
    "ip string, last_seen timestamp, detected_at timestamp, expires_at timestamp, batch_id bigint"
)
OFFSET_COMMITS_SCHEMA = (
    "group_id string, topic string, kafka_partition int, committed_offset bigint, "
    "commit_time timestamp"
)
SITES_SCHEMA = "site_id bigint, host string, spool_dir string, enabled boolean"

SCHEMAS = {
    "topic_records": TOPIC_RECORDS_SCHEMA,
    "archived_events": ARCHIVED_EVENTS_SCHEMA,
    "spool_lines": SPOOL_LINES_SCHEMA,
    "bot_registry": BOT_REGISTRY_SCHEMA,
    "offset_commits": OFFSET_COMMITS_SCHEMA,
    "sites": SITES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    prepare(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def archived_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archived_events")


def spool_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "spool_lines")


def bot_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bot_registry")


def offset_commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "offset_commits")


def sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sites")
