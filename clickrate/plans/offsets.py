"""Jobs over the consumer groups' committed positions on the click topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrate.operators import events as ev
from clickrate.sources import tables

DETECTOR_GROUP = "bot-detector"


def _commits(spark: SparkSession, folder: str, topic: str = ev.CLICKS_TOPIC) -> DataFrame:
    return tables.offset_commits(spark, folder).where(F.col("topic") == topic)


def _offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``(kafka_partition, kafka_offset, broker_time)`` of the click topic."""
    return ev.read_click_topic(tables.topic_records(spark, folder), columns=["broker_time"])


def commit_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Commits below the greatest offset committed before them in the same group and partition."""
    commits = tables.offset_commits(spark, folder).select(
        "group_id", "kafka_partition", "commit_time", "committed_offset"
    ).distinct()
    w = Window.partitionBy("group_id", "kafka_partition").orderBy("commit_time", "committed_offset")
    previous = F.max("committed_offset").over(w.rowsBetween(Window.unboundedPreceding, -1))
    rows = commits.withColumn("previous_max", previous)
    return rows.where(F.col("committed_offset") < F.col("previous_max"))


def resume_positions(commits: DataFrame) -> DataFrame:
    """Per partition, the offset of the latest commit (later wins, ties by larger offset)."""
    latest = commits.groupBy("kafka_partition").agg(
        F.max(F.struct("commit_time", "committed_offset")).alias("c")
    )
    return latest.select("kafka_partition", F.col("c.committed_offset").alias("resume_offset"))


def resume_from_commits(spark: SparkSession, folder: str, group: str = DETECTOR_GROUP) -> DataFrame:
    """Where each partition resumes and how many records remain from there."""
    positions = resume_positions(_commits(spark, folder).where(F.col("group_id") == group))
    offsets = _offsets(spark, folder).select("kafka_partition", "kafka_offset")
    # One row per topic partition: bounded by the topic's partition count.
    pending = offsets.join(F.broadcast(positions), "kafka_partition").where(
        F.col("kafka_offset") >= F.col("resume_offset")
    )
    counts = pending.groupBy("kafka_partition").agg(F.count(F.lit(1)).alias("pending_records"))
    return positions.join(counts, "kafka_partition", "left").select(
        "kafka_partition", "resume_offset", F.coalesce("pending_records", F.lit(0)).cast("bigint").alias("pending_records")
    )


def topic_day_hours(spark: SparkSession, folder: str) -> F.Column:
    """The 24 hour ends of the topic's first day, 01:00 through the next midnight, as an array."""
    day = _offsets(spark, folder).select(F.date_trunc("day", F.min("broker_time"))).scalar()
    return F.sequence(day + F.expr("interval 1 hour"), day + F.expr("interval 24 hours"), F.expr("interval 1 hour"))


OFFSET_BUCKET = 1 << 16


def consumer_lag_hourly(spark: SparkSession, folder: str, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Committed position and lag per group, partition and hour of the topic day.

    The position at hour ``h`` is the latest commit before ``h`` (ties: the
    larger offset).  The lag counts distinct records that arrived before
    ``h`` at or after that position.  Records are counted exactly in two
    parts, without comparing every record with every position:

    * a histogram of records per partition, first counting hour and offset
      bucket (``bucket`` offsets wide) answers the buckets wholly above a
      position;
    * only the records of the one bucket holding a position are compared
      with it, through a join on ``(partition, bucket)``.
    """
    commits = _commits(spark, folder)
    pairs = commits.select("group_id", "kafka_partition").distinct()
    grid = pairs.select("*", F.explode(topic_day_hours(spark, folder)).alias("hour"))
    # The latest commit of each hour first, so that only these are compared with the hours after them.
    first_hour = F.date_trunc("hour", "commit_time") + F.expr("interval 1 hour")
    hourly = commits.groupBy("group_id", "kafka_partition", first_hour.alias("_from")).agg(
        F.max(F.struct("commit_time", "committed_offset")).alias("c"))
    positions = grid.join(hourly, ["group_id", "kafka_partition"], "left").groupBy("group_id", "kafka_partition", "hour").agg(
        F.max(F.when(F.col("_from") <= F.col("hour"), F.col("c"))).alias("c")
    ).select("group_id", "kafka_partition", "hour", F.col("c.committed_offset").alias("position"))
    positions = positions.withColumn("pos_bucket", F.floor(F.col("position") / bucket))

    records = _offsets(spark, folder).select(
        "kafka_partition",
        "kafka_offset",
        (F.date_trunc("hour", "broker_time") + F.expr("interval 1 hour")).alias("first_hour"),
        F.floor(F.col("kafka_offset") / bucket).alias("off_bucket"),
    )
    histogram = records.groupBy("kafka_partition", "first_hour", "off_bucket").agg(F.count(F.lit(1)).alias("n"))
    # Positions: groups x partitions x 24 rows, bounded by the consumer groups and the topic's partitions.
    above = histogram.join(F.broadcast(positions), "kafka_partition").where(
        (F.col("first_hour") <= F.col("hour"))
        & (F.col("position").isNull() | (F.col("off_bucket") > F.col("pos_bucket")))
    )
    bulk = above.groupBy("group_id", "kafka_partition", "hour").agg(F.sum("n").alias("bulk"))
    edge_positions = positions.where(F.col("position").isNotNull()).withColumnRenamed("pos_bucket", "off_bucket")
    edge = records.join(F.broadcast(edge_positions), ["kafka_partition", "off_bucket"]).where(
        (F.col("first_hour") <= F.col("hour")) & (F.col("kafka_offset") >= F.col("position"))
    )
    edges = edge.groupBy("group_id", "kafka_partition", "hour").agg(F.count(F.lit(1)).alias("edge"))
    keys = ["group_id", "kafka_partition", "hour"]
    lag = F.coalesce("bulk", F.lit(0)) + F.coalesce("edge", F.lit(0))
    return positions.join(bulk, keys, "left").join(edges, keys, "left").select(
        *keys, "position", lag.cast("bigint").alias("lag")
    )


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

COMMIT_REGRESSIONS_SQL = """
WITH c AS (SELECT DISTINCT group_id, kafka_partition, commit_time, committed_offset FROM offset_commits),
p AS (SELECT *, max(committed_offset) OVER (PARTITION BY group_id, kafka_partition ORDER BY commit_time, committed_offset
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max FROM c)
SELECT group_id, kafka_partition, commit_time, committed_offset, previous_max FROM p WHERE committed_offset < previous_max
"""

RESUME_FROM_COMMITS_SQL = """
WITH l AS (
  SELECT kafka_partition, arg_max(committed_offset, (commit_time, committed_offset)) AS resume_offset
  FROM offset_commits WHERE group_id = 'bot-detector' AND topic = 'clicks' GROUP BY kafka_partition
),
r AS (SELECT DISTINCT kafka_partition, kafka_offset FROM topic_records WHERE topic = 'clicks')
SELECT l.kafka_partition, l.resume_offset,
       (SELECT count(*) FROM r WHERE r.kafka_partition = l.kafka_partition AND r.kafka_offset >= l.resume_offset)::BIGINT AS pending_records
FROM l
"""
