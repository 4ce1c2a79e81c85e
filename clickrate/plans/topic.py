"""Jobs over the click topic: records, decoding, statistics, rule and topic audits.

Every job reads the exported topic table ``topic_records`` of a folder and
decodes lines on the executors.  Jobs whose result is per record remove
export copies by ``(kafka_partition, kafka_offset)``; the statistics jobs
fold that removal into the ``(ip, tick)`` exchange of the pane step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrate.functions.wire import tick_of
from clickrate.operators import events as ev
from clickrate.operators import stats as st
from clickrate.operators.registry import to_entries
from clickrate.rule import PRODUCTION, Rule
from clickrate.sources import tables


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return tables.topic_records(spark, folder)


def topic_events(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Valid events of the click topic, one per record (only ``columns`` when given)."""
    return ev.decode_topic_events(_records(spark, folder), columns=columns)


def topic_panes(spark: SparkSession, folder: str, rule: Rule = PRODUCTION) -> DataFrame:
    """Pane statistics of the click topic, arrival ticks from ``broker_time``."""
    decoded = ev.valid_events(ev.decode_records(_records(spark, folder)))
    rows = decoded.select(
        "kafka_partition", "kafka_offset", "ip", "event_time", tick_of(F.col("broker_time"), rule.slide_s).alias("tick")
    )
    return st.pane_stats(rows, ev.RECORD_ID)


def topic_windows(spark: SparkSession, folder: str, rule: Rule = PRODUCTION) -> DataFrame:
    return st.window_stats(topic_panes(spark, folder, rule), rule)


def topic_flags(spark: SparkSession, folder: str, rule: Rule = PRODUCTION) -> DataFrame:
    return st.flagged_windows(topic_panes(spark, folder, rule), rule)


def site_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts of the tracked sites, marked for broadcast.

    The sites table is configuration: one row per tracked site, a dozen rows,
    so broadcasting it is bounded by construction and keeps the (large,
    URL-skewed) event side from being shuffled by URL.
    """
    return F.broadcast(tables.sites(spark, folder).select("site_id", "host", "enabled"))


def with_site_host(events: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add ``host``: the URL when it equals a tracked site's host exactly, else null."""
    h = hosts.select(F.col("host").alias("_host")).distinct()
    return events.join(F.broadcast(h), events["url"] == h["_host"], "left").withColumnRenamed("_host", "host")


# --- records -------------------------------------------------------------


def read_click_topic(spark: SparkSession, folder: str) -> DataFrame:
    return ev.read_click_topic(_records(spark, folder))


def decode_topic_events(spark: SparkSession, folder: str) -> DataFrame:
    return topic_events(spark, folder)


def malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    return ev.malformed_records(_records(spark, folder))


# --- statistics and the rule -------------------------------------------


def pane_stats(spark: SparkSession, folder: str) -> DataFrame:
    return topic_panes(spark, folder).select(*st.STATS_COLUMNS)


def merge_stats_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    return st.merge_stats(topic_panes(spark, folder), ["ip"])


def window_stats(spark: SparkSession, folder: str) -> DataFrame:
    return topic_windows(spark, folder).select(*st.STATS_COLUMNS)


def window_rates(spark: SparkSession, folder: str) -> DataFrame:
    return st.with_rate(topic_windows(spark, folder))


def flag_bots(spark: SparkSession, folder: str) -> DataFrame:
    return topic_flags(spark, folder).select(*st.STATS_COLUMNS)


def candidate_entries(spark: SparkSession, folder: str, rule: Rule = PRODUCTION) -> DataFrame:
    return to_entries(topic_flags(spark, folder, rule), rule.ttl_s)


def first_detections(spark: SparkSession, folder: str) -> DataFrame:
    return st.first_detections(topic_flags(spark, folder))


def top_active_per_tick(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    top = st.top_by_count(topic_windows(spark, folder), "tick", k)
    return top.select("tick", F.col("rank").cast("int"), "ip", "event_count")


def top_active_overall(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top ``k`` IPs by valid events; the ordered limit is a distributed top-k."""
    counts = topic_events(spark, folder, ["ip"]).groupBy("ip").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.col("events").desc(), F.col("ip").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("ip").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ip", "events")


def near_miss_ips(spark: SparkSession, folder: str, rule: Rule = PRODUCTION) -> DataFrame:
    windows = st.window_stats(topic_panes(spark, folder, rule), rule, rule.min_events)
    return st.near_misses(windows, rule)


# --- record audits --------------------------------------------------------


def key_value_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    records = _records(spark, folder)
    decoded = ev.valid_events(ev.decode_records(records))
    rows = ev.drop_copies(decoded.select("kafka_partition", "kafka_offset", "key", "ip"), ev.RECORD_ID, records)
    return rows.where(F.col("key").isNull() | (F.col("key") != F.col("ip")))


def resent_lines(spark: SparkSession, folder: str) -> DataFrame:
    records = ev.read_click_topic(_records(spark, folder), columns=["value", "broker_time"]).where(F.col("value").isNotNull())
    groups = records.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("broker_time").alias("first_broker_time"),
        F.max("broker_time").alias("last_broker_time"),
    )
    return groups.where(F.col("copies") >= 2)


def export_repeats(spark: SparkSession, folder: str) -> DataFrame:
    groups = _records(spark, folder).groupBy("topic", "kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return groups.where(F.col("copies") > 1)


def partition_load_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Records, null keys, distinct keys and the heaviest key per partition and hour."""
    records = ev.read_click_topic(_records(spark, folder), columns=["broker_time", "key"]).select(
        "kafka_partition", F.date_trunc("hour", "broker_time").alias("hour"), "key"
    )
    per_key = records.groupBy("kafka_partition", "hour", "key").agg(F.count(F.lit(1)).alias("n"))
    keyed = per_key.where(F.col("key").isNotNull())
    heaviest = keyed.groupBy("kafka_partition", "hour").agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("key"))).alias("top"),
    )
    totals = per_key.groupBy("kafka_partition", "hour").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_key_records"),
    )
    joined = totals.join(heaviest, ["kafka_partition", "hour"], "left")
    return joined.select(
        "kafka_partition",
        "hour",
        "records",
        "null_key_records",
        F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
        F.col("top.key").alias("top_key"),
        F.coalesce(-F.col("top.neg"), F.lit(0)).cast("bigint").alias("top_key_records"),
    )


ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ip_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses seen under several spellings (outer white space, ASCII case)."""
    events = topic_events(spark, folder, ["ip"]).select("ip")
    normal = F.translate(F.regexp_replace("ip", r"^\s+|\s+$", ""), ASCII_UPPER, ASCII_LOWER)
    per_spelling = events.groupBy("ip").agg(F.count(F.lit(1)).alias("n")).withColumn("normal", normal)
    grouped = per_spelling.groupBy("normal").agg(
        F.array_sort(F.collect_list("ip")).alias("spellings"),
        F.sum("n").cast("bigint").alias("events"),
    )
    return grouped.where(F.size("spellings") >= 2)


# --- traffic by site --------------------------------------------------------


def _site_events(spark: SparkSession, folder: str) -> DataFrame:
    columns = ["event_type", "ip", "event_time", "url", "arrival_time"]
    return with_site_host(topic_events(spark, folder, columns), site_hosts(spark, folder))


def traffic_by_site_hour(spark: SparkSession, folder: str) -> DataFrame:
    rows = _site_events(spark, folder).withColumn("hour", F.date_trunc("hour", "arrival_time"))
    return rows.groupBy("hour", "host").agg(
        F.count(F.when(F.col("event_type") == "click", 1)).alias("clicks"),
        F.count(F.when(F.col("event_type") == "impression", 1)).alias("impressions"),
    )


def _delay_s() -> F.Column:
    return (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)


def arrival_delay_by_site(spark: SparkSession, folder: str) -> DataFrame:
    rows = _site_events(spark, folder).withColumn("delay", _delay_s())
    return rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("delay") > 60, 1)).alias("late_events"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("early_events"),
        F.max("delay").alias("max_delay_s"),
        F.avg("delay").alias("mean_delay_s"),
    )


def clock_outlier_events(spark: SparkSession, folder: str, limit_s: int = 600) -> DataFrame:
    rows = topic_events(spark, folder, ["ip", "event_time", "arrival_time"]).withColumn("delay", _delay_s())
    outlier = (F.col("delay") > limit_s) | (F.col("delay") < -limit_s)
    grouped = rows.groupBy("ip").agg(
        F.count(F.when(outlier, 1)).alias("outliers"),
        F.count(F.lit(1)).alias("events"),
        F.min(F.when(outlier, F.col("event_time"))).alias("earliest_event_time"),
        F.max(F.when(outlier, F.col("event_time"))).alias("latest_event_time"),
    )
    return grouped.where(F.col("outliers") > 0)


def approx_distinct_ips_per_site_hour(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct IPs per site and arrival hour (mergeable, fixed memory)."""
    rows = _site_events(spark, folder).where(F.col("host").isNotNull())
    rows = rows.withColumn("hour", F.date_trunc("hour", "arrival_time"))
    return rows.groupBy("host", "hour").agg(F.approx_count_distinct("ip", rsd).cast("double").alias("approx_ips"))


def approx_arrival_delay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Delay quantiles per site from mergeable quantile sketches (rank error ``1/accuracy``)."""
    rows = _site_events(spark, folder).where(F.col("host").isNotNull()).withColumn("delay", _delay_s())
    q = rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("host", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


# Reference SQL (DuckDB, tables as views under their names) for the record jobs above.

EXPORT_REPEATS_SQL = """
SELECT topic, kafka_partition, kafka_offset, count(*)::BIGINT AS copies FROM topic_records
GROUP BY ALL HAVING count(*) > 1
"""

READ_CLICK_TOPIC_SQL = """
SELECT DISTINCT kafka_partition, kafka_offset, key, value, broker_time FROM topic_records WHERE topic = 'clicks'
"""

RESENT_LINES_SQL = """
SELECT value, count(*)::BIGINT AS copies, min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time
FROM (SELECT DISTINCT kafka_partition, kafka_offset, value, broker_time FROM topic_records
      WHERE topic = 'clicks' AND value IS NOT NULL)
GROUP BY value HAVING count(*) >= 2
"""

PARTITION_LOAD_HOURLY_SQL = """
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, key, date_trunc('hour', broker_time AT TIME ZONE 'UTC') AS hour
           FROM topic_records WHERE topic = 'clicks'),
k AS (SELECT kafka_partition, hour, key, count(*) AS n FROM r WHERE key IS NOT NULL GROUP BY ALL),
top AS (SELECT kafka_partition, hour, count(*) AS distinct_keys, arg_min(key, (-n, key)) AS top_key, max(n) AS top_n FROM k GROUP BY ALL)
SELECT r.kafka_partition, r.hour AT TIME ZONE 'UTC' AS hour, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE r.key IS NULL)::BIGINT AS null_key_records,
       coalesce(any_value(t.distinct_keys), 0)::BIGINT AS distinct_keys, any_value(t.top_key) AS top_key,
       coalesce(any_value(t.top_n), 0)::BIGINT AS top_key_records
FROM r LEFT JOIN top t USING (kafka_partition, hour) GROUP BY r.kafka_partition, r.hour
"""


def rate_leaders_per_tick(spark: SparkSession, folder: str, rule: Rule = PRODUCTION, k: int = 5) -> DataFrame:
    """Per tick, the ``k`` windows with the highest rate among those reaching ``min_events``.

    The report ranks by count; this ranks by events per second of span
    (infinite when all events share one second), ties by IP, without registry.
    """
    windows = st.window_stats(topic_panes(spark, folder, rule), rule, rule.min_events)
    span = F.unix_seconds("last_seen") - F.unix_seconds("first_seen")
    rated = windows.where(F.col("event_count") >= rule.min_events).withColumn(
        "rate", F.when(span == 0, F.lit(float("inf"))).otherwise(F.col("event_count") / span)
    )
    top = st.top_by_count(rated, "tick", k, count="rate")
    return top.select("tick", F.col("rank").cast("int"), "ip", "event_count", "rate")
