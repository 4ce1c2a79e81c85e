"""Jobs over the archive of decoded events: activity reports, export and replay."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickrate.operators import events as ev
from clickrate.operators import stats as st
from clickrate.rule import PROFILES
from clickrate.sources import tables
from clickrate.sources.store import write_table
from clickrate.plans.topic import site_hosts


def _archive(spark: SparkSession, folder: str) -> DataFrame:
    return tables.archived_events(spark, folder)


def encode_events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.encode_events(_archive(spark, folder))


def ip_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    rows = _archive(spark, folder).withColumn("day", F.to_date("event_time"))
    return rows.groupBy("ip", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_type") == "click", 1)).alias("clicks"),
        F.count(F.when(F.col("event_type") == "impression", 1)).alias("impressions"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def new_ips_per_day(spark: SparkSession, folder: str) -> DataFrame:
    first = _archive(spark, folder).groupBy("ip").agg(F.to_date(F.min("event_time")).alias("day"))
    return first.groupBy("day").agg(F.count(F.lit(1)).alias("new_ips"))


def distinct_ips_per_site_day(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct IPs per site and day.

    Written as two aggregations so the de-duplication is hashed by
    ``(host, day, ip)``: a single ``countDistinct`` would send each site-day,
    with all its addresses, to one task.
    """
    hosts = site_hosts(spark, folder).select(F.col("host").alias("url"))
    rows = _archive(spark, folder).join(hosts, "url").select(F.col("url").alias("host"), F.to_date("event_time").alias("day"), "ip")
    pairs = rows.distinct()
    return pairs.groupBy("host", "day").agg(F.count(F.lit(1)).alias("distinct_ips"))


@F.pandas_udf(StringType())
def _normal_url(urls: pd.Series) -> pd.Series:
    return urls.map(lambda u: unicodedata.normalize("NFC", u.strip()).lower())


def url_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Archived URLs that equal a site's host once trimmed, NFC-normalised and lower-cased.

    URLs are counted first, so the normalisation (Unicode NFC has no Spark
    built-in) runs once per distinct URL, not per row.
    """
    hosts = site_hosts(spark, folder).select("host")
    per_url = _archive(spark, folder).groupBy("url").agg(F.count(F.lit(1)).alias("events"))
    others = per_url.join(hosts.select(F.col("host").alias("url")), "url", "left_anti")
    normal = others.withColumn("normal", _normal_url("url"))
    return normal.join(hosts, normal["normal"] == hosts["host"]).select("host", "url", F.col("events").cast("bigint"))


def rule_profile_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged windows and IPs in the archive under each named rule profile."""
    archive = ev.archive_events(_archive(spark, folder)).select("ip", "event_time", "arrival_time")
    parts = []
    for name, rule in PROFILES.items():
        panes = st.pane_stats(ev.with_tick(archive, rule.slide_s))
        flags = st.flagged_windows(panes, rule)
        parts.append(
            flags.agg(
                F.count(F.lit(1)).alias("flagged_windows"),
                F.count_distinct("ip").alias("flagged_ips"),
            ).select(F.lit(name).alias("profile"), "flagged_windows", "flagged_ips")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def approx_heavy_hitters_daily(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Per day, addresses with at least ``share`` of the day's rows, and their counts.

    Counts are exact: per ``(day, ip)`` with map-side partial aggregation,
    so memory per task stays bounded however hot an address is.  The day
    totals are a second small aggregate joined back by day.
    """
    rows = _archive(spark, folder).select(F.to_date("event_time").alias("day"), "ip")
    per_ip = rows.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_ip.groupBy("day").agg(F.sum("n").alias("total"))
    joined = per_ip.join(per_day, "day")
    return joined.where(F.col("n") >= F.lit(share) * F.col("total")).select(
        "day", "ip", F.col("n").cast("double").alias("est_events")
    )


def export_events_by_site(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write each enabled site's events as wire lines into its own folder; lines per site.

    One folder per site (``site_id=<n>``) holds exactly that site's lines; a site without any has an empty one.
    The counts are read back from what was written.
    """
    from clickrate.session import job_folder

    sites = site_hosts(spark, folder).where(F.col("enabled"))
    rows = _archive(spark, folder).join(sites.select("site_id", F.col("host").alias("url")), "url")
    lines = rows.select(
        "site_id",
        ev.encode_line(F.col("event_type"), F.col("ip"), F.col("event_time"), F.col("url")).alias("value"),
    )
    target = out_path or job_folder(spark, "site-export")
    lines.write.mode("overwrite").partitionBy("site_id").text(target)
    written = spark.read.schema("value string, site_id bigint").text(target).groupBy("site_id").agg(F.count(F.lit(1)).alias("lines_written"))
    for row in sites.join(written, "site_id", "left_anti").select("site_id").collect():
        lines.limit(0).select("value").write.text(f"{target}/site_id={row.site_id}")
    return sites.select("site_id", "host").join(written, "site_id", "left").select(
        "site_id", "host", F.coalesce("lines_written", F.lit(0)).cast("bigint").alias("lines_written")
    )


def replay_archive_to_topic(spark: SparkSession, folder: str, partitions: int = 3) -> DataFrame:
    """Archived events as keyed topic records: key = ip, value = wire line."""
    rows = _archive(spark, folder)
    return rows.select(
        F.col("ip").alias("key"),
        ev.encode_line(F.col("event_type"), F.col("ip"), F.col("event_time"), F.col("url")).alias("value"),
        ev.partition_for_key(F.col("ip"), partitions).alias("kafka_partition"),
    )


def quarantine_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Write the click topic's rejected records to a quarantine table and return it."""
    rejected = ev.malformed_records(tables.topic_records(spark, folder))
    return write_table(spark, rejected, "quarantine")


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

IP_DAILY_ACTIVITY_SQL = """
SELECT ip, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
       count(*) FILTER (WHERE event_type = 'impression')::BIGINT AS impressions,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM archived_events GROUP BY ALL
"""

NEW_IPS_PER_DAY_SQL = """
SELECT day, count(*)::BIGINT AS new_ips FROM (
  SELECT ip, CAST(min(event_time) AT TIME ZONE 'UTC' AS DATE) AS day FROM archived_events GROUP BY ip
) GROUP BY day
"""

DISTINCT_IPS_PER_SITE_DAY_SQL = """
SELECT s.host, CAST(a.event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT a.ip)::BIGINT AS distinct_ips
FROM archived_events a JOIN sites s ON a.url = s.host GROUP BY ALL
"""

HEAVY_HITTERS_DAILY_SQL = """
WITH c AS (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, ip, count(*) AS n FROM archived_events GROUP BY ALL),
t AS (SELECT day, sum(n) AS total FROM c GROUP BY day)
SELECT c.day, c.ip, c.n::DOUBLE AS est_events FROM c JOIN t USING (day) WHERE c.n >= 0.01 * t.total
"""
