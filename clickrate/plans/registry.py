"""Jobs over the bot registry: listings, suppression, audits and maintenance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrate.operators import registry as rg
from clickrate.operators import stats as st
from clickrate.operators.detect import with_listings
from clickrate.plans import topic as tp
from clickrate.rule import PRODUCTION, Rule
from clickrate.sources import tables
from clickrate.sources.store import write_table

# Instants the registry reports are taken at unless the caller names one:
# the start of the detector's topic day and its midday.
DAY_START = "2026-12-07 00:00:00"
#: The span that the registry covers.
FIRST_HOUR = "2026-11-30 00:00:00"
LAST_HOUR = "2026-12-07 23:00:00"
MIDDAY = "2026-12-07 12:00:00"


def _registry(spark: SparkSession, folder: str) -> DataFrame:
    return tables.bot_registry(spark, folder)


def unexpired_entries(spark: SparkSession, folder: str, as_of: str = DAY_START) -> DataFrame:
    return rg.unexpired(_registry(spark, folder), as_of).select(*rg.ENTRY_COLUMNS)


def active_bots(spark: SparkSession, folder: str, as_of: str = DAY_START) -> DataFrame:
    return rg.active_bots(_registry(spark, folder), as_of)


def registry_prune_expired(spark: SparkSession, folder: str, as_of: str = MIDDAY) -> DataFrame:
    """Rewrite the registry without the rows expired by ``as_of``; returns the new table."""
    kept = rg.prune_expired(_registry(spark, folder), as_of).select(*rg.ENTRY_COLUMNS)
    return write_table(spark, kept, "registry-pruned")


def registry_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the registry from its raw writes as a single correct writer would; returns the new table."""
    accepted = rg.insert_if_absent(_registry(spark, folder))
    return write_table(spark, accepted, "registry-accepted")


def registry_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return rg.overlapping_entries(_registry(spark, folder))


def registry_listing_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return rg.listing_intervals(_registry(spark, folder))


def listed_ips_per_hour(spark: SparkSession, folder: str, first: str = FIRST_HOUR, last: str = LAST_HOUR) -> DataFrame:
    """Number of listed IPs at each hour start from ``first`` to ``last``, hours without any included."""
    registry = _registry(spark, folder)
    start, stop = (F.lit(hour).cast("timestamp") for hour in (first, last))
    hours = spark.range(1).select(F.explode(F.sequence(start, stop, F.expr("interval 1 hour"))).alias("hour"))
    return rg.listed_per_hour(registry, hours)


def drop_listed_events(spark: SparkSession, folder: str, rule: Rule = PRODUCTION) -> DataFrame:
    events = tp.topic_events(spark, folder, ["ip", "arrival_time"]).select(
        "kafka_partition", "kafka_offset", "ip", tp.tick_of(F.col("arrival_time"), rule.slide_s).alias("tick")
    )
    return rg.drop_listed(events, _registry(spark, folder), "tick")


def drop_listed_stats(spark: SparkSession, folder: str, rule: Rule = PRODUCTION) -> DataFrame:
    """Window statistics without the ticks inside a registry entry of the IP.

    The panes are joined to the registry, not the windows, which have up to sixty times as many rows.
    """
    slide_us = rule.slide_s * 1_000_000

    def next_tick(time: Column) -> Column:
        return F.timestamp_micros(time - F.pmod(time, F.lit(slide_us)) + slide_us)

    # An entry suppresses from the first tick after its detection to the last one before its end.
    entries = _registry(spark, folder).select(
        "ip", next_tick(F.unix_micros("detected_at")).alias("detected_at"), next_tick(F.unix_micros("expires_at") - 1).alias("expires_at"))
    panes = tp.topic_panes(spark, folder, rule).withColumn("tick_us", F.unix_micros("tick"))
    return st.window_stats(with_listings(panes, entries, rule), rule, listed=True)


def blocked_share_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, the share of valid traffic from IPs listed when it arrived."""
    hosts = tp.site_hosts(spark, folder)
    events = tp.topic_events(spark, folder, ["ip", "url", "arrival_time"]).select("ip", "url", "arrival_time")
    on_site = events.join(hosts.select(F.col("host").alias("url"), "site_id"), "url")
    listed = rg.keep_listed(on_site, _registry(spark, folder), "arrival_time", inclusive_start=True)
    totals = on_site.groupBy("site_id").agg(F.count(F.lit(1)).alias("events"))
    blocked = listed.groupBy("site_id").agg(F.count(F.lit(1)).alias("listed_events"))
    out = hosts.select("site_id", "host").join(totals, "site_id", "left").join(blocked, "site_id", "left")
    events_n = F.coalesce("events", F.lit(0)).cast("bigint")
    listed_n = F.coalesce("listed_events", F.lit(0)).cast("bigint")
    return out.select(
        "site_id",
        "host",
        events_n.alias("events"),
        listed_n.alias("listed_events"),
        F.when(events_n > 0, listed_n.cast("double") / events_n.cast("double")).alias("listed_share"),
    )


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

UNEXPIRED_ENTRIES_SQL = """
SELECT DISTINCT ip, last_seen, detected_at, expires_at, batch_id FROM bot_registry
WHERE detected_at <= TIMESTAMPTZ '2026-12-07 00:00:00+00' AND TIMESTAMPTZ '2026-12-07 00:00:00+00' < expires_at
"""

ACTIVE_BOTS_SQL = """
SELECT ip, max(expires_at) AS listed_until FROM bot_registry
WHERE detected_at <= TIMESTAMPTZ '2026-12-07 00:00:00+00' AND TIMESTAMPTZ '2026-12-07 00:00:00+00' < expires_at
GROUP BY ip
"""

REGISTRY_PRUNE_EXPIRED_SQL = """
SELECT DISTINCT ip, last_seen, detected_at, expires_at, batch_id FROM bot_registry
WHERE expires_at > TIMESTAMPTZ '2026-12-07 12:00:00+00'
"""

REGISTRY_OVERLAPS_SQL = """
WITH e AS (SELECT DISTINCT ip, last_seen, detected_at, expires_at, batch_id FROM bot_registry),
n AS (SELECT row_number() OVER () AS id, * FROM e),
o AS (
  SELECT DISTINCT a.ip, a.id FROM n a JOIN n b ON a.ip = b.ip AND a.id <> b.id
  WHERE a.detected_at < b.expires_at AND b.detected_at < a.expires_at
    AND a.detected_at < a.expires_at AND b.detected_at < b.expires_at
)
SELECT n.ip, count(*)::BIGINT AS entries, count(o.id)::BIGINT AS overlapping_entries
FROM n LEFT JOIN o ON n.id = o.id GROUP BY n.ip HAVING count(o.id) > 0
"""

REGISTRY_LISTING_INTERVALS_SQL = """
WITH e AS (SELECT DISTINCT * FROM bot_registry WHERE detected_at < expires_at),
s AS (
  SELECT *, CASE WHEN max(expires_at) OVER (PARTITION BY ip ORDER BY detected_at, expires_at, last_seen, batch_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= detected_at THEN 0 ELSE 1 END AS new
  FROM e
),
g AS (SELECT *, sum(new) OVER (PARTITION BY ip ORDER BY detected_at, expires_at, last_seen, batch_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island FROM s)
SELECT ip, min(detected_at) AS listed_from, max(expires_at) AS listed_until, count(*)::BIGINT AS entries
FROM g GROUP BY ip, island
"""

LISTED_IPS_PER_HOUR_SQL = """
WITH h AS (SELECT unnest(generate_series(TIMESTAMP '2026-11-30 00:00:00', TIMESTAMP '2026-12-07 23:00:00', INTERVAL 1 HOUR)) AS hour)
SELECT h.hour AT TIME ZONE 'UTC' AS hour, count(DISTINCT r.ip)::BIGINT AS listed_ips
FROM h LEFT JOIN bot_registry r
  ON r.detected_at <= h.hour AT TIME ZONE 'UTC' AND h.hour AT TIME ZONE 'UTC' < r.expires_at
GROUP BY h.hour
"""
