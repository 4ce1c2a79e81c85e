"""Queries against brute-force decoding and DuckDB oracle SQL over the given tables."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from clickrate.operators import events as ev
from clickrate.plans import archive, offsets, registry, shared_events, topic
from clickrate.sources import tables
from click_records import as_rows, strict_decode


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_strict_json(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    decoded = ev.decode_records(tables.topic_records(spark, folder)).select(
        "value", "is_valid", "event_type", "ip", F.unix_seconds("event_time").alias("s"), "url"
    )
    mismatches = 0
    for r in decoded.toLocalIterator():
        mine = (r.event_type, r.ip, r.s, r.url) if r.is_valid else None
        mismatches += mine != strict_decode(r.value)
    assert mismatches == 0


def test_malformed_and_valid_partition_records(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    records = tables.topic_records(spark, folder)
    good = ev.decode_topic_events(records).select("kafka_partition", "kafka_offset")
    bad = ev.malformed_records(records).select("kafka_partition", "kafka_offset")
    every = ev.read_click_topic(records).select("kafka_partition", "kafka_offset")
    assert good.intersect(bad).count() == 0
    assert good.count() + bad.count() == every.count()


REFERENCES = {
    "unexpired_entries": (registry.unexpired_entries, registry.UNEXPIRED_ENTRIES_SQL),
    "active_bots": (registry.active_bots, registry.ACTIVE_BOTS_SQL),
    "registry_prune_expired": (registry.registry_prune_expired, registry.REGISTRY_PRUNE_EXPIRED_SQL),
    "registry_overlaps": (registry.registry_overlaps, registry.REGISTRY_OVERLAPS_SQL),
    "registry_listing_intervals": (registry.registry_listing_intervals, registry.REGISTRY_LISTING_INTERVALS_SQL),
    "listed_ips_per_hour": (registry.listed_ips_per_hour, registry.LISTED_IPS_PER_HOUR_SQL),
    "commit_regressions": (offsets.commit_regressions, offsets.COMMIT_REGRESSIONS_SQL),
    "resume_from_commits": (offsets.resume_from_commits, offsets.RESUME_FROM_COMMITS_SQL),
    "ip_daily_activity": (archive.ip_daily_activity, archive.IP_DAILY_ACTIVITY_SQL),
    "new_ips_per_day": (archive.new_ips_per_day, archive.NEW_IPS_PER_DAY_SQL),
    "distinct_ips_per_site_day": (archive.distinct_ips_per_site_day, archive.DISTINCT_IPS_PER_SITE_DAY_SQL),
    "approx_heavy_hitters_daily": (archive.approx_heavy_hitters_daily, archive.HEAVY_HITTERS_DAILY_SQL),
    "export_repeats": (topic.export_repeats, topic.EXPORT_REPEATS_SQL),
    "read_click_topic": (topic.read_click_topic, topic.READ_CLICK_TOPIC_SQL),
    "resent_lines": (topic.resent_lines, topic.RESENT_LINES_SQL),
    "partition_load_hourly": (topic.partition_load_hourly, topic.PARTITION_LOAD_HOURLY_SQL),
    "window_flags_shared_events": (shared_events.window_flags_shared_events, shared_events.WINDOW_FLAGS_SHARED_EVENTS_SQL),
    "detect_bots_shared_events": (shared_events.detect_bots_shared_events, shared_events.DETECT_BOTS_SHARED_EVENTS_SQL),
}


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("topic_records", "archived_events", "bot_registry", "offset_commits", "sites", "events", "spool_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCES))
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    job, sql = REFERENCES[name]
    folder = os.path.join(data_dir, scale)
    mine = as_rows(job(spark, folder).collect())
    expected = as_rows(_duck(folder, sql))
    assert len(mine) == len(expected)
    assert mine == expected


def test_shared_events_counts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    assert shared_events.window_flags_shared_events(spark, folder).count() == 1995
    assert shared_events.detect_bots_shared_events(spark, folder).count() == 254
