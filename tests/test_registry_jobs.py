"""Registry jobs on built rows, with results written out by hand."""

import datetime as dt

import pytest

from clickrate.operators import registry as rg
from clickrate.plans import registry
from clickrate.sources.tables import BOT_REGISTRY_SCHEMA

UTC = dt.timezone.utc


def at(hour, day=1, year=2026):
    return dt.datetime(year, 12, day, hour, tzinfo=UTC)


@pytest.fixture
def folder(spark, tmp_path):
    rows = [
        ("a", at(0), at(1), at(3), 7),
        ("a", at(0), at(1), at(3), 7),
        ("a", at(1), at(2), at(9), 8),
        ("a", None, at(3), at(4), None),
    ]
    spark.createDataFrame(rows, BOT_REGISTRY_SCHEMA).write.parquet(f"{tmp_path}/bot_registry.parquet")
    return str(tmp_path)


def test_listed_ips_cover_every_hour_of_the_span(spark, folder):
    rows = registry.listed_ips_per_hour(spark, folder).orderBy("hour").collect()
    assert len(rows) == 192
    assert [i for i, r in enumerate(rows) if r.listed_ips] == [24 + h for h in range(1, 9)]


def test_insert_if_absent_keeps_what_one_writer_accepts(spark, folder):
    found = registry.registry_insert_if_absent(spark, folder)
    assert found.columns == ["ip", "detected_at", "last_seen", "expires_at", "batch_id"]
    assert [(r.ip, r.last_seen is None, r.batch_id) for r in found.orderBy("detected_at").collect()] == [("a", False, 7), ("a", True, None)]


def test_insert_if_absent_takes_far_future_times(spark):
    row = spark.sql("SELECT 'a' ip, timestamp'9999-12-31 00:00:00' last_seen, timestamp'2026-12-01' detected_at, timestamp'2026-12-02' expires_at, 1L batch_id")
    assert rg.insert_if_absent(row).selectExpr("year(last_seen)").first()[0] == 9999
