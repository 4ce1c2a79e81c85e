"""Compaction, interval matching and archive cleaning against plain versions on built rows."""

import datetime as dt
import os
import random

import pytest

from clickrate.operators import registry as rg
from clickrate.plans import archive
from clickrate.sources.tables import ARCHIVED_EVENTS_SCHEMA, BOT_REGISTRY_SCHEMA, SITES_SCHEMA

DAY = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return DAY + dt.timedelta(seconds=seconds)


def stamp(time):
    return time.replace(tzinfo=dt.timezone.utc) if time.tzinfo is None else time


def test_matches_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice("ab"), at(start := draw.randrange(60)), at(start + draw.randrange(-1, 9)), draw.random() < 0.5) for i in range(150)]
    entries = spark.createDataFrame(rows, "id int, ip string, detected_at timestamp, expires_at timestamp, replayed boolean")
    found = {r.id: r.matched for r in rg.with_match(entries, "replayed").collect()}
    for i, ip, start, end, side in rows:
        assert found[i] == any(ip == o[1] and side != o[4] and max(start, o[2]) < min(end, o[3]) for o in rows)


@pytest.fixture
def folder(spark, tmp_path):
    """A busy IP that gets listed, a quiet one, and events without an arrival time."""
    rows = [("bot", "click", at(5), "a.example", at(5))] * 1000
    rows += [("bot", "click", at(s), "a.example", None if s % 2 else at(s)) for s in (-595, -585, 300, 619, 620, 5000)]
    rows += [("calm", "impression", at(s), "b.example", at(s)) for s in (5, 5, 400)]
    spark.createDataFrame(rows, ARCHIVED_EVENTS_SCHEMA).write.parquet(f"{tmp_path}/archived_events.parquet")
    listed = [("bot", None, at(600), at(700), 1), ("calm", None, at(0), at(600), 2), ("calm", None, at(0), at(600), None)]
    spark.createDataFrame(listed, BOT_REGISTRY_SCHEMA).write.parquet(f"{tmp_path}/bot_registry.parquet")
    sites = [(1, "a.example", "a", True), (2, "B.example", "b", True), (3, "b.example", "c", False)]
    spark.createDataFrame(sites, SITES_SCHEMA).write.parquet(f"{tmp_path}/sites.parquet")
    return str(tmp_path)


def test_every_enabled_site_has_a_folder(spark, folder, tmp_path):
    found = archive.export_events_by_site(spark, folder, f"{tmp_path}/export")
    assert sorted((r.site_id, r.lines_written) for r in found.collect()) == [(1, 1006), (2, 0)]
    assert {name for name in os.listdir(tmp_path / "export") if name.startswith("site_id")} == {"site_id=1", "site_id=2"}
