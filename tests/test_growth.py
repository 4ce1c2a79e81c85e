"""Work and rows held by a job grow with its input, not with its square or with the length of a window."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from clickrate import session
from clickrate.operators import detect, events, stats
from clickrate.plans import offsets, registry
from clickrate.rule import PRODUCTION
from clickrate.sources.tables import BOT_REGISTRY_SCHEMA, OFFSET_COMMITS_SCHEMA, TOPIC_RECORDS_SCHEMA

START = dt.datetime(2026, 12, 7, tzinfo=dt.timezone.utc)
PANES = "ip string, tick timestamp, event_count bigint, first_seen timestamp, last_seen timestamp"


def _panes(spark, rows):
    return spark.createDataFrame([(ip, START + dt.timedelta(seconds=s), n, START, START) for ip, s, n in rows], PANES)


def test_rows_carry_only_listings_near_their_tick(spark):
    listings = [("a", START + dt.timedelta(hours=h), START + dt.timedelta(hours=h, seconds=600)) for h in range(200)] * 2
    seeds = spark.createDataFrame(listings, "ip string, detected_at timestamp, expires_at timestamp")
    rows = _panes(spark, [("a", h * 3600 - 300, 1) for h in range(1, 100)]).select("ip", F.unix_micros("tick").alias("tick_us"))
    assert {len(r.seeds) for r in detect.with_listings(rows, seeds, PRODUCTION).collect()} == {1}


def test_windows_are_merged_before_they_are_repeated(spark, capsys):
    windows = stats.window_stats(_panes(spark, [("a", 0, 2), ("a", 20, 3)]), PRODUCTION)
    windows.explain()
    assert "HashAggregate" not in capsys.readouterr().out
    assert sorted(r.event_count for r in windows.collect()) == [2] * 2 + [3] * 2 + [5] * 58


def test_only_rows_near_the_top_are_sorted(spark, capsys):
    top = stats.top_by_count(_panes(spark, [(f"10.0.0.{i}", 0, i // 2) for i in range(200)]), "tick", 3)
    top.explain()
    assert "_bound" in capsys.readouterr().out
    assert sorted((r["rank"], r.ip) for r in top.collect()) == [(1, "10.0.0.198"), (2, "10.0.0.199"), (3, "10.0.0.196")]


def test_tasks_stay_small_however_few_partitions_are_asked_for(spark):
    # Made-up addresses, which hardly compress.
    sent = spark.range(2_000_000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("ip"), F.timestamp_seconds(F.lit(0)).alias("tick"), F.timestamp_seconds("id").alias("event_time"),
        F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"))
    panes = stats.pane_stats(sent, ["kafka_partition", "kafka_offset"])
    rows = panes.groupBy(F.spark_partition_id()).count().collect()
    assert len(rows) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(r["count"] for r in rows) == 2_000_000


def _timed_panes(spark, rows):
    columns = "ip string, _tick bigint, event_count bigint, _first bigint, _last bigint"
    return spark.createDataFrame(rows, columns).select(
        "ip", F.timestamp_seconds("_tick").alias("tick"), "event_count", F.timestamp_seconds("_first").alias("first_seen"), F.timestamp_seconds("_last").alias("last_seen"))


def test_an_entry_tells_what_was_sent_at_its_tick(spark):
    # Made-up panes: an old event keeps the first address from being flagged until it leaves the window.
    panes = _timed_panes(spark, [("10.0.0.1", 10, 1, 0, 0), ("10.0.0.1", 20, 1200, 500, 500), ("10.0.0.2", 20, 1300, 500, 500)])
    found = detect.run_timelines(panes, PRODUCTION).where("kind = 'entry'").select("ip", "tick_us", "event_count").collect()
    assert sorted(map(tuple, found)) == [("10.0.0.1", 610_000_000, None), ("10.0.0.2", 20_000_000, 1300)]


def test_near_misses_read_the_windows_once(spark):
    # Made-up windows: near the limit, near it and flagged later, far from it.
    windows = _timed_panes(spark, [("10.0.0.1", 20, 1000, 0, 65), ("10.0.0.1", 10, 1000, 0, 65), ("10.0.0.2", 10, 1000, 0, 65), ("10.0.0.2", 20, 1000, 0, 9), ("10.0.0.3", 10, 1000, 0, 600)])
    near = stats.near_misses(windows, PRODUCTION)
    assert [(r.ip, r.best_tick.timestamp()) for r in near.collect()] == [("10.0.0.1", 10)]
    assert "Join" not in near._jdf.queryExecution().optimizedPlan().toString()


def test_copies_are_removed_in_tasks_of_bounded_rows(spark, monkeypatch):
    monkeypatch.setattr(events, "ROWS_PER_TASK", 100)
    rows = spark.range(2000).select((F.col("id") % 1000).alias("id"))
    once = events.drop_copies(rows, ["id"], rows)
    assert once.count() == 1000
    assert max(r["count"] for r in once.groupBy(F.spark_partition_id()).count().collect()) < 100


def test_positions_come_from_the_latest_commit_of_each_hour(spark, tmp_path, capsys):
    # Made-up commits: two at the same time, and one at the very end of an hour, which counts from the next on.
    at = [START + dt.timedelta(minutes=m) for m in (10, 20, 20, 60)]
    commits = [("g", "clicks", 0, offset, time) for offset, time in zip((1, 5, 4, 2), at)]
    spark.createDataFrame(commits, OFFSET_COMMITS_SCHEMA).write.parquet(f"{tmp_path}/offset_commits.parquet")
    records = [(i, "clicks", 0, None, None, START) for i in range(8)]
    spark.createDataFrame(records, TOPIC_RECORDS_SCHEMA).write.parquet(f"{tmp_path}/topic_records.parquet")
    lag = offsets.consumer_lag_hourly(spark, str(tmp_path))
    lag.explain()
    assert "_from" in capsys.readouterr().out
    assert [(r.position, r.lag) for r in lag.orderBy("hour").collect()] == [(5, 3)] + [(2, 6)] * 23


def test_a_long_timeline_is_not_held_whole():
    # Made-up panes: one address sends at every tick for a day, fast enough to be listed again and again.
    second, n = 1_000_000, 8640
    ticks = [10 * second * i for i in range(1, n + 1)]
    frame = pd.DataFrame({"ip": "10.0.0.1", "tick_us": ticks, "event_count": 200, "first_us": [t - second for t in ticks], "last_us": ticks, "seeds": None})
    frame.at[5000, "seeds"] = [[ticks[5000] + 1, ticks[5100]]]
    read = []

    def parts():
        for start in range(0, n, 500):
            read.append(start)
            yield frame[start : start + 500]

    settled = detect.run_frames(parts(), PRODUCTION, want_windows=True, want_suppressed=True)
    first = next(settled)
    assert len(first) and read == [0]
    pieces = pd.concat([first, *settled])
    whole = pd.concat(detect.run_frames([frame], PRODUCTION, want_windows=True, want_suppressed=True))
    for kind in ("entry", "suppressed"):
        assert pieces[pieces.kind == kind].values.tolist() == whole[whole.kind == kind].values.tolist() != []

    def each_tick(rows):
        windows = rows[rows.kind == "window"]
        return [(t, w.event_count, w.first_us, w.last_us, w.flagged) for w in windows.itertuples() for t in range(w.tick_us, w.expires_us, 10 * second)]

    assert each_tick(pieces) == each_tick(whole) != []


def test_listings_are_joined_before_windows_are_repeated(spark, tmp_path):
    # Made-up clicks: the address is listed from exactly one tick to another; the first of them is still reported.
    line = '{"type":"click","ip":"10.0.0.1","unix_time":"1","url":"www.example.test"}'
    spark.createDataFrame([(0, "clicks", 0, None, line, START)], TOPIC_RECORDS_SCHEMA).write.parquet(f"{tmp_path}/topic_records.parquet")
    entries = [("10.0.0.1", START, START + dt.timedelta(seconds=a), START + dt.timedelta(seconds=b), 0) for a, b in ((20, 40), (40, 60), (70, 71))]
    spark.createDataFrame(entries, BOT_REGISTRY_SCHEMA).write.parquet(f"{tmp_path}/bot_registry.parquet")
    kept = registry.drop_listed_stats(spark, str(tmp_path))
    assert sorted((r.tick - START.replace(tzinfo=None)).total_seconds() for r in kept.collect()) == [10, 20, 40, *range(60, 610, 10)]
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("_step") < plan.index("Join")


def test_state_stores_reserve_no_disk_space(spark):
    session.prepare(spark)
    assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.allowFAllocate") == "false"
