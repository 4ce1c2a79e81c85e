"""The feedback detector against a literal tick-by-tick model that visits every tick."""

import os
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from clickrate.functions.wire import tick_of
from clickrate.operators import detect, events, stats
from clickrate.rule import LOCAL, PRODUCTION
from clickrate.sources import tables
from clickrate.sources.tables import TOPIC_RECORDS_SCHEMA
from click_records import topic_rows

US = 1_000_000


def model(event_rows, seed_rows, rule):
    """Every tick from an IP's first pane to its last pane plus the window, in order."""
    panes = defaultdict(dict)
    for ip, tick_s, event_s in event_rows:
        n, lo, hi = panes[ip].get(tick_s, (0, event_s, event_s))
        panes[ip][tick_s] = (n + 1, min(lo, event_s), max(hi, event_s))
    seeds = defaultdict(list)
    for ip, det_us, exp_us in seed_rows:
        seeds[ip].append((det_us, exp_us))
    entries, counted, suppressed = [], [], defaultdict(int)
    for ip, by_tick in panes.items():
        kept = deque()
        live = None
        for t in range(min(by_tick), max(by_tick) + rule.window_s, rule.slide_s):
            t_us = t * US
            blocked = (live is not None and live[0] < t_us < live[1]) or any(d <= t_us < e for d, e in seeds[ip])
            if t in by_tick:
                if blocked:
                    suppressed[ip] += by_tick[t][0]
                else:
                    kept.append((t, *by_tick[t]))
            if blocked:
                continue
            while kept and kept[0][0] <= t - rule.window_s:
                kept.popleft()
            if not kept:
                continue
            n = sum(p[1] for p in kept)
            lo = min(p[2] for p in kept)
            hi = max(p[3] for p in kept)
            flagged = n >= rule.min_events and n * rule.window_s > rule.threshold * (hi - lo)
            counted.append((ip, t, n, lo, hi, flagged))
            if flagged:
                entries.append((ip, t, hi, t + rule.ttl_s))
                live = (t_us, (t + rule.ttl_s) * US)
    return sorted(entries), sorted(counted), dict(suppressed)


def _inputs(spark, records, registry):
    decoded = events.valid_events(events.decode_records(records))
    rows = decoded.select(
        "kafka_partition", "kafka_offset", "ip", "event_time", tick_of(F.col("broker_time"), 10).alias("tick")
    ).dropDuplicates(events.RECORD_ID)
    event_rows = [(r.ip, r.t, r.e) for r in rows.select("ip", F.unix_seconds("tick").alias("t"), F.unix_seconds("event_time").alias("e")).collect()]
    seeds = registry.select("ip", "detected_at", "expires_at")
    seed_rows = [(r.ip, r.d, r.x) for r in seeds.select("ip", F.unix_micros("detected_at").alias("d"), F.unix_micros("expires_at").alias("x")).collect()]
    panes = stats.pane_stats(rows.drop("kafka_partition", "kafka_offset"))
    return event_rows, seed_rows, panes, seeds


def _compare(spark, records, registry, rule):
    event_rows, seed_rows, panes, seeds = _inputs(spark, records, registry)
    want_entries, want_counted, want_suppressed = model(event_rows, seed_rows, rule)
    got_entries = sorted(
        (r.ip, r.d, r.l, r.x)
        for r in detect.detect_bots(panes, rule, seeds)
        .select("ip", F.unix_seconds("detected_at").alias("d"), F.unix_seconds("last_seen").alias("l"), F.unix_seconds("expires_at").alias("x"))
        .collect()
    )
    assert got_entries == want_entries
    got_counted = sorted(
        (r.ip, r.t, r.n, r.lo, r.hi, r.flagged)
        for r in detect.counted_window_stats(panes, rule, seeds)
        .select("ip", F.unix_seconds("tick").alias("t"), F.col("event_count").alias("n"), F.unix_seconds("first_seen").alias("lo"), F.unix_seconds("last_seen").alias("hi"), "flagged")
        .collect()
    )
    assert got_counted == want_counted
    dropped = detect.suppressed_panes(panes, rule, seeds).groupBy("ip").agg(F.sum("event_count").alias("n"))
    assert {r.ip: r.n for r in dropped.collect()} == want_suppressed
    return len(want_entries)


@pytest.mark.parametrize("rule", [PRODUCTION, LOCAL], ids=["production", "local"])
def test_built_scenario(spark, rule):
    records = spark.createDataFrame(topic_rows(), TOPIC_RECORDS_SCHEMA)
    registry = spark.createDataFrame(
        [("203.0.113.9", 1796601600 * US + 4990 * US, 1796601600 * US + 5590 * US)], "ip string, d bigint, x bigint"
    ).select("ip", F.timestamp_micros("d").alias("detected_at"), F.timestamp_micros("x").alias("expires_at"))
    assert _compare(spark, records, registry, rule) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_given_tables(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    _compare(spark, tables.topic_records(spark, folder), tables.bot_registry(spark, folder), PRODUCTION)


def report_model(counted, entries, seed_rows, first_tick, last_tick, rule, k=5):
    rows = set()
    by_tick = defaultdict(list)
    for ip, t, n, lo, hi, flagged in counted:
        if not flagged:
            by_tick[t].append((-n, ip))
    for t, cands in by_tick.items():
        for rank, (neg, ip) in enumerate(sorted(cands)[:k], start=1):
            rows.add((t, "top", rank, ip, -neg))
    spans = [(ip, d * US, x * US) for ip, d, _, x in entries] + list(seed_rows)
    for ip, d_us, x_us in spans:
        for t in range(first_tick, last_tick + rule.window_s + 1, rule.slide_s):
            if d_us <= t * US < x_us:
                rows.add((t, "listed", None, ip, None))
    return sorted(rows, key=repr)


def test_monitor_report_matches_model(spark):
    records = spark.createDataFrame(topic_rows(), TOPIC_RECORDS_SCHEMA)
    registry = spark.createDataFrame(
        [("203.0.113.9", 1796601600 * US + 4990 * US, 1796601600 * US + 5590 * US)], "ip string, d bigint, x bigint"
    ).select("ip", F.timestamp_micros("d").alias("detected_at"), F.timestamp_micros("x").alias("expires_at"))
    event_rows, seed_rows, panes, seeds = _inputs(spark, records, registry)
    entries, counted, _ = model(event_rows, seed_rows, PRODUCTION)
    ticks = [t for _, t, _ in event_rows]
    want = report_model(counted, entries, seed_rows, min(ticks), max(ticks), PRODUCTION)
    got = detect.monitor_report(panes, PRODUCTION, seeds).select(
        F.unix_seconds("tick").alias("t"), "kind", "rank", "ip", "event_count"
    )
    assert sorted((tuple(r) for r in got.collect()), key=repr) == want
