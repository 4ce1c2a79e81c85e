"""The rate rule's boundaries and the feedback episodes, in Python and on Spark."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickrate.functions.rate import is_bot
from clickrate.operators.detect import detect_bots, suppressed_panes
from clickrate.operators.stats import pane_stats
from clickrate.operators.timeline import run_all
from clickrate.rule import LOCAL, PRODUCTION, Rule

US = 1_000_000
T0 = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize(
    "count,span,flagged",
    [(999, 0, False), (1000, 0, True), (1000, 59, True), (1000, 60, False), (1001, 60, True), (10000, 600, False), (20000, 3600, False)],
)
def test_rule_boundary(spark, count, span, flagged):
    row = spark.createDataFrame([(count, T0, T0 + dt.timedelta(seconds=span))], "event_count bigint, first_seen timestamp, last_seen timestamp")
    assert row.select(is_bot(PRODUCTION).alias("b")).collect()[0].b is flagged


def _panes(events, slide):
    d = {}
    for e, a in events:
        t = (a // slide + 1) * slide
        n, lo, hi = d.get(t, (0, e, e))
        d[t] = (n + 1, min(lo, e), max(hi, e))
    ts = sorted(d)
    return [t * US for t in ts], [d[t][0] for t in ts], [d[t][1] * US for t in ts], [d[t][2] * US for t in ts]


SCENARIOS = [
    ("burst", [(5, 5)] * 1000, PRODUCTION, [(10, 5)], 0),
    ("below the minimum", [(5, 5)] * 999, PRODUCTION, [], 0),
    ("just under", [(s, s) for s in range(1300) for _ in range(16)], PRODUCTION, [], 0),
    ("just over", [(s, s) for s in range(100) for _ in range(17)], PRODUCTION, [(60, 59)], 680),
    ("repeat offender", [(s, s) for s in range(1300) for _ in range(20)], PRODUCTION, [(50, 49), (690, 689)], 23600),
    ("repeat offender, local", [(s, s) for s in range(200) for _ in range(20)], LOCAL, [(50, 49), (150, 149)], 2000),
    ("idle tick", [(0, 0)] + [(300, 300)] * 1000, PRODUCTION, [(610, 300)], 0),
    ("short ttl", [(5, 5)] * 1000, Rule(ttl_s=200), [(10, 5), (210, 5), (410, 5)], 0),
    ("late burst", [(5, 3600)] * 1000, PRODUCTION, [(3610, 5)], 0),
    ("slow backlog", [(s, 5) for s in range(-1000, 0)], PRODUCTION, [], 0),
]


@pytest.mark.parametrize("name,events,rule,episodes,suppressed", SCENARIOS, ids=[s[0] for s in SCENARIOS])
def test_episodes_python(name, events, rule, episodes, suppressed):
    out = run_all(*_panes(events, rule.slide_s), [], [], rule, want_suppressed=True)
    assert [(d // US, last // US) for d, last, _ in out.entries] == episodes
    assert all(e - d == rule.ttl_s * US for d, _, e in out.entries)
    assert sum(n for _, n in out.suppressed) == suppressed


def test_episodes_spark_with_seeded_registry(spark):
    # Two made-up IPs: one repeat offender and one burst hidden by a seeded registry row.
    base = int(T0.timestamp())
    rows = [("10.0.0.1", base + s, base + s) for s in range(1300) for _ in range(20)]
    rows += [("10.0.0.2", base + 5, base + 5)] * 1000
    events = spark.createDataFrame(rows, "ip string, e bigint, a bigint").select(
        "ip", F.timestamp_seconds("e").alias("event_time"), F.timestamp_seconds("a").alias("arrival_time")
    )
    ticks = events.withColumn("tick", F.timestamp_seconds((F.floor(F.unix_seconds("arrival_time") / 10) + 1) * 10))
    panes = pane_stats(ticks)
    seeds = spark.createDataFrame(
        [("10.0.0.2", T0, T0 + dt.timedelta(seconds=100))], "ip string, detected_at timestamp, expires_at timestamp"
    )
    got = sorted((r.ip, int(r.detected_at.timestamp()) - base) for r in detect_bots(panes, PRODUCTION, seeds).collect())
    assert got == [("10.0.0.1", 50), ("10.0.0.1", 690)]
    dropped = {r.ip: r.n for r in suppressed_panes(panes, PRODUCTION, seeds).groupBy("ip").agg(F.sum("event_count").alias("n")).collect()}
    assert dropped == {"10.0.0.1": 23600, "10.0.0.2": 1000}
