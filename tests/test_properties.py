"""Properties: decoding inverts encoding, merges ignore splitting, episodes never overlap,
and the change-tick transition equals the every-tick model on random inputs."""

import datetime as dt
from collections import defaultdict, deque

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickrate.operators import events as ev
from clickrate.operators.stats import merge_stats
from clickrate.operators.timeline import run_all
from clickrate.rule import Rule

US = 1_000_000
# Any text, controls, quotes, backslashes and non-BMP characters included; lone surrogates
# cannot be stored as UTF-8 and are left out.
TEXT = st.text(st.characters(blacklist_categories=("Cs",)), max_size=12)
EVENT = st.tuples(
    st.sampled_from(["click", "impression"]),
    TEXT,
    st.integers(min_value=-62135596800, max_value=253402300799),
    TEXT,
)


@settings(max_examples=5, deadline=None)
@given(st.lists(EVENT, min_size=1, max_size=40))
def test_decode_inverts_encode(spark, rows):
    events = spark.createDataFrame(rows, "event_type string, ip string, s bigint, url string").select(
        "event_type", "ip", F.timestamp_seconds("s").alias("event_time"), "url"
    )
    back = ev.decode_lines(ev.encode_events(events), "line").select(
        "is_valid", "event_type", "ip", F.unix_seconds("event_time").alias("s"), "url"
    )
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted((True, *r) for r in rows)


PANE = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 5), st.integers(1, 50), st.integers(0, 100), st.integers(0, 100))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(PANE, st.integers(0, 3)), min_size=1, max_size=60))
def test_merge_ignores_splitting(spark, rows):
    def frame(items):
        data = [(ip, t, n, min(a, b), max(a, b)) for ip, t, n, a, b in items]
        return spark.createDataFrame(data, "ip string, tick bigint, event_count bigint, first_seen bigint, last_seen bigint")

    whole = merge_stats(frame([p for p, _ in rows]), ["ip"])
    parts = defaultdict(list)
    for p, g in rows:
        parts[g].append(p)
    partial = None
    for items in parts.values():
        m = merge_stats(frame(items), ["ip"])
        partial = m if partial is None else partial.unionByName(m)
    again = merge_stats(partial, ["ip"])
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, again.collect()))


RULES = st.sampled_from([Rule(10, 60, 100, 8, 60), Rule(10, 60, 100, 8, 25), Rule(10, 40, 60, 5, 120)])


def every_tick(ticks, counts, firsts, lasts, seeds, rule):
    panes = {t: (n, lo, hi) for t, n, lo, hi in zip(ticks, counts, firsts, lasts)}
    kept, live = deque(), None
    entries, windows, dropped = [], [], []
    slide, window, ttl = rule.slide_s * US, rule.window_s * US, rule.ttl_s * US
    for t in range(min(ticks), max(ticks) + window, slide):
        blocked = (live is not None and live[0] < t < live[1]) or any(d <= t < e for d, e in seeds)
        if t in panes:
            if blocked:
                dropped.append((t, panes[t][0]))
            else:
                kept.append((t, *panes[t]))
        if blocked:
            continue
        while kept and kept[0][0] <= t - window:
            kept.popleft()
        if not kept:
            continue
        n = sum(p[1] for p in kept)
        lo = min(p[2] for p in kept)
        hi = max(p[3] for p in kept)
        flagged = n >= rule.min_events and n * rule.window_s > rule.threshold * (hi // US - lo // US)
        windows.append((t, n, lo, hi, flagged))
        if flagged:
            entries.append((t, hi, t + ttl))
            live = (t, t + ttl)
    return entries, windows, dropped


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.integers(0, 40), st.tuples(st.integers(1, 9), st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=25),
    st.lists(st.tuples(st.integers(-20, 450), st.integers(1, 200)), max_size=3),
    RULES,
)
def test_change_ticks_equal_every_tick(panes, seeds, rule):
    ticks = sorted(panes)
    t_us = [(k + 1) * rule.slide_s * US for k in ticks]
    counts = [panes[k][0] for k in ticks]
    firsts = [(k * rule.slide_s - min(panes[k][1:])) * US for k in ticks]
    lasts = [(k * rule.slide_s - min(panes[k][1:]) + abs(panes[k][1] - panes[k][2])) * US for k in ticks]
    seed_spans = [(s * US + 500_000, (s + d) * US) for s, d in seeds]
    out = run_all(t_us, counts, firsts, lasts, [d for d, _ in seed_spans], [e for _, e in seed_spans], rule, True, True)
    entries, windows, dropped = every_tick(t_us, counts, firsts, lasts, seed_spans, rule)
    assert out.entries == entries
    assert out.windows == windows
    assert out.suppressed == dropped
    # An IP's episodes never overlap.
    for (d1, _, e1), (d2, _, _) in zip(out.entries, out.entries[1:]):
        assert d2 >= e1


def test_late_burst_arrival_tick(spark):
    base = dt.datetime(2026, 12, 7, tzinfo=dt.timezone.utc)
    rows = [("x", base, base + dt.timedelta(hours=1))] * 3
    df = spark.createDataFrame(rows, "ip string, event_time timestamp, arrival_time timestamp")
    ticks = {r.tick for r in ev.with_tick(df, 10).collect()}
    assert ticks == {(base + dt.timedelta(hours=1, seconds=10)).replace(tzinfo=None)}
