"""Detection with registry feedback over tables (``detect_bots`` in table mode).

Feedback makes each episode depend on the previous one, so no window
expression gives it.  The plan keeps Python to the IPs that need it:

1. panes are built by Spark (``pane_stats``);
2. the IPs the rule flags without feedback, plus IPs holding seeded registry
   rows, are the only ones feedback can touch: an IP's first detection does
   not depend on feedback, and an IP never flagged and never listed is never
   suppressed;
3. only their panes are hashed by IP, sorted, and run through the tick
   transition of :mod:`clickrate.operators.timeline` in ``mapInPandas``, one
   Python call per partition rather than per IP.  An IP holds at most one
   row per tick of its active time, however many events it sent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrate.operators.grouped import key_slices
from clickrate.operators.registry import listing_intervals
from clickrate.operators.stats import flagged_windows, window_stats
from clickrate.operators.timeline import US, IpState, add_panes, advance
from clickrate.rule import Rule

TIMELINE_SCHEMA = (
    "kind string, ip string, tick_us bigint, event_count bigint, first_us bigint, "
    "last_us bigint, expires_us bigint, flagged boolean"
)
_INPUT_COLUMNS = ["ip", "tick_us", "event_count", "first_us", "last_us", "seeds"]


_OUT_COLUMNS = ["kind", "ip", "tick_us", "event_count", "first_us", "last_us", "expires_us", "flagged"]
#: Later than any tick.
END = 2**62


def _written(ip: str, state: IpState, rule: Rule, until: int, want_windows: bool, want_suppressed: bool) -> list[tuple]:
    """Evaluate an IP's ticks up to ``until``; rows of :data:`TIMELINE_SCHEMA`."""
    ticks, counts = state.ticks, state.counts
    out = advance(state, rule, until, want_windows, want_suppressed)
    sent = dict(zip(ticks, counts)) if out.entries else {}
    rows = [("entry", ip, d, sent.get(d), None, last, exp, True) for d, last, exp in out.entries]
    rows += [("window", ip, t, n, lo, hi, end, flag) for t, end, n, lo, hi, flag in out.runs]
    return rows + [("suppressed", ip, t, n, None, None, None, None) for t, n in out.suppressed]


def _frame(rows: list[tuple]) -> pd.DataFrame:
    columns = dict(zip(_OUT_COLUMNS, zip(*rows) if rows else [()] * len(_OUT_COLUMNS)))
    types = {"kind": object, "ip": object, "flagged": "boolean"}
    return pd.DataFrame({name: pd.Series(values, dtype=types.get(name, "Int64")) for name, values in columns.items()})


def run_frames(frames: Iterable[pd.DataFrame], rule: Rule, want_windows: bool = False, want_suppressed: bool = False) -> Iterator[pd.DataFrame]:
    """Run the transition over frames sorted by IP and tick; what each one settles is returned with it.

    An IP that goes on in the next frame is kept as its state, the panes of one window, and not as all its rows.
    """
    slide_us = rule.slide_s * US
    ip, state = None, None
    for frame in frames:
        if not len(frame):
            continue
        rows: list[tuple] = []
        ips, seeds = frame["ip"].to_numpy(), frame["seeds"].to_numpy()
        columns = [frame[c].to_numpy() for c in ("tick_us", "event_count", "first_us", "last_us")]
        for a, b in key_slices(ips):
            if state is None or ips[a] != ip:
                if state is not None:
                    rows += _written(ip, state, rule, END, want_windows, want_suppressed)
                ip, state = ips[a], IpState()
            add_panes(state, *(column[a:b] for column in columns), slide_us)
            listed = {(int(det), int(exp)) for spans in seeds[a:b] if spans is not None for det, exp in spans}
            if listed:
                periods = {*zip(state.seed_det, state.seed_exp), *listed}
                state.seed_det, state.seed_exp = map(list, zip(*periods))
        # The last tick may have more rows in the next frame.
        rows += _written(ip, state, rule, int(columns[0][-1]) - slide_us, want_windows, want_suppressed)
        yield _frame(rows)
    if state is not None:
        yield _frame(_written(ip, state, rule, END, want_windows, want_suppressed))


def with_listings(rows: DataFrame, seeds: DataFrame | None, rule: Rule) -> DataFrame:
    """Add ``seeds``, the periods in which registry rows ``seeds`` list the row's IP while its pane can count.

    ``rows`` need ``ip`` and ``tick_us``.  A pane counts from its tick to one window later, so that a row carries
    only the few periods that meet this span, however often its IP was ever listed.
    """
    if seeds is None:
        return rows.withColumn("seeds", F.lit(None).cast("array<array<bigint>>"))
    entries = seeds.select("ip", "detected_at", "expires_at", F.lit(None).cast("timestamp").alias("last_seen"), F.lit(None).cast("bigint").alias("batch_id"))
    per_ip = listing_intervals(entries).groupBy("ip").agg(
        F.collect_list(F.array(F.unix_micros("listed_from"), F.unix_micros("listed_until"))).alias("_listed"))
    tick, window_us = F.col("tick_us"), rule.window_s * 1_000_000
    near = F.filter("_listed", lambda span: (span[1] > tick) & (span[0] < tick + window_us))
    return rows.join(per_ip, "ip", "left").withColumn("seeds", near).drop("_listed")


def each_tick(rows: DataFrame, rule: Rule) -> DataFrame:
    """``window`` rows stand for all ticks up to ``expires_us``; give each of these ticks a row of its own."""
    slide_us = F.lit(rule.slide_s * 1_000_000)
    window = F.col("kind") == "window"
    more = F.when(window, F.floor((F.col("expires_us") - F.col("tick_us")) / slide_us) - 1).otherwise(0).cast("bigint")
    spread = rows.withColumn("_step", F.explode(F.sequence(F.lit(0).cast("bigint"), more)))
    return spread.withColumns({
        "tick_us": F.col("tick_us") + F.col("_step") * slide_us,
        "expires_us": F.when(~window, F.col("expires_us")),
    }).drop("_step")


def feedback_ips(panes: DataFrame, rule: Rule, seeds: DataFrame | None) -> DataFrame:
    """IPs whose result can depend on feedback: flagged at least once, or seeded."""
    ips = flagged_windows(panes, rule).select("ip")
    if seeds is not None:
        ips = ips.unionByName(seeds.select("ip"))
    return ips.distinct()


def run_timelines(
    panes: DataFrame,
    rule: Rule,
    seeds: DataFrame | None = None,
    want_windows: bool = False,
    want_suppressed: bool = False,
) -> DataFrame:
    """Run the tick transition for every IP that feedback can touch.

    ``panes``: ``ip, tick, event_count, first_seen, last_seen``.  ``seeds``:
    registry rows ``ip, detected_at, expires_at`` that suppress from outside.
    Returns rows of :data:`TIMELINE_SCHEMA` with ``kind`` ``entry`` (``event_count``
    is what the IP sent at that very tick, null if nothing), ``window`` (evaluated window statistics) or ``suppressed`` (discarded panes).
    """
    ips = feedback_ips(panes, rule, seeds)
    rows = panes.join(ips, "ip", "left_semi").select(
        "ip",
        F.unix_micros("tick").alias("tick_us"),
        F.col("event_count").cast("bigint").alias("event_count"),
        F.unix_micros("first_seen").alias("first_us"),
        F.unix_micros("last_seen").alias("last_us"),
    )
    rows = with_listings(rows, seeds, rule)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return run_frames(frames, rule, want_windows, want_suppressed)

    found = rows.select(*_INPUT_COLUMNS).repartition("ip").sortWithinPartitions("ip", "tick_us").mapInPandas(run, TIMELINE_SCHEMA)
    return each_tick(found, rule) if want_windows else found


def entries_of(timelines: DataFrame) -> DataFrame:
    """Registry entries ``ip, detected_at, last_seen, expires_at`` from timeline rows."""
    return timelines.where(F.col("kind") == "entry").select(
        "ip",
        F.timestamp_micros("tick_us").alias("detected_at"),
        F.timestamp_micros("last_us").alias("last_seen"),
        F.timestamp_micros("expires_us").alias("expires_at"),
    )


def detect_bots(panes: DataFrame, rule: Rule, seeds: DataFrame | None = None) -> DataFrame:
    """Registry entries a live detector would write, with feedback; one row per episode."""
    return entries_of(run_timelines(panes, rule, seeds))


def suppressed_panes(panes: DataFrame, rule: Rule, seeds: DataFrame | None = None) -> DataFrame:
    """Panes discarded because the IP was listed at their tick: ``ip, tick, event_count``."""
    rows = run_timelines(panes, rule, seeds, want_suppressed=True)
    return rows.where(F.col("kind") == "suppressed").select(
        "ip", F.timestamp_micros("tick_us").alias("tick"), "event_count"
    )


def counted_window_stats(panes: DataFrame, rule: Rule, seeds: DataFrame | None = None) -> DataFrame:
    """Window statistics the detector evaluated, after suppression, and whether it wrote.

    IPs feedback cannot touch keep their plain window statistics (never
    flagged); the others come from the tick transition.
    """
    rows = run_timelines(panes, rule, seeds, want_windows=True)
    evaluated = rows.where(F.col("kind") == "window").select(
        "ip",
        F.timestamp_micros("tick_us").alias("tick"),
        "event_count",
        F.timestamp_micros("first_us").alias("first_seen"),
        F.timestamp_micros("last_us").alias("last_seen"),
        "flagged",
    )
    untouched = window_stats(panes.join(feedback_ips(panes, rule, seeds), "ip", "left_anti"), rule)
    return evaluated.unionByName(untouched.withColumn("flagged", F.lit(False)))


def monitor_report(panes: DataFrame, rule: Rule, seeds: DataFrame | None = None, k: int = 5) -> DataFrame:
    """Per tick: the ``k`` most active unlisted IPs, and every listed IP.

    Rows ``tick, kind, rank, ip, event_count``; ``kind`` is ``top`` (rank 1 to
    ``k`` by merged count, ties by IP) or ``listed`` (rank and count null).
    Ticks run from the first pane tick to the last plus the window.  An IP is
    listed at ``t`` when an entry, written or pre-existing, has ``detected_at
    <= t < expires_at``; an IP written at ``t`` is listed at ``t`` and absent
    from that tick's top.  The listing spreads each entry over its own ticks
    (bounded by its length), never pairing entries with all ticks.
    """
    from clickrate.operators.stats import top_by_count

    timelines = run_timelines(panes, rule, seeds, want_windows=True)
    counted = timelines.where(F.col("kind") == "window").select(
        "ip", F.timestamp_micros("tick_us").alias("tick"), "event_count", "flagged"
    )
    untouched = window_stats(panes.join(feedback_ips(panes, rule, seeds), "ip", "left_anti"), rule)
    unlisted = counted.where(~F.col("flagged")).select("ip", "tick", "event_count").unionByName(
        untouched.select("ip", "tick", "event_count")
    )
    top = top_by_count(unlisted, "tick", k).select(
        "tick", F.lit("top").alias("kind"), F.col("rank").cast("int").alias("rank"), "ip", "event_count"
    )
    entries = entries_of(timelines).select("ip", "detected_at", "expires_at")
    if seeds is not None:
        entries = entries.unionByName(seeds.select("ip", "detected_at", "expires_at"))
    lo = panes.select(F.min("tick")).scalar()
    hi = panes.select(F.max("tick")).scalar() + F.make_dt_interval(secs=F.lit(rule.window_s))
    slide = F.lit(rule.slide_s)
    slide_us = F.lit(rule.slide_s * 1_000_000)
    first_tick = F.timestamp_seconds(F.ceil(F.unix_micros("detected_at") / slide_us).cast("bigint") * slide)
    last_tick = F.timestamp_seconds(F.floor((F.unix_micros("expires_at") - 1) / slide_us).cast("bigint") * slide)
    bounded = entries.select("ip", F.greatest(first_tick, lo).alias("a"), F.least(last_tick, hi).alias("b"))
    listed = (
        bounded.where(F.col("a") <= F.col("b"))
        .select("ip", F.explode(F.sequence("a", "b", F.make_dt_interval(secs=slide))).alias("tick"))
        .distinct()
        .select(
            "tick",
            F.lit("listed").alias("kind"),
            F.lit(None).cast("int").alias("rank"),
            "ip",
            F.lit(None).cast("bigint").alias("event_count"),
        )
    )
    return top.unionByName(listed)
