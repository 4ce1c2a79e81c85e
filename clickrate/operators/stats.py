"""Pane, window and rule operators.

A *pane* is one IP's statistics for one arrival tick: ``event_count``,
``first_seen`` and ``last_seen`` (least and greatest event time).  A *window
row* merges an IP's panes over the trailing window ending at a tick.  Merging
is associative and commutative, so Spark computes it with partial
(map-side) and final aggregates.

Skew: panes are grouped by ``(ip, tick)``, never by IP alone, so an address
that sends a third of all records is spread over every tick's partition.
After the pane step an IP holds at most one row per tick, which bounds every
later per-IP step by the time span, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrate.functions.rate import is_bot, rate_per_ms, span_seconds
from clickrate.rule import Rule

STATS_COLUMNS = ["ip", "tick", "event_count", "first_seen", "last_seen"]


def pane_stats(events: DataFrame, record_id: list[str] | None = None) -> DataFrame:
    """Count, earliest and latest event time per ``(ip, tick)``.

    ``events`` needs ``ip``, ``tick`` and ``event_time``.  With ``record_id``
    the rows are topic records that may hold export copies; they are hashed
    once by ``(ip, tick)`` and both the copy removal and the pane aggregate run
    on that one exchange (copies agree on ip and tick, so the finer grouping
    is a plain de-duplication).  Without it every row counts.
    """
    rows = events.select("ip", "tick", "event_time", *(record_id or []))
    if record_id:
        rows = (
            rows.repartition("ip", "tick")
            .groupBy("ip", "tick", *record_id)
            .agg(F.min("event_time").alias("event_time"))
        )
    return rows.groupBy("ip", "tick").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def merge_stats(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial statistics: add counts, keep the earliest and latest times."""
    return stats.groupBy(*keys).agg(
        F.sum("event_count").cast("bigint").alias("event_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def window_stats(panes: DataFrame, rule: Rule, min_events: int | None = None, listed: bool = False) -> DataFrame:
    """Sliding-window statistics at every tick where an IP has a pane in the window.

    A window only changes when a pane enters or leaves it.  So each IP's panes
    are merged at these ticks alone, in order of time, and the result is
    repeated up to the next change on the way out: the exchange and the sort
    hold two rows for each pane, not one for each tick of its window.  With
    ``min_events``, windows with fewer events are left out before that.

    With ``listed``, ticks at which the IP is listed are left out.  ``panes`` then
    carry ``seeds``, the periods that can meet their windows (``detect.with_listings``).
    """
    stats = ["event_count", "first_seen", "last_seen"]
    seeds = ["seeds"] if listed else []
    enters = F.col("_after") == 0
    changes = panes.select("ip", "tick", *stats, *seeds, F.explode(F.array(F.lit(0), F.lit(rule.window_s))).alias("_after")).select(
        "ip", (F.unix_seconds("tick") + F.col("_after")).alias("_at"), *(F.when(enters, F.col(c)).alias(c) for c in stats + seeds))
    by_time = Window.partitionBy("ip").orderBy("_at")
    trailing = by_time.rangeBetween(1 - rule.window_s, 0)
    merged = changes.select(
        "ip", "_at", F.lead("_at").over(by_time).alias("_next"),
        F.sum("event_count").over(trailing).cast("bigint").alias("event_count"),
        F.min("first_seen").over(trailing).alias("first_seen"), F.max("last_seen").over(trailing).alias("last_seen"),
        # Each pane of a window knows all periods that its ticks can be in.
        *(F.last(c, ignorenulls=True).over(trailing).alias(c) for c in seeds))
    # Of several changes at one tick the last stands for all; without panes there is no window.
    merged = merged.where((F.col("_next") > F.col("_at")) & (F.col("event_count") >= (min_events or 0)))
    repeats = F.greatest(F.floor((F.col("_next") - F.col("_at")) / rule.slide_s).cast("int") - 1, F.lit(0))
    ticks = merged.withColumn("_step", F.explode(F.sequence(F.lit(0), repeats))).select(
        "ip", F.timestamp_seconds(F.col("_at") + F.col("_step") * rule.slide_s).alias("tick"), *stats, *seeds)
    if not listed:
        return ticks
    at = F.unix_micros("tick")
    return ticks.where(~F.coalesce(F.exists("seeds", lambda span: (span[0] <= at) & (at < span[1])), F.lit(False))).drop("seeds")


def flag_bots(windows: DataFrame, rule: Rule) -> DataFrame:
    """Window rows that break the rate rule."""
    return windows.where(is_bot(rule))


def flagged_windows(panes: DataFrame, rule: Rule) -> DataFrame:
    """``flag_bots(window_stats(panes))``, without the windows below the minimum."""
    return flag_bots(window_stats(panes, rule, rule.min_events), rule)


def with_rate(windows: DataFrame) -> DataFrame:
    """Span in milliseconds and the observed rate per window row."""
    span_ms = F.unix_millis("last_seen") - F.unix_millis("first_seen")
    return windows.select("ip", "tick", "event_count", span_ms.alias("span_ms")).withColumn(
        "rate", rate_per_ms()
    )


#: Parts that the IPs of a group are dealt to when its best rows are looked for.
TOP_PARTS = 64


def top_by_count(stats: DataFrame, group: str | None, k: int = 5, count: str = "event_count") -> DataFrame:
    """The ``k`` rows with the largest ``count`` per ``group``, ties by ``ip``.

    ``rank`` is 1 to ``k``.  The IPs of a group are dealt to parts; the
    ``k``-th largest of the parts' maxima is a bound that ``k`` rows reach, so
    only rows reaching it are sorted.  These are few, however many rows there
    are, and finding the bound takes one number for each group and part.
    """
    order = [F.col(count).desc(), F.col("ip").asc()]
    w = Window.partitionBy(group).orderBy(*order) if group else Window.orderBy(*order)
    if group and k <= TOP_PARTS:
        part = F.pmod(F.xxhash64("ip"), F.lit(TOP_PARTS))
        best = stats.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(F.max(count).alias("_best"))
        bounds = best.groupBy("_group").agg(F.get(F.sort_array(F.collect_list("_best"), asc=False), F.lit(k - 1)).alias("_bound"))
        near = stats.join(F.broadcast(bounds), F.col(group).eqNullSafe(F.col("_group")))
        stats = near.where(F.col("_bound").isNull() | (F.col(count) >= F.col("_bound"))).select(*stats.columns)
    ranked = stats.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k)


def first_detections(flags: DataFrame) -> DataFrame:
    """Earliest flagged tick per IP with the window's count and latest event time."""
    first = flags.groupBy("ip").agg(F.min(F.struct("tick", "event_count", "last_seen")).alias("f"))
    return first.select(
        "ip",
        F.col("f.tick").alias("first_tick"),
        F.col("f.event_count").alias("event_count"),
        F.col("f.last_seen").alias("last_seen"),
    )


def near_misses(windows: DataFrame, rule: Rule, floor_ratio: float = 0.8) -> DataFrame:
    """IPs never flagged whose best ``count*window / (threshold*span)`` reaches ``floor_ratio``."""
    span = span_seconds()
    ratio = (F.col("event_count") * F.lit(rule.window_s)).cast("double") / (
        F.lit(rule.threshold) * span
    ).cast("double")
    scored = F.when((F.col("event_count") >= rule.min_events) & (span > 0), F.struct((-ratio).alias("neg"), "tick"))
    # Both answers come from one pass, as the windows cost far more than the aggregate.
    best = windows.groupBy("ip").agg(F.min(scored).alias("b"), F.max(F.coalesce(is_bot(rule), F.lit(False))).alias("flagged"))
    best = best.where(~F.col("flagged")).select("ip", (-F.col("b.neg")).alias("best_ratio"), F.col("b.tick").alias("best_tick"))
    return best.where(F.col("best_ratio") >= floor_ratio)
