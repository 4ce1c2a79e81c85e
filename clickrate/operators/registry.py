"""Registry operators: expiry, listings, suppression joins, audits and maintenance.

The registry is an append-only table of entries ``ip, last_seen,
detected_at, expires_at, batch_id``.  An entry is live on
``[detected_at, expires_at)``: it is gone at exactly ``expires_at`` and
reading it does not extend it.  Joins against the registry are equi-joins on
``ip`` with a range condition; adaptive execution broadcasts the registry
side when its measured size is small and splits skewed IP partitions when it
is not.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrate.operators.grouped import key_slices, map_sorted_groups

ENTRY_COLUMNS = ["ip", "last_seen", "detected_at", "expires_at", "batch_id"]


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def unexpired(registry: DataFrame, as_of) -> DataFrame:
    """Rows in force at ``as_of``: ``detected_at <= as_of < expires_at``; exact repeats once."""
    t = _ts(as_of)
    return registry.where((F.col("detected_at") <= t) & (t < F.col("expires_at"))).distinct()


def active_bots(registry: DataFrame, as_of) -> DataFrame:
    """The blocklist at ``as_of``: each listed IP and when its listing ends."""
    return unexpired(registry.select("ip", "detected_at", "expires_at"), as_of).groupBy("ip").agg(
        F.max("expires_at").alias("listed_until")
    )


def prune_expired(registry: DataFrame, as_of) -> DataFrame:
    """Rows not yet expired at ``as_of`` (pending ones included); exact repeats once."""
    return registry.where(F.col("expires_at") > _ts(as_of)).distinct()


def drop_listed(rows: DataFrame, registry: DataFrame, at: str = "tick", inclusive_start: bool = False) -> DataFrame:
    """Rows whose IP holds no registry entry live at column ``at``.

    ``inclusive_start=False`` uses ``detected_at < at < expires_at``, the
    suppression of events and windows; ``True`` uses ``detected_at <= at <
    expires_at``, a listing.
    """
    reg = registry.select(F.col("ip").alias("_rip"), "detected_at", "expires_at")
    start = F.col("detected_at") <= F.col(at) if inclusive_start else F.col("detected_at") < F.col(at)
    cond = (F.col("ip") == F.col("_rip")) & start & (F.col(at) < F.col("expires_at"))
    return rows.join(reg, cond, "left_anti")


def keep_listed(rows: DataFrame, registry: DataFrame, at: str, inclusive_start: bool = True) -> DataFrame:
    """Rows whose IP holds a registry entry live at column ``at`` (semi-join)."""
    reg = registry.select(F.col("ip").alias("_rip"), "detected_at", "expires_at")
    start = F.col("detected_at") <= F.col(at) if inclusive_start else F.col("detected_at") < F.col(at)
    cond = (F.col("ip") == F.col("_rip")) & start & (F.col(at) < F.col("expires_at"))
    return rows.join(reg, cond, "left_semi")


def drop_during(rows: DataFrame, periods: DataFrame, at: str, bucket_s: int) -> DataFrame:
    """Rows whose time ``at`` lies in no period ``ip, starts_at, ends_at`` of their IP (the end is outside).

    Both sides are joined by IP and time bucket, so the rows of one busy IP are spread over many tasks.  A
    period has a row for every bucket that it touches; ``bucket_s`` should be about its usual length.
    """
    width = F.lit(bucket_s * 1_000_000)

    def bucket(time: Column) -> Column:
        return time - F.pmod(time, width)

    starts, ends = F.unix_micros("starts_at"), F.unix_micros("ends_at")
    spread = periods.where("starts_at < ends_at").select(
        F.col("ip").alias("_ip"), "starts_at", "ends_at", F.explode(F.sequence(bucket(starts), bucket(ends - 1), width)).alias("_bucket"))
    same = (F.col("ip") == F.col("_ip")) & (bucket(F.unix_micros(at)) == F.col("_bucket"))
    return rows.join(spread, same & (F.col("starts_at") <= F.col(at)) & (F.col(at) < F.col("ends_at")), "left_anti")


def with_match(entries: DataFrame, side: str) -> DataFrame:
    """Add ``matched``: whether an entry shares an instant with one of its IP that has another value of ``side``.

    ``entries`` has ``ip, detected_at, expires_at`` and the boolean ``side``.  One sorted sweep over each IP's
    entries does it: of the other side, either the latest end among entries that start no later lies behind
    this start, or the first later start lies before this end.  No pairs are formed.
    """
    live = F.col("detected_at") < F.col("expires_at")
    ordered = Window.partitionBy("ip").orderBy(F.unix_micros("detected_at"))
    earlier = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later = ordered.rangeBetween(Window.currentRow, Window.unboundedFollowing)

    def meets(other: Column) -> Column:
        end = F.max(F.when(live & other, F.col("expires_at"))).over(earlier)
        start = F.min(F.when(live & other, F.col("detected_at"))).over(later)
        return F.coalesce(end > F.col("detected_at"), F.lit(False)) | F.coalesce(start < F.col("expires_at"), F.lit(False))

    return entries.withColumn("matched", live & F.when(F.col(side), meets(~F.col(side))).otherwise(meets(F.col(side))))


def to_entries(flagged: DataFrame, ttl_s: int) -> DataFrame:
    """Registry entries for flagged window rows: latest event time, tick, expiry."""
    return flagged.select(
        "ip",
        "last_seen",
        F.col("tick").alias("detected_at"),
        F.timestamp_seconds(F.unix_seconds("tick") + F.lit(ttl_s)).alias("expires_at"),
    )


#: Times go to Python as microseconds: pandas timestamps end in 2262, those on the wire in 9999.
ACCEPTED_SCHEMA = "ip string, _det bigint, _seen bigint, _exp bigint, batch_id bigint"


def _accept_writes(pdf: pd.DataFrame) -> pd.DataFrame:
    """Accepted writes of a chunk sorted by IP, then detected_at and the tie order.

    Per IP, a write is refused while an accepted entry is live at its
    ``detected_at``; only the first write of a ``detected_at`` is judged.
    """
    ips = pdf["ip"].to_numpy()
    dets = pdf["_det"].to_numpy()
    exps = pdf["_exp"].to_numpy()
    accepted = []
    for a, b in key_slices(ips):
        live_until = None
        last_det = None
        for i in range(a, b):
            if dets[i] == last_det:
                continue
            last_det = dets[i]
            if live_until is not None and dets[i] < live_until:
                continue
            accepted.append(i)
            live_until = exps[i] if live_until is None else max(live_until, exps[i])
    kept = pdf.iloc[accepted]
    # Whole-number types with missing values; plain columns would turn into floats and round.
    seen = kept["_seen"].astype("Int64").where(kept["_has_seen"])
    batch = kept["batch_id"].astype("Int64").where(kept["_has_batch"])
    return kept.assign(_seen=seen, batch_id=batch)[
        ["ip", "_det", "_seen", "_exp", "batch_id"]
    ]


def insert_if_absent(writes: DataFrame) -> DataFrame:
    """Replay raw registry writes as insert-if-absent upserts.

    Exact repeats are one write.  Per IP, writes apply in ``detected_at``
    order; equal ``detected_at`` are tried latest ``expires_at``, then latest
    ``last_seen``, then largest ``batch_id`` first, and the rest refused.  A
    write is accepted unless an accepted entry is live at its ``detected_at``.
    Acceptance depends on the previous acceptance, so each IP's writes are
    scanned in order, one Python call per partition.
    """
    rows = writes.select(*ENTRY_COLUMNS).distinct().select(
        "ip",
        F.coalesce("batch_id", F.lit(0)).alias("batch_id"),
        F.col("batch_id").isNotNull().alias("_has_batch"),
        F.coalesce(F.unix_micros("last_seen"), F.lit(0)).alias("_seen"),
        F.col("last_seen").isNotNull().alias("_has_seen"),
        F.unix_micros("detected_at").alias("_det"),
        (-F.unix_micros("expires_at")).alias("_nexp"),
        F.unix_micros("expires_at").alias("_exp"),
        (-F.coalesce(F.unix_micros("last_seen"), F.lit(-(2**62)))).alias("_nlast"),
        (-F.coalesce(F.col("batch_id"), F.lit(-(2**62)))).alias("_nbatch"),
    )
    accepted = map_sorted_groups(rows, "ip", _accept_writes, ACCEPTED_SCHEMA, ["_det", "_nexp", "_nlast", "_nbatch"])
    return accepted.select(
        "ip",
        F.timestamp_micros("_det").alias("detected_at"),
        F.timestamp_micros("_seen").alias("last_seen"),
        F.timestamp_micros("_exp").alias("expires_at"),
        "batch_id",
    )


def overlapping_entries(registry: DataFrame) -> DataFrame:
    """Per IP with overlapping live intervals: entries and how many overlap another.

    Sorted by start, an entry overlaps an earlier one when the greatest end
    before it lies after its start, and a later one when the next start lies
    before its end.  No pairs are formed.
    """
    rows = registry.select(*ENTRY_COLUMNS).distinct()
    w = Window.partitionBy("ip").orderBy("detected_at", "expires_at", "last_seen", "batch_id")
    nonempty = rows.where(F.col("detected_at") < F.col("expires_at"))
    flags = nonempty.select(
        "ip",
        (
            (F.max("expires_at").over(w.rowsBetween(Window.unboundedPreceding, -1)) > F.col("detected_at"))
            | (F.lead("detected_at").over(w) < F.col("expires_at"))
        ).alias("overlaps"),
    )
    overlapping = flags.groupBy("ip").agg(F.sum(F.col("overlaps").cast("bigint")).alias("overlapping_entries"))
    totals = rows.groupBy("ip").agg(F.count(F.lit(1)).alias("entries"))
    return totals.join(overlapping.where(F.col("overlapping_entries") > 0), "ip").select(
        "ip", "entries", "overlapping_entries"
    )


def listing_intervals(registry: DataFrame) -> DataFrame:
    """Each IP's entries collapsed into maximal disjoint listed periods (touching ones join)."""
    rows = registry.select(*ENTRY_COLUMNS).distinct().where(F.col("detected_at") < F.col("expires_at"))
    w = Window.partitionBy("ip").orderBy("detected_at", "expires_at", "last_seen", "batch_id")
    prev_end = F.max("expires_at").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.withColumn("_new", F.when(prev_end.isNull() | (F.col("detected_at") > prev_end), 1).otherwise(0))
    islands = starts.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy("ip", "_island").agg(
        F.min("detected_at").alias("listed_from"),
        F.max("expires_at").alias("listed_until"),
        F.count(F.lit(1)).alias("entries"),
    ).drop("_island")


def listed_per_hour(registry: DataFrame, hours: DataFrame) -> DataFrame:
    """Distinct IPs listed at each hour start of ``hours`` (column ``hour``), zeros included.

    Each entry is spread to the hour starts inside its live interval (bounded
    by its length), so no entry is compared with every hour.
    """
    first_hour = F.timestamp_seconds(
        F.ceil(F.unix_micros("detected_at") / F.lit(3_600_000_000)).cast("bigint") * 3600
    )
    last_hour = F.timestamp_seconds(
        F.floor((F.unix_micros("expires_at") - 1) / F.lit(3_600_000_000)).cast("bigint") * 3600
    )
    spread = (
        registry.where(F.col("detected_at") < F.col("expires_at"))
        .select("ip", first_hour.alias("_a"), last_hour.alias("_b"))
        .where(F.col("_a") <= F.col("_b"))
        .select("ip", F.explode(F.sequence("_a", "_b", F.expr("interval 1 hour"))).alias("hour"))
    )
    counts = spread.groupBy("hour").agg(F.countDistinct("ip").alias("listed_ips"))
    return hours.join(counts, "hour", "left").select("hour", F.coalesce("listed_ips", F.lit(0)).cast("bigint").alias("listed_ips"))
