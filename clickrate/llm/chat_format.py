"""Chat transcripts as training text, without the snapshots that logging left behind.

Services often log a conversation again after every turn.  Such a snapshot is a prefix of a longer one.
Rolling hashes name every prefix; an anti-join drops the conversations whose whole is a prefix elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrate.session import prepare
from clickrate.sources.store import write_table

#: Turns that are summed and rendered together; a longer conversation is spread over several tasks.
TURNS_PER_PART = 256
TEMPLATE = "<|{role}|>\n{text}<|end|>\n"


def placed_turns(turns: DataFrame) -> DataFrame:
    """Add ``place``, a turn's position in its conversation from 0, and ``part``, the stretch of turns it is in.

    Snapshots may number their turns from different starts, so only the order of turns counts.  The turns are
    sorted by ranges, so a conversation of any length, or rows without turn numbers, may fill many partitions.
    """
    order = ["conv_id", "turn", "role", "text"]
    ordered = turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    # The upper bits of a row's number name its partition.
    ordered = write_table(turns.sparkSession, ordered, "ordered-turns").withColumn("slice", F.shiftright("row", 33))
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = ordered.groupBy("conv_id", "slice").agg(F.count(F.lit(1)).alias("n")).withColumn("before", F.sum("n").over(earlier))
    # At most one conversation goes on from one partition to the next, so these are fewer than the partitions.
    continued = slices.where("before > 0").select(F.col("conv_id").alias("c"), F.col("slice").alias("s"), "before")
    same = ordered["conv_id"].eqNullSafe(F.col("c")) & (ordered["slice"] == F.col("s"))
    within = F.row_number().over(Window.partitionBy("conv_id", "slice").orderBy("row"))
    placed = ordered.join(F.broadcast(continued), same, "left").withColumn("place", within - 1 + F.coalesce("before", F.lit(0)))
    return placed.select("conv_id", "place", F.floor(F.col("place") / TURNS_PER_PART).alias("part"), "role", "text")


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, part, n, length, a, b`` for every placed turn: its prefix has ``n`` of ``length`` turns.

    ``a`` and ``b`` are sums of two hashes of place, role and text over the prefix.  They are summed within
    parts, and over parts, so no task needs a whole conversation.
    """
    placed = turns.select("conv_id", "part", "place", *(
        F.xxhash64(F.lit(seed), "place", "role", "text").cast("decimal(20,0)").alias(f"h_{name}") for name, seed in (("a", 0), ("b", 1))))
    running = Window.partitionBy("conv_id", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.select("*", *(F.sum(f"h_{n}").over(running).alias(n) for n in "ab"))
    parts = placed.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n"), F.sum("h_a").alias("a"), F.sum("h_b").alias("b"))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(
        F.col("conv_id").alias("c"), F.col("part").alias("p"), F.sum("n").over(whole).alias("length"),
        *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in "ab"))
    joined = placed.join(before, placed["conv_id"].eqNullSafe(before["c"]) & (placed["part"] == before["p"]))
    return joined.select(
        "conv_id", "part", (F.col("place") + 1).alias("n"), "length",
        (F.col("a") + F.col("a_before")).cast("decimal(38,0)").alias("a"), (F.col("b") + F.col("b_before")).cast("decimal(38,0)").alias("b"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The ``conv_id`` of every conversation that is no prefix of another; of equal ones the smallest id."""
    prefixes = turn_prefixes(turns)
    whole = prefixes.where("n = length").groupBy("n", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    shorter = prefixes.where("n < length").select("n", "a", "b").distinct()
    return whole.join(shorter, ["n", "a", "b"], "left_anti").select("conv_id")


def format_chats(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Rendered text of the maximal conversations of ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id, part, n_turns, text``.  A conversation of more than 256 turns comes in several parts,
    whose texts follow each other.  Exactly repeated rows count once; different rows of one turn follow
    each other by role and text.  A null role is "user", a null text empty; null turns come first.  Rows
    without a ``conv_id`` form one conversation.  Texts are taken as they are, also where they hold marks of
    the template.  Other columns are ignored.
    """
    prepare(turns.sparkSession)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = placed_turns(rows.distinct())
    kept = maximal_conversations(rows).withColumnRenamed("conv_id", "kept_id")
    rows = rows.join(kept, rows["conv_id"].eqNullSafe(kept["kept_id"]), "left_semi")
    start, rest = template.split("{role}")
    middle, end = rest.split("{text}")
    ordered = F.array_sort(F.collect_list(F.struct("place", "role", "text")))
    return rows.groupBy("conv_id", "part").agg(ordered.alias("turns")).select(
        "conv_id", "part", F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(F.lit(start), t["role"], F.lit(middle), t["text"], F.lit(end))), "").alias("text"))
