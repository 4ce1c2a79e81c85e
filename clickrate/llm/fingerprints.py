"""Bottom-k sketches of word shingles: fingerprints that can be merged and compared.

A sketch is the sorted array of the ``k`` smallest distinct 64-bit hashes of a text's shingles.  The
sketch of a union is the bottom k of the joined sketches, so sketches of parts give that of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrate.llm.exact_dedup import normalised

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def sketch(text: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of one text; a text of one to four words has one shingle, an empty one none.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    """
    words = F.filter(F.split(normalised(text), r"[\x20\t-\r]+"), lambda w: w != "")
    # The hashes are bound once, as the element of an array, so that each word is hashed once.
    hashes = F.array(F.transform(words, lambda w: F.xxhash64(w)))

    def shingles(h: Column) -> Column:
        last = F.greatest(F.size(h) - SHINGLE_WORDS, F.lit(0))
        return F.when(
            F.size(h) > 0,
            F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(h, i + j) for j in range(SHINGLE_WORDS)))),
        ).otherwise(F.array().cast("array<bigint>"))

    return smallest(F.get(F.transform(hashes, shingles), F.lit(0)), k)


def smallest(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the union of the two sketched sets."""
    return smallest(F.concat(a, b), k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated shared part of the union of two sketched sets, 0 to 1; two empty sets are alike.

    Exact while the union has at most ``k`` shingles.
    """
    union = F.array(merged(a, b, k))
    shared = F.array_intersect(a, b)
    alike = F.get(F.transform(union, lambda u: F.size(F.array_intersect(u, shared)) / F.size(u)), F.lit(0))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).when(
        (F.size(a) == 0) | (F.size(b) == 0), F.lit(0.0)
    ).otherwise(alike)


def distinct_count(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles: exact below ``k``, else from the place of the k-th hash."""
    share = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated part of the first set that is in the second, from resemblance and the two counts."""
    r, n = resemblance(a, b, k), distinct_count(a, k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), r / (1 + r) * (n + distinct_count(b, k)) / n)
    )


def merge_groups(sketches: DataFrame, key: str, column: str = "sketch", k: int = SKETCH_SIZE) -> DataFrame:
    """One sketch per value of ``key``: the sketch of the union of all its rows.

    Hashes are made distinct before they are ranked, and each task sends at most ``k`` of a group, so a
    group may hold any number of rows.
    """
    hashes = sketches.select(key, F.explode(column).alias("hash")).distinct()
    ranked = hashes.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy("hash")))
    lowest = ranked.where(F.col("rank") <= k).groupBy(key).agg(F.sort_array(F.collect_list("hash")).alias(column))
    return sketches.select(key).distinct().join(lowest, key, "left").select(
        key, F.coalesce(column, F.array().cast("array<bigint>")).alias(column)
    )


def as_text(a: Column) -> Column:
    """A sketch as hexadecimal text, 16 digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
