"""Near-duplicate documents by b-bit MinHash, with every link confirmed on the full shingle sets.

1. Each text becomes a set of hashed five-word shingles and 128 minima.  Bands of four minima give
   candidate buckets; the signature keeps only the low four bits of each minimum, packed in bit planes.
2. Documents with equal sets are one node.  In each bucket every node is compared with one hub, not with
   all others: first by the signatures, corrected for chance agreement, then by parities, then exactly.
   Parities count a set's shingles per cell, modulo two.  Every cell that differs is a difference of the
   sets, so they rule out most pairs just under the threshold and never a link.
3. Only buckets that still hold several components are looked at again.  There, nodes of different
   components are paired if their signatures and the shingles they share with other components at all
   leave a link possible.  This finds the links that do not run through a hub.

A pair at the threshold misses all 32 bands with a probability of 5 in a million.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrate.llm.pretokens import Memo, drop_earlier_tables
from clickrate.session import prepare
from clickrate.sources.store import write_table

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
BANDS, BAND_ROWS = 32, 4
MINIMA = BANDS * BAND_ROWS
BITS = 4
PARITY_CELLS = 1024
#: 4.5 standard errors of the signature estimate below the threshold: as rare a miss as in all bands.
LEAST_ESTIMATE = 0.57

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_U64 = np.uint64
_random = np.random.default_rng(20240229)
_PLACES = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=_U64) * _U64(2) + _U64(1)
_FACTORS = _random.integers(1, 2**63, MINIMA, dtype=_U64) * _U64(2) + _U64(1)
_OFFSETS = _random.integers(1, 2**63, MINIMA, dtype=_U64)
_word_hash = Memo(xxhash.xxh3_64_intdigest, limit=200_000)

FEATURES = "set_key bigint, n_shingles bigint, bands array<bigint>, planes array<bigint>, parities array<bigint>"


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    return h ^ (h >> _U64(29))


def shingles(text: str) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.  A text of one to
    four words has one shingle, a text without words none.
    """
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.zeros(0, _U64)
    hashes = np.fromiter(map(_word_hash.__getitem__, words), _U64, len(words))
    n = max(1, len(hashes) - SHINGLE_WORDS + 1)
    total = np.full(n, min(len(hashes), SHINGLE_WORDS), _U64)
    for place in range(min(SHINGLE_WORDS, len(hashes))):
        total += hashes[place : place + n] * _PLACES[place]
    return np.unique(_mixed(total))


def set_key(hashes: np.ndarray) -> int:
    """A 64-bit name for a set of shingles."""
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of each hash function, over blocks of shingles so that memory stays bounded."""
    least = np.full(MINIMA, np.iinfo(_U64).max, _U64)
    for start in range(0, len(hashes), 4096):
        least = np.minimum(least, ((hashes[start : start + 4096, None] * _FACTORS + _OFFSETS) >> _U64(8)).min(axis=0))
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    rows = least.reshape(BANDS, BAND_ROWS)
    total = np.arange(BANDS, dtype=_U64)
    for i in range(BAND_ROWS):
        total = _mixed(total + rows[:, i] * _PLACES[i])
    return total.view(np.int64)


def bit_planes(least: np.ndarray) -> np.ndarray:
    """Plane ``i`` holds bit ``i`` of every minimum, 64 to a word."""
    bits = [(least >> _U64(i)) & _U64(1) for i in range(BITS)]
    return np.concatenate([np.packbits(b.astype(np.uint8)).view(np.int64) for b in bits])


def parities(hashes: np.ndarray) -> np.ndarray:
    """Whether each cell holds an odd number of the shingles, 64 cells to a word."""
    cells = (hashes >> _U64(40)) % _U64(PARITY_CELLS)
    counts = np.bincount(cells.astype(np.int64), minlength=PARITY_CELLS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _features(texts: pd.Series) -> pd.DataFrame:
    drop_earlier_tables()
    rows = []
    for text in texts:
        hashes = shingles(text)
        if len(hashes):
            least = minima(hashes)
            rows.append((set_key(hashes), len(hashes), band_keys(least), bit_planes(least), parities(hashes)))
        else:
            rows.append((None, 0, None, None, None))
    found = pd.DataFrame(rows, columns=["set_key", "n_shingles", "bands", "planes", "parities"])
    # A plain column with a missing key would turn all keys into floats and round them.
    return found.assign(set_key=pd.array([row[0] for row in rows], "Int64"))


def _sets(texts: pd.Series) -> pd.DataFrame:
    found = [shingles(text) for text in texts]
    return pd.DataFrame({"set_key": [set_key(h) for h in found], "shingles": [h.tobytes() for h in found]})


def _linked(a: pd.Series, b: pd.Series) -> pd.Series:
    def linked(x: bytes, y: bytes) -> bool:
        x, y = np.frombuffer(x, _U64), np.frombuffer(y, _U64)
        shared = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * shared >= THRESHOLD_PERCENT * (len(x) + len(y) - shared)

    return pd.Series([linked(x, y) for x, y in zip(a, b)], dtype=bool)


def estimate(a: Column, b: Column) -> Column:
    """Similarity of two signatures: the share of equal values, corrected for values equal by chance."""
    words = MINIMA // 64
    equal = F.lit(0)
    for word in range(words):
        differing = F.lit(0).cast("bigint")
        for bit in range(BITS):
            differing = differing.bitwiseOR(F.get(a, bit * words + word).bitwiseXOR(F.get(b, bit * words + word)))
        equal = equal + F.bit_count(F.bitwise_not(differing))
    chance = 2.0**-BITS
    return (equal / MINIMA - chance) / (1 - chance)


def within_reach(n: Column, a: Column, b: Column) -> Column:
    """Whether sets of ``n`` shingles together can be linked, going by the cells in which their parities differ."""
    differing = sum((F.bit_count(F.get(a, i).bitwiseXOR(F.get(b, i))) for i in range(PARITY_CELLS // 64)), F.lit(0))
    return (100 - THRESHOLD_PERCENT) * n >= (100 + THRESHOLD_PERCENT) * differing


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    a, b = (sets.select(F.col("set_key").alias(side), F.col("shingles").alias(f"{side}_set")) for side in "ab")
    return pairs.select("a", "b").join(a, "a").join(b, "b").where(F.pandas_udf(_linked, "boolean")("a_set", "b_set")).select("a", "b")


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``): the smallest node that can be reached.

    Each round takes the least label among the neighbours and then that label's own label, so long chains
    need few rounds.  Labels are written after each round, which keeps the plan short.
    """
    both = write_table(spark, links.union(links.select("b", "a")).distinct(), "links")
    labels = write_table(spark, both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("component")), "components")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("step"))
        jump = labels.select(F.col("node").alias("step"), F.col("component").alias("jump"))
        labels = write_table(spark, lower.join(jump, "step").select("node", F.least("step", "jump").alias("component"), "old"), "components")
        if labels.where("component <> old").isEmpty():
            return labels.select("node", "component")


def set_components(spark: SparkSession, docs: DataFrame, found: DataFrame) -> DataFrame:
    """``node, component`` for every set of shingles that is linked with another one."""
    nodes = found.where("set_key IS NOT NULL")
    entries = nodes.select("set_key", F.explode("bands").alias("band"))
    hubs = entries.groupBy("band").agg(F.min("set_key").alias("hub"), F.max("set_key").alias("other")).where("hub <> other")
    members = write_table(spark, entries.join(hubs.select("band", "hub"), "band").distinct(), "bucket-members")

    # One row, with its signature and one document's id, for every set that shares a bucket.
    shared = members.select("set_key").distinct()
    first = nodes.join(shared, "set_key", "left_semi").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("planes").alias("planes"),
        F.first("parities").alias("parities"))
    signatures = write_table(spark, first, "signatures")
    ids = signatures.select(F.col("doc_id").alias("id")).distinct()
    texts = docs.join(ids, docs["doc_id"].eqNullSafe(ids["id"]), "left_semi")
    sets = texts.select(F.pandas_udf(_sets, "set_key bigint, shingles binary")(F.coalesce("text", F.lit(""))).alias("s")).select("s.*").distinct()
    # Repeated ids may add sets that no pair names.  A join by key would have all texts hashed to drop them.
    sets = write_table(spark, sets, "shingle-sets")

    def side(name: str) -> DataFrame:
        return signatures.select(F.col("set_key").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("n", "planes", "parities")))

    close = estimate(F.col("planes_a"), F.col("planes_b")) >= LEAST_ESTIMATE
    close &= within_reach(F.col("n_a") + F.col("n_b"), F.col("parities_a"), F.col("parities_b"))
    spokes = members.where("set_key <> hub").select(F.col("set_key").alias("a"), F.col("hub").alias("b")).distinct()
    links = write_table(spark, confirmed(spokes.join(side("a"), "a").join(side("b"), "b").where(close), sets), "links")
    labels = components(spark, links)

    # Buckets that hold several components, and what their members share across components.
    named = signatures.join(labels, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "n", "planes", "parities", F.coalesce("component", "set_key").alias("component"))
    placed = members.select("band", "set_key").join(named.select("set_key", "component"), "set_key")
    mixed = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    placed = write_table(spark, placed.join(mixed.select("band"), "band", "left_semi"), "mixed-buckets")
    hashes = F.pandas_udf(lambda sets: sets.map(lambda s: np.frombuffer(s, np.int64)), "array<bigint>")
    open_sets = placed.select("set_key", "component").distinct().join(sets, "set_key")
    spread = open_sets.select("set_key", "component", F.explode(hashes("shingles")).alias("shingle"))
    across = spread.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    outside = spread.join(across.select("shingle"), "shingle", "left_semi").groupBy("set_key").agg(F.count(F.lit(1)).alias("m"))
    open_nodes = write_table(spark, named.join(outside, "set_key").where(100 * F.col("m") >= THRESHOLD_PERCENT * F.col("n")), "open-nodes")

    def end(name: str) -> DataFrame:
        columns = [F.col(c).alias(f"{c}_{name}") for c in ("n", "m", "planes", "parities", "component")]
        return placed.select("band", "set_key").join(open_nodes, "set_key").select("band", F.col("set_key").alias(name), *columns)

    most = F.least("m_a", "m_b")
    possible = (F.col("a") < F.col("b")) & (F.col("component_a") != F.col("component_b"))
    possible &= 100 * most >= THRESHOLD_PERCENT * (F.col("n_a") + F.col("n_b") - most)
    rest = end("a").join(end("b"), "band").where(possible & close).select("a", "b").distinct()
    more = write_table(spark, confirmed(rest, sets), "links")
    return labels if more.isEmpty() else components(spark, links.union(more))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id, text``) with its group of near-duplicates.

    Returns ``doc_id, n_shingles, component_id, kept``.  ``component_id`` is the smallest ``doc_id`` that can
    be reached over links of at least 75 percent similarity.  Null and empty texts are linked with nothing.
    Rows that repeat the smallest id are all marked as kept.
    """
    return _grouped(docs.select("doc_id", "text"))


def _grouped(docs: DataFrame, *carried: Column) -> DataFrame:
    """The rows of ``near_duplicates`` with the columns ``carried`` along."""
    spark = prepare(docs.sparkSession)
    own = docs.select("doc_id", *carried).columns
    found = docs.select("doc_id", *carried, F.pandas_udf(_features, FEATURES)(F.coalesce("text", F.lit(""))).alias("f")).select(*own, "f.*")
    found = write_table(spark, found, "minhash")
    labels = set_components(spark, docs, found)
    keyed = found.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("least"))
    keyed = keyed.join(labels, F.col("set_key") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_key"))
    least = keyed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = write_table(spark, keyed.join(least, "component").select("set_key", "component_id"), "component-ids")
    rows = found.select(*own, "n_shingles", "set_key").join(named, "set_key", "left")
    component_id = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.select("doc_id", "n_shingles", component_id.alias("component_id"), *own[1:]).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, its columns unchanged.

    Where ids repeat or are null, a row is known by its id and text: a dropped text stays away even if another
    text with its id is kept.
    """
    def digest(text: Column) -> Column:
        return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))

    marked = _grouped(docs.select("doc_id", "text"), digest(F.col("text")).alias("digest")).where("kept")
    kept = write_table(docs.sparkSession, marked.select(F.col("doc_id").alias("kept_id"), "digest").distinct(), "kept-ids")
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]) & (digest(docs["text"]) == kept["digest"]), "left_semi")
