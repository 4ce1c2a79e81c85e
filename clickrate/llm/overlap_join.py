"""Documents that share most of their five-word shingles, found by T-occurrence search.

Two sets are linked from 80 percent similarity on, so a set of ``n`` shingles shares at least ``t = 0.8 n`` of
them with every partner.  The search looks for sets that stand in at least ``t`` of its inverted lists:

1. Prefixes.  In one fixed order of all shingles, partners must share several of their first ones.  Texts whose
   first shingles hardly occur elsewhere are done.  Of the others, all shingles are counted: most of them must
   occur elsewhere.
2. Neighbourhoods.  What is left is grouped by shared shingles once more, now with the rarest ones first.  A
   neighbourhood fits in one task, or is dealt into blocks of bounded size.
3. DivideSkip.  The short lists of a set are merged by a heap that skips ids which can't reach the count any
   more; the few long ones are only probed for what the merge found.

Sets that are linked already need no second look: as soon as all but one component of a neighbourhood have been
searched for, no link can be missing.  So a family of near copies costs far less than its number of pairs.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrate.llm.near_dedup import components, shingles
from clickrate.session import prepare
from clickrate.sources.store import write_table

#: Shingles of the sets that are searched together.
BLOCK_SHINGLES = 200_000
#: Weight of a probe against a step of the merge, from the paper on DivideSkip.
PROBE_WEIGHT = 0.0085


def least_overlap(n: int | Column) -> int | Column:
    """Shingles that a set of ``n`` shares with each partner: 80 percent of it, rounded up."""
    return F.ceil(n * 4 / 5) if isinstance(n, Column) else -(-4 * n // 5)


def _features(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        found = shingles(text)
        n = len(found)
        digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
        # Partners share one of the first ``n - t + 1`` shingles, and one more for every further shingle taken.
        rows.append((digest, n, found.view(np.int64)[: n - least_overlap(n) + 1 + n // 20]))
    return pd.DataFrame(rows, columns=["name", "n", "first"])


def _sets(texts: pd.Series) -> pd.DataFrame:
    found = [shingles(text) for text in texts]
    names = [hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() for hashes in found]
    return pd.DataFrame({"name": names, "shingles": [hashes.view(np.int64) for hashes in found]})


def merge_skip(lists: list[list[int]], least: int) -> Iterator[tuple[int, int]]:
    """The ids in at least ``least`` of the sorted ``lists``, and in how many."""
    heads = [(ids[0], i, 0) for i, ids in enumerate(lists)]
    heapify(heads)
    while len(heads) >= least:
        top, taken = heads[0][0], []
        while heads and heads[0][0] == top:
            taken.append(heappop(heads))
        if len(taken) >= least:
            yield top, len(taken)
            following = top + 1
        else:
            # With fewer than ``least`` lists taken out, no id before the next head can be in enough of them.
            while heads and len(taken) < least - 1:
                taken.append(heappop(heads))
            if not heads:
                return
            following = heads[0][0]
        for _, i, place in taken:
            place = bisect_left(lists[i], following, place)
            if place < len(lists[i]):
                heappush(heads, (lists[i][place], i, place))


class Index:
    """Inverted lists of a block of sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = [len(s) for s in sets]
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        start = np.flatnonzero(np.concatenate([[True], every[order[1:]] != every[order[:-1]]]))
        stop = np.append(start[1:], len(order))
        shared = np.flatnonzero(stop - start > 1)
        owners = owner[order]
        self.lists = [owners[a:b].tolist() for a, b in zip(start[shared], stop[shared])]
        self.of: list[list[int]] = [[] for _ in sets]
        for number, ids in enumerate(self.lists):
            for i in ids:
                self.of[i].append(number)

    def partners(self, i: int, known: set[int]) -> Iterator[int]:
        """All sets similar enough to set ``i``, but for those in ``known``."""
        least = least_overlap(self.sizes[i])
        lists = sorted((self.lists[number] for number in self.of[i]), key=len)
        if len(lists) < least:
            return
        long = min(least - 1, int(least / (PROBE_WEIGHT * math.log2(len(lists[-1])) + 1)))
        short, probed = lists[: len(lists) - long], lists[len(lists) - long :]
        for other, shared in merge_skip(short, least - long):
            if other == i or other in known:
                continue
            needed = -(-4 * (self.sizes[i] + self.sizes[other]) // 9)
            for left, ids in zip(range(len(probed), 0, -1), probed):
                if shared + left < needed:
                    break
                place = bisect_left(ids, other)
                shared += place < len(ids) and ids[place] == other
            if shared >= needed:
                yield other


def links_between(sets: list[np.ndarray], asking: list[bool]) -> list[tuple[int, int]]:
    """Links that join all sets which any links of an asking set would join."""
    index, links = Index(sets), []
    members = [{i} for i in range(len(sets))]

    def ask(i: int) -> None:
        for other in list(index.partners(i, members[i])):
            if other not in members[i]:
                links.append((i, other))
                small, large = sorted((members[i], members[other]), key=len)
                large |= small
                for member in small:
                    members[member] = large

    waiting = [i for i, asks in enumerate(asking) if asks]
    while waiting:
        # A link between two components has an end outside the largest one, so that one may stay silent.
        largest = max(members, key=len) if all(asking) else set()
        if len(largest) == len(sets):
            break
        current = next((i for i in waiting if i not in largest), None)
        if current is None:
            break
        waiting.remove(current)
        ask(current)
    return links


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each group of rows ``area, part, query, node, asks, shingles``; rows of a group follow each other."""
    current, nodes, asking, sets = None, [], [], []

    def links() -> Iterator[pa.RecordBatch]:
        found = links_between(sets, asking) if len(sets) > 1 else []
        # An asking set meets itself where its own block is searched.
        found = [(nodes[i], nodes[j]) for i, j in found if nodes[i] != nodes[j]]
        if found:
            a, b = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    for batch in batches:
        *keys, node, asks = (column.to_pylist() for column in batch.columns[:5])
        for row, key in enumerate(zip(*keys)):
            if key != current:
                yield from links()
                current, nodes, asking, sets = key, [], [], []
            elif (node[row], asks[row]) == (nodes[-1], asking[-1]):
                continue
            nodes.append(node[row])
            asking.append(asks[row])
            sets.append(batch.column(5)[row].values.to_numpy())
    yield from links()


def _search(spark: SparkSession, rows: DataFrame, sets: DataFrame) -> DataFrame:
    key = ["area", "part", "query"]
    dealt = rows.join(sets.select("node", "shingles"), "node").select(*key, "node", "asks", "shingles").repartition(*key).sortWithinPartitions(*key, "node", "asks")
    return write_table(spark, dealt.mapInArrow(_searched, "a bigint, b bigint"), "overlap-links")


def shared_shingles(postings: DataFrame, node: str) -> DataFrame:
    """``shingle, hub`` for the shingles that occur in several sets; the hub is the smallest of these."""
    ends = postings.groupBy("shingle").agg(F.min(node).alias("hub"), F.max(node).alias("other"))
    return ends.where("hub <> other").select("shingle", "hub")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, shared`` from sorted rows ``shingle, key``: how many of a key's rows have a shingle with other keys too.

    A shingle may go on in the partition before or after this one, so the first and the last count as shared.
    """
    open_shingle, open_key, held, known = None, None, 0, True
    for batch in batches:
        shingle, key = (column.to_numpy() for column in batch.columns)
        if not len(key):
            continue
        start = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
        stop = np.append(start[1:], len(key))
        shared = key[start] != key[stop - 1]
        goes_on = open_shingle is None or shingle[0] == open_shingle
        if goes_on:
            shared[0] |= known or key[0] != open_key
        keys, counts = np.unique(key[np.repeat(shared, stop - start)], return_counts=True)
        if held and goes_on and shared[0]:
            keys, counts = np.append(keys, open_key), np.append(counts, held)
        # Rows of the last shingle wait until another key turns up; as they share one key, a count is enough.
        same = goes_on and len(start) == 1 and not shared[0]
        held = 0 if shared[-1] else (held if same else 0) + int(stop[-1] - start[-1])
        open_shingle, open_key, known = shingle[-1], key[-1], bool(shared[-1])
        yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts.astype(np.int64))], ["key", "shared"])
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([open_key], pa.int64()), pa.array([held], pa.int64())], ["key", "shared"])


def shared_counts(postings: DataFrame) -> DataFrame:
    """``key, shared``: the number of rows of each key in ``postings`` (``key, shingle``) whose shingle other keys have too.

    Rows are dealt by ranges of shingle and key, so that a shingle found everywhere is spread over many tasks.
    """
    dealt = postings.select("shingle", "key").repartitionByRange("shingle", "key").sortWithinPartitions("shingle", "key")
    return dealt.mapInArrow(_counted, "key bigint, shared bigint").groupBy("key").agg(F.sum("shared").alias("shared"))


def open_sets(spark: SparkSession, docs: DataFrame, found: DataFrame) -> DataFrame:
    """``node, n, shingles`` of the distinct sets that share enough shingles with others to have a partner."""
    shared = shared_counts(found.select(F.xxhash64("name").alias("key"), F.explode("first").alias("shingle")))
    distinct = found.where("n > 0").groupBy("name").agg(
        F.min(F.struct("row", "doc_id")).alias("one"), F.first("n").alias("n"), F.count(F.lit(1)).alias("copies"))
    # Every copy of a text adds the same shingles.  Where names have one key, their counts only add up.
    enough = F.col("shared") >= F.col("copies") * (F.floor(least_overlap(F.col("n")) / 20) + 1)
    kept = distinct.join(shared, F.xxhash64("name") == F.col("key")).where(enough)
    kept = write_table(spark, kept.select("name", "n", F.col("one.row").alias("node"), F.col("one.doc_id").alias("id")), "overlap-candidates")
    texts = docs.join(kept.select("id"), docs["doc_id"].eqNullSafe(kept["id"]), "left_semi")
    # Said to be nondeterministic so that Spark doesn't run it a second time to filter its result.
    full = F.pandas_udf(_sets, "name binary, shingles array<bigint>").asNondeterministic()
    full = texts.select(full(F.coalesce("text", F.lit(""))).alias("s")).select("s.*")
    # Repeated ids may bring other texts along, which have no name in the list, and copies, which do no harm.
    full = write_table(spark, full.join(kept.select("name", "node", "n"), "name").drop("name"), "overlap-sets")
    often = shared_counts(full.select(F.col("node").alias("key"), F.explode("shingles").alias("shingle")))
    kept = full.join(often, F.col("node") == F.col("key")).where(F.col("shared") >= least_overlap(F.col("n")))
    kept = write_table(spark, kept.select("node").distinct(), "overlap-open")
    return full.join(kept, "node", "left_semi")


def rare_first(spark: SparkSession, sets: DataFrame) -> DataFrame:
    """``node, shingle``: the rarest shingles of each set, of which it shares at least one with every partner.

    Taking rare shingles keeps apart what only has a common passage.  A shingle of one set alone can't be shared,
    so it is left out, and the set may miss that many fewer of the others.
    """
    postings = sets.select("node", "n", F.explode("shingles").alias("shingle"))
    counts = write_table(spark, postings.groupBy("shingle").count().where("count > 1"), "overlap-counts")
    shared = postings.join(counts, "shingle").groupBy("node", "n").agg(F.array_sort(F.collect_set(F.struct("count", "shingle"))).alias("shared"))
    length = F.greatest(F.size("shared") - least_overlap(F.col("n")) + 1, F.lit(0)).cast("int")
    return write_table(spark, shared.select("node", F.explode(F.slice("shared", F.lit(1), length)["shingle"]).alias("shingle")), "overlap-first")


def set_links(spark: SparkSession, sets: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all sets which any chain of similar sets joins."""
    first = rare_first(spark, sets)
    near = first.join(shared_shingles(first, "node"), "shingle").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    near = write_table(spark, near, "overlap-neighbours")
    if near.isEmpty():
        return near
    areas = components(spark, near).withColumnRenamed("component", "area")
    placed = sets.join(areas, "node")
    blocks = placed.groupBy("area").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = placed.join(blocks, "area").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = write_table(spark, placed.select("area", "node", "n", "blocks", "block").distinct(), "overlap-areas")
    # Block 0 is searched together with each other block, which joins most of a family of near copies.
    others = F.when((F.col("block") == 0) & (F.col("blocks") > 1), F.sequence(F.lit(1), F.greatest(F.col("blocks") - 1, F.lit(1)))).otherwise(F.array("block"))
    links = _search(spark, placed.withColumn("part", F.explode(others)).withColumn("query", F.lit(0)).withColumn("asks", F.lit(True)), sets)
    large = placed.where("blocks > 2")
    if large.isEmpty():
        return links
    # Then the sets outside the largest component of each area are searched for in all of its blocks.
    labels = large.select("node", "area", "n").join(components(spark, links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    labels = write_table(spark, labels, "overlap-labels")
    largest = labels.groupBy("area", "component").count().groupBy("area").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    outside = labels.join(largest, "area").where("component <> largest")
    queries = outside.groupBy("area").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("queries"))
    asking = large.join(outside.select("node"), "node", "left_semi").join(queries, "area").select(
        "area", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"),
        F.pmod(F.xxhash64("node", F.lit(1)), F.col("queries")).cast("int").alias("query"), "node", F.lit(True).alias("asks"))
    asked = large.join(queries, "area").select(
        "area", F.col("block").alias("part"), F.explode(F.sequence(F.lit(0), F.col("queries") - 1)).alias("query"), "node", F.lit(False).alias("asks"))
    return links.union(_search(spark, asking.union(asked), sets))


def overlapping_documents(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id, text``) with the group of similar texts it belongs to.

    Returns ``doc_id, n_shingles, component_id``; ``component_id`` is the smallest ``doc_id`` that links of at
    least 80 percent similarity lead to.  Null and empty texts are linked with nothing.  Rows may repeat an id;
    null ids are smaller than none.  Other columns are ignored.
    """
    spark = prepare(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    features = F.pandas_udf(_features, "name binary, n bigint, first array<bigint>")(F.coalesce("text", F.lit("")))
    found = write_table(spark, docs.select("doc_id", F.monotonically_increasing_id().alias("row"), features.alias("f")).select("doc_id", "row", "f.*"), "overlap-features")
    links = set_links(spark, open_sets(spark, docs, found))
    sets = found.where("n > 0").groupBy("name").agg(F.min("row").alias("node"), F.min("doc_id").alias("least"))
    labels = components(spark, links).withColumnRenamed("node", "linked")
    sets = sets.join(labels, F.col("node") == F.col("linked"), "left").withColumn("component", F.coalesce("component", "node"))
    ids = sets.groupBy("component").agg(F.min("least").alias("component_id"))
    named = write_table(spark, sets.join(ids, "component").select("name", "component_id"), "overlap-groups")
    rows = found.select("doc_id", F.col("n").alias("n_shingles"), "name").join(named, "name", "left")
    return rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
