"""Groups of similar texts against a comparison of every pair."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickrate.llm import overlap_join
from clickrate.llm.overlap_join import links_between, merge_skip, overlapping_documents


def every_pair(documents):
    def shingles(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(text) for i, text in documents}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_merge_finds_ids_in_enough_lists():
    draw = random.Random(1)
    for _ in range(300):
        lists = [sorted(draw.sample(range(30), draw.randrange(1, 20))) for _ in range(draw.randrange(1, 12))]
        counts = Counter(i for ids in lists for i in ids)
        for least in (1, 2, 3, 7, 12):
            assert dict(merge_skip(lists, least)) == {i: n for i, n in counts.items() if n >= least}


def test_shared_shingles_are_counted_by_key(spark):
    draw = random.Random(6)
    rows = [(key, draw.choice([1, 2, 3, 900]) if draw.random() < 0.3 else draw.randrange(10**6)) for key in range(60) for _ in range(40)]
    rows += [(7, 5_000_000)] * 25_000 + [(8, 6_000_000), (9, 6_000_000)]
    owners = {}
    for key, shingle in rows:
        owners.setdefault(shingle, set()).add(key)
    least = Counter(key for key, shingle in rows if len(owners[shingle]) > 1)
    dealt = spark.createDataFrame(rows, "key bigint, shingle bigint")
    one = {r.key: r.shared for r in overlap_join.shared_counts(dealt.union(dealt.limit(0))).collect()}
    assert all(one.get(key, 0) >= n for key, n in least.items())
    # Only the shingles at the ends of a partition may be counted too many.
    batches = [sorted((shingle, key) for key, shingle in rows)[i : i + 500] for i in range(0, len(rows), 500)]
    counted = Counter()
    for batch in overlap_join._counted(pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*b)], ["shingle", "key"]) for b in batches):
        for row in batch.to_pylist():
            counted[row["key"]] += row["shared"]
    assert {k: n for k, n in counted.items() if n} == dict(least)


def test_links_join_what_all_pairs_join():
    draw = random.Random(4)
    for _ in range(60):
        base = draw.sample(range(10**6), 40)
        sets = [np.array(sorted(set(draw.sample(base, draw.randrange(28, 41))) | {draw.randrange(10**6)}), np.int64) for _ in range(14)]
        linked = {(a, b) for a in range(14) for b in range(a)
                  if 5 * len(np.intersect1d(sets[a], sets[b])) >= 4 * len(np.union1d(sets[a], sets[b]))}

        def groups(links):
            root = list(range(14))
            for a, b in links:
                root = [root[b] if r == root[a] else r for r in root]
            return {frozenset(i for i in range(14) if root[i] == r) for r in root}

        assert groups(links_between(sets, [True] * 14)) == groups(linked)


@pytest.mark.parametrize("block", [200_000, 700])
def test_groups_equal_every_pair(spark, block, monkeypatch):
    monkeypatch.setattr(overlap_join, "BLOCK_SHINGLES", block)
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    documents = [None, "", "  ", "one two", "One  TWO", "one two three", "one two three four five", "a b c d e f " * 2000]
    passage = " ".join(word() for _ in range(60))
    for _ in range(3):
        base = [word() for _ in range(120)]
        for edits in [0, 1, 2, 3, 4, 5, 6, 7, 9] * 6:
            copy = list(base)
            for place in draw.sample(range(len(copy)), edits):
                copy[place] = word()
            documents.append(" ".join(copy))
    documents += [" ".join(word() for _ in range(60)) + " " + passage for _ in range(20)]
    draw.shuffle(documents)
    rows = list(enumerate(documents))
    df = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], "doc_id bigint, text string, name string, n int")
    found = overlapping_documents(df)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == every_pair(rows)


def test_repeated_and_missing_ids(spark):
    text = " ".join(map(str, range(40)))
    rows = [(5, text), (5, text + " end"), (7, text + " end"), (None, text), (9, "other words"), (9, "other words"), (None, None)]
    found = overlapping_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found if r.n_shingles) == [(0, 5), (5, 5), (5, 5), (7, 5), (9, 9), (9, 9)]
    assert overlapping_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
