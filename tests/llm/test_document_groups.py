"""Duplicates, near-duplicates, chat snapshots and the pipeline against brute force."""

import os
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickrate.llm import chat_format, exact_dedup, jobs, mixing, near_dedup


def _near(documents):
    """Component ids by comparing every pair."""

    def shingles(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in documents}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    documents = [None, "", "  ", "one two", "One  TWO", "one two three"]
    base = [word() for _ in range(120)]
    for edits in [0, 1, 2, 3, 4, 5, 6, 8, 10, 14] * 12:
        copy = list(base)
        for place in draw.sample(range(len(copy)), edits):
            copy[place] = word()
        documents.append(" ".join(copy))
    documents += [" ".join(word() for _ in range(60)) for _ in range(20)]
    rows = list(enumerate(documents))
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = near_dedup.near_duplicates(df)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == _near(rows)
    kept = {r.doc_id for r in near_dedup.drop_near_duplicates(df).collect()}
    assert kept == {i for i, (_, c) in _near(rows).items() if i == c}
    assert near_dedup.near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exact_duplicates_equal_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    expected = con.sql(exact_dedup.MARKED_DUPLICATES_SQL).fetchall()
    assert sorted(map(tuple, jobs.duplicate_documents(spark, folder).collect()), key=repr) == sorted(expected, key=repr)


def test_one_row_stays_of_each_text(spark):
    rows = [(1, "Same", "a"), (2, "same", "b"), (2, "same", "b"), (3, None, "c"), (4, "", None), (None, "other", "d")]
    df = spark.createDataFrame(rows, "doc_id int, text string, keep_id string")
    kept = exact_dedup.drop_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(2, "same", "b"), (4, "", None), (None, "other", "d")], key=repr)


def test_snapshots_numbered_from_another_start_are_dropped(spark):
    # Made-up chat turns; the chats without turn numbers are ordered by role and text.
    rows = [("long", i, "user", f"t{i}") for i in range(400)] + [("snapshot", i + 1, "user", f"t{i}") for i in range(300)]
    rows += [(None, None, "user", f"u{i:04d}") for i in range(600)] + [("start", i * 7, "user", f"u{i:04d}") for i in range(260)]
    turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string").withColumn("place", F.lit("other"))
    found = chat_format.format_chats(turns, "{role}:{text};").collect()
    texts = {key: "".join(r.text for r in sorted(found, key=lambda r: r.part) if r.conv_id == key) for key in {r.conv_id for r in found}}
    assert texts == {"long": "".join(f"user:t{i};" for i in range(400)), None: "".join(f"user:u{i:04d};" for i in range(600))}


def test_only_maximal_chats_are_rendered(spark):
    # Made-up chat turns: snapshots of one chat, an equal copy, a branch, and a very long chat with its prefix.
    chats = {1: ["hi"], 2: ["hi", "hello"], 3: ["hi", "hello", "bye"], 4: ["hi", "hello", "bye"], 5: ["hi", "you"],
             6: [str(i) for i in range(600)], 7: [str(i) for i in range(300)]}
    rows = [(c, i, ("user", "assistant")[i % 2], t) for c, turns in chats.items() for i, t in enumerate(turns)]
    turns = spark.createDataFrame(rows + rows[:3], "conv_id int, turn int, role string, text string")
    found = chat_format.format_chats(turns, "{role}:{text};").orderBy("conv_id", "part").collect()
    assert [(r.conv_id, r.part, r.n_turns) for r in found] == [(3, 0, 3), (5, 0, 2), (6, 0, 256), (6, 1, 256), (6, 2, 88)]
    assert found[0].text == "user:hi;assistant:hello;user:bye;"
    assert chat_format.format_chats(turns.limit(0)).count() == 0


def test_dropped_texts_do_not_return_with_repeated_ids(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(1, " ".join(words), "a"), (2, " ".join(words[:-2]), "b"), (2, "quite another text of its own", "c"),
            (None, " ".join(words[1:]), "d"), (None, "a text without an id and without copies", "e"), (3, None, "f"), (4, "", "g")]
    df = spark.createDataFrame(rows, "doc_id int, text string, digest string")
    kept = near_dedup.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.digest for r in kept.collect()) == ["a", "c", "e", "f", "g"]


def test_mix_keeps_columns_named_like_its_own(spark):
    rows = [(i, f"{'the house' if i % 2 else 'das Haus'} {i}", "en" if i % 2 else "de", 10, "own", i, f"p{i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, counted int, tokens string, copies int, Posterior string")
    mix = mixing.repeat(docs, mixing.labelled_sample(docs, "lang"), {"en": 0.75, "de": 0.25}, least=1.0, tokens="counted")
    assert mix.columns == docs.columns
    found = [tuple(r) for r in mix.collect()]
    assert set(found) == set(rows) and sum(r[2] == "en" for r in found) > 2 * sum(r[2] == "de" for r in found)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pipeline(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert 0 < out.select("doc_id").distinct().count() <= docs.count()
    assert out.where("n_tokens * 4 <> octet_length(token_ids)").isEmpty()


def test_parities_never_rule_out_a_link(spark):
    draw = np.random.default_rng(5)
    rows = []
    for size in (1, 4, 7, 40, 700, 9000):
        for shared in sorted({size, size - size // 7, size - size // 7 - 1, size // 2} - {0}):
            numbers = draw.integers(0, 2**64, 2 * size - shared, dtype=np.uint64)
            a, b = numbers[:size], numbers[size - shared :]
            linked = 100 * shared >= 75 * len(numbers)
            rows.append((2 * size, near_dedup.parities(a).tolist(), near_dedup.parities(b).tolist(), linked))
    df = spark.createDataFrame(rows, "n int, a array<bigint>, b array<bigint>, linked boolean")
    reach = df.select("linked", near_dedup.within_reach(F.col("n"), F.col("a"), F.col("b")).alias("reach")).collect()
    assert all(r.reach for r in reach if r.linked) and not all(r.reach for r in reach)
