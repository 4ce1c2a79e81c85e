"""Differences between sources against SQL over all pairs and terms."""

import os
import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from clickrate.llm import source_divergence
from clickrate.llm.source_divergence import DIVERGENCE_SQL, divergence, term_counts


def both(spark, docs, folder=None):
    con = duckdb.connect()
    con.register("documents", docs)
    rows = sorted(con.sql(DIVERGENCE_SQL).fetchall())
    found = divergence(spark.createDataFrame(docs.to_pandas(), "text string, lang string, source string, value int"))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    return sorted(map(tuple, found.collect())), rows


def made_up(rows):
    text, lang, source = zip(*rows) if rows else ([], [], [])
    return pa.table({"text": pa.array(text, pa.string()), "lang": pa.array(lang, pa.string()), "source": pa.array(source, pa.string()), "value": pa.array([7] * len(text), pa.int32())})


def test_sources_equal_sql_on_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "SLICE_BYTES", 300)
    draw = random.Random(2)
    words = ["a", "Ab", "ab", "É", "é", "abcdefgh", "abcdefghi", "abcdefghijklmnopqr", "ABCDEFGHIJKLMNOPQS", "x1y", "日本語の文章です", "it's", "z" * 40]
    rows = [(" ".join(draw.choices(words, range(13, 0, -1), k=draw.randrange(12))), lang, source)
            for lang in ("en", "de", None) for source in ("one", "Two", "ä", None) for _ in range(14)]
    rows += [(None, "en", "silent"), ("", "", "one"), ("word", "fr", "alone"), ("word", "es", "a"), ("other", "es", "b"), ("y" * 50_000, "en", "one")]
    found, expected = both(spark, made_up(rows + rows[:20]))
    assert found == expected and len(found) > 40


def test_no_documents_give_no_rows(spark):
    found, expected = both(spark, made_up([]))
    assert found == expected == []


def test_terms_equal_a_regular_expression(spark):
    texts = ["Ünder_the  SEA, the\tsea!\x00the", "the", "x" * 9 + " " + "x" * 8 + "y", "\U0001f600a b c"]
    pattern = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
    lower = lambda text: "".join(c.lower() if c.isascii() else c for c in text)
    words = [pattern.findall(lower(text)) for text in texts]
    counts = Counter(word for found in words for word in found)
    rows = term_counts(spark.createDataFrame([(text, "en", "s") for text in texts], "text string, lang string, source string")).collect()
    assert {r.term: (r.n, r.docs) for r in rows} == {w: (n, sum(w in found for found in words)) for w, n in counts.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sources_of_documents_equal_sql(spark, data_dir, scale):
    path = os.path.join(data_dir, scale, "documents.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
    expected = sorted(con.sql(DIVERGENCE_SQL).fetchall())
    assert sorted(map(tuple, divergence(spark.read.parquet(path)).collect())) == expected
