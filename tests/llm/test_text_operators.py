"""Row-wise text operators against the public tokenizers, plain Python and held-out labels."""

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickrate.llm import bpe, fingerprints, jobs, labelled, mixing, personal_data, pretokens, quality, token_counts, toxicity

#: Made-up texts: odd spacing, scripts, numbers, a special token's name, one very long word and one long text.
TEXTS = [
    None, "", " ", "a", "  two  spaces ", "it's we'll\nnew\t\tlines \n x", "Größe ½ ٣ 漢字 😀", "a  <|endoftext|> b",
    "x" * 3000, "\x1c\x85\xa0 odd  space", "one two three four", "word " * 5000,
]


@pytest.fixture
def docs(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS)] + [(None, "no id", None, None), (3, "a", "x", "y")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, token_ids string, hash string")


def test_encoding_matches_the_tokenizer_and_round_trips(docs):
    path = jobs.vocabulary_path(jobs.RANKS_FILE)
    with open(path, "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    tokenizer = tiktoken.Encoding("test", pat_str=pretokens.PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.decode(bpe.encode(docs, path), path).collect():
        text = row.text or ""
        assert np.frombuffer(row.token_ids, bpe.ID_TYPE).tolist() == tokenizer.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert bpe.encode(docs.limit(0), path).count() == 0


def test_appends_and_edits_equal_encoding_anew():
    with open(jobs.vocabulary_path(jobs.RANKS_FILE), "rb") as file:
        encoder = bpe.PrefixEncoder(bpe.parse_ranks(file.read()))
    draw = random.Random(1)
    for _ in range(200):
        data = bytes(draw.choice(b"aab eerrth\xc3\xa9\x00") for _ in range(draw.randrange(1, 300)))
        table = encoder.last_tokens(data)
        merged = [encoder.ranks[part] for part in encoder._merged(data, len(encoder.tokens))]
        assert encoder.token_ids(table) == merged
        cut = draw.randrange(len(data) + 1)
        assert encoder.last_tokens(data, table[:cut]) == table
        stop = draw.randrange(cut, len(data) + 1)
        edited, again = encoder.edited(data, table, cut, stop, b"the")
        assert edited == data[:cut] + b"the" + data[stop:]
        assert again == encoder.last_tokens(edited)


def test_token_counts_match_the_tokenizer(docs):
    path = jobs.vocabulary_path(jobs.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(docs, path).collect():
        assert row.n_tokens == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)


def _shingles(text):
    words = text.encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sketches_are_exact_for_small_sets_and_merge(spark):
    a, b = "one two three four five six seven eight", "zero two three four five six seven nine"
    df = spark.createDataFrame([(a, b), (a, a), ("", ""), ("", a), ("one", "one")], "a string, b string")
    sketch = {side: fingerprints.sketch(F.col(side)) for side in "ab"}
    near = [r[0] for r in df.select(fingerprints.resemblance(sketch["a"], sketch["b"])).collect()]
    expected = len(_shingles(a) & _shingles(b)) / len(_shingles(a) | _shingles(b))
    assert near == [pytest.approx(expected), 1.0, 1.0, 0.0, 1.0]
    parts = spark.createDataFrame([("g", a), ("g", b), ("h", "")], "key string, text string").withColumn("sketch", fingerprints.sketch(F.col("text")))
    merged = {r.key: r.sketch for r in fingerprints.merge_groups(parts, "key").collect()}
    assert len(merged["g"]) == len(_shingles(a) | _shingles(b)) and merged["h"] == []


def test_personal_data(spark):
    # All made up: a reserved phone prefix and domain, and a test card number.
    card, bad_card = "4111111111111111", "4111111111111112"
    texts = [f"mail a.b@mail.example.com or 192.0.2.7, card {card}.", f"call +1 (212) 555-0100 {card} now", f"not {bad_card} 300.1.1.1", None]
    known = [f"call +1 (212) 555-{i:04d} or number {(card, bad_card)[i % 2]} or not" for i in range(100, 180)]
    df = spark.createDataFrame(list(enumerate(texts + known)), "doc_id int, text string")
    rows = {r.doc_id: r for r in personal_data.find(df).collect()}
    value = lambda spans: [(personal_data.KINDS[s.kind], s.value) for s in spans]
    assert value(rows[0].base) == [("email", "a.b@mail.example.com"), ("ip", "192.0.2.7"), ("card", card)]
    assert all(rows[0].text[s.start : s.end] == s.value for s in rows[0].spans)
    assert rows[1].base == [] and value(rows[1].spans) == [("phone", "+1 (212) 555-0100"), ("card", card)]
    assert rows[2].spans == [] and rows[3].spans == []


def test_personal_data_in_notations_without_a_strict_match(spark):
    # All made up: reserved phone numbers and domains, and plain numbers that are no phone numbers.
    hidden = ["(555) 123-4567", "555-123-4567", "name (at) host (dot) example", "name[at]host.example"]
    texts = [f"so write {value} or not" for value in hidden] + ["so call 5551234567 or not", "so write 1704067200 or not", "so write 512 768 1024 or not"]
    known = [f"so write +1 212-555-{i:04d} or a.b{i}@mail.example.com or not" for i in range(100, 140)]
    # Addresses that end a sentence, and plain numbers, are many.
    known += [f"so write a{i}@mail.example.com. Then {1704067200 + i} or not" for i in range(80)]
    df = spark.createDataFrame(list(enumerate(texts + known)), "doc_id int, text string")
    rows = {r.doc_id: [s.value for s in r.spans] for r in personal_data.find(df).collect()}
    assert [rows[i] for i in range(len(texts))] == [[value] for value in hidden] + [["5551234567"], [], []]


def test_base_spans_equal_plain_patterns(spark):
    # Made up: random strings of what the patterns look for, and a long log with very many addresses.
    draw = random.Random(3)
    pieces = ["a.b@c.example", "@", ".", "192.0.2.", "7", "300", " ", "-", "+1 ", "(212) ", "555-0100", "4111111111111111", "é😀", "x", "\n"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(60))) for _ in range(300)]
    texts += ["".join(f"é 192.0.2.{i % 300} or a{i}@mail.example.com\n" for i in range(50_000)), "", None]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id int, text string, candidates string").repartition(4)
    strict = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        numbers = [int(c) for c in value if c.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            return 14 <= len(numbers) <= 19 and sum(n if i % 2 == 0 else sum(divmod(2 * n, 10)) for i, n in enumerate(numbers[::-1])) % 10 == 0
        return kind == "email" or 10 <= len(numbers) <= 15

    rows = personal_data.find(df).select("doc_id", "candidates", personal_data.as_text(F.col("base")).alias("base"), F.size("spans").alias("n")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found = [(m.start(), k, m.end()) for k, kind in enumerate(strict) for m in re.finditer(strict[kind], texts[row.doc_id] or "") if valid(kind, m.group())]
        assert row.base == ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))
        assert row.n >= len(found) and row.candidates == "kept"


def test_wrong_candidates_of_one_kind_do_not_refuse_another(spark):
    # Made up: a reserved phone number, and an address that can't exist.
    df = spark.createDataFrame([(1, "write (555) 123-4567 or not"), (2, "host 999.1.1.1 is down")], "doc_id int, text string")
    assert {r.doc_id: [s.value for s in r.spans] for r in personal_data.find(df).collect()} == {1: ["(555) 123-4567"], 2: []}


@pytest.mark.parametrize("label, operator, fold, folds", [("toxic", toxicity, 2, 4), ("quality", quality, 0, 5)])
def test_classifiers_on_held_out_labels(spark, data_dir, label, operator, fold, folds):
    folder = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = labelled.fold(folds) == fold
    model = operator.fit(labelled.labelled_sample(docs, labels, label, ~held_out))
    rows = operator.score(docs.join(labels.where(held_out), "doc_id"), model).select("score", label).collect()
    right = sum((r.score >= 0.3) == bool(r[label]) for r in rows)
    assert len(rows) > 100 and right >= 0.95 * len(rows)
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id int, text string")
    assert all(0 <= r.score <= 1 for r in operator.score(odd, model).collect())


def test_toxicity_from_confirmed_toxic_rows_alone(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = labelled.fold(4) == 2
    sample = labelled.labelled_sample(docs, labels.where("toxic = 1"), "toxic", ~held_out)
    model = toxicity.fit(sample, labelled.unlabelled_sample(docs, ~held_out))
    rows = toxicity.score(docs.join(labels.where(held_out), "doc_id"), model).select("score", "toxic").collect()
    right = [(r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in rows]
    assert sum(right) >= 0.95 * len(rows)
    assert sum(ok for ok, r in zip(right, rows) if r.toxic) >= 0.8 * sum(bool(r.toxic) for r in rows)


def test_mix_meets_targets_and_drops_nothing(spark):
    # Made-up words of two languages; the last text has both.
    rows = [(i, "red green blue sky " * 5, "en") for i in range(90)] + [(i, "rot blau himmel gelb " * 5, "de") for i in range(100, 130)]
    docs = spark.createDataFrame(rows + [(200, "red rot blue blau", None), (201, None, None)], "doc_id int, text string, lang string")
    docs = docs.withColumn("tokens", F.when(F.col("doc_id") == 201, 0).when(F.col("doc_id") < 100, 40).otherwise(70))
    mix = mixing.mixed(docs, mixing.labelled_sample(docs, "lang"), {"en": 0.5, "de": 0.5}, least=1.0).collect()
    total = sum(r.tokens * r.rate for r in mix)
    assert sum(r.tokens * r.rate * r.posterior[0] for r in mix) / total == pytest.approx(0.5, abs=0.01)
    assert len(mix) == len(rows) + 2 and min(r.copies for r in mix) >= 1
    assert mixing.mixed(docs.limit(0), docs.limit(0).select("text", F.col("lang").alias("domain")), {"en": 1.0}).count() == 0


def test_mix_meets_targets_in_tokens_of_the_vocabulary(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    tokenizer = Tokenizer.from_file(jobs.vocabulary_path(jobs.TOKENIZER_FILE))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counted = token_counts.count_tokens(docs, jobs.vocabulary_path(jobs.TOKENIZER_FILE), n_tokens="tokens")
    exact = mixing.mixed(counted, mixing.labelled_sample(docs, "lang"), jobs.LANGUAGE_WEIGHTS, least=1.0)
    for mix, error in ((exact, 0.001), (jobs.mixed_documents(spark, folder), 0.0002)):
        totals = sum(len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids) * r.rate * np.array(r.posterior) for r in mix.collect())
        assert (totals / totals.sum()).tolist() == pytest.approx(list(jobs.LANGUAGE_WEIGHTS.values()), abs=error)


def test_rates_meet_targets_that_take_a_document_out(spark):
    rows = [(10.0, [1.0, 0.0]), (10.0, [0.5, 0.5]), (10.0, [0.0, 1.0])]
    weighted = spark.createDataFrame(rows, "tokens double, posterior array<double>")
    rates = [r.rate for r in weighted.select("*", mixing.fit_rates(weighted, {"a": 0.1, "b": 0.9}, total=30.0).alias("rate")).collect()]
    assert min(rates) == 0
    assert 10 * rates[0] + 5 * rates[1] == pytest.approx(3, abs=0.1)
    assert 10 * rates[2] + 5 * rates[1] == pytest.approx(27, abs=0.1)
