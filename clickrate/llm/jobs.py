"""Named jobs over the ``documents``, ``labels`` and ``conversations`` tables of a data folder.

Each is a function ``(spark, folder) -> DataFrame``.  Vocabulary files are read from the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrate.llm import bpe, chat_format, exact_dedup, mixing, near_dedup, overlap_join, quality, source_divergence, token_counts, toxicity
from clickrate.llm import personal_data as private
from clickrate.llm.labelled import fold, labelled_sample, unlabelled_sample
from clickrate.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

#: Wanted shares of the languages in the mix.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document encoded and decoded again: token count, digests of the ids and of the decoded bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ranks = vocabulary_path(RANKS_FILE)
    both = bpe.decode(bpe.encode(docs, ranks), ranks)
    return both.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, vocabulary_path(TOKENIZER_FILE))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which copy of its text stays and how many there are."""
    return exact_dedup.mark_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labels outside fold 2 of 4."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(4) == 2
    model = toxicity.fit(labelled_sample(docs, read_table(spark, folder, "labels"), "toxic", ~held_out), unlabelled_sample(docs, ~held_out))
    scored = toxicity.score(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality of each document, learned from the labels outside fold 0 of 5."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(5) == 0
    machine = quality.fit(labelled_sample(docs, read_table(spark, folder, "labels"), "quality", ~held_out))
    scored = quality.score(docs, machine)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it is the one that stays."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = private.find(read_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [
        F.size(F.array_compact(F.transform(kinds, lambda k: F.when(k == kind, k)))).cast("bigint").alias(f"n_{name}")
        for kind, name in enumerate(private.KINDS)
    ]
    return found.select(
        "doc_id", *counts, F.sha2(private.as_text(F.col("base")), 256).alias("base_sha256"), private.as_text(F.col("spans")).alias("spans")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document goes into a mix of languages with the wanted shares of tokens; none is left out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    counted = token_counts.count_tokens(docs, vocabulary_path(TOKENIZER_FILE), n_tokens="tokens")
    return mixing.mixed(counted, mixing.labelled(docs, "lang"), LANGUAGE_WEIGHTS, least=1.0)


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Chat text of the logged conversations that are no earlier snapshot of another one."""
    return chat_format.format_chats(read_table(spark, folder, "conversations"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each source apart."""
    return source_divergence.divergence(read_table(spark, folder, "documents").select("lang", "source", "text"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of texts sharing most of their shingles that each document belongs to."""
    return overlap_join.overlapping_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
