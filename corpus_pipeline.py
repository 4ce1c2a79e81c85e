"""The corpus pipeline: from raw documents to token ids.

Each stage takes all rows that the stage before it kept, as written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrate.llm import bpe, exact_dedup, mixing, near_dedup, token_counts, toxicity
from clickrate.llm.jobs import LANGUAGE_WEIGHTS, RANKS_FILE, TOKENIZER_FILE, vocabulary_path
from clickrate.llm.labelled import labelled_sample, unlabelled_sample
from clickrate.sources.store import write_table
from clickrate.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    everywhere = F.lit(True)
    model = toxicity.fit(labelled_sample(docs, read_table(spark, sf_dir, "labels"), "toxic", everywhere), unlabelled_sample(docs, everywhere))
    scored = toxicity.score(docs, model, column="__toxicity")
    return scored.where(F.col("__toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the wanted language shares of all tokens ask for, at least once."""
    counted = token_counts.count_tokens(docs, vocabulary_path(TOKENIZER_FILE), n_tokens="__tokens")
    counted = write_table(spark, counted, "token-counts")
    return mixing.repeat(counted, mixing.labelled_sample(docs, "lang"), LANGUAGE_WEIGHTS, least=1.0, tokens="__tokens").drop("__tokens")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers."""
    encoded = bpe.encode(docs, vocabulary_path(RANKS_FILE))
    return encoded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_languages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; what each returns is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
