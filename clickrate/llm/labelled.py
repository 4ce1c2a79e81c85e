"""Bounded samples of documents, with and without labels, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows a classifier is fitted on; with one id and one label each, they are small enough to broadcast.
SAMPLE_ROWS = 12_000


def fold(folds: int) -> Column:
    """The remainder of the CRC-32 of ``doc_id`` as text; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, training: Column, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents for which ``training`` holds.

    The sample is drawn by a hash of the id, so it is the same in every run.  Rows without an id or a label
    are left out; of repeated labels of one id the largest counts.
    """
    known = labels.where(training & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.groupBy("doc_id").agg((F.max(label) > 0).cast("int").alias("label"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(drawn), "doc_id").select("text", "label")


def unlabelled_sample(docs: DataFrame, training: Column, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` of at most ``rows`` documents for which ``training`` holds, whether they have a label or not.

    It is drawn like the labelled sample; documents without an id are left out.
    """
    drawn = docs.where(training & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.join(F.broadcast(drawn), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"))
