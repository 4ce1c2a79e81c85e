"""Exact duplicates of texts, found by combining copies in three steps.

Copies are first merged inside each map task (the partial aggregate), then by digest and salt, so
that a text with very many copies is shared by many tasks, and last by digest over all salts.  Every
step groups by the whole text beside its digest, so different texts never merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrate.session import prepare
from clickrate.sources.store import write_table

SALTS = 64
#: Neighbouring ids share a salt, so copies that lie together are merged before they are sent.
IDS_PER_SALT = 1024

#: Reference for ``mark_duplicates`` over a table ``documents``.
MARKED_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(norm) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY norm)
"""


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; null counts as empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(text, F.lit("")), upper, upper.lower())


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``keep_id`` (the largest ``doc_id``) and ``group_size``."""
    salt = F.pmod(F.xxhash64(F.floor(F.col("doc_id") / IDS_PER_SALT)), F.lit(SALTS))
    rows = docs.select("doc_id", salt.alias("salt"), normalised(F.col("text")).alias("norm"))
    keyed = rows.withColumn("text_sha256", F.sha2("norm", 256))
    salted = keyed.groupBy("text_sha256", "norm", "salt").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    groups = salted.groupBy("text_sha256", "norm").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    return groups.drop("norm")


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Every row with the row that stays for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Texts are equal if they agree after
    lower-casing A-Z; null counts as empty.  Rows that repeat the kept ``doc_id`` are all marked as kept.
    A null ``doc_id`` is kept only where all ids of the group are null.
    """
    spark = prepare(docs.sparkSession)
    # Written, so that the join below exchanges both sides and its large keys can be split at run time.
    groups = write_table(spark, duplicate_groups(docs), "duplicate-groups")
    members = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    return members.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, its columns unchanged.

    Texts are equal as in ``mark_duplicates``, and the same row stays; of rows that repeat its ``doc_id`` and
    text one stays.  A column named ``__row_key`` is lost.
    """
    key = "__row_key"

    def row_key(digest: Column, doc_id: Column) -> Column:
        return F.concat_ws(" ", digest, doc_id.cast("string")).alias(key)

    spark = prepare(docs.sparkSession)
    kept = write_table(spark, duplicate_groups(docs).select(row_key(F.col("text_sha256"), F.col("keep_id"))), "kept-texts")
    keyed = docs.withColumn(key, row_key(F.sha2(normalised(F.col("text")), 256), F.col("doc_id")))
    # One key for both steps, so that rows are exchanged once.
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
