"""Mixing documents so that the expected tokens of each domain match target weights.

A document may belong to several domains at once.  A classifier fitted on a labelled table gives each
document a probability per domain, and its tokens count towards every domain in these shares.  ``tokens``
is a column of the documents, since languages differ in how many tokens a word has.  Projected
gradient steps on the weighted squared differences between totals and targets then fit one rate per
document.  A step needs only the totals, a few numbers, so each is one aggregation over all documents.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrate.session import prepare
from clickrate.sources.store import write_table

#: Rows of a sample to fit the classifier on.
SAMPLE_ROWS = 6_000
WORD_BUCKETS = 4096
ROUNDS = 60
#: Largest difference from a target, and least change in a step, as shares of all wanted tokens.
TOLERANCE = 1e-4


def labelled(docs: DataFrame, domain: str) -> DataFrame:
    """``text, domain`` of all documents with a known domain."""
    return docs.where(F.col(domain).isNotNull()).select("text", F.col(domain).alias("domain"))


def labelled_sample(docs: DataFrame, domain: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text, domain`` of at most ``rows`` documents with a known domain, drawn by a hash of the id."""
    drawn = docs.where(F.col(domain).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.join(F.broadcast(drawn), "doc_id").select("text", F.col(domain).alias("domain"))


def _words(docs: DataFrame) -> DataFrame:
    return docs.withColumn("__words", F.split(F.coalesce("text", F.lit("")), r"[\x20\t-\r]+"))


def with_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """Add ``posterior``, the probability of each of ``domains``; the count ``tokens`` becomes a double."""
    index = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    known = _words(labelled).withColumn("__label", index.cast("double")).where("__label >= 0")
    docs = docs.withColumn("tokens", F.col("tokens").cast("double"))
    present = [int(r[0]) for r in known.select("__label").distinct().collect()]
    if len(present) < 2:
        sure = F.array(*(F.lit(1.0 if i in present else (0.0 if present else 1 / len(domains))) for i in range(len(domains))))
        return _words(docs).select(*docs.columns, sure.alias("posterior"))
    stages = [
        HashingTF(inputCol="__words", outputCol="__counts", numFeatures=WORD_BUCKETS),
        Normalizer(inputCol="__counts", outputCol="__features"),
        LogisticRegression(featuresCol="__features", labelCol="__label", probabilityCol="__posterior",
                           rawPredictionCol="__raw", predictionCol="__domain", regParam=1e-3, maxIter=25, family="multinomial"),
    ]
    scored = Pipeline(stages=stages).fit(known).transform(_words(docs))
    shares = F.slice(F.concat(vector_to_array("__posterior"), F.array_repeat(F.lit(0.0), len(domains))), 1, len(domains))
    return scored.select(*docs.columns, shares.alias("posterior"))


def _rate(posterior: Column, steps: list[list[float]], least: float) -> Column:
    """The rate after all steps so far: each moves along the posterior and back to ``least`` if below."""
    if not steps:
        return F.lit(max(1.0, least))
    moves = F.array(*(F.array(*map(F.lit, step)) for step in steps))
    return F.aggregate(moves, F.lit(max(1.0, least)), lambda rate, step: F.greatest(
        F.lit(float(least)), rate - reduce(lambda a, b: a + b, (F.get(posterior, i) * F.get(step, i) for i in range(len(steps[0]))))))


def fit_rates(weighted: DataFrame, targets: dict[str, float], total: float | None = None, least: float = 0.0) -> Column:
    """The rate of each row of ``weighted`` (``tokens, posterior``) as a column expression.

    ``total`` is the number of tokens wanted.  By default it is the smallest at which no document has to
    shrink, so that with ``least=1`` nothing is left out.  Domains without any token are ignored.
    """
    domains = range(len(targets))
    goal = np.array(list(targets.values()), float) / sum(targets.values())

    def sums(values: list[Column]) -> np.ndarray:
        return np.array(weighted.agg(*(F.coalesce(F.sum(F.col("tokens") * v), F.lit(0.0)) for v in values)).first(), float)

    def totals(rate: Column) -> np.ndarray:
        return sums([rate * F.get("posterior", i) for i in domains])

    natural = totals(F.lit(1.0))
    if not natural.sum():
        return F.lit(max(1.0, least))
    overlap = sums([F.get("posterior", i) * F.get("posterior", j) for i in domains for j in domains])
    # Differences are weighted by the inverse of the domains' overlap.  The longest safe step is then 1, and
    # the first one meets the targets unless it takes a rate below ``least``.
    weights = np.linalg.pinv(overlap.reshape(len(goal), len(goal)), hermitian=True)
    if total is None:
        wanted, present = weights @ goal, weights @ natural
        total = max([h / g for h, g in zip(natural, goal) if g] + [p / w for p, w in zip(present, wanted) if w > 0])
    steps: list[list[float]] = []
    have = totals(_rate(F.col("posterior"), steps, least)) if least > 1 else natural
    moved = total
    while len(steps) < ROUNDS and moved > TOLERANCE * total and np.abs(have - total * goal).max() > TOLERANCE * total:
        steps.append((weights @ (have - total * goal)).tolist())
        before, have = have, totals(_rate(F.col("posterior"), steps, least))
        moved = np.abs(have - before).max()
    return _rate(F.col("posterior"), steps, least)


def _copies(rate: Column) -> Column:
    """The rate rounded up or down by a hash of the row, so that totals are met and every run agrees."""
    draw = F.pmod(F.xxhash64("doc_id", F.col("tokens")), F.lit(1 << 20)) / (1 << 20)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def mixed(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], total: float | None = None, least: float = 0.0,
    tokens: Column | None = None,
) -> DataFrame:
    """``docs`` without ``text``, but with ``posterior``, ``rate`` and ``copies`` of each document.

    ``docs`` holds the number of ``tokens`` of each text; it is read once, so it may be counted on the way.  An
    expression ``tokens`` takes its place if given, and may make use of ``text`` and ``posterior``.  Columns of
    the names that are added are replaced.  Null and empty texts have no tokens; their rate follows the
    classifier like that of any other.
    """
    spark = prepare(docs.sparkSession)
    docs = docs.drop("posterior", "rate", "copies")
    scored = with_posteriors(docs if tokens is None else docs.withColumn("tokens", F.lit(0.0)), labelled, list(targets))
    scored = (scored if tokens is None else scored.withColumn("tokens", tokens)).drop("text")
    weighted = write_table(spark, scored, "posteriors")
    rated = weighted.withColumn("rate", fit_rates(weighted, targets, total, least))
    return rated.withColumn("copies", _copies(F.col("rate")))


def repeat(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], total: float | None = None, least: float = 0.0,
    tokens: str = "tokens",
) -> DataFrame:
    """``docs`` with every row as often as the mix asks for.

    The column named ``tokens`` holds the number of tokens of each text; it is returned as a double.  Other
    columns may have any name and keep their values.  ``docs`` is read twice, so it should be a written table.
    """
    spark = prepare(docs.sparkSession)
    # Columns with names that the fit uses itself get others meanwhile.
    taken = ("tokens", "posterior", "copies")
    names = {name: "tokens" if name == tokens else f"__own_{name}" if name.lower() in taken else name for name in docs.columns}
    scored = with_posteriors(docs.toDF(*names.values()), labelled, list(targets))
    weighted = write_table(spark, scored.select("tokens", "posterior"), "posteriors")
    rate = fit_rates(weighted, targets, total, least)
    rated = scored.withColumn("copies", _copies(rate))
    repeated = rated.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return repeated.select(*(F.col(inner).alias(name) for name, inner in names.items()))
