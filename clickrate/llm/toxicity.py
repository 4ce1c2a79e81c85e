"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: the risk on clean text is estimated as the risk of unlabelled
text minus the share of it that toxic text causes, given the class prior.  Where that estimate falls below
zero the model has begun to fit single examples, and the step goes the other way.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrate.llm.pretokens import drop_earlier_tables
from clickrate.session import prepare
from clickrate.sources.store import write_table

WORD = re.compile(r"[^\W\d_]+")
VOCABULARY = 512
THRESHOLD = 0.3


def distinct_words(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


@dataclass
class WordModel:
    """A logistic model over the presence of words."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        known = self.weights.keys() & distinct_words(text)
        return float(1 / (1 + np.exp(-self.bias - sum(map(self.weights.__getitem__, sorted(known))))))


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1000, rate: float = 0.05, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk with logistic loss (Adam, full batches)."""
    x = np.vstack([positive, unlabelled]).astype(np.float32)
    is_positive = np.arange(len(x)) < len(positive)
    share = np.where(is_positive, prior / max(1, len(positive)), 1 / max(1, len(unlabelled)))
    theta = np.zeros(x.shape[1] + 1)
    theta[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = x @ theta[:-1].astype(np.float32) + theta[-1]
        p = 1 / (1 + np.exp(-z))
        clean_loss = np.logaddexp(0, z) * share * np.where(is_positive, -1, 1)
        clean_slope = p * share * np.where(is_positive, -1, 1)
        toxic_slope = np.where(is_positive, (p - 1) * share, 0)
        slope = toxic_slope + clean_slope if clean_loss.sum() >= 0 else -clean_slope
        gradient = np.append(slope.astype(np.float32) @ x, slope.sum()) + decay * theta
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def toxic_share(toxic: np.ndarray, unlabelled: np.ndarray) -> float:
    """An estimate of the share of toxic texts among the unlabelled ones, from the presence of words in both.

    A word's share of all texts is at least its share of toxic texts times the share that is toxic.  The
    least ratio of the two is thus an upper bound, and close where a word hardly occurs in clean text.
    Counts are moved by their standard error, so that rare words don't decide.
    """
    seen, found = toxic.sum(0, dtype=float), unlabelled.sum(0, dtype=float)
    sure = np.maximum(seen - np.sqrt(seen), 0) / len(toxic)
    most = (found + np.sqrt(found) + 1) / max(1, len(unlabelled))
    return float(min([1.0, *(most[sure > 0] / sure[sure > 0])]))


def fit(sample: DataFrame, unlabelled: DataFrame | None = None, prior: float | None = None, vocabulary: int = VOCABULARY) -> WordModel:
    """Fit on rows ``text, label``: rows labelled 1 are the toxic examples.

    If the sample has clean rows too, all its rows serve as the unlabelled text.  A sample of confirmed toxic
    rows alone says nothing about other texts; these then come from ``unlabelled``.  ``prior`` is the share of
    toxic texts in the unlabelled text: by default the share of ones in the sample, or else an estimate.
    The vocabulary holds the words whose frequency among toxic examples differs most from that among all
    rows.  Without toxic examples every text scores close to 0.
    """
    spark = prepare(sample.sparkSession)
    words_of = F.pandas_udf(lambda texts: texts.map(lambda t: sorted(distinct_words(t))), "array<string>")
    rows = write_table(spark, sample.select("label", words_of("text").alias("words")), "toxicity-sample")
    n, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not toxic:
        return WordModel({}, -5.0)
    confirmed_only = toxic == n
    if confirmed_only:
        if unlabelled is None:
            raise ValueError("a sample without clean rows needs unlabelled texts beside it")
        others = unlabelled.select(F.lit(0).alias("label"), words_of("text").alias("words"))
        rows = rows.unionByName(write_table(spark, others, "toxicity-unlabelled"))
        n = rows.count()
    counts = rows.select("label", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all")
    )
    expected = F.col("all") * (toxic / n)
    surprise = F.abs(F.col("toxic") - expected) / F.sqrt(expected + 1)
    chosen = [r.word for r in counts.orderBy(surprise.desc(), "word").limit(vocabulary).select("word").collect()]
    place = {word: i for i, word in enumerate(chosen)}
    placed = F.pandas_udf(lambda lists: lists.map(lambda ws: [place[w] for w in ws if w in place]), "array<int>")
    found = rows.select("label", placed("words").alias("present")).toPandas()
    x = np.zeros((len(found), len(chosen)), np.float32)
    for row, places in enumerate(found["present"]):
        x[row, np.asarray(places, int)] = 1
    examples, texts = x[found["label"] == 1], x[found["label"] == 0] if confirmed_only else x
    if prior is None:
        prior = toxic_share(examples, texts) if confirmed_only else toxic / n
    # An estimated share is less certain, so single words count for less.
    weights, bias = fit_non_negative(examples, texts, min(prior, 0.99), decay=1e-4 if confirmed_only else 1e-5)
    return WordModel(dict(zip(chosen, weights.tolist())), bias)


def score(docs: DataFrame, model: WordModel, text: str = "text", column: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic; null counts as empty."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        drop_earlier_tables()
        return texts.map(model.score).astype("float64")

    return docs.withColumn(column, scored(F.coalesce(F.col(text), F.lit(""))))
