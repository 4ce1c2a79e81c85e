"""Quality scores from a factorisation machine over words, structure statistics and length.

The pairwise interactions of all features are scored in linear time: half the difference between the
squared sum and the sum of squares of each factor.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrate.llm.pretokens import Memo
from clickrate.session import prepare

BUCKETS = 256
FACTORS = 8

_bucket = Memo(lambda word: zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS)
_kinds = Memo(lambda c: (c.isupper(), c.isalpha(), c.isdigit(), c.isspace(), c == "\n", not (c.isalnum() or c.isspace())), limit=100_000)


def features(text: str) -> np.ndarray:
    """Hashed word frequencies of unit length, then shares of kinds of characters and lengths."""
    words = text.split()
    vector = np.zeros(BUCKETS + 11, np.float32)
    if not words:
        return vector
    hashed = np.bincount(np.fromiter(map(_bucket.__getitem__, words), np.int64, len(words)), minlength=BUCKETS)
    vector[:BUCKETS] = hashed / np.linalg.norm(hashed)
    characters = Counter(text)
    kinds = np.array([_kinds[c] for c in characters], np.float64)
    upper, alpha, digit, space, line, symbol = np.array(list(characters.values()), np.float64) @ kinds / len(text)
    distinct = len(set(words)) / len(words)
    vector[BUCKETS:] = (
        1, upper, alpha, digit * 5, space, line * 10, symbol * 5, distinct,
        len(text) / len(words) / 10, np.log1p(len(text)) / 10, max(characters.values()) / len(text),
    )
    return vector


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.factors) ** 2 - x**2 @ self.factors**2).sum(axis=1) / 2
        return self.bias + x @ self.weights + pairs

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(x), -30, 30)))


def fit_machine(x: np.ndarray, y: np.ndarray, epochs: int = 30, batch: int = 256, rate: float = 0.01, decay: float = 1e-5) -> FactorisationMachine:
    """Logistic loss, minimised by Adam over shuffled batches with a fixed seed."""
    random = np.random.default_rng(0)
    width = x.shape[1]
    theta = np.concatenate([np.zeros((width + 1, 1)), random.normal(0, 0.05, (width + 1, FACTORS))], axis=1).astype(np.float32)
    theta[-1, 1:] = 0
    share = np.clip(y.mean(), 0.01, 0.99)
    theta[-1, 0] = np.log(share / (1 - share))
    first, second, step = np.zeros_like(theta), np.zeros_like(theta), 0
    for _ in range(epochs):
        order = random.permutation(len(x))
        for start in range(0, len(x), batch):
            rows = order[start : start + batch]
            a, step = x[rows], step + 1
            machine = FactorisationMachine(theta[-1, 0], theta[:-1, 0], theta[:-1, 1:])
            error = ((machine.probability(a) - y[rows]) / len(rows)).astype(np.float32)
            gradient = decay * theta
            gradient[-1, 0] += error.sum()
            gradient[:-1, 0] += error @ a
            gradient[:-1, 1:] += a.T @ (error[:, None] * (a @ machine.factors)) - (error @ a**2)[:, None] * machine.factors
            first = 0.9 * first + 0.1 * gradient
            second = 0.999 * second + 0.001 * gradient**2
            theta = theta - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(float(theta[-1, 0]), theta[:-1, 0].copy(), theta[:-1, 1:].copy())


def fit(sample: DataFrame) -> FactorisationMachine:
    """Fit on rows ``text, label``.  Without rows of both labels the score is the share of ones."""
    prepare(sample.sparkSession)
    packed = F.pandas_udf(lambda texts: texts.map(lambda t: features(t).tobytes()), "binary")
    rows = sample.select("label", packed("text").alias("features")).toPandas()
    y = rows["label"].to_numpy(np.float32)
    x = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(len(rows), BUCKETS + 11)
    if len(y) == 0 or y.min() == y.max():
        return FactorisationMachine(float(5 * (2 * y.mean() - 1)) if len(y) else 0.0, np.zeros(x.shape[1]), np.zeros((x.shape[1], FACTORS)))
    return fit_machine(x, y)


def score(docs: DataFrame, machine: FactorisationMachine, text: str = "text", column: str = "score") -> DataFrame:
    """Add the probability that each whole text is of good quality; null counts as empty."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype="float64")
        return pd.Series(machine.probability(np.stack([features(t) for t in texts])).astype("float64"))

    return docs.withColumn(column, scored(F.coalesce(F.col(text), F.lit(""))))
