"""Scores document quality by logistic regression over hashed word n-grams.

Features are single words, runs of punctuation, and pairs of neighbours, hashed into a fixed
number of weights and scaled to unit length per document. A word right after itself makes one
feature whatever the word is. Weights are learnt in one pass with follow-the-regularised-leader
updates, which keep rare features at zero. The rarer label weighs more, so that both count the same
and a score of 0.5 parts them. A score is one sparse dot product over the whole
text; null and empty texts get the score of the bias alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm.labelled import fitted, label_weights, scored, sigmoid, training_rows
from driftline.llm.words import hashed_runs, in_pieces, words_and_marks
from driftline.sources.tables import read_table

BITS = 18
# Labelled documents that the model learns from.
MOST_ROWS = 20_000
THRESHOLD = 0.5
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01

_BIAS = 0
_REPEAT = 1


def features(texts: list[str | None], bits: int = BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the distinct feature numbers and their values."""
    words = words_and_marks()(texts)
    shift = np.uint64(64 - bits)
    single, pairs = words.hashes >> shift, hashed_runs(words.hashes, 2) >> shift
    pairs[:-1][words.hashes[1:] == words.hashes[:-1]] = _REPEAT
    for a, b in zip(words.offsets[:-1], words.offsets[1:]):
        found, counts = np.unique(np.concatenate([single[a:b], pairs[a : max(a, b - 1)]]), return_counts=True)
        values = np.log1p(counts)
        values /= max(np.sqrt(values @ values), 1e-9)
        yield np.append(found, np.uint64(_BIAS)).astype(np.int64), np.append(values, 1.0)


class FollowTheLeader:
    """Logistic regression with per-weight learning rates and an L1 penalty, one example at a time."""

    def __init__(self, size: int) -> None:
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, at: np.ndarray, values: np.ndarray, label: int, weight: float = 1.0) -> None:
        weights = self.weights(at)
        gradient = weight * (sigmoid(weights @ values) - label) * values
        n = self.n[at]
        grown = n + gradient * gradient
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(n)) / ALPHA * weights
        self.n[at] = grown


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS) -> np.ndarray:
    label_weight = label_weights(labels)

    def fit(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        model = FollowTheLeader(1 << BITS)
        for batch in batches:
            for piece in in_pieces(batch["text"]):
                rows = batch.iloc[piece]
                for label, (at, values) in zip(rows["label"], features(rows["text"].tolist())):
                    model.learn(at, values, label, label_weight[label])
        return model.weights()

    return fitted(training_rows(docs, labels, most_rows), fit)


def score_quality(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(texts: list[str | None]) -> np.ndarray:
        found = [shared.value[at] @ values for piece in in_pieces(texts) for at, values in features(texts[piece])]
        return sigmoid(np.array(found, float))

    return scored(docs, score, threshold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, fit_quality(docs, labels))
