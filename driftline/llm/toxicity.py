"""Scores toxicity with averaged subword embeddings under a linear softmax.

A word is the bag of its pieces of 3 to 6 bytes, marked where they begin or end the word, and
the word itself. Misspellings and inflections share most pieces with the words they come from.
Embeddings and softmax are trained together in numpy. As both are linear, scoring needs only one
number per piece: how far it moves the odds. Null and empty texts get the score of the bias.

A piece weighs as much as its count of toxic examples lies from chance, in standard errors
beyond the first. A piece in a few toxic examples alone thus has a say, and one that is only rare
has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm.labelled import balanced_rows, fitted, scored, sigmoid
from driftline.llm.words import Words, in_pieces, letter_words, mix
from driftline.sources.tables import read_table

BITS = 20
DIMENSIONS = 8
SIZES = range(3, 7)
# Labelled documents that the model learns from, and passes over them.
MOST_ROWS = 8_000
EPOCHS = 5
RATE = 6.0
# Pieces without a say that every text is filled up with, so that a few words alone decide little.
NEUTRAL = 300
THRESHOLD = 0.7

_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_pieces(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of the distinct words: piece numbers, the distinct word of each, and each word's distinct word."""
    distinct, first, of = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, ends = words.starts[first], words.ends[first]
    lengths = ends - starts
    owner = np.repeat(np.arange(len(distinct)), lengths)
    at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + starts[owner]
    found, owners = [distinct], [np.arange(len(distinct))]
    data = words.data.astype(np.uint64)
    for size in SIZES:
        inside = at + size <= ends[owner]
        own, places = owner[inside], at[inside]
        value = (places == starts[own]).astype(np.uint64) * np.uint64(2) + (places + size == ends[own]) + np.uint64(4 * size)
        for k in range(size):
            value = value * _BASE + data[places + k]
        found.append(mix(value))
        owners.append(own)
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners), of


def bags(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct pieces and their shares among all its pieces."""
    for piece in in_pieces(texts):
        words = letter_words()(texts[piece])
        pieces, owners, of = word_pieces(words)
        pieces = pieces[np.argsort(owners, kind="stable")]
        sizes = np.bincount(owners)
        firsts = np.cumsum(sizes) - sizes
        for own, weights in _weighted_words(words, of):
            lengths = sizes[own]
            places = np.arange(lengths.sum()) + np.repeat(firsts[own] - np.cumsum(lengths) + lengths, lengths)
            at, of_place = np.unique(pieces[places], return_inverse=True)
            totals = np.bincount(of_place, weights=np.repeat(weights, lengths), minlength=len(at))
            yield at.astype(np.int32), (totals / (totals.sum() + NEUTRAL)).astype(np.float32)


def _weighted_words(words: Words, of: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct words and their weights: a word said n times weighs as much as the root of n words."""
    for a, b in zip(words.offsets[:-1], words.offsets[1:]):
        own, times = np.unique(of[a:b], return_counts=True)
        yield own, np.sqrt(times)


def leanings(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """How many standard errors beyond the first each piece's count of toxic examples lies from chance.

    The added variance damps rare pieces.
    """
    counts = np.zeros((2, 1 << BITS))
    for at, _, label in examples:
        counts[label, at] += 1
    toxic = sum(label for _, _, label in examples) / max(1, len(examples))
    total = counts.sum(axis=0)
    errors = np.abs(counts[1] - total * toxic) / np.sqrt(total * toxic * (1 - toxic) + 1)
    return np.maximum(errors - 1, 0).astype(np.float32)


def train(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Learn embeddings and softmax together; returns each piece's pull on the odds, and the bias."""
    chance = np.random.default_rng(5)
    weights = leanings(examples)
    examples = [(at, shares * weights[at], label) for at, shares, label in examples]
    # Pieces that no example holds keep a zero vector and no say.
    vectors = np.zeros((1 << BITS, DIMENSIONS), np.float32)
    softmax = chance.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    # Squared gradients so far: rare pieces, which carry most of the signal, take larger steps.
    seen = np.full(1 << BITS, 1e-8, np.float32)
    seen_softmax = np.full_like(softmax, 1e-4)
    for _ in range(EPOCHS):
        for k in chance.permutation(len(examples)):
            at, shares, label = examples[k]
            mean = shares @ vectors[at]
            odds = mean @ softmax + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[label] -= 1
            back = softmax @ error
            seen[at] += shares**2 * (back @ back)
            vectors[at] -= RATE * (shares / np.sqrt(seen[at]))[:, None] * back
            step = np.outer(mean, error)
            seen_softmax += step**2
            softmax -= 0.1 * step / np.sqrt(seen_softmax)
            bias -= 0.02 * error
    return np.append(weights * (vectors @ (softmax[:, 1] - softmax[:, 0])), bias[1] - bias[0])


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS) -> np.ndarray:
    def fit(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        return train([(*bag, label) for batch in batches for label, bag in zip(batch["label"], bags(batch["text"].tolist()))])

    rows, shift = balanced_rows(docs, labels, most_rows)
    pulls = fitted(rows, fit).copy()
    pulls[-1] += shift
    return pulls


def odds(texts: list[str | None], pulls: np.ndarray) -> np.ndarray:
    words = letter_words()(texts)
    pieces, owners, of = word_pieces(words)
    sums, counts = np.bincount(owners, weights=pulls[pieces]), np.bincount(owners)
    means = [w @ sums[own] / (w @ counts[own] + NEUTRAL) for own, w in _weighted_words(words, of)]
    return np.array(means) + pulls[-1]


def score_toxicity(docs: DataFrame, pulls: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(pulls)

    def score(texts: list[str | None]) -> np.ndarray:
        return sigmoid(np.concatenate([odds(texts[piece], shared.value) for piece in in_pieces(texts)]))

    return scored(docs, score, threshold)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return score_toxicity(docs, fit_toxicity(docs, labels))
