"""What text classifiers share: rows to learn from, rows held out, and the table of scores."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, which no classifier learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def training_rows(docs: DataFrame, labels: DataFrame, most_rows: int) -> DataFrame:
    """Columns place, label and text of at most `most_rows` labelled documents, chosen by a hash of their ids.

    `labels` has doc_id and label (0 or 1); null labels and held-out documents are left out. The
    choice is bounded, so it is broadcast and the documents are not shuffled.
    """
    return _with_texts(docs, _usable(labels).orderBy("place", "doc_id").limit(most_rows))


def balanced_rows(docs: DataFrame, labels: DataFrame, most_rows: int) -> tuple[DataFrame, float]:
    """Rows as `training_rows` chooses them, but the rarer label fills up to half of them.

    Also returns what to add to the log odds learnt from these rows, so that they hold for all labelled documents.
    """
    usable = _usable(labels)
    found = {int(r["label"]): r["count"] for r in usable.groupBy("label").count().collect()}
    totals = [found.get(0, 0), found.get(1, 0)]
    taken = [min(total, max(most_rows // 2, most_rows - other)) for total, other in zip(totals, reversed(totals))]
    parts = [usable.filter(F.col("label") == k).orderBy("place", "doc_id").limit(n) for k, n in enumerate(taken)]
    shift = np.log(totals[1] / taken[1]) - np.log(totals[0] / taken[0]) if all(taken) else 0.0
    return _with_texts(docs, parts[0].union(parts[1])), float(shift)


def label_weights(labels: DataFrame) -> list[float]:
    """Weights for labels 0 and 1 with which both count the same in all; 1 each if one of them never occurs."""
    found = {int(r["label"]): r["count"] for r in _usable(labels).groupBy("label").count().collect()}
    return [sum(found.values()) / (2 * found[k]) for k in (0, 1)] if len(found) == 2 else [1.0, 1.0]


def _usable(labels: DataFrame) -> DataFrame:
    usable = labels.filter(F.col("label").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("label").alias("label"))
    return usable.withColumn("place", F.xxhash64("doc_id"))


def _with_texts(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("place", F.col("label").cast("int").alias("label"), "text")


def fitted(rows: DataFrame, fit: Callable[[Iterator[pd.DataFrame]], np.ndarray]) -> np.ndarray:
    """Run `fit` over all `rows`, in the order of place, in one task; it returns a bounded array of weights."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"weights": [fit(batches).astype(np.float32).tobytes()]})

    one = rows.repartition(1).sortWithinPartitions("place").mapInPandas(run, "weights binary")
    found = one.first()
    return np.frombuffer(found[0], np.float32) if found else fit(iter(()))


def scored(docs: DataFrame, score: Callable[[list[str | None]], np.ndarray], threshold: float) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (1 from `threshold` on)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score(batch["text"].tolist())})

    scores = docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, score double")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
