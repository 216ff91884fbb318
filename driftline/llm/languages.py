"""Tells the language of a text by how short each language's model can write it.

A model is a tree of byte contexts: how often each byte followed the last 4, 3, 2, 1 and 0 bytes
in texts of its language. A byte is coded in the longest context that is known. Where it never
followed there, an escape is paid for and the next shorter context decides; after the empty
context, a byte costs 8 bits. Counts stay as learnt, so a byte's cost depends on the bytes before
it alone, and each distinct run of 5 bytes is looked up once per batch. The language with the
shortest code wins, of equal ones the first by name.

Models learn from at most `most_rows` whole documents a language. A text that is null or has no
letter gets `und` and score 0, and so does every text if no document names a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.llm.labelled import held_out
from driftline.llm.words import in_pieces
from driftline.sources.tables import read_table

# Bytes that a context may have.
LONGEST = 4
# Documents that the model of one language learns from.
MOST_ROWS = 1500
UNKNOWN = "und"
UNSEEN_BITS = 8.0


def runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of all texts one number: the byte itself below those before it.

    Zero bytes stand before each text. Also returns where each text begins, and the end of the last.
    """
    parts = [(t or "").encode().lower() for t in texts]
    gap = bytes(LONGEST)
    data = np.frombuffer(gap + gap.join(parts), np.uint8).astype(np.uint64)
    n = len(data) - LONGEST
    found = np.zeros(n, np.uint64)
    for back in range(LONGEST + 1):
        found |= data[LONGEST - back : LONGEST - back + n] << np.uint64(8 * back)
    starts = np.cumsum([0, *(len(p) for p in parts)])
    inside = np.ones(n, bool)
    for k, start in enumerate(starts[1:-1]):
        inside[start + LONGEST * k : start + LONGEST * (k + 1)] = False
    return found[inside], starts


def _places(sorted_keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return at, sorted_keys[at] == wanted


class Level(NamedTuple):
    """Costs in bits at one length of context, by sorted runs of bytes."""

    contexts: np.ndarray
    escapes: np.ndarray
    symbols: np.ndarray
    costs: np.ndarray


class ContextTree:
    """One language's frozen counts, from distinct runs of bytes and how often each occurs."""

    def __init__(self, found: np.ndarray, counts: np.ndarray) -> None:
        self.levels = []
        for length in range(LONGEST, -1, -1):
            symbols, of = np.unique(found & np.uint64((1 << 8 * (length + 1)) - 1), return_inverse=True)
            times = np.bincount(of, counts)
            contexts, of, distinct = np.unique(symbols >> np.uint64(8), return_inverse=True, return_counts=True)
            # An escape counts as often as the context had different bytes after it.
            total = np.bincount(of, times) + distinct
            self.levels.append(Level(contexts, np.log2(total / distinct), symbols, np.log2(total[of] / times)))

    def bits(self, wanted: np.ndarray) -> np.ndarray:
        """The code length of the last byte of each run."""
        cost, open_ = np.zeros(len(wanted)), np.arange(len(wanted))
        for length, level in zip(range(LONGEST, -1, -1), self.levels):
            run = wanted[open_] & np.uint64((1 << 8 * (length + 1)) - 1)
            at, coded = _places(level.symbols, run)
            cost[open_[coded]] += level.costs[at[coded]]
            open_, run = open_[~coded], run[~coded]
            at, known = _places(level.contexts, run >> np.uint64(8))
            cost[open_[known]] += level.escapes[at[known]]
        cost[open_] += UNSEEN_BITS
        return cost


def learn_languages(docs: DataFrame, most_rows: int = MOST_ROWS) -> dict[str, ContextTree]:
    """A context tree per value of `lang`, from documents that are not held out."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    usable = docs.select("doc_id", "lang").filter(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).distinct()
    chosen = usable.withColumn("rank", rank).filter(F.col("rank") <= most_rows).drop("rank")
    texts = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                for piece in in_pieces(own["text"]):
                    found, counts = np.unique(runs(own["text"].iloc[piece].tolist())[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "run": found.astype(np.int64), "n": counts})

    counted = texts.select("lang", "text").mapInPandas(count, "lang string, run long, n long")
    table = counted.groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas()
    return {lang: ContextTree(own["run"].to_numpy(np.uint64), own["n"].to_numpy()) for lang, own in table.groupby("lang")}


def predict_languages(docs: DataFrame, models: dict[str, ContextTree]) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score, the share of belief in that language."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = sorted(models)
    shared = docs.sparkSession.sparkContext.broadcast([models[name] for name in names])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best, score = np.full(len(batch), -1), np.zeros(len(batch))
            for piece in in_pieces(batch["text"]) if names else ():
                found, starts = runs(batch["text"].iloc[piece].tolist())
                distinct, of = np.unique(found, return_inverse=True)
                bits = np.zeros((len(names), len(starts) - 1))
                for k, tree in enumerate(shared.value):
                    sums = np.concatenate([[0], np.cumsum(tree.bits(distinct)[of])])
                    bits[k] = np.diff(sums[starts])
                bits -= bits.min(axis=0)
                best[piece], score[piece] = bits.argmin(axis=0), 1 / np.exp2(-bits).sum(axis=0)
            known = (best >= 0) & batch["lettered"].to_numpy(bool)
            langs = [names[k] if ok else UNKNOWN for k, ok in zip(best, known)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": langs, "score": np.where(known, score, 0.0)})

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    found = docs.select("doc_id", "text", lettered).mapInPandas(run, f"doc_id {kind}, lang_pred string, score double")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, and how sure that is."""
    docs = read_table(spark, data_dir, "documents")
    return predict_languages(docs, learn_languages(docs))
