"""Finds benchmark passages inside training documents, and removes the passages or the documents.

Each benchmark item is cut into windows of consecutive words. The windows are broadcast as a
hash set, every window of every document is looked up in it, and hits are confirmed on the
words themselves. Words are runs of ASCII letters and digits and of all non-ASCII characters,
after lower-casing A-Z. An item with fewer words than a window is one window of its own length.

Null and empty texts have no words, in documents and in items. Repeated items and items with a
null id still mark the words they hit; only ids that are not null are listed, each once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm.words import hashed_runs, in_pieces, letter_words
from driftline.sources.tables import read_table

WINDOW = 10
# Benchmark characters per broadcast; a larger benchmark is scanned for in several rounds.
BROADCAST_CHARS = 50_000_000

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FILTER_BITS = 22


def split_words(text: str | None) -> list[bytes]:
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


class BenchmarkWindows:
    """All windows of some items: by length a bit filter and the hashes, and the exact words."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int) -> None:
        self.hasher = letter_words()
        self.items_of: dict[tuple[bytes, ...], set[str | None]] = {}
        self.filters: dict[int, np.ndarray] = {}
        known: dict[int, list[np.ndarray]] = {}
        hashes, offsets = self.hasher([text for _, text in items])[:2]
        runs: dict[int, np.ndarray] = {}
        for (item_id, text), first, end in zip(items, offsets[:-1], offsets[1:]):
            words = split_words(text)
            if not words:
                continue
            size = min(window, len(words))
            if size not in runs:
                runs[size] = hashed_runs(hashes, size)
                self.filters[size] = np.zeros(1 << _FILTER_BITS, bool)
            own = runs[size][first : end - size + 1]
            self.filters[size][self._slots(own)] = True
            known.setdefault(size, []).append(own)
            for k in range(len(words) - size + 1):
                self.items_of.setdefault(tuple(words[k : k + size]), set()).add(item_id)
        self.known = {size: np.concatenate(parts) for size, parts in known.items()}

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - _FILTER_BITS)

    def scan(self, texts: list[str | None]) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """For each text: its number of words, the word spans that are hit, and the items found."""
        words = self.hasher(texts)
        ends = words.offsets[1:]
        candidates: dict[int, list[tuple[int, int]]] = {}
        for size, seen in self.filters.items():
            runs = hashed_runs(words.hashes, size)
            positions = np.flatnonzero(seen[self._slots(runs)])
            positions = positions[np.isin(runs[positions], self.known[size])]
            texts_of = np.searchsorted(ends, positions, side="right")
            whole = positions + size <= ends[texts_of]
            for k, p in zip(texts_of[whole].tolist(), positions[whole].tolist()):
                candidates.setdefault(k, []).append((p - int(words.offsets[k]), size))
        for k, n_words in enumerate(np.diff(words.offsets).tolist()):
            spans, found = [], set()
            if k in candidates:
                own = split_words(texts[k])
                for p, size in candidates[k]:
                    if items := self.items_of.get(tuple(own[p : p + size])):
                        spans.append((p, p + size))
                        found |= items
            yield n_words, joined_spans(spans), found - {None}


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, text, n_words, spans (word positions, end excluded), items."""
    spark = docs.sparkSession
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    rounds = -(-chars // BROADCAST_CHARS) or 1
    docs = docs.select("doc_id", "text")
    for k in range(rounds):
        part = benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(rounds)) == k)
        items = spark.sparkContext.broadcast([tuple(r) for r in part.collect()])
        docs = _scan(docs, items, window, first=k == 0)
    return docs


def _scan(docs: DataFrame, items, window: int, first: bool) -> DataFrame:
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows = BenchmarkWindows(items.value, window)
        for batch in batches:
            for piece in in_pieces(batch["text"]):
                rows = batch.iloc[piece]
                found = list(windows.scan(rows["text"].tolist()))
                if first:
                    spans, ids = [f[1] for f in found], [sorted(f[2]) for f in found]
                else:
                    before = [[(s["start"], s["end"]) for s in x] for x in rows["spans"]]
                    spans = [joined_spans(a + f[1]) for a, f in zip(before, found)]
                    ids = [sorted({*a, *f[2]}) for a, f in zip(rows["items"], found)]
                yield pd.DataFrame(
                    {
                        "doc_id": rows["doc_id"],
                        "text": rows["text"],
                        "n_words": [f[0] for f in found],
                        "spans": [[{"start": a, "end": b} for a, b in s] for s in spans],
                        "items": ids,
                    }
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(
        scan, f"doc_id {kind}, text string, n_words long, spans array<struct<start:long,end:long>>, items array<string>"
    )


def without_passages(found: DataFrame) -> DataFrame:
    """The documents of `find_passages` with every hit word cut out of their texts."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, [(s["start"], s["end"]) for s in x]) for t, x in zip(texts, spans)], dtype=object)

    return found.withColumn("text", F.when(F.size("spans") > 0, cut("text", "spans")).otherwise(F.col("text")))


def _cut(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    if not spans:
        return text
    data = text.encode("utf-8", "surrogatepass")
    words = [m.span() for m in _WORD.finditer(data.lower())]
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at : words[start][0]])
        at = words[end - 1][1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def without_contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The ids of the documents that hold no window of any item."""
    return find_passages(docs, benchmark, window).filter(F.size("spans") == 0).select("doc_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
