"""Removes lines that nearly repeat a line elsewhere in the corpus, keeping the first of each group.

Lines are compared by their sets of character runs, after lower-casing A-Z. Bands of minwise
values bring similar lines together: 12 bands of 4 values miss a pair with a similarity of 0.8
once in 500 times. Likely groups are confirmed by exact Jaccard similarity and joined by
distributed union-find; the line with the smallest document id and line number stays.

Blank lines are no lines: they never count and always stay. A line shorter than a run is one
run. A document whose lines all go keeps its row, with an empty text; a null text stays null.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm.components import stored
from driftline.llm.minwise import candidate_groups, confirmed_groups, signatures, whole_groups
from driftline.llm.words import in_pieces, mix
from driftline.sources.tables import read_table
from driftline.storage import checkpoint_root

SIMILARITY = 0.8
RUN = 5
# Bands of four places: 8 bytes of a signature each.
BANDS = 12
# Characters hashed at once: temporary arrays of this size stay in the processor's cache.
PIECE_CHARACTERS = 150_000
# Shared band hashes that are stored in one row, which takes a fifth of the disk that single rows take.
PAIRS_IN_ROW = 10_000

_BASE = np.uint64(0x9E3779B97F4A7C15)


class Lines(NamedTuple):
    """Lines that are not blank: text and line numbers from 0, hashed runs one after another."""

    texts: np.ndarray
    numbers: np.ndarray
    elements: np.ndarray
    starts: np.ndarray


def split_lines(texts: list[str | None], run: int = RUN) -> Lines:
    """Cut texts at line feeds and hash every run of `run` characters within each line."""
    data = np.frombuffer("\n".join([*(t or "" for t in texts), ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    last_lines = np.searchsorted(ends, np.cumsum([len(t or "") + 1 for t in texts]) - 1)
    of_text = np.searchsorted(last_lines, np.arange(len(ends)))
    numbers = np.arange(len(ends)) - np.concatenate([[0], last_lines[:-1] + 1])[of_text]
    visible = np.concatenate([[0], np.cumsum((data > 32) & (data != 0xA0))])
    filled = visible[ends] > visible[starts]
    starts, ends = starts[filled], ends[filled]

    data = data.astype(np.uint64) + np.uint64(32) * ((data >= 65) & (data <= 90))
    hashes = np.zeros(len(data), np.uint64)
    for k in range(run):
        hashes *= _BASE
        hashes[: len(data) - k] += data[k:]
    hashes = mix(hashes)
    # A short line's only run ends at its line feed, and what follows must not count.
    for a, b in zip(starts[ends - starts < run].tolist(), ends[ends - starts < run].tolist()):
        value = 0
        for c in data[a:b].tolist():
            value = (value * int(_BASE) + c + 1) % 2**64
        hashes[a] = value
    counts = np.maximum(ends - starts - run + 1, 1)
    firsts = np.cumsum(counts) - counts
    places = np.repeat(starts - firsts, counts) + np.arange(counts.sum())
    return Lines(of_text[filled], numbers[filled], hashes[places], firsts)


def _line_ids(lines: Lines) -> np.ndarray:
    """One 64-bit hash of each whole line."""
    if not len(lines.starts):
        return np.zeros(0, np.int64)
    counts = np.diff(lines.starts, append=len(lines.elements))
    places = np.arange(len(lines.elements)) - np.repeat(lines.starts, counts)
    sums = np.add.reduceat(lines.elements * (2 * places.astype(np.uint64) + np.uint64(1)), lines.starts)
    return mix(sums + counts.astype(np.uint64)).view(np.int64)


def _bands(signed: list[bytes]) -> np.ndarray:
    """A row of band hashes per signature: lines with the same hash agree at all places of that band."""
    bands = np.frombuffer(b"".join(signed), "<u8").reshape(-1, BANDS)
    return mix(bands ^ mix(np.arange(1, BANDS + 1, dtype=np.uint64)))


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of `values`, one binary value from each cut to the next."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _describe(docs: DataFrame) -> DataFrame:
    """Numbers, ids and signatures of the lines of each document, in one row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in in_pieces((t.as_py() for t in batch["text"]), PIECE_CHARACTERS):
                part = batch.slice(piece.start, piece.stop - piece.start)
                lines = split_lines(part["text"].to_pylist())
                cuts = pa.array(np.searchsorted(lines.texts, np.arange(len(part) + 1)), pa.int32())
                signed = signatures(lines.elements, lines.starts) if len(lines.starts) else []
                columns = [pa.array(lines.numbers, pa.int64()), pa.array(_line_ids(lines)), pa.array(signed, pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *[pa.ListArray.from_arrays(cuts, c) for c in columns]], ["doc_id", "lines", "ids", "signatures"]
                )

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, lines array<long>, ids array<long>, signatures array<binary>"
    )


def _shared_bands(described: DataFrame) -> DataFrame:
    """Columns nodes and ids, two lists: band hashes that different lines share, and the ids of these lines.

    Hardly any band hash occurs twice, so they travel packed: one row holds all hashes of a batch
    that fall into one range. Ten bits of a hash name the range and 32 more tell hashes apart;
    lines that meet by chance are told apart later.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, firsts = np.unique(batch["ids"].flatten().to_numpy(), return_index=True)
            nodes = _bands(batch["signatures"].flatten().take(pa.array(firsts)).to_pylist()).ravel() >> np.uint64(22)
            order = np.argsort(nodes)
            nodes, ids = nodes[order], np.repeat(ids, BANDS)[order]
            ranges, starts = np.unique(nodes >> np.uint64(32), return_index=True)
            cuts = np.append(starts, len(nodes))
            columns = [pa.array(ranges.astype(np.int64)), _binary(nodes.astype(np.uint32), cuts), _binary(ids, cuts)]
            yield pa.RecordBatch.from_arrays(columns, ["range", "nodes", "ids"])

    def share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "range"):
            for number, same in rows.groupby("range"):
                nodes = np.frombuffer(b"".join(same["nodes"]), np.uint32)
                ids = np.frombuffer(b"".join(same["ids"]), np.int64)
                order = np.argsort(nodes)
                nodes, ids = nodes[order], ids[order]
                equal = np.concatenate([[False], nodes[1:] == nodes[:-1], [False]])
                several = equal[1:] | equal[:-1]
                found = pd.DataFrame({"node": nodes[several].astype(np.int64) + (number << 32), "id": ids[several]}).drop_duplicates()
                found = found[found.duplicated("node", keep=False)]
                for k in range(0, len(found), PAIRS_IN_ROW):
                    part = found.iloc[k : k + PAIRS_IN_ROW]
                    yield pd.DataFrame({"nodes": [part["node"].to_numpy()], "ids": [part["id"].to_numpy()]})

    packed = described.select("ids", "signatures").mapInArrow(deal, "range long, nodes binary, ids binary")
    return packed.repartition("range").sortWithinPartitions("range").mapInPandas(share, "nodes array<long>, ids array<long>")


def _line_sets(texts: list[str]) -> list[np.ndarray]:
    sets = []
    for piece in in_pieces(texts, PIECE_CHARACTERS):
        lines = split_lines(texts[piece])
        sets += [np.unique(s) for s in np.split(lines.elements, lines.starts[1:])]
    return sets


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Columns doc_id and line (from 0) of every line that nearly repeats an earlier one."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    place = F.struct("doc_id", "line")
    described = _describe(docs).checkpoint()
    nodes = stored(_shared_bands(described)).select(F.explode(F.arrays_zip("nodes", "ids")).alias("l"))
    nodes = nodes.select(F.col("l.nodes").alias("node"), F.col("l.ids").alias("id"))
    lines = described.select("doc_id", F.explode(F.arrays_zip("lines", "ids", "signatures")).alias("l"))
    lines = lines.select("doc_id", F.col("l.lines").alias("line"), F.col("l.ids").alias("id"), F.col("l.signatures").alias("signature"))
    distinct = lines.groupBy("id").agg(F.min(place).alias("place"), F.count("*").alias("n"), F.first("signature").alias("signature"))
    # All other lines stand alone, and stay.
    shared = nodes.select("id", F.lit(True).alias("shared")).distinct()
    distinct = stored(distinct.join(shared, "id", "left").filter("shared or n > 1").select("id", "place", "signature"))
    # From here on only the places of all lines are needed: their signatures, which are much larger, can go.
    described = stored(described.select("doc_id", F.arrays_zip("lines", "ids").alias("lines")))
    del lines
    groups = candidate_groups(distinct.select("id", "signature"), nodes, similarity)
    del nodes, shared

    wanted = distinct.join(groups.select("id"), "id").select("place.doc_id", F.struct("place.line", "id").alias("line"))
    wanted = wanted.groupBy("doc_id").agg(F.collect_list("line").alias("lines"))
    rows = docs.join(wanted, "doc_id").select(F.split("text", "\n").alias("all"), F.explode("lines").alias("l"))
    rows = rows.select("l.id", F.get("all", F.col("l.line").cast("int")).alias("text"))
    rows = rows.withColumn("size", F.greatest(F.length("text") - (RUN - 1), F.lit(1)))
    linked = confirmed_groups(rows, groups, _line_sets, similarity)

    grouped = distinct.join(linked, "id", "left").select("id", "place", F.coalesce("component", "id").alias("component"))
    firsts = grouped.groupBy("component").agg(F.min("place").alias("first"))
    stays = grouped.join(firsts, "component").select("id", "first")
    lines = described.select("doc_id", F.explode("lines").alias("l")).select("doc_id", F.col("l.lines").alias("line"), F.col("l.ids").alias("id"))
    return stored(lines.join(stays, "id").filter(place != F.col("first")).select("doc_id", "line"))


def without_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """`docs` with shortened texts and the column n_removed, which replaces one of that name; all others stay."""
    gone = repeated_lines(docs, similarity).groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_gone"))
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda _, k: ~F.array_contains("_gone", k.cast("long")))
    empty = F.forall(left, lambda x: ~F.rlike(x, F.lit(r"[^\x00-\x20\xA0]")))
    return (
        docs.join(gone, docs["doc_id"] == gone["_doc"], "left")
        .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).when(empty, "").otherwise(F.array_join(left, "\n")))
        .withColumn("n_removed", F.coalesce(F.size("_gone"), F.lit(0)).cast("long"))
        .drop("_doc", "_gone")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that nearly repeat earlier ones, and how many went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs)
