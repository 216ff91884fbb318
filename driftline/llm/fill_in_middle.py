"""Rearranges documents so that a model learns to fill in their middle.

A document is cut at two places into prefix, middle and suffix, and written with a mark before
each part, the middle last. It travels as pieces of a few thousand units, keyed by document and
place in the output. One shuffle brings the pieces of a document into one task in that order, so
that a task reads an output as a stream and never holds more than a piece of it. To restore the
texts, the marks tell each piece's place in the source, and the same task sorts the pieces anew.

Documents whose text holds a mark, and those not chosen, stay as they are ("plain"). A null text
counts as empty, and an empty one is plain. Rows that repeat a doc_id are documents of their own;
a null doc_id is one more id. Columns other than doc_id and text are not read.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.sources.tables import read_table

# White space with the word after it, or white space at the end.
UNIT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
PREFIX, MIDDLE, SUFFIX = 0, 1, 2
MARKS = {PREFIX: b"<P>", SUFFIX: b"<S>", MIDDLE: b"<M>"}
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
UNITS_PER_PIECE = 4096
# Bytes of text that one task sorts.
BYTES_PER_TASK = 128 << 20

_HOLDS_MARK = re.compile("|".join(m.decode() for m in MARKS.values()))
_SECTION_OF = {mark: section for section, mark in MARKS.items()}
_HEAD = (-1, 0)


class Settings(NamedTuple):
    """`rate` per cent of documents are rearranged, `suffix_first` per cent of those with the suffix in front."""

    seed: int = 42
    rate: int = 50
    suffix_first: int = 80


class Head(NamedTuple):
    """What a document's first piece says of it. `n` counts units; lengths are null for plain documents."""

    doc_id: Any
    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None


def plan(doc_id: Any, text: str, settings: Settings) -> tuple[Head, dict[int, tuple[int, int]], array]:
    """A document's head, the range of units in each of its sections, and where each unit begins."""
    edges = array("q", [0])
    edges.extend(m.end() for m in UNIT.finditer(text))
    n = len(edges) - 1
    digest = sha256(f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or h[2] % 100 >= settings.rate or _HOLDS_MARK.search(text):
        return Head(doc_id, n, "plain", None, None), {PREFIX: (0, n)}, edges
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    form = "spm" if h[3] % 100 < settings.suffix_first else "psm"
    return Head(doc_id, n, form, edges[a], edges[b] - edges[a]), {PREFIX: (0, a), MIDDLE: (a, b), SUFFIX: (b, n)}, edges


def pieces_of(doc_id: Any, text: str, settings: Settings) -> Iterator[Head | bytes]:
    """The head of a document, then its output in order; every mark is a piece of its own."""
    head, sections, edges = plan(doc_id, text, settings)
    yield head
    for section in ORDERS.get(head.form, (PREFIX,)):
        if head.form in ORDERS:
            yield MARKS[section]
        first, last = sections[section]
        for k in range(first, last, UNITS_PER_PIECE):
            yield text[edges[k] : edges[min(k + UNITS_PER_PIECE, last)]].encode()


def _task_of(key: tuple) -> int:
    return key[0]


_document = itemgetter(slice(0, 3))


def _documents(items: Iterable[tuple[tuple, Any]]) -> Iterator[tuple[tuple, Head, Iterator[bytes]]]:
    """Split a stream of sorted pieces into documents, each still a stream."""
    for key, own in groupby(items, lambda item: _document(item[0])):
        _, head = next(own)
        yield key, head, (piece for _, piece in own)


def output_pieces(docs: DataFrame, settings: Settings = Settings()) -> RDD:
    """Pieces of all outputs, those of a document together and in order, keyed (task, row, row, (place, 0)).

    The task depends on a row's content alone, so it stays the same when lost work is repeated.
    """

    def cut(rows: Iterable) -> Iterator[tuple[tuple, Head | bytes]]:
        partition = TaskContext.get().partitionId()
        for row, (doc_id, text) in enumerate(rows):
            text = text or ""
            task = zlib.crc32(f"{doc_id} {len(text)}".encode())
            for place, piece in enumerate(pieces_of(doc_id, text, settings), -1):
                yield (task, partition, row, (place, 0)), piece

    # Files do not tell how much text a task would get: copies take next to no room in them.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = docs.select("doc_id", "text").rdd
    tasks = max(rows.getNumPartitions(), size // BYTES_PER_TASK + 1)
    return rows.mapPartitions(cut).repartitionAndSortWithinPartitions(tasks, _task_of)


def source_pieces(outputs: RDD) -> RDD:
    """Turn pieces in the order of outputs back into the order of the source texts, without a shuffle.

    The head of a document comes first, in a pair with the SHA-256 of its output.
    """

    def place(items: Iterable) -> Iterator[tuple[tuple, Any]]:
        for key, head, own in _documents(items):
            digest, section = sha256(), PREFIX
            for k, piece in enumerate(own):
                digest.update(piece)
                if head.form != "plain" and piece in _SECTION_OF:
                    section = _SECTION_OF[piece]
                else:
                    yield (*key, (section, k)), piece
            yield (*key, _HEAD), (head, digest.hexdigest())

    placed = outputs.mapPartitions(place, preservesPartitioning=True)
    # The pieces already lie in their tasks, so this only sorts.
    return placed.repartitionAndSortWithinPartitions(outputs.getNumPartitions(), _task_of)


def _head_columns(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long"


def fill_in_middle(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One row per document with its rearranged text in `output`."""

    def whole(items: Iterable) -> Iterator[tuple]:
        for _, head, own in _documents(items):
            yield *head, b"".join(own).decode()

    rows = output_pieces(docs, settings).mapPartitions(whole)
    return docs.sparkSession.createDataFrame(rows, f"{_head_columns(docs)}, output string", verifySchema=False)


def output_digests(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One row per document with the SHA-256 of its output and of the text restored from that output."""

    def digests(items: Iterable) -> Iterator[tuple]:
        for _, (head, output), own in _documents(items):
            restored = sha256()
            for piece in own:
                restored.update(piece)
            yield *head, output, restored.hexdigest()

    rows = source_pieces(output_pieces(docs, settings)).mapPartitions(digests)
    schema = f"{_head_columns(docs)}, output_sha256 string, restored_sha256 string"
    return docs.sparkSession.createDataFrame(rows, schema, verifySchema=False)


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, with checksums of its output and of its restored text."""
    return output_digests(read_table(spark, data_dir, "documents"))
