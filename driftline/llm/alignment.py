"""Aligns the tokens that two tokenizers make of the same texts.

Equal texts are brought together first, so each distinct text is tokenised and aligned once,
however many documents hold it. Where tokens of both tokenizers end, the text is cut into groups;
tokens whose bytes overlap are linked. How often two ids are linked is counted over the whole
corpus, each text as often as it occurs, and every document's links are then weighed by these
counts.

Both tokenizers cut before a space that follows a visible character. Between such cuts, the same
chunk of text gives the same tokens everywhere, so a worker aligns each distinct chunk once.

Texts that are null or empty, and those that a tokenizer does not give back byte by byte, have no
tokens: their measures are 0 and their groups are an empty text. Rows that repeat a doc_id each
get a row. Columns other than doc_id and text are not read.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, compress, count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm.words import in_pieces
from driftline.sources.tables import read_table
from driftline.storage import new_run_dir

# From one cut to the next: no cut lies before a space that follows white space, or before other white space.
CHUNK = re.compile(r"\s*\S+(?:(?! )\s+\S+)*(?:(?! )\s+\Z)?|\s+")
# Chunks whose alignment a worker remembers.
MOST_CHUNKS = 300_000
# Linked id pairs up to which their counts are broadcast, at 17 bytes a pair; more are joined.
MOST_BROADCAST_PAIRS = 4_000_000

MEASURES = ("n_a", "n_b", "n_groups", "n_links")
_B_BITS = 32
# The place of chunks that a tokenizer does not give back byte by byte.
_CHANGED = -1

_aligners: dict[tuple[str, str], Aligner] = {}


class Tokens(NamedTuple):
    """The ids of many chunks in a row: those of chunk k from `offsets[k]` to `offsets[k + 1]`, each with its last byte's end."""

    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, ids: list[list[int]], sizes: np.ndarray) -> Tokens:
        flat = np.fromiter(chain.from_iterable(ids), np.int64)
        return cls(flat, np.cumsum([0, *map(len, ids)]), np.cumsum(sizes[flat]))


def links_between(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of ids whose bytes overlap, in order, and how many each A token has. Both cover the same bytes."""
    starts = np.concatenate([[0], a.ends[:-1]])
    first = np.searchsorted(b.ends, starts, "right")
    times = np.searchsorted(b.ends, a.ends) - first + 1
    shift = np.repeat(first - (np.cumsum(times) - times), times)
    return np.repeat(a.ids, times) << _B_BITS | b.ids[shift + np.arange(len(shift))], times


def groups_of(a: Tokens, b: Tokens) -> tuple[list[str], np.ndarray]:
    """Each chunk's groups as `a1,a2|b1;a3|b2,b3`, and how many there are."""
    ends = a.ends[b.ends[np.searchsorted(b.ends, a.ends)] == a.ends]
    a_group, b_group = np.searchsorted(ends, a.ends), np.searchsorted(ends, b.ends)
    # A group's A ids come before its B ids; after each id stands the sign that parts it from the next.
    order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
    side = np.concatenate([2 * a_group, 2 * b_group + 1])[order]
    signs = np.array([",", "|", ";", "\n"], object)
    kind = np.where(side[1:] == side[:-1], 0, np.where(side[1:] // 2 == side[:-1] // 2, 1, 2))
    last = np.cumsum(np.diff(a.offsets) + np.diff(b.offsets)) - 1
    kind = np.append(kind, 3)
    kind[last] = 3
    parts = np.empty(2 * len(order), object)
    parts[::2] = list(map(str, np.concatenate([a.ids, b.ids])[order].tolist()))
    parts[1::2] = signs[kind]
    return "".join(parts.tolist()).split("\n")[:-1], np.diff(a_group[a.offsets[1:] - 1], prepend=-1)


class Aligner:
    """Aligns texts by a byte-level tokenizer (A) and a sentence-piece model (B), each text after one space."""

    def __init__(self, a_file: str, b_file: str) -> None:
        # The task has one core; Spark runs other tasks on the rest.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(a_file)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=b_file)
        byte_of = _byte_level_alphabet()
        added = {t.content for t in self._a.get_added_tokens_decoder().values()}
        self._a_bytes = {k: t.encode() if t in added else bytes(byte_of[c] for c in t) for t, k in self._a.get_vocab().items()}
        self._b_bytes = [_piece_bytes(self._b.id_to_piece(k)) for k in range(self._b.vocab_size())]
        self._a_sizes = np.zeros(max(self._a_bytes) + 1, np.int64)
        self._a_sizes[list(self._a_bytes)] = list(map(len, self._a_bytes.values()))
        self._b_sizes = np.array(list(map(len, self._b_bytes)))
        self._space = self._b.piece_to_id("▁")
        self._clear()

    def _clear(self) -> None:
        self._places: dict[str, int] = {}
        self._groups: list[str] = []
        self._links: list[bytes] = []
        self._sizes = np.zeros((0, len(MEASURES)), np.int64)

    def _learn(self, chunks: list[str]) -> None:
        a_ids = [e.ids for e in self._a.encode_batch_fast(chunks, add_special_tokens=False)]
        # B puts a space in front by itself, but not before an empty text.
        b_ids = [ids or [self._space] for ids in self._b.encode([c[1:] for c in chunks], num_threads=1)]
        same = [
            b"".join([self._a_bytes[k] for k in a]) == c.encode() == b"".join([self._b_bytes[k] for k in b])
            for c, a, b in zip(chunks, a_ids, b_ids)
        ]
        self._places.update((c, _CHANGED) for c, ok in zip(chunks, same) if not ok)
        if not any(same):
            return
        self._places.update(zip(compress(chunks, same), count(len(self._groups))))
        a = Tokens.of(list(compress(a_ids, same)), self._a_sizes)
        b = Tokens.of(list(compress(b_ids, same)), self._b_sizes)
        links, times = links_between(a, b)
        n_links = np.add.reduceat(times, a.offsets[:-1])
        groups, n_groups = groups_of(a, b)
        data, cuts = links.tobytes(), (np.cumsum([0, *n_links]) * links.itemsize).tolist()
        self._groups += groups
        self._links += [data[i:j] for i, j in pairwise(cuts)]
        self._sizes = np.concatenate([self._sizes, np.stack([np.diff(a.offsets), np.diff(b.offsets), n_groups, n_links], axis=1)])

    def __call__(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, str, np.ndarray]]:
        """For each text its measures, its groups and the pairs of all its links."""
        cut = [CHUNK.findall(f" {t}") if t else [] for t in texts]
        if len(self._places) > MOST_CHUNKS:
            self._clear()
        self._learn([c for c in set(chain.from_iterable(cut)) if c not in self._places])
        for chunks in cut:
            at = [self._places[c] for c in chunks]
            if not at or _CHANGED in at:
                yield np.zeros(len(MEASURES), np.int64), "", np.zeros(0, np.int64)
            else:
                yield self._sizes[at].sum(axis=0), ";".join([self._groups[k] for k in at]), np.frombuffer(b"".join([self._links[k] for k in at]), np.int64)


def _byte_level_alphabet() -> dict[str, int]:
    """The byte for each character of byte-level entries: visible Latin-1 characters are themselves, others follow U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def _piece_bytes(piece: str) -> bytes:
    byte = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


def align_texts(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """One row per distinct text with tokens: text_key (its SHA-256), `copies`, the measures, `groups` and its links.

    `pairs` holds the distinct linked ids (A id x 2^32 + B id) as 64-bit integers, `times` how often each is linked.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligners.get((a_file, b_file)) or _aligners.setdefault((a_file, b_file), Aligner(a_file, b_file))
        for batch in batches:
            for piece in in_pieces(batch["text"]):
                part, rows = batch.iloc[piece], []
                for key, copies, (sizes, groups, links) in zip(part["text_key"], part["copies"], aligner(part["text"])):
                    if len(links):
                        pairs, times = np.unique(links, return_counts=True)
                        rows.append((key, copies, *sizes.tolist(), groups, pairs.tobytes(), times.astype(np.int32).tobytes()))
                yield pd.DataFrame(rows, columns=["text_key", "copies", *MEASURES, "groups", "pairs", "times"])

    texts = docs.filter(F.length("text") > 0).groupBy("text").agg(F.count("*").alias("copies"))
    columns = ", ".join(f"{m} long" for m in MEASURES)
    schema = f"text_key binary, copies long, {columns}, groups string, pairs binary, times binary"
    return texts.select(_text_key(), "copies", "text").mapInPandas(run, schema)


def _text_key() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("text_key")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus each `pair` of ids has, and whether no other A id has more with the same B id (`best`)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["pairs"].str.len() // 8
            weights = np.frombuffer(b"".join(batch["times"]), np.int32) * np.repeat(batch["copies"].to_numpy(), sizes)
            pairs, of = np.unique(np.frombuffer(b"".join(batch["pairs"]), np.int64), return_inverse=True)
            sums = np.zeros(len(pairs), np.int64)
            np.add.at(sums, of, weights)
            yield pd.DataFrame({"pair": pairs, "n": sums})

    counted = aligned.select("copies", "pairs", "times").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    b_id = F.col("pair").bitwiseAND((1 << _B_BITS) - 1)
    highest = counted.groupBy(b_id.alias("b")).agg(F.max("n").alias("highest"))
    return counted.withColumn("b", b_id).join(highest, "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def weigh_links(aligned: DataFrame, counts: DataFrame, most_broadcast: int = MOST_BROADCAST_PAIRS) -> DataFrame:
    """For each text_key, `count_sum` (its links' counts added up) and `n_best` (its links that are `best`)."""
    if counts.count() > most_broadcast:
        return _weigh_by_join(aligned, counts)
    table = counts.orderBy("pair").toPandas()
    shared = aligned.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n", "best")])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, n, best = shared.value
        for batch in batches:
            times = np.frombuffer(b"".join(batch["times"]), np.int32)
            at = np.searchsorted(known, np.frombuffer(b"".join(batch["pairs"]), np.int64))
            sizes = batch["pairs"].str.len().to_numpy() // 8
            starts = np.cumsum(sizes) - sizes
            sums, bests = (np.add.reduceat(x, starts) if len(starts) else x for x in (n[at] * times, best[at] * times.astype(np.int64)))
            yield pd.DataFrame({"text_key": batch["text_key"], "count_sum": sums, "n_best": bests})

    return aligned.select("text_key", "pairs", "times").mapInPandas(run, "text_key binary, count_sum long, n_best long")


def _weigh_by_join(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """The same, for more pairs than fit into a broadcast."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["text_key"].repeat(batch["pairs"].str.len() // 8)
            pairs, times = np.frombuffer(b"".join(batch["pairs"]), np.int64), np.frombuffer(b"".join(batch["times"]), np.int32)
            yield pd.DataFrame({"text_key": keys.to_numpy(), "pair": pairs, "times": times})

    links = aligned.select("text_key", "pairs", "times").mapInPandas(spread, "text_key binary, pair long, times long")
    best = F.when(F.col("best"), F.col("times")).otherwise(0)
    return links.join(counts, "pair").groupBy("text_key").agg(F.sum(F.col("n") * F.col("times")).alias("count_sum"), F.sum(best).alias("n_best"))


def align_documents(docs: DataFrame, a_file: str, b_file: str, most_broadcast: int = MOST_BROADCAST_PAIRS) -> DataFrame:
    """One row per document: its measures, `n_best` and `count_sum`, and `groups_sha256` ('' without tokens)."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "alignment")
    aligned = align_texts(docs, a_file, b_file).withColumn("groups_sha256", F.sha2("groups", 256)).drop("groups")
    aligned.write.option("compression", "zstd").parquet(f"{folder}/texts")
    aligned = spark.read.parquet(f"{folder}/texts")
    link_counts(aligned).write.parquet(f"{folder}/links")
    weights = weigh_links(aligned, spark.read.parquet(f"{folder}/links"), most_broadcast)

    measured = aligned.drop("copies", "pairs", "times").join(weights, "text_key")
    rows = docs.select("doc_id", _text_key()).join(measured, "text_key", "left")
    numbers = [F.coalesce(m, F.lit(0)).alias(m) for m in (*MEASURES, "n_best", "count_sum")]
    return rows.select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def aligned_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in each document. `tokenizers` is their folder, else that in TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_documents(read_table(spark, data_dir, "documents"), *files)
