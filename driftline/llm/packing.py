"""Packs tokenised documents into fixed-length training sequences with the sum-of-squares rule.

Each task packs its own documents online. A document goes into the open window, or a new one,
that leaves the smallest sum of squared counts of partly filled windows per fill level. This
keeps windows of every level at hand, so that most documents find a place that they fill up.
Whole windows are cut off documents longer than a sequence first. Windows still open at the end
fill each other up by cuts, and the last of a task is cut into sequences whose lengths are
powers of two, which need no padding.

A null or empty text is a document that holds the end token alone. Equal documents are packed
as often as they occur. No row is moved between tasks, so no hot key can arise.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm.words import in_pieces, word_parts
from driftline.sources.tables import read_table

SEQUENCE_LENGTH = 4096
END_ID = 2
# Open windows that a task holds before it closes them: 2,048 x 4,096 ids are 32 MB.
MOST_OPEN = 2048
# Words whose ids a worker remembers between documents and tasks: about 40 MB.
MOST_WORDS = 1_200_000
# Characters encoded at once, so that temporary arrays stay small.
PIECE_CHARACTERS = 500_000
# New words that are encoded as one text.
WORDS_AT_ONCE = 100

_tokenizers: dict[str, WordTokenizer] = {}


class WordTokenizer:
    """Encodes each distinct word once, for a tokenizer that splits texts at white space and punctuation."""

    def __init__(self, path: str) -> None:
        # The task has one core; Spark runs other tasks on the rest.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._split = word_parts()
        suffix, vocabulary = self._tokenizer.model.end_of_word_suffix, self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        # Sorted hashes of known words, and where the ids of each start and how many they are.
        self._known = np.zeros(0, np.uint64)
        self._starts = self._sizes = np.zeros(0, np.uint32)
        self._ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words, one word after another; the order of the words there, and how many ids each has.

        A word of letters has one token that ends a word, its last. Such words are encoded many at
        a time, which takes much less time than one by one. Where the ends do not match the words,
        as with letters that lower-casing turns into several characters, each is encoded alone.
        """
        letters = np.fromiter(map(str.isalpha, words), bool, len(words))
        alone, order, sizes, ids = np.flatnonzero(~letters).tolist(), [], [], []
        together = np.flatnonzero(letters).tolist()
        groups = [together[k : k + WORDS_AT_ONCE] for k in range(0, len(together), WORDS_AT_ONCE)]
        for group, found in zip(groups, self._encode([" ".join([words[k] for k in g]) for g in groups])):
            found = np.array(found, np.uint32)
            ends = np.flatnonzero(self._ends_word[found])
            if len(ends) == len(group) and ends[-1] == len(found) - 1:
                order += group
                sizes.append(np.diff(ends, prepend=-1))
                ids.append(found)
            else:
                alone += group
        rest = self._encode([words[k] for k in alone])
        sizes.append(np.fromiter(map(len, rest), np.int64, len(rest)))
        ids.append(np.fromiter(chain.from_iterable(rest), np.uint32))
        return np.concatenate(ids), np.array(order + alone, np.int64), np.concatenate(sizes)

    def _learn(self, places: np.ndarray, hashes: np.ndarray, words: list[str]) -> None:
        """Insert words that are not known yet at their places among the known ones."""
        ids, order, found = self._encode_words(words)
        sizes, starts = np.empty((2, len(words)), np.uint32)
        sizes[order], starts[order] = found, len(self._ids) + np.cumsum(found) - found
        self._known = np.insert(self._known, places, hashes)
        self._starts = np.insert(self._starts, places, starts)
        self._sizes = np.insert(self._sizes, places, sizes)
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        whole = {k: t for k, t in enumerate(texts) if any(s in t for s in self._special)}
        words = self._split(["" if k in whole else t for k, t in enumerate(texts)])
        distinct, first, of = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self._known) + len(distinct) > MOST_WORDS:
            self._forget()
        places = np.searchsorted(self._known, distinct)
        new = np.ones(len(distinct), bool)
        inside = places < len(self._known)
        new[inside] = self._known[places[inside]] != distinct[inside]
        if new.any():
            data, spans = words.data.tobytes(), zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            self._learn(places[new], distinct[new], [data[a:b].decode("utf-8", "surrogatepass") for a, b in spans])
            places += np.cumsum(new) - new

        # Lay the ids of every word in a row: each word's own run of places in the known ids.
        lengths = self._sizes[places].astype(np.int64)[of]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        shift = self._starts[places].astype(np.int64)[of] - ends[:-1]
        ids = self._ids[np.repeat(shift, lengths) + np.arange(ends[-1])]
        cuts = ends[words.offsets].tolist()
        encoded = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        for k, text in whole.items():
            encoded[k] = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return encoded


class Piece(NamedTuple):
    doc_id: int
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class SumOfSquaresPacker:
    """Online packing; `add` and `close` return the windows that are complete, as lists of pieces."""

    def __init__(self, length: int = SEQUENCE_LENGTH, most_open: int = MOST_OPEN) -> None:
        self.length, self.most_open, self.n_open = length, most_open, 0
        self.windows: list[list[list[Piece]]] = [[] for _ in range(length)]
        # How much the sum of squares grows by one more window at a level, and shrinks by one less.
        self.growth = np.ones(length + 1, np.int64)
        self.growth[length] = 0
        self.relief = np.full(length, np.iinfo(np.int64).min // 2)
        self.relief[0] = 0

    def _count(self, level: int, by: int) -> None:
        self.n_open += by
        n = len(self.windows[level])
        self.growth[level] = 2 * n + 1
        self.relief[level] = 2 * n - 1 if n else np.iinfo(np.int64).min // 2

    def add(self, piece: Piece) -> list[list[Piece]]:
        done = []
        while len(piece.ids) >= self.length:
            full, piece = piece.cut(self.length)
            done.append([full])
        if done:
            # The rest of a long document must not keep all its ids in memory.
            piece = piece._replace(ids=piece.ids.copy())
        if size := len(piece.ids):
            change = self.growth[size:] - self.relief[: self.length - size + 1]
            level = len(change) - 1 - int(np.argmin(change[::-1]))  # of equal ones the fullest window
            window = self.windows[level].pop() if level else []
            if level:
                self._count(level, -1)
            window.append(piece)
            if level + size == self.length:
                done.append(window)
            else:
                self.windows[level + size].append(window)
                self._count(level + size, 1)
        if self.n_open > self.most_open:
            done += self._fill_up()
        return done

    def _fill_up(self) -> list[list[Piece]]:
        """Fill the fullest windows with pieces cut from the emptiest; at most one stays open."""
        left = [w for level in self.windows[1:] for w in level]
        for level in range(1, self.length):
            if self.windows[level]:
                self.windows[level] = []
                self._count(level, 0)
        self.n_open, done, first = 0, [], 0
        while first < len(left):
            window = left.pop()
            room = self.length - sum(len(p.ids) for p in window)
            while room and first < len(left):
                piece = left[first].pop()
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    left[first].append(rest)
                window.append(piece)
                room -= len(piece.ids)
                first += not left[first]
            if room:
                self.windows[self.length - room].append(window)
                self._count(self.length - room, 1)
            else:
                done.append(window)
        return done

    def close(self) -> list[list[Piece]]:
        done = self._fill_up()
        for window in [w for level in self.windows for w in level]:
            size = sum(len(p.ids) for p in window)
            while size:
                room, part = 1 << (size.bit_length() - 1), []
                size -= room
                while room:
                    piece = window.pop()
                    if len(piece.ids) > room:
                        piece, rest = piece.cut(room)
                        window.append(rest)
                    part.append(piece)
                    room -= len(piece.ids)
                done.append(part)
        return done


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece of a document, with its ids as little-endian unsigned 32-bit integers.

    `start` is the piece's place in its document and `offset` its place in its sequence.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizers.get(tokenizer_path) or _tokenizers.setdefault(tokenizer_path, WordTokenizer(tokenizer_path))
        packer, next_id, id_type = SumOfSquaresPacker(length), TaskContext.get().partitionId() << 36, None

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal next_id
            out = []
            for window in windows:
                offset = 0
                for p in window:
                    out.append((p.doc_id, p.start, len(p.ids), p.ids.astype("<u4").tobytes(), p.doc_tokens, next_id, offset))
                    offset += len(p.ids)
                next_id += 1
            columns, long = zip(*out), pa.int64()
            types = [id_type, long, long, pa.binary(), long, long, long]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            id_type = batch["doc_id"].type
            for piece in in_pieces((t.as_py() for t in batch["text"]), PIECE_CHARACTERS):
                part, done = batch.slice(piece.start, piece.stop - piece.start), []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), tokenizer.encode([t or "" for t in part["text"].to_pylist()])):
                    ids = np.append(ids, np.uint32(end_id))
                    done += packer.add(Piece(doc_id, 0, ids, len(ids)))
                if done:
                    yield rows(done)
        if done := packer.close():
            yield rows(done)

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def tokenizer_file(folder: str | None = None) -> str:
    """The word tokenizer in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    packed = pack(read_table(spark, data_dir, "documents"), tokenizer_file())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
