"""Hashes every word of a batch of texts at once, as numpy arrays over their UTF-8 bytes.

Words are runs of bytes of one kind, after lower-casing A-Z only. UTF-8 uses no ASCII byte inside
a longer character, so whole characters stay together. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

_CONTROL_SPACE = bytes(range(0x09, 0x0E))
_LETTERS = bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)])
_HIGH = bytes(range(0x80, 0x100))
_PUNCTUATION = bytes(set(range(0x80)) - {0x20, *_CONTROL_SPACE, *_LETTERS})


_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)


class Words(NamedTuple):
    """`hashes` of all words in order; document i has those from `offsets[i]` to `offsets[i + 1]`.

    Word k is `data[starts[k]:ends[k]]`, lower-cased.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Splits and hashes texts; equal words have equal 64-bit hashes in every process.

    `kinds` are sets of bytes that form words; all other bytes separate them. Where a byte of one
    kind follows one of another, a new word begins, unless `joined` names the two kinds.
    """

    def __init__(self, *kinds: bytes, joined: tuple[tuple[int, int], ...] = ()) -> None:
        self._lower = np.frombuffer(bytes(range(256)).lower(), np.uint8)
        self._kind = np.zeros(256, np.uint8)
        for k, members in enumerate(kinds, 1):
            self._kind[list(members)] = k
        self._step = len(kinds) + 1
        edge = ~np.eye(self._step, dtype=bool)
        for a, b in joined:
            edge[a, b] = edge[b, a] = False
        self._edge = edge.ravel()
        self._powers = np.ones(1, np.uint64)
        self._inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._powers) < n:
            steps = np.full(n, _BASE)
            steps[0] = 1
            self._powers = np.multiply.accumulate(steps)
            steps[1:] = np.uint64(pow(int(_BASE), -1, 2**64))
            self._inverse = np.multiply.accumulate(steps)

    def __call__(self, texts: Sequence[str | None]) -> Words:
        parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        data = self._lower[np.frombuffer(b"\n".join([b"", *parts, b""]), np.uint8)]
        kind = self._kind[data]
        edges = np.flatnonzero(self._edge[kind[:-1] * self._step + kind[1:]]) + 1
        starts, ends = edges[kind[edges] > 0], edges[kind[edges - 1] > 0]
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._powers[: len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))
        ends_of_texts = np.cumsum([1, *(len(p) + 1 for p in parts)])
        return Words(hashes, np.searchsorted(starts, ends_of_texts), data, starts, ends)


def white_space_words() -> WordHasher:
    """Words are all that stands between ASCII white space."""
    return WordHasher(_LETTERS + _HIGH + _PUNCTUATION)


def letter_words() -> WordHasher:
    """Words are runs of ASCII letters, ASCII digits and non-ASCII characters."""
    return WordHasher(_LETTERS + _HIGH)


def words_and_marks() -> WordHasher:
    """Runs of letters and digits, and runs of punctuation."""
    return WordHasher(_LETTERS + _HIGH, _PUNCTUATION)


def word_parts() -> WordHasher:
    """White-space words, cut where ASCII punctuation other than an apostrophe meets an ASCII letter or digit."""
    marks = _PUNCTUATION.replace(b"'", b"")
    return WordHasher(_LETTERS, marks, _HIGH + b"'", joined=((1, 3), (2, 3)))


def hashed_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """At each position, one hash of the `size` words from there on; the last positions lack words."""
    runs = np.full(len(hashes), np.uint64(size))
    for k in range(size):
        runs *= _BASE
        runs[: len(hashes) - k] += hashes[k:]
    return mix(runs)


def shingles(words: Words, size: int) -> list[np.ndarray]:
    """Each document's distinct hashed runs of `size` words, sorted; fewer words make one run."""
    found = []
    runs = hashed_runs(words.hashes, size)
    for a, b in zip(words.offsets[:-1], words.offsets[1:]):
        if b - a >= size:
            found.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            found.append(hashed_runs(words.hashes[a:b], b - a)[:1])
        else:
            found.append(np.zeros(0, np.uint64))
    return found


def in_pieces(texts: Iterable[str | None], most_bytes: int = 2_000_000) -> Iterator[slice]:
    """Slices of consecutive texts of about `most_bytes` characters, so temporary arrays stay small."""
    start, size, k = 0, 0, 0
    for k, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= most_bytes:
            yield slice(start, k)
            start, size = k, 0
    if k > start:
        yield slice(start, k)
