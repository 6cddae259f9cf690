"""Words and word shingles of whole texts as NumPy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are read straight from Arrow's string buffers,
so no Python object is made per text or word. Hashes are 64-bit, do not depend
on the process, and are equal on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes; one longer text is a slice of its own.
SLICE_BYTES = 1 << 18

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE[IS_SPACE] = _BYTE_FOLDED[IS_SPACE] = 0
_PLACE = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15 | 1


class _Powers:
    """Powers of an odd number modulo 2^64, as many as the longest slice so far needed."""

    def __init__(self, base: int) -> None:
        self.base = np.uint64(base % (1 << 64))
        self.values = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            factors = np.full(max(n, 1 << 16), self.base, dtype=np.uint64)
            factors[0] = 1
            self.values = np.cumprod(factors)
        return self.values[:n]


_POWERS = _Powers(_STEP)
_INVERSES = _Powers(pow(_STEP, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of ``n_texts`` texts, in order; byte offsets count in ``data``."""

    n_texts: int
    data: np.ndarray
    text_start: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.n_texts)

    def first(self) -> np.ndarray:
        """Index of each text's first word; one more entry closes the last text."""
        return np.concatenate([[0], np.cumsum(self.counts())])


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) slices of about ``limit`` bytes; nulls become empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield start, pc.fill_null(texts.slice(start, stop - start).cast(pa.large_string()), "")
        start = stop


def split_words(texts: pa.Array, fold: bool = True) -> Words:
    """The words of a ``text_slices`` slice; ``fold`` hashes A-Z as a-z."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][:len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~IS_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    if len(start):
        values = (_BYTE_FOLDED if fold else _BYTE)[data]
        values *= _POWERS.upto(len(data))
        hashes = mixed(np.add.reduceat(values, start) * _INVERSES.upto(len(data))[start])
    else:
        hashes = np.zeros(0, dtype=np.uint64)
    text = np.searchsorted(offsets, start, side="right") - 1
    return Words(len(texts), data, offsets, text, start, end, hashes)


def word_hash(word: str, fold: bool = True) -> int:
    """The hash of one word."""
    return int(split_words(pa.array([word], pa.large_string()), fold).hash[0])


def run_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, index of the first word) of every run of ``length`` words inside one text."""
    n = len(words.hash) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    at = np.flatnonzero(words.text[:n] == words.text[length - 1:])
    total = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        total += words.hash[i:i + n] * _PLACE[i]
    return mixed(total[at]), at


def shingle_sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """For each text its set of distinct shingles, as sorted hashes.

    A text with fewer words than ``length`` has one shingle, its whole word
    sequence; a text without words has none.
    """
    hashes, at = run_hashes(words, length)
    counts, first = words.counts(), words.first()
    bounds = np.searchsorted(at, first)
    for i in range(words.n_texts):
        if counts[i] >= length:
            yield np.unique(hashes[bounds[i]:bounds[i + 1]])
        elif counts[i]:
            own = words.hash[first[i]:first[i + 1]]
            parts = np.append(own * _PLACE[:len(own)], _PLACE[32 + len(own)])
            yield mixed(np.add.reduce(parts, keepdims=True))
        else:
            yield np.zeros(0, dtype=np.uint64)
