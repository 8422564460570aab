"""The words of many texts at once, as flat numpy arrays.

Functions for use inside Arrow batches. A word is a run of bytes other than
space and the control characters 9 to 13, so words need no decoding. Hashes
are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

CHUNK_BYTES = 250_000

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (the splitmix64 finisher)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        steps = np.full(2 * n, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = _INVERSE
        _inverse_powers = np.multiply.accumulate(steps)
    return _powers, _inverse_powers


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one piece take about `most` bytes, or are a single text."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for lo, hi in zip(edges, edges[1:], strict=False):
            if hi > lo:
                yield batch.slice(lo, hi - lo)


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of texts end to end and the places where each begins, and the last ends. A null text is empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw else np.zeros(0, np.uint8)
    return LOWER[data] if lower else data, bounds - bounds[0]


@dataclass
class Texts:
    """Texts end to end: bytes, where each text begins, and its words. A null text is empty."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Texts:
        data, bounds = text_bytes(texts, lower)
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = ~SPACE[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside[:-1]
        cut = np.zeros(len(data) + 1, bool)
        cut[bounds] = True
        start = np.flatnonzero(inside & (~before | cut))
        end = np.flatnonzero(before & (~inside | cut))
        powers, _ = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * powers[: len(data)], out=sums[1:])
        return cls(data, bounds, start, end, np.searchsorted(start, bounds), sums)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span; equal bytes give equal hashes wherever they stand."""
        return mix((self.sums[end] - self.sums[start]) * _inverse_powers[start] + (end - start).astype(np.uint64))

    def words(self) -> np.ndarray:
        """The hash of each word."""
        return self.hashes(self.start, self.end)

    def word_counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)

    def word_rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self)), self.word_counts())

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are flagged."""
        some = np.flatnonzero(np.diff(self.bounds))
        out = np.zeros(len(self), np.int64)
        if len(some):
            out[some] = np.add.reduceat(flags, self.bounds[some], dtype=np.int64)
        return out


def runs(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all runs of n words that lie within one text."""
    size = len(words) - n + 1
    if size <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.full(size, n, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + words[k : k + size]
    at = np.flatnonzero(rows[:size] == rows[n - 1 :])
    return at, mix(total[at])


def shingles(texts: Texts, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each text's distinct n-word shingles, by text and then hash.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    words, rows = texts.words(), texts.word_rows()
    at, found = runs(words, rows, n)
    owner = [rows[at]]
    found = [found]
    counts = texts.word_counts()
    for size in range(1, n):
        short = np.flatnonzero(counts == size)
        total = np.full(len(short), size, np.uint64)
        for k in range(size):
            total = total * np.uint64(_BASE) + words[texts.first[short] + k]
        owner.append(short)
        found.append(mix(total))
    owner, found = np.concatenate(owner), np.concatenate(found)
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])
    return owner[new], found[new]
