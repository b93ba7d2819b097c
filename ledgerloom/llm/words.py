"""Splitting whole columns of text into words with array arithmetic.

A word is a maximal run of bytes other than the space and the control
characters tab to carriage return.  These six are ASCII, so splitting
UTF-8 bytes equals splitting characters.  One pass over the buffer of an
Arrow column finds the words of all its texts and gives each a 64-bit
hash; nothing is done per word in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The white space between words, as a regular expression class.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

SPACES = np.zeros(256, dtype=bool)  # which bytes stand between words
SPACES[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_BLOCK = 1 << 15
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (a finalising hash step)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """All words of a column of texts, in order."""

    data: np.ndarray  # the bytes of all texts
    offsets: np.ndarray  # text i is data[offsets[i]:offsets[i + 1]]
    start: np.ndarray  # of each word in data
    end: np.ndarray
    first: np.ndarray  # words first[i]:first[i + 1] are those of text i
    hash: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column and where each text starts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, so that the
    arrays made from them stay small; a longer text gets a batch of its own."""
    for batch in batches:
        texts = batch.column(column)
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(batch):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def split(texts: pa.Array, lower: bool = True, hashes: bool = True) -> Words:
    """Find the words of every text; ``lower`` turns A-Z to lower case first."""
    data, offsets = buffers(texts)
    if lower:
        data = _LOWER[data]
    inside = np.empty(len(data) + 2, dtype=bool)
    inside[0] = inside[-1] = False
    np.logical_not(SPACES[data], out=inside[1:-1])
    starts = inside[1:-1] & ~inside[:-2]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    starts[cuts] = inside[1:-1][cuts]
    start = np.flatnonzero(starts)
    ends = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:][np.diff(offsets) > 0] - 1
    ends[cuts] = inside[1:-1][cuts]
    end = np.flatnonzero(ends) + 1
    words = Words(data, offsets, start, end, np.searchsorted(start, offsets))
    if hashes:
        words.hash = _hash(data, start, end)
    return words


def _hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the words from running sums, a block of bytes at
    a time so that intermediate arrays stay small.  Words are short next to
    a block; one that is longer gets a block of its own."""
    out = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + _BLOCK, side="right")))
        high = end[to - 1]
        n = int(high - low)
        up, down = (_UP, _DOWN) if n <= _BLOCK else (_powers(_BASE, n), _powers(_INVERSE, n))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_CODES[data[low:high]] * up[:n], out=sums[1:])
        s, e = start[at:to] - low, end[at:to] - low
        out[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    return mix(out)


def prefix_hashes(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each place a hash of the bytes from ``start`` up to it; 0 if there are none."""
    sums = np.zeros(len(data), dtype=np.uint64)
    np.cumsum((_CODES[data] * _powers(_BASE, len(data)))[:-1], out=sums[1:])
    return (sums - sums[start]) * _powers(_INVERSE, len(data))[start]


_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)


def spans_to_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the consecutive spans that ``first`` delimits."""
    total = np.zeros(len(values) + 1, dtype=np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
