"""Hashes of words and word windows for whole Arrow batches of text.

Splitting text into Python strings dominates the cost of most corpus scans.
Here the UTF-8 bytes of many rows are split and hashed together in NumPy, so a
scan costs a few passes over the bytes and makes no object per word.  Word
bytes are given as a table of 256 flags.  Every byte of a non-ASCII character
is 0x80 or above, so classes that treat all such characters alike are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once; a longer row is still handled whole, in a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)
_TABLE_BITS = 16


def byte_table(inside: Iterator[int]) -> np.ndarray:
    """Flags of the byte values that belong to words."""
    table = np.zeros(256, dtype=bool)
    table[list(inside)] = True
    return table


#: Everything but the space and the controls from tab to carriage return.
VISIBLE = byte_table(b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D)
#: ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = byte_table(b for b in range(256) if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base & 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_INVERSE = pow(_BASE, -1, 1 << 64)
_LOW, _LOW_INVERSE = _powers(_BASE, 1 << _TABLE_BITS), _powers(_INVERSE, 1 << _TABLE_BITS)


def _power_range(n: int) -> np.ndarray:
    high = _powers(pow(_BASE, 1 << _TABLE_BITS, 1 << 64), (n >> _TABLE_BITS) + 1)
    return (high[:, None] * _LOW[None, :]).ravel()[:n]


def _inverse_powers(at: np.ndarray) -> np.ndarray:
    top = int(at[-1]) if len(at) else 0
    high = _powers(pow(_INVERSE, 1 << _TABLE_BITS, 1 << 64), (top >> _TABLE_BITS) + 1)
    return high[at >> _TABLE_BITS] * _LOW_INVERSE[at & ((1 << _TABLE_BITS) - 1)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """The words of some rows: lowered bytes, byte spans, hashes, and each row's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text(self, i: int, count: int = 1) -> bytes:
        """``count`` words from word ``i`` on, joined by single spaces."""
        return b" ".join(self.data[self.start[j]:self.end[j]].tobytes() for j in range(i, i + count))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into runs of rows of about ``limit`` bytes; nulls become empty."""
    texts = pc.fill_null(texts, "")
    sizes = np.asarray(pc.binary_length(texts), dtype=np.int64)
    ends, begin = np.cumsum(sizes), 0
    while begin < len(texts):
        reach = (ends[begin - 1] if begin else 0) + limit
        stop = max(begin + 1, int(np.searchsorted(ends, reach, side="right")))
        yield begin, texts.slice(begin, stop - begin)
        begin = stop


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """Lower A-Z unless told not to, split every row into maximal runs of ``word_bytes`` and hash each run."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, raw = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    size = int(bounds[-1] - bounds[0])
    if not size:
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, np.uint8), none, none, none.astype(np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(raw, dtype=np.uint8)[bounds[0]:bounds[-1]]
    data = _LOWER[data] if lower else data
    bounds -= bounds[0]
    inside = word_bytes[data]
    edge = np.zeros(size + 1, dtype=bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~edge[1:]
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_range(size), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _inverse_powers(start) + (end - start).astype(np.uint64) * _STEP)
    return Words(data, start, end, hashes, np.searchsorted(start, bounds))


def window_hashes(words: Words, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length up to ``longest``: a hash of the window that starts at every word.

    Windows that would run past the last word of the slice are left out; the
    caller drops those that run past the end of their row.
    """
    rolled = words.hashes.copy()
    for length in range(1, longest + 1):
        if length > 1:
            rolled = rolled[:-1] * _STEP + words.hashes[length - 1:]
        if not len(rolled):
            return
        yield length, mix(rolled + np.uint64(length))


def shingle_sets(words: Words, length: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each row's ``length``-word shingles.

    A row of fewer words has one shingle, its whole word sequence; a row
    without words has none.
    """
    counts = np.diff(words.first)
    out = [np.zeros(0, dtype=np.uint64)] * len(counts)
    for n, hashes in window_hashes(words, length):
        rows = np.flatnonzero(counts >= n if n == length else counts == n)
        for row in rows:
            first = words.first[row]
            out[row] = np.unique(hashes[first:first + max(1, counts[row] - length + 1)])
    return out
