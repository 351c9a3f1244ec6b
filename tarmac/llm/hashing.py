"""Polynomial hashes of any stretch of a text, for whole Arrow columns at once.

The texts of a column lie behind each other in one byte buffer.  With the hash
of every prefix of the buffer known, the hash of any stretch takes one
subtraction and one multiplication, so all of this is array work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
# A random 64-bit number for each byte value.
BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256).astype(np.uint64)
# The same with A-Z hashed as a-z.
CASELESS = BYTES.copy()
CASELESS[ord("A"):ord("Z") + 1] = BYTES[ord("a"):ord("z") + 1]

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    if len(_powers[0]) < n:
        size = n + n // 8
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base & _MASK, np.uint64)
            factors[0] = 1
            _powers[k] = np.cumprod(factors)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes, so that any of them can choose a bucket."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins and the last ends.
    Nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


class PrefixHashes:
    """Hashes of all prefixes of a byte buffer."""

    def __init__(self, buffer: np.ndarray, table: np.ndarray = BYTES):
        self.powers, self.inverse = _power_tables(len(buffer) + 1)
        self.sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum(table[buffer] * self.powers[:len(buffer)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the stretches [start, end)."""
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` bytes, by where it starts."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return (self.sums[length:] - self.sums[:-length]) * self.inverse[:n]


def word_bounds(buffer: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word: a run without ASCII white space in one text."""
    inside = np.ones(len(buffer) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = (buffer != 32) & ((buffer < 9) | (buffer > 13))
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A text's end ends its last word, also where the next text begins with one.
    cut = bounds[1:-1]
    both = cut[(cut > 0) & (cut < len(buffer))]
    both = both[inside[both] & inside[both + 1]]
    starts[both] = True
    ends[both] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)
