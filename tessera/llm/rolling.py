"""Rolling hashes over texts in numpy: of words, of word windows and of byte windows.

A text column arrives as an Arrow array, whose bytes numpy reads in place.  Hashes are
polynomials modulo 2**64, so the hash of any stretch is a difference of two running
sums, whatever its length; a final mix spreads the bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
SLICE_BYTES = 4 << 20

# The six white-space bytes that separate words.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(32)
    return h


class Stretches:
    """Hashes of any stretches of one sequence of symbols."""

    def __init__(self, symbols: np.ndarray, base: int):
        n = len(symbols)
        self.inverse = pow(base, -1, 1 << 64)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.multiply(symbols, powers(base, n), out=self.sums[1:], dtype=np.uint64, casting="unsafe")
        np.cumsum(self.sums, out=self.sums)
        self.n = n

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for each [start, end); equal stretches hash alike wherever they lie."""
        return mix((self.sums[end] - self.sums[start]) * powers(self.inverse, self.n + 1)[start])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of this length."""
        if self.n < length:
            return np.zeros(0, dtype=np.uint64)
        diff = self.sums[length:] - self.sums[:self.n + 1 - length]
        return mix(diff * powers(self.inverse, len(diff)))


def least_in_stretch(values: np.ndarray, width: int) -> np.ndarray:
    """For every start, the place of the least value among the next ``width`` (leftmost of equals)."""
    n = len(values)
    ranked = (values >> np.uint64(32) << np.uint64(32)) | np.arange(n, dtype=np.uint64)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:n] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n - width + 1], ahead[width - 1:n])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields the first row's number, the rows' bytes end to end, and each row's start in
    them (with the end as last entry).  A null is an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], dtype=width)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1].astype(np.int64) - int(offsets[first])
        first = last


def words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends, and each row's first word (with the total as last)."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(IS_SPACE[data], out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    edges = starts[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]  # a word never crosses from one text into the next
    ends[edges - 1] = inside[edges - 1]
    at = np.flatnonzero(begins)
    return at, np.flatnonzero(ends) + 1, np.searchsorted(at, starts)


def word_hashes(data: np.ndarray, at: np.ndarray, end: np.ndarray) -> np.ndarray:
    return Stretches(data.astype(np.uint64) + np.uint64(1), BYTE_BASE).hash(at, end)
