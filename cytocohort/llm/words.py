"""Words of an Arrow text column as NumPy arrays of hashes.

Tasks that walk through whole texts work on the column's UTF-8 buffer: one
pass finds the word borders of all texts of a piece, and a rolling
polynomial gives every word a 64-bit hash without creating a Python string.
Two words share a hash only by an accident of about one in 2**60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone, whole.
PIECE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

_CODES = np.random.default_rng(7).integers(1, 1 << 62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _CODES.copy()
_FOLDED_CODES[65:91] = _CODES[97:123]


def separators(characters: bytes) -> np.ndarray:
    """Lookup table over byte values: True for the bytes that part words."""
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = separators(b" \t\n\v\f\r")


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers, so that every bit depends on all."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(1 << max(16, int(n).bit_length()), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a column, and where each text starts (one more
    offset than texts).  A null text is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    first, last = (int(offsets[0]), int(offsets[-1])) if len(offsets) else (0, 0)
    data = np.frombuffer(data, dtype=np.uint8)[first:last] if data is not None and last > first else np.empty(0, np.uint8)
    return data, offsets - first


def pieces(batches: Iterator[pa.RecordBatch], text: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of whole rows with about `size` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(np.diff(text_bytes(batch.column(text))[1]))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Words:
    """Words of several texts, in order: hash, text number, first and end byte."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    key: np.ndarray
    _sums: np.ndarray

    def part_keys(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges start to end."""
        inverse = _powers_of(_INVERSE, len(self._sums))
        return mix((self._sums[end] - self._sums[start]) * inverse[start])

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.bincount(self.text, minlength=len(self.offsets) - 1)


def split_words(column: pa.Array, separator: np.ndarray = WHITE_SPACE, fold_case: bool = True) -> Words:
    """Find the words of every text: runs of bytes that are no separator.
    fold_case makes A-Z equal to a-z."""
    data, offsets = text_bytes(column)
    inside = ~separator[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = np.diff(offsets) > 0
    opening, closing = offsets[:-1][filled], offsets[1:][filled] - 1
    first[opening], last[closing] = inside[opening], inside[closing]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED_CODES if fold_case else _CODES)[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    words = Words(data, offsets, start, end, np.searchsorted(offsets, start, side="right") - 1, np.empty(0), sums)
    words.key = words.part_keys(start, end)
    return words


def window_keys(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` bytes, one for each position that has room for it."""
    n = len(data) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return (sums[size:] - sums[:n]) * _powers_of(_INVERSE, n)
