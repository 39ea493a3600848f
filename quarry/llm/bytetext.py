"""Vectorised word and n-gram hashing over Arrow string columns.

Texts are handled as the UTF-8 bytes that Arrow already holds, so no Python
string is made per word.  A span of values v_s..v_e gets the polynomial hash
sum(v_i * B**(i - s)) modulo 2**64, taken from prefix sums, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
"""Texts are hashed in groups of about this many bytes; a longer text is a group of its own."""

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

_every = np.arange(256)
SPACES = np.isin(_every, [0x20, *range(0x09, 0x0E)])
NON_SPACE = ~SPACES
ALNUM = ((_every >= 0x30) & (_every <= 0x39)) | ((_every >= 0x41) & (_every <= 0x5A)) | (
    (_every >= 0x61) & (_every <= 0x7A)) | (_every >= 0x80)
"""ASCII letters and digits, and every byte of a non-ASCII character."""

LOWER = np.where((_every >= 0x41) & (_every <= 0x5A), _every + 32, _every).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix((LOWER.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1342543DE82EF95))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, up to exponent ``n``."""
    if len(_powers[0]) <= n:
        size = max(n + 1, 2 * CHUNK_BYTES)
        for slot, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[slot] = np.multiply.accumulate(steps)
    return _powers


class SpanHash:
    """Hashes of any spans of a sequence of 64-bit values, in constant time each."""

    def __init__(self, values: np.ndarray):
        powers, self._inverse = _power_tables(len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:len(values)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def groups(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


class Words:
    """Words of a group of texts: byte spans, the row of each, and their hashes.

    A word is a longest run of bytes that ``is_word`` marks.  A-Z hash like a-z.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = is_word[data]
        before, after = inside[:-2].copy(), inside[2:].copy()
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        before[edges] = False
        after[edges - 1] = False
        self.start = np.flatnonzero(inside[1:-1] & ~before)
        self.end = np.flatnonzero(inside[1:-1] & ~after) + 1
        self.rows = len(offsets) - 1
        self.first = np.searchsorted(self.start, offsets)
        """Position of each row's first word; one more entry than rows."""
        self.row = np.repeat(np.arange(self.rows), np.diff(self.first))
        self.letters = SpanHash(_LETTER[data])
        self.hash = self.letters(self.start, self.end)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, hash) of every run of ``size`` words; a row of fewer words, but not none, has one."""
        counts = np.diff(self.first)
        start = np.flatnonzero(np.arange(len(self.row)) + np.minimum(size, counts[self.row]) <= self.first[self.row + 1])
        return self.row[start], SpanHash(self.hash)(start, start + np.minimum(size, counts[self.row[start]]))


def texts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The column's bytes and row offsets, in groups of about CHUNK_BYTES."""
    data, offsets = utf8(column)
    for first, last in groups(offsets):
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
