"""Words of Arrow text columns as 64-bit hashes, a block of rows at a time.

A word is a run of word bytes; A-Z count as a-z.  All work is on the UTF-8
bytes of a column, so no Python object is made per word.  The hash of a word
is a polynomial over random byte values, taken from running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
STEP = 1 << 18

_FACTOR = 0x9E3779B97F4A7C15
_byte = np.arange(256)
_lowered = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte)
_CODE = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)[_lowered]

# Word bytes of the two kinds of words in use.
NOT_SPACE = ~((_byte == 32) | ((_byte >= 9) & (_byte <= 13)))
ALPHANUMERIC = (_byte >= 128) | ((_lowered >= 97) & (_lowered <= 122)) | ((_byte >= 48) & (_byte <= 57))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2**64."""
    out = np.full(n, base % 2**64, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_pair(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = STEP if n <= STEP else n
    if size not in _POWERS:
        pair = powers(_FACTOR, size), powers(pow(_FACTOR, -1, 2**64), size)
        if size > STEP:
            return pair
        _POWERS[size] = pair
    return _POWERS[size]


@dataclass
class Words:
    """Words of some rows: those of row i are ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each row starts in them; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    first = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    chars = np.frombuffer(data, np.uint8)[first[0]:first[-1]] if data else np.zeros(0, np.uint8)
    return chars, first - first[0]


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``size`` bytes each, one row at least."""
    _, first = utf8(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(first, first[start] + size, "right")) - 1
        end = min(max(end, start + 1), len(column))
        yield start, end
        start = end


def runs(inside: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of marked bytes begins and ends; none goes on from one row, at ``first``, to the next."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[first] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_words(column: pa.Array, word_bytes: np.ndarray) -> Words:
    """Hash every word of a text column."""
    data, first = utf8(column)
    begins, ends = runs(word_bytes[data], first)
    return Words(hash_runs(data, begins, ends), np.searchsorted(begins, first))


def hash_runs(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes between each begin and end; A-Z count as a-z."""
    hashes = np.empty(len(begins), np.uint64)
    lo = 0
    while lo < len(begins):
        at = begins[lo]
        hi = max(lo + 1, int(np.searchsorted(ends, at + STEP, "right")))
        up, down = _power_pair(int(ends[hi - 1] - at))
        part = _CODE[data[at:ends[hi - 1]]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:len(part)], out=sums[1:])
        b, e = begins[lo:hi] - at, ends[lo:hi] - at
        hashes[lo:hi] = (sums[e] - sums[b]) * down[b]
        lo = hi
    return mix(hashes)


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a row, and where each begins."""
    if len(words.hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(len(words.hashes) - n + 1, np.uint64)
    for j in range(n):
        out = out * np.uint64(_FACTOR) + words.hashes[j:j + len(out)]
    rows = words.rows()
    at = np.flatnonzero(rows[:len(out)] == rows[n - 1:])
    return mix(out[at]), at
