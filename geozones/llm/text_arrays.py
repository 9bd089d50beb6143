"""Column texts as flat byte arrays, so that words are found and hashed in bulk.

Helpers for functions that run inside Arrow-batched tasks: they see one batch of
rows at a time and cut it into blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once.  A longer text forms a block of its own.
BLOCK_BYTES = 1 << 19
_STEP = 0x9E3779B97F4A7C15
_U = np.uint64


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row exclusive, bytes, row offsets) of consecutive blocks; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, len(column))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


@lru_cache
def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(20240607).integers(0, 2**64, 256, dtype=np.uint64) | _U(1)
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for blocks of the usual size."""
    held = _POWERS.get(base)
    if held is None or len(held) < n:
        held = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        held[0] = 1
        np.multiply.accumulate(held, out=held)
        if n <= 2 * BLOCK_BYTES:
            _POWERS[base] = held
    return held[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class RangeHasher:
    """64-bit hashes of any byte ranges of one block, each from two lookups."""

    def __init__(self, data: np.ndarray, lower: bool = False) -> None:
        n = len(data)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_byte_values(lower)[data] * _powers(_STEP, n), out=self._sums[1:])
        self._back = _powers(pow(_STEP, -1, 2**64), n + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts] + (ends - starts).astype(np.uint64))


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of a block, and the number of words before each row (one more at the end).

    A word is a run of bytes other than space and tab to carriage return.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty(len(data), bool)
    after[-1] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)
