"""Word and shingle hashes of whole texts, computed on Arrow buffers.

A word is a run of bytes other than space and the control characters 9 to 13,
so words never depend on a locale. Texts are read in slices of whole rows of
about ``SLICE_BYTES``; a longer text forms a slice of its own, so memory stays
bounded by the longest text and no text is ever cut.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 500_000

_RNG = np.random.default_rng(20_240_501)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _give_back() -> None:
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # of the GNU C library
        trim(0)


def _then_give_back(batches: Iterator) -> Iterator:
    yield from batches
    _give_back()


def frugal(run: Callable) -> Callable:
    """``run``, a function for mapInArrow or applyInArrow, whose worker gives back free memory at its end.

    Workers serve later stages too, and would otherwise keep what they once needed.
    """

    def wrapped(rows):
        found = run(rows)
        if not isinstance(found, pa.Table):
            return _then_give_back(found)
        _give_back()
        return found

    return wrapped


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row offsets) of consecutive row ranges of a string column; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if pa.types.is_large_string(texts.type) else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, end, data[ends[row]:ends[end]], ends[row:end + 1] - ends[row]
        row = end


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of every word of a slice; a word never crosses a row."""
    inside = ~_SEPARATOR[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[heads[1:] - 1] = inside[heads[1:] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, "right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, lower: bool = False, apart: tuple[int, ...] = (9, 10, 11, 12, 13, 32)) -> np.ndarray:
    """A 64-bit hash of every word; ``lower`` treats A-Z as a-z. Bytes of ``apart`` belong to no word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    data = data[starts[0]:]
    starts = starts - starts[0]
    if lower:
        data = _LOWER[data]
    table = _BYTE.copy()
    table[list(apart)] = 0
    gaps = np.diff(starts, append=len(data))
    powers = np.full(int(gaps.max()), _BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    place = np.arange(len(data)) - np.repeat(starts, gaps)
    return mix(np.add.reduceat(table[data] * powers[place], starts))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` words, by the position of its first word."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    factor, total = _BASE, np.zeros(n, np.uint64)
    for k in range(width):
        total += words[k:k + n] * factor
        factor = np.uint64((int(factor) * int(_BASE) + 2 * k) & 0xFFFFFFFFFFFFFFFF) | np.uint64(1)
    return mix(total + np.uint64(width))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over every row of a slice, 0 for an empty row."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def count_words(text: Column) -> Column:
    """Number of words of every text; NULL has none."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        parts = [np.bincount(word_starts(data, offsets)[2], minlength=end - first) for first, end, data, offsets in slices(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), pa.int64())

    return count(text)
