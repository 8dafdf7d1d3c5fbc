"""Hashed text features and the linear models trained on them.

A text is the set of its words and of their first four bytes, hashed into
``WIDTH`` columns, plus three columns for its form: how much of it repeats, is
upper case or is made of symbols. Models are trained on a bounded sample of
labelled rows, then score every text in one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechlink.llm.words import mix, row_sums, slices, word_hashes, word_starts

WIDTH = 1 << 18
FORM_STEPS = 10
SAMPLE = 8000  # labelled rows a model is trained on, at most
MIN_TEXTS = 3  # a column seen in fewer training texts stays 0

_LETTER_CASE = np.zeros(256, np.uint8)
_LETTER_CASE[65:91] = 1
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[*range(33, 39), 42, 43, 60, 61, 62, 64, 94, 95, 124, 126]] = True


class Rows:
    """Sets of columns: those of row k are ``columns[bounds[k]:bounds[k + 1]]``."""

    def __init__(self, columns: np.ndarray, bounds: np.ndarray):
        self.columns, self.bounds = columns, bounds
        self.owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of every row's columns."""
        return np.bincount(self.owner, weights[self.columns], len(self.bounds) - 1)

    def summed(self, factors: np.ndarray, width: int) -> np.ndarray:
        """Sum of the factors of the rows that have each column."""
        return np.bincount(self.columns, factors[self.owner], width)

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.bounds)[rows]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        return Rows(self.columns[np.repeat(self.bounds[rows] - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds)


def features(texts: pa.Array) -> Iterator[Rows]:
    """The rows of every slice of a text column, in order. A text without words has only its form."""
    for first, end, data, offsets in slices(texts):
        n = end - first
        starts, ends, rows = word_starts(data, offsets)
        words = word_hashes(data, starts, lower=True)
        heads = _first_bytes(data, starts, ends)
        hashed = np.concatenate([words, heads]) % np.uint64(WIDTH)
        pairs = np.unique(np.concatenate([rows, rows]) * WIDTH + hashed.astype(np.int64))
        owner = pairs // WIDTH
        total, distinct = np.bincount(rows, minlength=n), np.bincount(np.unique(rows * (1 << 40) + (words >> np.uint64(24)).astype(np.int64)) >> 40, minlength=n)
        size = np.maximum(np.diff(offsets), 1)
        shares = [distinct / np.maximum(total, 1), row_sums(_LETTER_CASE[data], offsets) / size, np.minimum(4 * row_sums(_SYMBOL[data], offsets) / size, 1)]
        form = np.stack([WIDTH + k * (FORM_STEPS + 1) + (share * FORM_STEPS).astype(np.int64) for k, share in enumerate(shares)], 1)
        order = np.argsort(np.concatenate([owner, np.repeat(np.arange(n), len(shares))]), kind="stable")
        yield Rows(np.concatenate([pairs % WIDTH, form.ravel()])[order], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n) + len(shares))]))


def _first_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, n: int = 4) -> np.ndarray:
    value = np.zeros(len(starts), np.uint64)
    for k in range(n):
        at = starts + k
        inside = at < ends
        byte = data[np.minimum(at, max(len(data) - 1, 0))].astype(np.uint64) if len(data) else value
        byte = np.where((byte >= 65) & (byte < 91), byte + np.uint64(32), byte)
        value = (value << np.uint64(8)) | np.where(inside, byte, np.uint64(0))
    return mix(value + np.uint64(1))


COLUMNS = WIDTH + 3 * (FORM_STEPS + 1)


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, grades: list[str], sample: int = SAMPLE) -> tuple[Rows, np.ndarray]:
    """(features, labels) of at most ``sample`` labelled documents, chosen by a hash of their key.

    Labels come as one row of numbers per document, in the order of
    ``grades``; rows with a NULL among them are not used.
    """
    known = labels.select(F.col(key).alias("_id"), *[F.col(g).cast("double").alias(f"_{k}") for k, g in enumerate(grades)]).dropna()
    chosen = known.orderBy(F.xxhash64("_id"), *known.columns).limit(sample)
    rows = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")).filter("_text is not null").join(F.broadcast(chosen), "_id").drop("_id")

    def described(batches):
        for batch in batches:
            given = [batch.column(f"_{k}") for k in range(len(grades))]
            start = 0
            for part in features(batch.column("_text")):
                n = len(part.bounds) - 1
                columns = pa.ListArray.from_arrays(pa.array(part.bounds, pa.int32()), pa.array(part.columns, pa.int32()))
                yield pa.record_batch([columns, *(g.slice(start, n) for g in given)], ["columns", *(f"_{k}" for k in range(len(grades)))])
                start += n

    found = rows.mapInArrow(described, "columns array<int>" + "".join(f", _{k} double" for k in range(len(grades)))).toArrow().combine_chunks()
    if not len(found):
        return Rows(np.zeros(0, np.int64), np.zeros(1, np.int64)), np.zeros((0, len(grades)))
    lists = found["columns"].combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
    rows = Rows(lists.flatten().to_numpy().astype(np.int64), bounds)
    order = np.lexsort([np.add.reduceat(rows.columns, bounds[:-1]), np.diff(bounds)])  # tasks finish in any order
    return rows.take(order), np.stack([found[f"_{k}"].to_numpy() for k in range(len(grades))], 1)[order]


def descend(rows: Rows, high: np.ndarray, slope: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], more: np.ndarray, steps: int = 40,
            rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Fit column weights and further parameters ``more`` by adaptive gradient steps over all rows.

    ``slope(scores, more)`` gives the loss's derivative by each row's score
    and by ``more``. Columns are scaled by how much more often they occur in
    the rows marked 1 in ``high`` than in the others (the logarithm of the
    ratio), so that a few telling words count at once.
    """
    seen = np.bincount(rows.columns, minlength=COLUMNS)
    among = rows.summed(high, COLUMNS)
    ratio = np.log((among + 1) / (high.sum() + 2)) - np.log((seen - among + 1) / (len(high) - high.sum() + 2))
    used = seen >= MIN_TEXTS
    keep = used[rows.columns]
    rows = Rows((np.cumsum(used) - 1)[rows.columns[keep]], np.concatenate([[0], np.cumsum(keep)])[rows.bounds])
    scale, size, n = ratio[used], int(used.sum()), max(1, len(high))
    theta = np.concatenate([np.zeros(size), more])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        by_row, by_more = slope(rows.times(theta[:size] * scale), theta[size:])
        down = np.concatenate([rows.summed(by_row, size) * scale / n + decay * theta[:size], by_more / n])
        first, second = 0.9 * first + 0.1 * down, 0.99 * second + 0.01 * down**2
        theta = theta - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(COLUMNS)
    weights[used] = theta[:size] * scale
    return weights, theta[size:]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
