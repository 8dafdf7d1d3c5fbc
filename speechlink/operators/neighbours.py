"""Near neighbours among many vectors, without comparing all pairs.

Every vector belongs to the few cells whose pivots it is nearest to, and only
vectors that share a cell are compared. A group small enough for one cell is
compared in full, so its neighbours are exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = 2000  # vectors in a cell, about
PROBES = 6  # cells of a vector
PIVOTS = 10_000  # at most, over all groups; beyond, cells grow and are compared in more blocks
BLOCK = 20_000  # vectors of a cell that are compared with as many others at once; most cells are one block
AT_ONCE = 4_000_000  # scores in memory, about
CLASSES = 128


def unit_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def in_cells(points: DataFrame, cell: int = CELL, probes: int = PROBES, pivots: int = PIVOTS, block: int = BLOCK) -> DataFrame:
    """``points`` (corpus, id, unit, ...) once for every comparison they take part in: columns ``cell``, ``i`` and ``j`` name it.

    Pivots are a bounded sample of the points. A cell that holds more than
    ``block`` points is cut into blocks, each compared with every other.
    """
    sizes = {r.corpus: r.n for r in points.groupBy("corpus").agg(F.count(F.lit(1)).alias("n")).collect()}  # a row per corpus
    total = sum(sizes.values())
    wanted = {c: min(n / cell, pivots * n / total) for c, n in sizes.items() if n > cell}
    rate = F.lit(0.0)
    for corpus, n in wanted.items():
        rate = F.when(F.col("corpus").eqNullSafe(corpus), n / sizes[corpus]).otherwise(rate)
    chosen = points.filter(F.pmod(F.xxhash64("id", F.lit("pivot")), F.lit(10**9)) < rate * 10**9).select("corpus", "unit").collect() if wanted else []
    known = {c: np.array([r.unit for r in chosen if r.corpus == c]) for c in {r.corpus for r in chosen}}

    @F.arrow_udf("array<int>")
    def cells(corpus: pa.Array, unit: pa.Array) -> pa.Array:
        names, units, found = corpus.to_pylist(), unit_matrix(unit), [[0]] * len(corpus)
        for name, centres in known.items():
            own = np.flatnonzero([n == name for n in names])
            near = np.argsort(-(units[own] @ centres.T), axis=1, kind="stable")[:, :probes]
            for k, row in zip(own.tolist(), near.tolist(), strict=True):
                found[k] = row
        return pa.array(found, pa.list_(pa.int32()))

    members = points.withColumn("cell", F.explode(cells("corpus", "unit")))
    blocks = F.broadcast(members.groupBy("corpus", "cell").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")))  # a row per pivot
    cut = members.join(blocks, ["corpus", "cell"]).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).filter("blocks = 1 or own != other")
    return cut.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("own", "other", "blocks")


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0)


def least_scores(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, score) of the ``k`` least finite scores of every row, rounded to 12 decimals; of equal ones the first.

    The ``k``-th least of the minima over disjoint classes of columns is never
    below the ``k``-th least score, so only scores up to it are sorted.
    """
    n, classes = scores.shape[1], max(CLASSES, 4 * k)
    limit = np.full((len(scores), 1), np.finfo(float).max)
    if n >= classes:
        minima = scores[:, :n // classes * classes].reshape(len(scores), -1, classes).min(1)
        limit = np.minimum(limit, np.partition(minima, k - 1, axis=1)[:, k - 1:k] + 1e-11)
    row, column = np.divmod(np.flatnonzero(scores <= limit), n)
    found = np.round(scores[row, column], 12)
    order = np.lexsort((column, found, row))
    row, column, found = row[order], column[order], found[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept], found[kept]


def _nearest(k: int, score: Callable[[np.ndarray, np.ndarray], np.ndarray]):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")  # equally near ones come by id
        units, found = unit_matrix(group["unit"]), []
        step = AT_ONCE // len(units) + 1
        for start in range(0, len(units), step):
            near = score(units[start:start + step], units)
            own = np.arange(len(near))
            near[own, own + start] = np.inf
            row, column, least = least_scores(near, k)
            found.append((row + start, column, least))
        owner, other, least = (np.concatenate(x) for x in zip(*found, strict=True))
        ids = group["id"].combine_chunks()
        near = pa.StructArray.from_arrays([pa.array(least), ids.take(pa.array(other))], ["score", "other"])
        bounds = np.searchsorted(owner, np.arange(len(units) + 1)).astype(np.int32)
        return pa.table({"corpus": group["corpus"], "id": ids, "near": pa.ListArray.from_arrays(pa.array(bounds), near)})

    return run


def nearest_neighbours(points: DataFrame, k: int, score: Callable[[np.ndarray, np.ndarray], np.ndarray] = squared_distances, **cells: int) -> DataFrame:
    """(corpus, id, other, score, rank): the ``k`` other points of the same corpus with the least ``score``, ties by id.

    ``points`` are (corpus, id, unit), ids unique within a corpus.
    """
    lists = in_cells(points.select("corpus", "id", "unit"), **cells).groupBy("corpus", "cell", "i", "j").applyInArrow(
        _nearest(k, score), "corpus string, id string, near array<struct<score double, other string>>")
    near = lists.groupBy("corpus", "id").agg(F.sort_array(F.flatten(F.collect_list("near"))).alias("near"))  # k for each comparison of a point
    near = near.withColumn("others", F.transform("near", lambda x: x["other"]))
    once = F.filter("near", lambda x, i: F.array_position("others", x["other"]) == i + 1)  # a pair may share several cells
    return near.select("corpus", "id", F.posexplode(F.slice(once, 1, k)).alias("at", "near")).select(
        "corpus", "id", "near.other", "near.score", (F.col("at") + 1).alias("rank"))
