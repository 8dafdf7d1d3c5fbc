"""Groups of any number by density, with noise, from a minimum spanning tree.

Two points are as far apart as the largest of their distance and their core
distances (those to the ``least``-th neighbour). The spanning tree of these
lengths tells which points hang together at every level. Each comparison of
points that share a cell gives the tree of its own points; the tree of the
whole is made of edges of these, so no other pair is needed.

The last step walks one tree per corpus in one task. It holds about 100 bytes
a point, no vectors and no texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechlink.operators.neighbours import in_cells, nearest_neighbours, unit_matrix
from speechlink.sources.tables import written

LEAST = 12  # points in a group
SHORTEST = 1e-6  # shorter distances count as this
PROBES = 3  # cells of a point whose trees it joins


def spanning_tree(units: np.ndarray, core: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, length) of a minimum spanning tree, grown point by point."""
    n = len(units)
    norms, least = (units * units).sum(1), np.maximum(core, SHORTEST) ** 2
    near, source = np.full(n, np.inf), np.zeros(n, np.int64)  # squared lengths
    edges, at, out = [], 0, np.ones(n, bool)
    for _ in range(n - 1):
        out[at], near[at] = False, np.inf
        length = np.maximum(np.maximum(norms + norms[at] - 2 * (units @ units[at]), least), least[at])
        closer = np.flatnonzero(out & (length < near))
        near[closer], source[closer] = length[closer], at
        at = int(near.argmin())
        edges.append((source[at], at, np.sqrt(near[at])))
    a, b, length = np.array(edges, float).reshape(-1, 3).T
    return a.astype(np.int64), b.astype(np.int64), length


def _tree(group: pa.Table) -> pa.Table:
    a, b, length = spanning_tree(unit_matrix(group["unit"]), group["core"].to_numpy())
    return pa.table({"corpus": group["corpus"].take(pa.array(a)), "a": group["id"].take(pa.array(a)), "b": group["id"].take(pa.array(b)), "length": length})


def merges(n: int, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> tuple[list[list[int]], list[float], list[int], list[int]]:
    """(parts, level, size) of every node and the nodes at the top: points 0 to n - 1, then what joins at each level, all at once where lengths are equal."""
    root, node = list(range(n)), list(range(n))
    parts, level, size = [[] for _ in range(n)], [0.0] * n, [1] * n

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    order = np.argsort(length, kind="stable")
    for x, y, d in zip(a[order].tolist(), b[order].tolist(), length[order].tolist(), strict=True):
        if (x := top(x)) == (y := top(y)):
            continue
        if size[node[x]] < size[node[y]]:
            x, y = y, x
        big, small = node[x], node[y]
        joined = [small] if level[small] != d or not parts[small] else parts[small]
        if level[big] == d and parts[big]:
            parts[big] += joined
            size[big] += size[small]
        elif joined is not parts[small]:
            node[x] = len(parts)
            parts.append([big, small])
            level.append(d)
            size.append(size[big] + size[small])
        else:
            joined.append(big)
            size[small] += size[big]
            node[x] = small
        root[y] = x
    return parts, level, size, [node[k] for k in range(n) if root[k] == k]


def dense_groups(n: int, a: np.ndarray, b: np.ndarray, length: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray]:
    """(group, strength) of every point; -1 and 0 for noise.

    Going down from the whole, parts under ``least`` points drop out of their
    group, and where several larger ones part, each starts a group. The
    disjoint groups that last longest are chosen, never the whole.
    """
    parts, level, size, tops = merges(n, a, b, length)
    if len(tops) > 1:  # nothing links these at any level
        parts.append(tops)
        level.append(np.inf)
        size.append(n)
    start, inner, left, todo = [0.0], [[]], [[]], [(0, len(parts) - 1)]
    while todo:
        group, node = todo.pop()
        gone, large = 1 / level[node] if parts[node] else 0.0, [p for p in parts[node] if size[p] >= least]
        if len(large) == 1:
            todo.append((group, large[0]))
        for part in parts[node]:
            if len(large) > 1 and size[part] >= least:
                inner[group].append(len(start))
                todo.append((len(start), part))
                start.append(gone)
                inner.append([])
                left.append([])
            if len(large) != 1 or part != large[0]:
                left[group].append((part, gone))

    own = [sum(size[p] * (gone - start[g]) for p, gone in left[g]) for g in range(len(start))]
    best, chosen = own[:], [True] * len(start)
    for g in range(len(start) - 1, -1, -1):  # inner groups have higher numbers
        below = sum(best[k] for k in inner[g])
        if g == 0 or below > own[g]:
            best[g], chosen[g] = below, False
    group, strength, todo, number = np.full(n, -1), np.zeros(n), [0], 0
    while todo:
        g = todo.pop()
        if not chosen[g]:
            todo += inner[g]
            continue
        most = max(gone for _, gone in left[g])
        for part, gone in left[g]:
            walk = [part]
            while walk:
                if (p := walk.pop()) < n:
                    group[p], strength[p] = number, gone / most
                else:
                    walk += parts[p]
        number += 1
    return group, strength


def _grouped(least: int):
    def run(edges: pa.Table) -> pa.Table:
        ends = pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks]).combine_chunks().dictionary_encode()
        at, n = ends.indices.to_numpy(), len(edges)
        group, strength = dense_groups(len(ends.dictionary), at[:n], at[n:], edges["length"].to_numpy(), least)
        return pa.table({"corpus": edges["corpus"].slice(0, 1).take(pa.array(np.zeros(len(group), np.int64))), "id": ends.dictionary, "topic": pa.array(group, pa.int32()), "strength": strength})

    return run


def density_groups(points: DataFrame, least: int = LEAST, **cells: int) -> DataFrame:
    """(corpus, id, topic, strength) of all ``points`` (corpus, id, unit), each corpus by itself. ``topic`` is -1 for noise."""
    points = written(points.select("corpus", "id", "unit"), "density_points")
    core = nearest_neighbours(points, least, **cells).filter(F.col("rank") == least).select("corpus", "id", F.sqrt("score").alias("core"))
    cored = written(points.join(core, ["corpus", "id"]), "density_core")
    edges = in_cells(cored, **{"probes": PROBES} | cells).groupBy("corpus", "cell", "i", "j").applyInArrow(_tree, "corpus string, a string, b string, length double")
    found = edges.groupBy("corpus").applyInArrow(_grouped(least), "corpus string, id string, topic int, strength double")
    return points.select("corpus", "id").join(found, ["corpus", "id"], "left").select("corpus", "id", F.coalesce("topic", F.lit(-1)).alias("topic"), F.coalesce("strength", F.lit(0.0)).alias("strength"))
