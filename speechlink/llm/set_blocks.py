"""Comparisons within large groups of sets, block by block.

A group is cut into blocks of bounded size along an order in which blocks that
lie apart need no comparison: either no pair of theirs can link, or every pair
must. Only the other pairs of blocks are handed to tasks, one pair to a group.
Blocks and the pairs to compare are written once: several steps read them, and
plans that repeat the work behind them fill the memory of Spark's driver.

Sets of sizes s and t link when 9 * shared >= 4 * (s + t), which is a Jaccard
similarity of 0.8, or equally when they differ in at most a ninth of s + t.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechlink.llm.words import frugal
from speechlink.sources.tables import written

BLOCK = 1 << 18  # shingles of a block; each set counts as SET_COST more
SET_COST = 500
COLUMNS = 4096  # shingles that one matrix product covers
UNKNOWN = 1 << 40


def in_blocks(rows: DataFrame, group: str, order: Column) -> DataFrame:
    """``rows`` (with ``set`` and ``size``) and their ``block`` in the group; blocks follow ``order``, which has few distinct values."""
    rows = rows.withColumn("step", order)
    steps = rows.groupBy(group, "step").agg(F.sum(F.col("size") + SET_COST).alias("cost"))
    before = F.sum("cost").over(Window.partitionBy(group).orderBy("step").rowsBetween(Window.unboundedPreceding, -1))
    at = F.coalesce("before", F.lit(0)) + F.pmod(F.xxhash64("set"), "cost")
    return rows.join(steps.withColumn("before", before), [group, "step"]).withColumn("block", F.floor(at / BLOCK).cast("int")).drop("step", "cost", "before")


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the row of each."""
    values = np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy(zero_copy_only=False) for c in lists.chunks)])
    return values, np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())


def shared_counts(a: pa.ChunkedArray, b: pa.ChunkedArray) -> np.ndarray:
    """How many values each list of ``a`` shares with each of ``b``; no list holds a value twice."""
    sides = [_flat(a), _flat(b)]
    common = np.intersect1d(sides[0][0], sides[1][0])
    held = []
    for (values, rows), n in zip(sides, (len(a), len(b)), strict=True):
        kept = np.isin(values, common)
        column, rows = np.searchsorted(common, values[kept]), rows[kept]
        order = np.argsort(column, kind="stable")
        held.append((column[order], rows[order], n))
    total = np.zeros((len(a), len(b)), np.int64)
    for first in range(0, len(common), COLUMNS):
        parts = []
        for column, rows, n in held:
            lo, hi = np.searchsorted(column, [first, first + COLUMNS])
            part = np.zeros((n, COLUMNS), np.float32)
            part[rows[lo:hi], column[lo:hi] - first] = 1
            parts.append(part)
        total += (parts[0] @ parts[1].T).astype(np.int64)
    return total


def _linked(group: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """The two sides of a pair of blocks, and which of their sets link."""
    a, b = group.filter(group["probe"]), group.filter(pc.invert(group["probe"]))
    sizes = a["size"].to_numpy()[:, None] + b["size"].to_numpy()[None, :]
    return a, b, 9 * shared_counts(a["tokens"], b["tokens"]) >= 4 * sizes


def _joining_links(group: pa.Table) -> pa.Table:
    """Links of a pair of blocks that join what no earlier link of it has joined."""
    probes, members, linked = _linked(group)
    probes, members = probes["set"].to_pylist(), members["set"].to_pylist()
    root = {k: k for k in (*probes, *members)}

    def top(k):
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    links = []
    for probe, row in zip(probes, linked, strict=True):
        for k in np.flatnonzero(row).tolist():
            if (a := top(probe)) != (b := top(members[k])):
                root[a] = b
                links.append((probe, members[k]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _paired(probes: DataFrame, members: DataFrame, grid: DataFrame, group: str, sets: DataFrame):
    """Rows of both sides of every pair (i, j) of blocks in ``grid``, grouped by it."""
    a = probes.withColumnRenamed("block", "i").join(grid, [group, "i"]).withColumn("probe", F.lit(True))
    b = members.withColumnRenamed("block", "j").join(grid, [group, "j"]).withColumn("probe", F.lit(False))
    return a.unionByName(b).join(sets, "set").groupBy(group, "i", "j")


def family_links(family: DataFrame, linked: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that join the family members without a link to their leader to the others.

    ``family``: (leader, set, size, rare), where ``rare`` shingles are in no
    other member's set that this search must find; ``linked``: its (leader,
    set) that link. So two sets share at most their frequent shingles, and
    blocks whose sets have too few of them for the other's sizes are skipped:
    pages with a common frame and texts of their own are not compared.
    """
    rows = family.select("leader", "set", "size", (9 * (F.col("size") - F.col("rare")) - 4 * F.col("size")).alias("room"))
    by_size = F.floor(64 * F.log(F.col("size"))).cast("int")
    probes = written(in_blocks(rows.join(linked, ["leader", "set"], "left_anti"), "leader", by_size), "family_probes")
    members = written(in_blocks(rows, "leader", by_size), "family_members")
    i, j = (side.groupBy("leader", F.col("block").alias(k)).agg(F.min("size").alias(f"{k}_size"), F.max("room").alias(f"{k}_room")) for side, k in ((probes, "i"), (members, "j")))
    grid = i.join(j, "leader").filter((4 * F.col("i_size") <= F.col("j_room")) & (4 * F.col("j_size") <= F.col("i_room"))).select("leader", "i", "j")
    return _paired(probes.drop("room"), members.drop("room"), written(grid, "family_grid"), "leader", sets).applyInArrow(frugal(_joining_links), "a long, b long")


def _partners(group: pa.Table) -> pa.Table:
    """For every set of a pair of blocks, the copies of its partners in the other block."""
    a, b, linked = _linked(group)
    linked &= a["set"].to_numpy()[:, None] != b["set"].to_numpy()[None, :]
    sets, found = [a["set"].to_numpy()], [linked @ b["copies"].to_numpy()]
    if group["i"][0].as_py() != group["j"][0].as_py():
        sets.append(b["set"].to_numpy())
        found.append(a["copies"].to_numpy() @ linked)
    return pa.table({"set": np.concatenate(sets), "partners": np.concatenate(found).astype(np.int64)})


def count_partners(rows: DataFrame, centres: DataFrame, sets: DataFrame) -> DataFrame:
    """(set, partners): how many documents with another set each set links with, among ``rows`` of its component.

    ``rows``: (component, set, size, copies). ``centres``: (set, differ), in how
    many shingles a set differs from the one central set of its component.
    Two sets differ in no more than both differ from the centre, so the
    partners of most sets in a dense group follow from its centre's: blocks
    near enough to it link as a whole and are only counted.
    """
    spare = F.coalesce(9 * F.col("differ") - F.col("size"), F.lit(UNKNOWN))  # two sets must link if theirs add up to 0 or less
    rows = rows.join(centres, "set", "left").withColumn("spare", spare).drop("differ")
    rows = written(in_blocks(rows, "component", F.least(F.floor(16 * F.col("spare") / F.col("size")), F.lit(100)).cast("int")), "component_blocks")
    i, j = (rows.groupBy("component", F.col("block").alias(k)).agg(F.max("spare").alias(f"{k}_spare"), F.sum("copies").alias(f"{k}_copies")) for k in "ij")
    grid = written(i.join(j, "component").withColumn("sure", F.col("i_spare") + F.col("j_spare") <= 0), "component_grid")
    sure = grid.filter("sure").groupBy("component", F.col("i").alias("block")).agg(F.sum("j_copies").alias("near"), F.max(F.col("i") == F.col("j")).alias("own"))
    counted = rows.join(sure, ["component", "block"]).select("set", (F.col("near") - F.when(F.col("own"), F.col("copies")).otherwise(0)).alias("partners"))
    rows = rows.drop("spare")
    compared = _paired(rows, rows, grid.filter("not sure and i <= j").select("component", "i", "j"), "component", sets).applyInArrow(frugal(_partners), "set long, partners long")
    return counted.unionByName(compared).groupBy("set").agg(F.sum("partners").alias("partners"))
