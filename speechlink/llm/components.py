"""Connected components of a link table, as Spark joins and aggregations."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechlink.llm.tables import Scratch


def _with_least(edges: DataFrame) -> DataFrame:
    """Every (u, v) with ``m``, the least of u and all its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (two columns of ids); the component is its least node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the least node it knows. Edges never
    grow in number and the rounds grow with the logarithm of the longest
    chain. Every round is written to shared storage and replaces the one
    before. Links that repeat, join a node to itself or hold a NULL are
    ignored; no links give no rows.
    """
    a, b = links.columns
    scratch = Scratch(links.sparkSession)
    edges = scratch.written(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                            .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct(), "round-0")
    state = _state(edges)
    for turn in count(1):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = _with_least(scratch.written(large, f"large-{turn}"))
        small = (near.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.*").filter(F.col("u") != F.col("v")).distinct())
        edges = scratch.written(small, f"round-{turn}")
        scratch.remove(f"round-{turn - 1}", f"large-{turn}")
        before, state = state, _state(edges)
        if state == before:
            break
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
