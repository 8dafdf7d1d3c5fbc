"""Ranking operators and topic metrics against brute force."""

import itertools
import math
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from speechlink.operators.ranking import dense_position, top_k


def test_dense_position_with_hot_group(spark):
    random.seed(1)
    rows = [("hot", f"p{random.randint(0, 10**6):07d}-{i}") for i in range(3000)]
    rows += [(f"g{i % 50}", f"q{i:05d}") for i in range(500)]
    df = spark.createDataFrame(rows, "g string, path string")
    got = {(r.g, r.path): r.pos for r in dense_position(df, ["g"], ["path"], "pos", n_slices=16).collect()}
    want = {}
    for g, items in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        for i, (_, p) in enumerate(items):
            want[(g, p)] = i
    assert got == want


def test_dense_position_of_many_rows_in_several_partitions(spark):
    # Large enough for the range partitioning to sample its input, with a hot group, NULL groups and a wide column.
    n = 300_000
    df = spark.range(n, numPartitions=7).select(
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 1000 != 1, F.concat(F.lit("g"), F.col("id") % 500)).alias("g"),
        F.xxhash64("id").alias("path"), F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    plain = F.row_number().over(Window.partitionBy("g").orderBy("path")) - 1
    got = dense_position(df, ["g"], ["path"], "pos", n_slices=16)
    assert got.count() == n
    assert got.exceptAll(df.withColumn("pos", plain.cast("int"))).count() == 0


def test_top_k_ties_follow_order(spark):
    df = spark.createDataFrame([("a", 1.0, "x"), ("a", 1.0, "w"), ("a", 0.5, "z"), ("b", 2.0, "y")], "g string, s double, id string")
    got = sorted((r.g, r.rank, r.id) for r in top_k(df, ["g"], [F.col("s").desc(), F.col("id")], 2).collect())
    assert got == [("a", 1, "w"), ("a", 2, "x"), ("b", 1, "y")]


def npmi_brute(texts, words, window=10, eps=1e-12):
    wins = []
    for t in texts:
        toks = [m.lower() for m in __import__("regex").findall(r"[\p{L}\p{N}]+", t or "")]
        if not toks:
            continue
        n = max(len(toks) - window + 1, 1)
        wins += [set(toks[s:s + window]) for s in range(n)]
    total = len(wins)
    vals = []
    for a, b in itertools.combinations(sorted(set(words)), 2):
        pa = sum(a in w for w in wins) / total
        pb = sum(b in w for w in wins) / total
        pab = sum(a in w and b in w for w in wins) / total
        try:
            v = math.log((pab + eps) / (pa * pb)) / -math.log(pab + eps)
            vals.append(v if math.isfinite(v) else 0.0)
        except (ZeroDivisionError, ValueError):
            vals.append(0.0)
    return sum(vals) / len(vals) if vals else 0.0
