"""Ranking operators.

``first_per_group`` and ``top_k`` are ``row_number`` filters, which Spark
plans as a partial WindowGroupLimit before the shuffle: each map task keeps
at most k rows per group, so a hot group never ships all its rows.
``dense_position`` numbers every row of a group without putting the group in
one task, for groups that may hold a large share of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from speechlink.session import run_path


def _order(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*_order(order))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def first_per_group(df: DataFrame, group: list[str], order: list) -> DataFrame:
    return top_k(df, group, order, 1, "_rn").drop("_rn")


def nan_to_null(c: Column) -> Column:
    """NaN sorts above every number in Spark; NULL sorts where we say."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def dense_position(df: DataFrame, group: list[str], order: list[str], out: str, n_slices: int | None = None) -> DataFrame:
    """0-based position of each row within its group, in ``order``, gap-free.

    The table is range-partitioned on (group, order): Spark samples the keys,
    so a group holding a third of all rows is cut into many slices. The sliced
    rows are written once: a second sampling would cut them elsewhere. Each
    slice counts its rows per group; a small per-(slice, group) table of
    counts gives every slice its offset; rows are then numbered within
    (slice, group) and shifted by that offset. No task holds a whole group.
    ``order`` must make the order total (end with a unique column).
    """
    spark = df.sparkSession
    n = n_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = run_path(spark, "slices")
    df.repartitionByRange(n, *[F.col(c) for c in group + order]).withColumn("_slice", F.spark_partition_id()).write.parquet(path)
    sliced = spark.read.schema(StructType([*df.schema, StructField("_slice", IntegerType())])).parquet(path)
    counts = sliced.groupBy("_slice", *group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    w = Window.partitionBy("_slice", *group).orderBy(*[F.col(c) for c in order])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ["_slice", *group]]
    return (
        sliced.join(offsets.withColumnsRenamed({c: f"_{c}" for c in ["_slice", *group]}), same, "left")
        .withColumn(out, (F.row_number().over(w) - 1 + F.col("_offset")).cast("int"))
        .drop("_slice", "_offset", *[f"_{c}" for c in ["_slice", *group]])
    )
