"""Vector aggregation: component-wise means with map-side combine.

``Summarizer.mean`` is an imperative aggregate with partial aggregation, so a
group with many vectors is pre-reduced in every map task before the shuffle;
no group is ever collected into a list.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_vectors(df: DataFrame, group: list[str], vec: str, out: str = "embedding", count_col: str | None = None,
                 extra: tuple[Column, ...] = ()) -> DataFrame:
    """Component-wise mean (double precision) of ``vec`` per group, with further aggregates ``extra``."""
    aggs = [vector_to_array(Summarizer.mean(array_to_vector(F.col(vec).cast("array<double>")))).alias(out)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*group).agg(*aggs, *extra)


def sum_vectors(df: DataFrame, group: list[str], vec: str, out: str = "vsum", count_col: str = "n") -> DataFrame:
    """Component-wise sum per group (mean times count), with the count."""
    m = mean_vectors(df, group, vec, "_mean", count_col)
    return m.withColumn(out, F.transform("_mean", lambda x: x * F.col(count_col))).drop("_mean")
