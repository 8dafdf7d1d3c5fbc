"""How many distinct speeches each corpus has fetched, per day and to date.

Fetches arrive as a stream. Every batch adds one small sketch per corpus and
day to a table; sketches of the same day, and of all days so far, are merged
when the figures are read. Merging is idempotent and knows no order, so late
fetches count on their own day and no earlier fetch is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speechlink.functions.ids import id_from_url
from speechlink.plans.pages import valid_article
from speechlink.session import path_exists, source_path
from speechlink.streaming.sources import table_stream

PRECISION = 14  # sketches of 2^14 registers: about 1 % off


def daily_sketches(fetches: DataFrame) -> DataFrame:
    """(corpus, day, sketch) of the speeches with a valid fetch on a day."""
    rows = fetches.filter(valid_article(fetches)).select("corpus", F.to_date("fetched_at").alias("day"), id_from_url(F.col("url")).alias("id")).filter("id is not null")
    return rows.groupBy("corpus", "day").agg(F.hll_sketch_agg("id", PRECISION).alias("sketch"))


def reach(sketches: DataFrame) -> DataFrame:
    """(corpus, day, n_day, n_to_date) from stored sketches."""
    days = sketches.groupBy("corpus", "day").agg(F.hll_union_agg("sketch").alias("sketch"))
    so_far = Window.partitionBy("corpus").orderBy("day")  # a row per day
    return days.select("corpus", "day", F.hll_sketch_estimate("sketch").cast("double").alias("n_day"),
                       F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("n_to_date"))


def run_crawl_reach(spark: SparkSession, source: DataFrame, base: str) -> DataFrame:
    """Take in what ``source`` has that is new, and return the figures over all fetches so far."""
    path = f"{base}/sketches"
    (source.writeStream.foreachBatch(lambda df, _: daily_sketches(df).write.mode("append").parquet(path))
     .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    if not path_exists(spark, path):
        return spark.createDataFrame([], "corpus string, day date, n_day double, n_to_date double")
    return reach(spark.read.parquet(path))


def crawl_reach(spark: SparkSession, folder: str) -> DataFrame:
    schema = spark.read.parquet(f"{folder.rstrip('/')}/article_pages.parquet").schema
    return run_crawl_reach(spark, table_stream(spark, folder, "article_pages", schema), source_path(spark, "crawl_reach", folder))
