"""Group the fetches of a speech page into visits as they arrive.

Fetches less than ``GAP`` apart belong to one visit. Rows may come up to
``LATE`` after newer ones and in any order; a late one can join two visits.
Repeats of a fetch are dropped by keyed state that expires with the watermark.
Visits that can still grow are kept as one short row each, in a version per
batch, so a batch that runs again replaces its own output; the others move to
the table of closed visits and are never read again by the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speechlink.functions.ids import id_from_url
from speechlink.plans.pages import valid_article
from speechlink.session import path_exists, source_path
from speechlink.streaming.sources import table_stream

GAP = "30 days"
LATE = "30 days"
KEY = ["corpus", "speech_id"]
VISIT = "corpus string, speech_id string, first_at timestamp, last_at timestamp, n_fetches bigint, n_valid bigint, page struct<at: timestamp, page_id: bigint>"


def single_visits(fetches: DataFrame) -> DataFrame:
    """Every fetch of a speech page as a visit of its own; ``page`` is its earliest valid fetch."""
    at, valid = F.col("fetched_at").cast("timestamp"), valid_article(fetches)
    rows = fetches.select("corpus", id_from_url(F.col("url")).alias("speech_id"), at.alias("first_at"), at.alias("last_at"), F.lit(1).cast("long").alias("n_fetches"),
                          valid.cast("long").alias("n_valid"), F.when(valid, F.struct(at.alias("at"), "page_id")).alias("page"), F.col("page_id").alias("fetch_id"))
    return rows.filter("speech_id is not null")


def joined_visits(visits: DataFrame) -> DataFrame:
    """Visits with those less than ``GAP`` apart put together."""
    order = Window.partitionBy(*KEY).orderBy("first_at", "last_at")
    before = F.max("last_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = visits.withColumn("new", F.coalesce(F.col("first_at") >= before + F.expr(f"interval {GAP}"), F.lit(True)).cast("int"))
    numbered = starts.withColumn("visit", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*KEY, "visit").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n_fetches").alias("n_fetches"),
                                               F.sum("n_valid").alias("n_valid"), F.min("page").alias("page")).drop("visit")


def take_in(batch: DataFrame, number: int, base: str) -> None:
    """Add a batch to the open visits, and close those that nothing can join any more."""
    spark, old = batch.sparkSession, f"{base}/open/batch={number - 1}"
    visits = batch.drop("fetch_id")
    newest = batch.select(F.max("last_at").alias("newest"))
    if path_exists(spark, old):
        visits = visits.unionByName(spark.read.schema(VISIT).parquet(old))
        newest = newest.union(spark.read.schema("newest timestamp").parquet(f"{base}/newest/batch={number - 1}"))
    newest.agg(F.max("newest").alias("newest")).write.mode("overwrite").parquet(f"{base}/newest/batch={number}")
    limit = F.broadcast(spark.read.schema("newest timestamp").parquet(f"{base}/newest/batch={number}"))  # one row
    over = F.coalesce(F.col("last_at") + F.expr(f"interval {GAP}") <= F.col("newest") - F.expr(f"interval {LATE}"), F.lit(False))
    joined = joined_visits(visits).crossJoin(limit).withColumn("over", over).drop("newest").persist()
    for name, rows in (("closed", joined.filter("over")), ("open", joined.filter("not over"))):
        rows.drop("over").write.mode("overwrite").parquet(f"{base}/{name}/batch={number}")
    joined.unpersist()


def run_crawl_visits(spark: SparkSession, source: DataFrame, base: str) -> DataFrame:
    """Take in what ``source`` has that is new; returns all visits so far, open ones included."""
    fetches = single_visits(source).withWatermark("last_at", LATE).dropDuplicatesWithinWatermark(["fetch_id"])
    (fetches.writeStream.foreachBatch(lambda df, number: take_in(df, number, base))
     .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    columns = [*KEY, *(F.col(c).cast("timestamp_ntz").alias(c) for c in ("first_at", "last_at")), "n_fetches", "n_valid", F.col("page.page_id").alias("page_id")]
    if not path_exists(spark, f"{base}/newest"):
        return spark.createDataFrame([], VISIT).select(*columns)
    last = spark.read.parquet(f"{base}/newest").agg(F.max("batch")).first()[0]
    return spark.read.schema(VISIT).parquet(f"{base}/closed").select(*columns).unionByName(spark.read.schema(VISIT).parquet(f"{base}/open/batch={last}").select(*columns))


def crawl_visits_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of every speech page, from the stream of article fetches."""
    schema = spark.read.parquet(f"{folder.rstrip('/')}/article_pages.parquet").schema
    return run_crawl_visits(spark, table_stream(spark, folder, "article_pages", schema), source_path(spark, "crawl_visits", folder))
