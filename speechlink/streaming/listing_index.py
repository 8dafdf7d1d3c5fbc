"""Incremental listing index: listing pages arrive as a stream, in any order.

Each micro-batch parses only its own pages and appends their links to a table.
The index is derived from that table, so a page that arrives late still gives
an id its first occurrence. The stream checkpoint makes a restart resume; a
replayed batch adds nothing because fetches are told apart by their id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speechlink.plans.pages import index_of_parsed, parse_listing
from speechlink.session import path_exists, source_path
from speechlink.streaming.sources import table_stream


def run_listing_index_stream(spark: SparkSession, source: DataFrame, base: str) -> DataFrame:
    """Run the stream over ``source`` (a streaming DataFrame) until caught up; returns the index of all pages so far."""
    pages_path = f"{base}/pages"

    def batch(df: DataFrame, epoch: int) -> None:
        parse_listing(df).write.mode("append").parquet(pages_path)

    q = (source.writeStream.foreachBatch(batch).option("checkpointLocation", f"{base}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if not path_exists(spark, pages_path):
        return spark.createDataFrame([], "corpus string, id string, url string, page_num int, position int")
    return index_of_parsed(spark.read.parquet(pages_path).dropDuplicates(["listing_id"]))


def listing_index_stream(spark: SparkSession, folder: str) -> DataFrame:
    schema = spark.read.parquet(f"{folder.rstrip('/')}/listing_pages.parquet").schema
    return run_listing_index_stream(spark, table_stream(spark, folder, "listing_pages", schema), source_path(spark, "listing_index_stream", folder))
