"""Incremental speech-page ingestion: article fetches arrive as a stream and the
first valid fetch of every speech is kept.

The sink is append-only: a batch appends a fetch only when its speech is new
or the fetch is earlier (fetched_at, then page_id) than the one held, so late
rows still compete; the current table is the best row per speech. Reruns and
replays append nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlink.functions.html import is_valid_page
from speechlink.functions.ids import id_from_url
from speechlink.operators.ranking import first_per_group
from speechlink.session import path_exists, source_path
from speechlink.streaming.sources import table_stream

KEY = ["corpus", "speech_id"]
ORDER = ["fetched_at", "page_id"]
COLUMNS = ["corpus", "speech_id", "page_id", "fetched_at", "url"]


def candidates(df: DataFrame) -> DataFrame:
    valid = df.filter(F.coalesce(F.col("http_status") == 200, F.lit(False)) & is_valid_page(F.col("html")))
    rows = valid.select("corpus", id_from_url(F.col("url")).alias("speech_id"), "page_id", "fetched_at",
                        F.regexp_replace(F.col("url"), r"[?#].*$", "").alias("url")).filter(F.col("speech_id").isNotNull())
    return first_per_group(rows, KEY, ORDER)


def current(spark: SparkSession, path: str) -> DataFrame:
    return first_per_group(spark.read.parquet(path), KEY, ORDER).select(*COLUMNS)


def ingest_batch(spark: SparkSession, df: DataFrame, path: str) -> None:
    new = candidates(df)
    if path_exists(spark, path):
        held = current(spark, path).select(*KEY, F.col("fetched_at").alias("h_at"), F.col("page_id").alias("h_id"))
        new = new.join(held, KEY, "left").filter(
            F.col("h_at").isNull() | (F.col("fetched_at") < F.col("h_at")) |
            ((F.col("fetched_at") == F.col("h_at")) & (F.col("page_id") < F.col("h_id"))))
    new.select(*COLUMNS).write.mode("append").parquet(path)


def run_speech_ingest(spark: SparkSession, source: DataFrame, base: str) -> str:
    table_path = f"{base}/speech_pages"
    q = (source.writeStream.foreachBatch(lambda df, epoch: ingest_batch(spark, df, table_path))
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return table_path


def speech_ingest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    src_path = f"{folder.rstrip('/')}/article_pages.parquet"
    schema = spark.read.parquet(src_path).schema
    base = source_path(spark, "speech_ingest", folder)
    path = run_speech_ingest(spark, table_stream(spark, folder, "article_pages", schema), base)
    if not path_exists(spark, path):
        return spark.createDataFrame([], "corpus string, speech_id string, page_id bigint, fetched_at timestamp_ntz, url string")
    return current(spark, path)
