"""Exports: long speech-topic and image-topic tables, and the run log."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlink.plans.assignments import TOPIC_COUNTS, best_row_per_speech
from speechlink.plans.images import SOFTMAX_SCALE, image_prob_rows
from speechlink.plans.topics import MIN_TOPIC_SIZE, SEED
from speechlink.plans.vectors import TAU_BASE, TAU_STEPS, doc_topic_rows, explode_probs
from speechlink.session import run_path, table_path
from speechlink.sources.tables import table

LONG_COLUMNS = ["kind", "corpus", "id", "image_path", "topic_id", "topic_label", "topic_group", "probability"]


def image_long(spark: SparkSession, folder: str) -> DataFrame:
    rows = image_prob_rows(spark, folder)
    return rows.select("corpus", "speech_id", "image_path", "topic_ids", F.posexplode("probs").alias("pos", "probability")).select(
        "corpus", F.col("speech_id").alias("id"), "image_path", F.element_at("topic_ids", F.col("pos") + 1).alias("topic_id"), "probability")


def long_tables(spark: SparkSession, folder: str) -> DataFrame:
    speech = explode_probs(doc_topic_rows(spark, folder)).select(
        F.lit("speech").alias("kind"), "corpus", "id", F.lit(None).cast("string").alias("image_path"), "topic_id", "probability")
    image = image_long(spark, folder).select(F.lit("image").alias("kind"), "corpus", "id", "image_path", "topic_id", "probability")
    dim = table(spark, folder, "topic_dim").dropDuplicates(["corpus", "topic_id"]).select("corpus", "topic_id", "topic_label", "topic_group")
    # the topic dictionary is fixed-size; broadcast it so the N x K rows never shuffle on ~K keys
    return speech.unionByName(image).join(F.broadcast(dim), ["corpus", "topic_id"], "left").select(*LONG_COLUMNS)


def export_long_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Long tables written as Parquet partitioned by corpus, plus a CSV export of the same rows."""
    base = run_path(spark, "long_tables")
    long_tables(spark, folder).write.partitionBy("corpus").parquet(f"{base}/parquet")
    written = spark.read.parquet(f"{base}/parquet")
    written.write.option("header", True).partitionBy("corpus").csv(f"{base}/csv")
    return written.select(*LONG_COLUMNS)


def run_params() -> dict:
    return {
        "topic_counts": TOPIC_COUNTS, "min_topic_size": MIN_TOPIC_SIZE, "seed": SEED,
        "image_softmax_scale": SOFTMAX_SCALE, "tau_ladder": {"base": TAU_BASE, "steps": TAU_STEPS},
    }


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Append this run's parameters and output row counts to the run-log table; returns the log."""
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    n_speeches = best_row_per_speech(spark, folder).count()
    n_doc = doc_topic_rows(spark, folder).agg(F.coalesce(F.sum("k"), F.lit(0))).first()[0]  # a probability per topic: none need be computed
    n_img = image_prob_rows(spark, folder).agg(F.coalesce(F.sum(F.size("topic_ids")), F.lit(0))).first()[0]
    rec = spark.createDataFrame(
        [(started, json.dumps(run_params(), sort_keys=True), int(n_speeches), int(n_doc), int(n_img))],
        "run_at timestamp, params string, n_speeches bigint, n_doc_topic bigint, n_image_topic bigint")
    path = table_path(spark, "run_log")
    rec.write.mode("append").parquet(path)
    return spark.read.parquet(path)
