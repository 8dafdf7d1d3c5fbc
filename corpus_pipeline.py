"""Prepare a training corpus: from raw documents to packed sequences.

Each stage takes the documents its predecessor kept. Its result is written as
Parquet and read again, so a stage that fails or loses executors repeats only
its own work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlink.llm import exact_copies, language, mixing, packing, similar_texts
from speechlink.llm.queries import source_weights, tokenizer_file
from speechlink.llm.tables import row_place, rows_outside
from speechlink.sources.tables import table, written

MIN_LANGUAGE_SCORE = 0.25  # below this a text is near no known language
BATCH = 1000


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers ``BATCH`` at a time: whole documents are long, and the buffers of larger batches stay with the executors."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH)


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts that are near no language."""
    small_batches(spark)
    found = language.language_column(F.col("text"), language.learn_profiles(docs))
    return docs.filter(found["score"] >= MIN_LANGUAGE_SCORE)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents with an equal text."""
    return exact_copies.without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every group of near copies: the one with the least id, or of several such the first by file and row. A NULL id comes last."""
    small_batches(spark)
    rows = docs.withColumn("_place", row_place())
    named = rows.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_place"))
    dropped = written(similar_texts.similar_groups(named, "_key").filter("_key != component_id").select("_key._place"), "near_copies")
    return rows_outside(rows, ["_place"], dropped).drop("_place")


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of every source up to its target; some are repeated, others left out."""
    small_batches(spark)
    return mixing.mixed_documents(docs, mixing.plan_mix(docs, source_weights))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in sequences of 4096 tokens, with the token ids of every piece."""
    small_batches(spark)
    return packing.pack_documents(docs, tokenizer_file(), keep_ids=True)


STAGES = [("language", known_languages), ("exact copies", without_copies), ("near copies", without_near_copies), ("mix", mixed), ("pack", packed)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the packed sequences."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
