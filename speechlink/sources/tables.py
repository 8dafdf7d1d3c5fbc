"""Load the input tables of a corpus folder.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Readers select only what a job needs, so Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlink.functions.ids import is_header_id
from speechlink.session import run_path

TABLES = (
    "speech_records", "article_pages", "listing_pages", "chunk_vectors", "image_files",
    "topic_assignments", "topic_dim", "theme_map", "prompt_vectors", "gazetteer",
)

ORDINAL = "_row_ordinal"
TABLE_ORDER = "_table_order"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def speech_rows(spark: SparkSession, folder: str, with_ordinal: bool = False) -> DataFrame:
    """speech_records without stray header lines (id equal to 'ID'/'id').

    ``with_ordinal`` adds two columns: ``ORDINAL``, a compact unique row key
    (stable when a lost task is recomputed), and ``TABLE_ORDER``, the row's
    (file path, row index in file) from the Parquet scan metadata, which
    orders rows as the table stores them however files are split into tasks;
    it decides wherever "first row in table order" counts.
    """
    df = table(spark, folder, "speech_records")
    if with_ordinal:
        df = df.withColumn(ORDINAL, F.monotonically_increasing_id()).withColumn(
            TABLE_ORDER, F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))
    return df.filter(~is_header_id(F.col("id")))


def assignment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """topic_assignments without the stray header row (trimmed id 'ID')."""
    df = table(spark, folder, "topic_assignments")
    return df.filter(F.coalesce(F.trim(F.col("id")) != F.lit("ID"), F.lit(True)))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the job output folder and read it back, so that several readers share the work and a lost executor repeats none of it."""
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
