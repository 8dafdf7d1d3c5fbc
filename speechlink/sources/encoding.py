"""Text exports of speech records (CSV) in UTF-8, UTF-8 with BOM, or Windows-1251.

The encoding follows from the bytes: an export whose lines are all valid UTF-8
is read as such, any other as Windows-1251. Cells may hold line breaks, so one
task reads each file; write large exports as many files.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlink.sources.tables import written

BOM = "﻿"
UNDEFINED = "98"  # the one byte, in hexadecimal, that means nothing in Windows-1251


JAVA_CHARSETS = "spark.sql.legacy.javaCharsets"


@contextmanager
def java_charsets(spark: SparkSession):
    """Allow every JVM charset (Windows-1251 among them) for CSV reading and writing, then restore."""
    before = spark.conf.get(JAVA_CHARSETS, "false")
    spark.conf.set(JAVA_CHARSETS, "true")
    try:
        yield
    finally:
        spark.conf.set(JAVA_CHARSETS, before)


def read_csv(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .option("encoding", encoding).csv(path))
    return df.toDF(*[c.replace(BOM, "").strip() for c in df.columns])


def encoding_of(spark: SparkSession, path: str) -> str:
    """The encoding of the text files at ``path``; fails when their bytes fit none."""
    foreign = spark.read.text(path).filter(~F.is_valid_utf8("value"))  # lines keep their bytes as they are
    if foreign.isEmpty():
        return "UTF-8"
    if not foreign.filter(F.hex(F.col("value").cast("binary")).rlike(f"^(..)*{UNDEFINED}")).isEmpty():
        raise ValueError(f"{path}: neither UTF-8 nor Windows-1251")
    return "windows-1251"


def read_any_encoding(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """The export at ``path`` and its encoding.

    The decoded rows are written once as Parquet and read back, so later
    stages (and recomputation after a lost executor) never depend on the
    charset setting that decoding needed.
    """
    encoding = encoding_of(spark, path)
    with java_charsets(spark):
        return written(read_csv(spark, path, encoding), "decoded_export"), encoding
