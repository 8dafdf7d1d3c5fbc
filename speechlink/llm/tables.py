"""Intermediate tables of the document jobs, kept in the session's shared output folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlink.session import run_path
from speechlink.sources.tables import written

BUCKETS = 1 << 18


class Scratch:
    """Tables that only lead to later ones, in a folder made for one run.

    Each can be removed as soon as what follows from it is written; until then
    it spares the work behind it when executors are lost.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.names = spark, run_path(spark, "scratch"), set()

    def path(self, name: str) -> str:
        """Where this run keeps ``name``."""
        self.names.add(name)
        return f"{self.folder}/{name}"

    def written(self, df: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Delete tables of this run; a name that it did not write is an error."""
        context = self.spark.sparkContext
        for name in names:
            self.names.remove(name)
            path = context._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def row_place() -> Column:
    """Where a row of a table read from files lies: (file, row)."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def repeats(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Hashes of the keys, and of the keys with ``columns``, that more than one row has; for ``with_tie``."""
    hashes = rows.select(F.explode(F.array(F.xxhash64(key), F.xxhash64(key, *columns))).alias("_hash"))
    return written(hashes.groupBy("_hash").count().filter("count > 1").select("_hash"), "repeats")


def with_tie(rows: DataFrame, key: str, columns: list[str], repeated: DataFrame) -> DataFrame:
    """``rows`` with ``_tie``, a number that tells apart rows with the same key, NULL included; it is NULL where a key has one row.

    Hashes skip NULLs, so a hash of key and tie is that of the key alone unless
    the key repeats. The tie is a hash of ``columns``, which stays the same
    when a table is written anew; only rows equal in these too are told apart
    by their place, for which ``rows`` must be read from files.
    """
    whole = rows.withColumn("_key", F.xxhash64(key)).withColumn("_whole", F.xxhash64(key, *columns)).withColumn("_placed", F.xxhash64("_whole", row_place()))
    for name in ("_key", "_whole"):
        whole = whole.join(repeated.select(F.col("_hash").alias(name), F.lit(True).alias(f"{name}_repeats")), name, "left")
    tie = F.when(F.col("_key_repeats"), F.when(F.col("_whole_repeats"), F.col("_placed")).otherwise(F.col("_whole")))
    return whole.select(*rows.columns, tie.alias("_tie"))


def _split(rows: DataFrame, keys: list[str], named: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that may be among ``named``, rows that surely are not), told apart by key hashes.

    At most ``BUCKETS`` numbers are broadcast, however large ``named`` is, so
    wide rows need not be shuffled to find the few that are named.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")
    buckets = F.broadcast(named.select(bucket.alias("_bucket")).distinct())
    marked = rows.withColumn("_bucket", bucket)
    return marked.join(buckets, "_bucket", "left_semi").drop("_bucket"), marked.join(buckets, "_bucket", "left_anti").drop("_bucket")


def rows_among(rows: DataFrame, keys: list[str], named: DataFrame) -> DataFrame:
    """The rows whose ``keys`` occur in ``named`` (a table of these columns)."""
    return _split(rows, keys, named)[0].join(named, keys, "left_semi")


def rows_outside(rows: DataFrame, keys: list[str], named: DataFrame) -> DataFrame:
    """The rows whose ``keys`` don't occur in ``named`` (a table of these columns)."""
    near, far = _split(rows, keys, named)
    return far.unionByName(near.join(named, keys, "left_anti"))
