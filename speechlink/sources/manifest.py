"""The image vector manifest: one row per (speech, image path) with its vector.

Updates are incremental: only pairs not yet listed are appended, and the
manifest is written back deduplicated, so rerunning over the same files
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlink.session import path_exists

KEY = ["speech_id", "image_path"]


def update_manifest(spark: SparkSession, files: DataFrame, manifest_path: str) -> DataFrame:
    """Add unseen (speech_id, image_path) pairs of ``files`` to the manifest at ``manifest_path``.

    The new version is written beside the old one and then becomes current
    (a ``_current`` pointer file names it), so a failed run never leaves a
    half-written manifest behind.
    """
    files = files.select(*KEY, "embedding").dropDuplicates(KEY)
    current = current_version(spark, manifest_path)
    if current is not None:
        old = spark.read.parquet(current)
        fresh = files.join(old.select(*KEY), KEY, "left_anti")
        merged = old.unionByName(fresh).dropDuplicates(KEY)
        version = _next_version(current)
    else:
        merged = files
        version = 0
    target = f"{manifest_path}/v{version:06d}"
    merged.write.mode("error").parquet(target)
    _set_current(spark, manifest_path, target)
    return spark.read.parquet(target)


def current_version(spark: SparkSession, manifest_path: str) -> str | None:
    pointer = f"{manifest_path}/_current"
    if not path_exists(spark, pointer):
        return None
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(pointer)
    stream = p.getFileSystem(conf).open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine().strip()
    finally:
        stream.close()


def _next_version(current: str) -> int:
    return int(current.rstrip("/").rsplit("/v", 1)[1]) + 1


def _set_current(spark: SparkSession, manifest_path: str, target: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pointer = jvm.org.apache.hadoop.fs.Path(f"{manifest_path}/_current")
    fs = pointer.getFileSystem(conf)
    out = fs.create(pointer, True)
    out.write(bytearray(target.encode("utf-8")))
    out.close()
