"""Exact deduplication as a stateful stream.

Documents arrive as a stream of files. Per distinct text the stream keeps
state that never expires: the digest, the identifier of the row that stays,
where that row's text lies (file and row), and how often the text occurred.
The state lives in an on-disk store with its checkpoints on shared storage, so
memory doesn't grow with the corpus and a restart goes on where it stopped.
Afterwards every row whose digest was seen more than once is compared with the
kept text in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlink.llm.tables import Scratch, row_place, rows_among, rows_outside
from speechlink.operators.gates import fail_if_rows
from speechlink.session import run_path
from speechlink.sources.tables import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
         "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}  # no disk is set aside for the state of every partition


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; NULL is empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _update_state(spark: SparkSession, base: str, id_type: str, files_per_batch: int | None) -> DataFrame:
    """Let the stream take in the arrivals it has not seen; returns (digest, kept, copies) of every distinct text so far."""
    arrivals = spark.readStream.schema(f"id {id_type}, place struct<file: string, row: bigint>, digest binary")
    if files_per_batch:
        arrivals = arrivals.option("maxFilesPerTrigger", files_per_batch)
    held = arrivals.parquet(f"{base}/arrivals").groupBy("digest").agg(F.max(F.struct("id", "place")).alias("kept"), F.count(F.lit(1)).alias("copies"))

    def keep(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{base}/state/batch={batch}")  # a batch that runs again replaces its own output

    with _settings(spark, STORE):
        (held.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", f"{base}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
    changes = spark.read.schema(f"digest binary, kept struct<id: {id_type}, place: struct<file: string, row: bigint>>, copies bigint").parquet(f"{base}/state")
    return changes.groupBy("digest").agg(F.max_by("kept", "copies").alias("kept"), F.max("copies").alias("copies"))


def _compare_bytes(docs: DataFrame, text: str, named: DataFrame) -> None:
    """Compare the full texts of every group of copies; differing texts under one digest stop the job."""
    hits = named.filter("copies > 1").select("place")
    rows = rows_among(docs.select(row_place().alias("place"), F.col(text).alias("text")), ["place"], hits)
    body = normalised(F.col("text"))
    differ = rows.groupBy(F.sha2(body, 256).alias("digest")).agg(F.min(body).alias("first"), F.max(body).alias("last")).filter("first != last")
    fail_if_rows(differ.select("digest"), "different texts share a digest")


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", base: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """One row per document: (key, place, keep_id, group_size, kept, text_sha256).

    Texts are equal when they are identical after lower-casing A-Z; NULL
    counts as empty. The row with the largest key stays, a NULL key last; of
    rows that repeat that key, the last by file and row. ``place`` tells where
    a row lies, so ``docs`` must be read from files. With ``base``, the folder
    of an earlier run, only new documents are passed: they are judged against
    all earlier ones, and the result covers old and new. An empty table gives
    no rows; other columns are not read.
    """
    spark, base = docs.sparkSession, base or run_path(docs.sparkSession, "exact_copies")
    arrivals = docs.select(F.col(key).alias("id"), row_place().alias("place"), F.unhex(F.sha2(normalised(F.col(text)), 256)).alias("digest"))
    arrivals.write.mode("append").parquet(f"{base}/arrivals")
    state = _update_state(spark, base, arrivals.schema["id"].dataType.simpleString(), files_per_batch)
    named = spark.read.schema(arrivals.schema).parquet(f"{base}/arrivals").join(state, "digest")
    _compare_bytes(docs, text, named)
    return named.select(F.col("id").alias(key), "place", F.col("kept.id").alias("keep_id"), F.col("copies").alias("group_size"),
                        (F.col("kept.place") == F.col("place")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def without_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns as they are."""
    scratch = Scratch(docs.sparkSession)
    dropped = written(exact_copies(docs, key, text, scratch.path("copies")).filter("not kept").select(F.col("place").alias("_place")), "dropped")
    scratch.remove("copies")  # nothing goes on from this state
    return rows_outside(docs.withColumn("_place", row_place()), ["_place"], dropped).drop("_place")
