"""Shuffle a document table into shards of equal row counts, in two passes.

The first pass scatters rows into buckets by a seeded hash, so many that each
fits in memory; rows that share a key, or are equal, are scattered like all
others. The second shuffles each bucket by itself
(Fisher-Yates) and writes it. Bucket after bucket gives one random order of
all rows, which the shards cut into equal runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from speechlink.llm.tables import repeats, with_tie
from speechlink.session import run_path

BUCKET_BYTES = 32_000_000


def _row_bytes(rows: DataFrame) -> Column:
    """About how much memory a row takes, whatever its columns are."""
    flat = lambda kind: kind.split("(")[0] in ("string", "binary", "varchar", "char")
    size = lambda name, kind: F.octet_length(name) if flat(kind) else F.octet_length(F.to_json(F.struct(name))) if kind.startswith(("array", "struct", "map")) else F.lit(8)
    return sum((F.coalesce(size(name, kind), F.lit(0)) for name, kind in rows.dtypes), F.lit(16))


def write_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", seed: int = 0, path: str | None = None) -> DataFrame:
    """Write ``docs`` to a new table at ``path``, partitioned by ``shard``, and return that table.

    Adds ``shard`` and ``slot``, the row's place in its shard counted from 0
    without gaps; columns of these names are replaced. Row counts of shards
    differ by one at most. The same files and seed give the same places; so do
    the same rows in other files if no two are equal in key and text. ``docs``
    must be read from files. An empty table is written as an empty table.
    """
    path = path or run_path(docs.sparkSession, "shards")
    rows = docs.drop("shard", "slot")
    total = rows.agg(F.sum(_row_bytes(rows))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1
    rows = with_tie(rows, key, [text], repeats(rows, key, [text]))
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), key, "_tie"), F.lit(buckets))).drop("_tie")
    sizes = np.zeros(buckets, np.int64)
    for r in rows.groupBy("_bucket").count().collect():  # a number per bucket
        sizes[r["_bucket"]] = r["count"]
    first, count = np.cumsum(sizes) - sizes, int(sizes.sum())

    def shuffled(bucket: pa.Table) -> pa.Table:
        number = bucket["_bucket"][0].as_py()
        ordered = pc.sort_indices(bucket.select([key, text]), sort_keys=[(key, "ascending"), (text, "ascending")])
        order = ordered.take(pa.array(np.random.default_rng([seed, number]).permutation(len(bucket))))
        place = np.arange(len(bucket)) + first[number]
        shard = place * shards // count
        slot = place + (-shard * count) // shards  # a shard starts at the first place that belongs to it
        return bucket.drop_columns("_bucket").take(order).append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(slot, pa.int64()))

    kinds = StructType([*rows.drop("_bucket").schema, StructField("shard", IntegerType()), StructField("slot", LongType())])
    rows.groupBy("_bucket").applyInArrow(shuffled, kinds).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(kinds).parquet(path)
