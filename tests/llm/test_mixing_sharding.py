import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from speechlink.llm import mixing, sharding


def weights(sources):
    return [float(k % 3 + 1) for k in range(len(sources))]


@pytest.mark.parametrize(("sizes", "given_", "expected"), [([100, 100], [1, 3], [50, 150]), ([10, 90, 100], [5, 1, 1], [30, 85, 85]), ([0, 50], [1, 1], [0, 50]), ([], [], [])])
def test_targets(sizes, given_, expected):
    assert mixing.share_out(sizes, given_) == pytest.approx(expected)


def test_quotas_are_split_exactly():
    quotas = np.array([1000, 37, 0, 5])
    split = mixing.split_quotas(quotas, 7, np.random.default_rng(1))
    assert (split.sum(0) == quotas).all() and np.ptp(split.sum(1)) <= 3


def test_nearest_subset():
    rng = np.random.default_rng(4)
    for _ in range(200):
        sizes, target = rng.integers(1, 40, rng.integers(0, 9)), int(rng.integers(0, 120))
        sums = [int(sizes[[k >> j & 1 == 1 for j in range(len(sizes))]].sum()) for k in range(1 << len(sizes))]
        found = mixing.nearest_subset(sizes, target)
        assert len(set(found)) == len(found)
        assert abs(int(sizes[found].sum()) - target) == min(abs(x - target) for x in sums)


@pytest.mark.parametrize(("block", "off"), [(5000, 0.1), (100_000, 0.05)])
def test_mix_meets_its_targets(spark, data_root, monkeypatch, block, off):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", block)
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    mix = mixing.plan_mix(docs, weights)
    found = mixing.mixed_sizes(mix).join(mix.sizes.select("id", "source"), "id").toPandas()
    sizes = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in docs.collect()}
    assert dict(zip(found["id"], found["size"], strict=True)) == sizes
    assert (found.taken <= 3 * found["size"]).all()
    by = found.groupby("source").agg({"taken": "sum", "target": "first"})
    assert (abs(by.taken / by.target - 1) < off).all()
    rows = mixing.mixed_documents(docs, mix)
    assert rows.columns == docs.columns
    copies = rows.groupBy("doc_id").count().toPandas().set_index("doc_id")["count"]
    assert all(r.taken == r.words * copies.get(r.id, 0) for r in found.rename(columns={"size": "words"}).itertuples())
    key = lambda df: sorted(map(tuple, df.select("id", "size", "source_size", "target", "taken").collect()))
    assert key(mixing.write_mix(docs, mix)) == key(mixing.mixed_sizes(mix))
    again = mixing.mixed_sizes(mixing.plan_mix(docs.repartition(5), weights)).toPandas().set_index("id").taken
    assert again.sort_index().equals(found.set_index("id").taken.sort_index())


def test_mix_of_odd_rows(odd_docs):
    mix = mixing.plan_mix(odd_docs, weights)
    assert mixing.mixed_sizes(mix).count() == odd_docs.count()
    assert mixing.mixed_documents(odd_docs, mix).columns == odd_docs.columns
    assert sorted(map(repr, mixing.write_mix(odd_docs, mix).collect())) == sorted(map(repr, mixing.mixed_sizes(mix).collect()))
    none = odd_docs.limit(0)
    assert mixing.mixed_sizes(mixing.plan_mix(none, weights)).collect() == []


def test_shards_hold_every_row_once(odd_docs, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 100_000)
    found = sharding.write_shards(odd_docs, 7)
    assert sorted(map(repr, found.drop("shard", "slot").collect())) == sorted(map(repr, odd_docs.drop("shard").collect()))
    slots = found.select("shard", "slot").toPandas().groupby("shard").slot
    assert slots.count().max() - slots.count().min() <= 1 and len(slots) == 7
    assert all(sorted(s) == list(range(len(s))) for _, s in slots)
    places = lambda df: sorted((str(r.doc_id), r.shard, r.slot) for r in df.filter("doc_id between 1 and 29").collect())
    assert places(sharding.write_shards(odd_docs.repartition(5), 7)) == places(found)
    assert sharding.write_shards(odd_docs.limit(0), 7).count() == 0


@pytest.fixture()
def shared_ids(spark, scratch):
    """Made-up rows: most lack an id or share one, and many of them are equal."""
    rows = [(None if k % 3 else 7, f"s{k % 2}", f"{k if k % 5 else 0} " + "word " * 99) for k in range(3000)] + [(k, "s0", "one " * 100) for k in range(10, 400)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4).write.parquet(f"{scratch}/documents.parquet")
    return spark.read.parquet(f"{scratch}/documents.parquet")


def test_rows_that_share_an_id_are_drawn_one_by_one(shared_ids):
    mix = mixing.plan_mix(shared_ids, weights)
    by = mixing.mixed_sizes(mix).groupBy("target").sum("taken").collect()
    assert len(by) == 2 and all(abs(r["sum(taken)"] - r.target) <= 100 for r in by)
    assert mixing.mixed_documents(shared_ids, mix).count() == sum(r["sum(taken)"] for r in by) // 100


def test_rows_are_shuffled_once_for_several_shards(spark, data_root, monkeypatch):
    monkeypatch.setattr(mixing, "PIECE_WORDS", 20_000)
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = mixing.drawn_rows(docs, mixing.plan_mix(docs, weights, shards=4)).select("_row.doc_id", "_draw.shard", F.spark_partition_id().alias("task")).toPandas()
    by = rows.groupby("doc_id")
    copies, shards, tasks = by.size(), by.shard.nunique(), by.task.nunique()
    assert rows.task.nunique() > 10
    assert (copies[copies == shards] > 1).any() and (tasks[copies == shards] == 1).all()
    assert (tasks[copies > shards] > 1).mean() > 0.8  # copies within a shard are spread over it


@pytest.mark.parametrize("rows", ["shared_ids", "odd_docs"])
def test_mix_in_many_pieces_holds_every_copy(request, monkeypatch, rows):
    monkeypatch.setattr(mixing, "PIECE_WORDS", 20_000)
    docs = request.getfixturevalue(rows)
    mix = mixing.plan_mix(docs, weights, shards=4)
    assert sorted(map(repr, mixing.write_mix(docs, mix).collect())) == sorted(map(repr, mixing.mixed_sizes(mix).collect()))


def test_rows_that_share_an_id_fill_no_bucket(shared_ids, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 100_000)
    sizes = []  # rows of every bucket
    monkeypatch.setattr(sharding.np, "cumsum", lambda x, cumsum=np.cumsum: sizes.append(x) or cumsum(x))
    assert sharding.write_shards(shared_ids, 5).count() == shared_ids.count()
    assert max(sizes[0]) < 1.5 * np.mean(sizes[0])


def test_buckets_count_whole_rows(spark, scratch, monkeypatch):
    """Rows without text still have a size."""
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 10_000)
    spark.range(300).selectExpr("id as doc_id", "cast(null as string) as text", "repeat('x', 1000) as note", "array(id) as tags").write.parquet(f"{scratch}/docs")
    rows = spark.read.parquet(f"{scratch}/docs")
    assert rows.agg(sharding.F.sum(sharding._row_bytes(rows))).first()[0] > 300_000
    assert sharding.write_shards(rows, 3).groupBy("shard").count().toPandas()["count"].tolist() == [100] * 3
