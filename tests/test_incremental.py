"""Incremental jobs: reruns add nothing, new input adds exactly its rows, restarts resume."""

import datetime as dt

from pyspark.sql import functions as F

from speechlink.plans.pages import index_of, update_listing_index
from speechlink.sources.manifest import update_manifest
from speechlink.sources.tables import table
from speechlink.streaming.listing_index import listing_index_stream, run_listing_index_stream
from speechlink.streaming.speech_ingest import current, run_speech_ingest, speech_ingest_incremental


def test_manifest_rerun_and_growth(spark, scratch):
    rows = [("1", "images/c/1/a.jpg", [1.0]), ("1", "images/c/1/b.png", [2.0]), ("2", "images/c/2/a.jpg", [3.0])]
    files = spark.createDataFrame(rows, "speech_id string, image_path string, embedding array<float>")
    path = f"{scratch}/manifest"
    first = update_manifest(spark, files.limit(2), path)
    assert first.count() == 2
    again = update_manifest(spark, files.limit(2), path)
    assert sorted(map(tuple, again.select("speech_id", "image_path").collect())) == sorted(map(tuple, first.select("speech_id", "image_path").collect()))
    grown = update_manifest(spark, files.union(files), path)
    assert grown.count() == 3
    assert grown.groupBy("speech_id", "image_path").count().filter("count > 1").count() == 0


def test_listing_index_rerun_adds_nothing(spark, sf001, scratch):
    pages = table(spark, sf001, "listing_pages")
    first = update_listing_index(spark, pages, scratch).collect()
    assert first and sorted(update_listing_index(spark, pages, scratch).collect()) == sorted(first)
    assert spark.read.parquet(f"{scratch}/pages").count() == pages.count()
    assert len({(r.corpus, r.id) for r in first}) == len(first)


def test_listing_pages_in_any_order_give_one_index(spark, sf001, scratch):
    pages = table(spark, sf001, "listing_pages")
    update_listing_index(spark, pages.filter("page_num % 2 = 0"), scratch)
    assert sorted(update_listing_index(spark, pages, scratch).collect()) == sorted(index_of(pages).collect())


def _split_files(spark, sf001, name, folder, order_col, parts=3):
    """Copy a table into ``parts`` files by ``order_col`` so a stream sees several batches."""
    df = table(spark, sf001, name)
    w = df.withColumn("_b", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    for b in range(1, parts + 1):
        w.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{folder}/part{b}")
    return df.schema


def test_listing_stream_equals_batch_and_restarts(spark, sf001, scratch):
    src = f"{scratch}/landing"
    schema = _split_files(spark, sf001, "listing_pages", src, F.xxhash64("listing_id"))  # pages arrive out of order
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(src)
    want = sorted(map(tuple, index_of(table(spark, sf001, "listing_pages")).collect()))
    rows = lambda: sorted(map(tuple, run_listing_index_stream(spark, stream(), f"{scratch}/stream").collect()))
    assert want and rows() == want
    assert rows() == want  # a restart over the same input
    table(spark, sf001, "listing_pages").coalesce(1).write.parquet(f"{src}/replay")
    assert rows() == want  # the same pages in a new file


def test_streams_read_tables_stored_as_folders_and_find_their_state(spark, sf001, scratch):
    for name in ("listing_pages", "article_pages"):
        table(spark, sf001, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (listing_index_stream, speech_ingest_incremental):
        want = sorted(map(tuple, job(spark, sf001).collect()))
        assert want and sorted(map(tuple, job(spark, scratch).collect())) == want
        assert sorted(map(tuple, job(spark, scratch).collect())) == want


def test_speech_ingest_keeps_earliest_valid_fetch(spark, scratch):
    ok = "<html>" + "x" * 300 + "</html>"
    t0 = dt.datetime(2024, 1, 1)
    schema = "page_id bigint, corpus string, url string, fetched_at timestamp_ntz, http_status int, html string"
    batch1 = [(1, "c", "https://h/n/100?utm=1", t0 + dt.timedelta(hours=5), 200, ok),
              (2, "c", "https://h/n/200", t0 + dt.timedelta(hours=1), 503, None),
              (3, "c", "https://h/n/300", t0, 200, "<p>Please enable JavaScript</p>" + "x" * 300)]
    batch2 = [(4, "c", "https://h/n/100", t0 + dt.timedelta(hours=2), 200, ok),   # late, earlier fetch
              (5, "c", "https://h/n/100", t0 + dt.timedelta(hours=9), 200, ok),
              (6, "c", "https://h/n/200", t0 + dt.timedelta(hours=3), 200, ok)]
    src = f"{scratch}/landing"
    spark.createDataFrame(batch1, schema).coalesce(1).write.parquet(f"{src}/b1")
    spark.createDataFrame(batch2, schema).coalesce(1).write.parquet(f"{src}/b2")
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(src)
    base = f"{scratch}/ingest"
    path = run_speech_ingest(spark, stream(), base)
    got = {r.speech_id: (r.page_id, r.url) for r in current(spark, path).collect()}
    assert got == {"100": (4, "https://h/n/100"), "200": (6, "https://h/n/200")}
    n = spark.read.parquet(path).count()
    spark.createDataFrame(batch1 + batch2, schema).coalesce(1).write.parquet(f"{src}/replay")
    run_speech_ingest(spark, stream(), base)
    assert spark.read.parquet(path).count() == n
