"""Tolerant place lookup, the cache of looked-up places, page faults of real markup, and crawl sketches. All rows are made up for the tests."""

import random

from pyspark.sql import functions as F

from speechlink.operators.near_spelling import nearest_spellings
from speechlink.plans.corpus import look_up_places
from speechlink.plans.pages import article_field_columns, bold_names, page_images
from speechlink.sources.tables import table
from speechlink.streaming.crawl_reach import crawl_reach, run_crawl_reach


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_nearest_spellings_equal_brute_force(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abпи ") for _ in range(rng.randrange(8)))
    words, names = sorted({word() for _ in range(150)} | {"a" * 60}), sorted({word() for _ in range(40)})
    expected = []
    for w in words:
        near = [(distance(w, n), n) for n in names]
        best = min(near)[0]
        if best <= 2:
            expected.append((w, best, sum(d == best for d, _ in near), min(near)[1]))
    found = nearest_spellings(spark.createDataFrame([(w,) for w in words], "spelling string"), spark.createDataFrame([(n,) for n in names], "name string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_only_new_places_are_looked_up(spark, scratch):
    keys = lambda *names: spark.createDataFrame([(n,) for n in names], "key string")
    gazetteer = lambda lat: spark.createDataFrame([("rome", lat, 12.5)], "key string, g_lat double, g_lon double")
    look_up_places(spark, keys("rome", "nowhere"), gazetteer(41.9), f"{scratch}/cache")
    found = look_up_places(spark, keys("rome", "nowhere", "new"), gazetteer(0.0), f"{scratch}/cache")
    assert sorted(map(repr, map(tuple, found.collect()))) == ["('new', None, None)", "('nowhere', None, None)", "('rome', 41.9, 12.5)"]


def test_page_markup_in_any_form(spark):
    page = """<div class="place">\n <a href="/x">Moscow</a></div><img src=a.jpg alt="a > b"><p><b>Ivanov: hello <b>Petrov: hi</p>"""
    row = spark.createDataFrame([("https://h/1", page)], "url string, html string").select(
        *article_field_columns(), page_images(F.col("html")).alias("images"), bold_names(F.col("html")).alias("names")).first()
    assert row.place == "Moscow" and row.n_images == 1
    assert [tuple(i) for i in row.images] == [("a.jpg", "a > b")]
    assert row.names == ["Ivanov", "Petrov"]


def test_reach_is_near_exact_counts_and_a_day_adds_up(spark, data_root, scratch):
    folder = f"{data_root}/sf0.1"
    fetched = {}
    for r in table(spark, folder, "article_pages").filter("http_status = 200 and length(html) >= 200 and not contains(html, '/TSPD/') and not contains(html, 'Please enable JavaScript')").select("corpus", "url", F.to_date("fetched_at").alias("day")).collect():
        fetched.setdefault((r.corpus, r.day), set()).add(r.url.split("?")[0].rstrip("/").rsplit("/", 1)[-1])
    found = {(r.corpus, r.day): r for r in crawl_reach(spark, folder).collect()}
    assert set(found) == set(fetched)
    for (corpus, day), row in found.items():
        so_far = set().union(*(ids for (c, d), ids in fetched.items() if c == corpus and d <= day))
        assert abs(row.n_day / len(fetched[corpus, day]) - 1) <= 0.05 and abs(row.n_to_date / len(so_far) - 1) <= 0.05
    pages = table(spark, folder, "article_pages")
    early = F.col("page_id") % 2 == 0  # in any order of days
    stream = lambda: spark.readStream.schema(pages.schema).option("recursiveFileLookup", True).parquet(f"{scratch}/in")
    pages.filter(early).coalesce(1).write.parquet(f"{scratch}/in/a")
    run_crawl_reach(spark, stream(), f"{scratch}/reach")
    pages.filter(~early).coalesce(1).write.parquet(f"{scratch}/in/b")
    parts = run_crawl_reach(spark, stream(), f"{scratch}/reach")
    assert all(abs(r.n_to_date / found[r.corpus, r.day].n_to_date - 1) < 0.001 for r in parts.collect())
