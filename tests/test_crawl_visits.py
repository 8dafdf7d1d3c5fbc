"""Visits from streamed fetches against plain Python. All fetches are made up for the tests."""

import datetime as dt
import random
import re

from speechlink.sources.tables import table
from speechlink.streaming.crawl_visits import crawl_visits_stream, run_crawl_visits

SCHEMA = "page_id bigint, corpus string, url string, fetched_at timestamp_ntz, http_status int, html string"
GAP = dt.timedelta(days=30)


def plain(rows):
    """(corpus, id, first, last, fetches, valid ones, page) of every visit."""
    by, found = {}, []
    for r in rows:
        name = re.search(r"//[^/]*/.*?(\d+)\D*$", r[2].split("?")[0])
        if name:
            by.setdefault((r[1], name[1]), set()).add((r[3], r[0], r[4] == 200 and len(r[5] or "") >= 200 and "/TSPD/" not in r[5] and "Please enable JavaScript" not in r[5]))
    for key, fetches in by.items():
        visits = []
        for f in sorted(fetches):
            if visits and f[0] - visits[-1][-1][0] < GAP:
                visits[-1].append(f)
            else:
                visits.append([f])
        found += [(*key, v[0][0], v[-1][0], len(v), sum(f[2] for f in v), next((f[1] for f in v if f[2]), None)) for v in visits]
    return sorted(found, key=repr)


def test_late_fetches_join_visits_and_settled_ones_are_forgotten(spark, scratch):
    rng = random.Random(4)
    times = sorted((dt.datetime(2020, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 700)) for _ in range(400)), key=lambda t: t + dt.timedelta(days=rng.uniform(0, 25)))
    times += [dt.datetime(2020, 3, 1) + k * GAP for k in range(20, 24)]  # exactly the gap apart: visits of their own
    rows = [(k, "c", f"https://h/e/{1 if k >= 400 else rng.randrange(2, 12)}?p=1", t, rng.choice([200, 200, 503]), "x" * rng.choice([10, 300])) for k, t in enumerate(times)]
    stream = lambda: spark.readStream.schema(SCHEMA).option("recursiveFileLookup", True).parquet(f"{scratch}/in")
    for k in range(0, len(rows), 101):
        again = rows[k - 5:k] if k else []  # repeats of late fetches
        spark.createDataFrame([*rows[k:k + 101], *again], SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{k}")
        found = run_crawl_visits(spark, stream(), f"{scratch}/visits")
        assert sorted(map(tuple, found.collect()), key=repr) == plain(rows[:k + 101])
    last = spark.read.parquet(f"{scratch}/visits/newest").agg({"batch": "max"}).first()[0]
    held = spark.read.parquet(f"{scratch}/visits/open/batch={last}").count()
    assert 0 < held < found.count() / 2
    assert sorted(map(tuple, run_crawl_visits(spark, stream(), f"{scratch}/visits").collect()), key=repr) == plain(rows)


def test_sample_pages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = table(spark, folder, "article_pages").select("page_id", "corpus", "url", "fetched_at", "http_status", "html").collect()
    assert sorted(map(tuple, crawl_visits_stream(spark, folder).collect()), key=repr) == plain(rows)
