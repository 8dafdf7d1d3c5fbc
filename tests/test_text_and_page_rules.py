"""Rules of text and page fields on made-up rows that the sample tables don't hold."""

import pytest
from pyspark.sql import functions as F

from speechlink.functions import text as T
from speechlink.operators.gates import GateError
from speechlink.plans import corpus, pages, vectors
from speechlink.sources.tables import ORDINAL


def value(spark, column, *given):
    df = spark.createDataFrame([(x,) for x in given], "x string")
    return [r[0] for r in df.select(column(F.col("x"))).collect()]


def test_page_dates(spark):
    # Made-up pages.
    html = {
        '<p class="date">April 12, 2024</p>': ("2024-04-12", None),
        '<p class="date">12 April 2024</p>': (None, None),
        '<time datetime="2024-04-12T10:30">x</time><time datetime="2023-01-01T09:00">': ("2024-04-12", "10:30"),
        '<time>x</time><time datetime="2023-01-01T09:00">y</time>': (None, None),
    }
    df = spark.createDataFrame([(k, "http://h/1", x) for k, x in enumerate(html)], "page_id int, url string, html string")
    found = {r.page_id: (r.pub_date and str(r.pub_date), r.pub_time) for r in pages.article_fields(df).collect()}
    assert [found[k] for k in range(len(html))] == list(html.values())


def test_bold_snippets_end_at_the_next_closing_tag(spark):
    found = value(spark, pages.bold_names, "<b><i>Ivanov: </i></b> <strong class='x'>Petrov: a</strong>", "<b>Sidorov: text <p>more")
    assert found == [["Ivanov", "Petrov"], ["Sidorov"]]


def test_places_match_as_written(spark):
    # Made-up places.
    names = spark.createDataFrame([("nizhny-tagil",), ("st. anna bay",), ("oslo",)], "key string")
    texts = ["To Nizhny-Tagil and Oslo, then Nizhny-Tagil", "Nizhny Tagil", "St.  Anna\nBay", "Osloer"]
    rows = spark.createDataFrame(list(enumerate(texts)), f"{ORDINAL} long, t string")
    found = {r[0]: r[1] for r in corpus._mentions(rows, names, "t", "place", 3).collect()}
    assert found == {0: "Nizhny-Tagil", 2: "St. Anna Bay"}


def test_every_corpus_needs_all_its_topics(spark):
    cents = spark.createDataFrame([("a", 0), ("a", 1)], "corpus string, topic_id int")
    vectors.check_complete(cents, {"a": 2})
    with pytest.raises(GateError, match="'b', 0"):
        vectors.check_complete(cents, {"a": 2, "b": 1})


def test_rows_that_sum_to_nan_fail(spark, monkeypatch):
    rows = spark.createDataFrame([("a", "1", 0, 0.5, 2, False, [0.5, float("nan")])],
                                 "corpus string, id string, forced_topic int, forced_prob double, k int, infeasible boolean, probs array<double>")
    monkeypatch.setattr(vectors, "doc_topic_rows", lambda *_: rows)
    for job in (vectors.doc_topic_probabilities, vectors.prob_matrix_qa):
        with pytest.raises(GateError):
            job(spark, "unused")
