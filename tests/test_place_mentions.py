"""Gazetteer mentions of several words are found as whole-word n-grams.

The records and gazetteer are small made-up inputs written for the test.
"""

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from speechlink.plans import corpus


def test_multi_word_places_and_short_texts(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    recs = [
        {"id": "1", "corpus": "s1_en", "title": "Meeting", "full_text": "Talks in New York. Later, new york again and then York."},
        {"id": "2", "corpus": "s1_en", "title": "York", "full_text": ""},
        {"id": "3", "corpus": "s1_en", "title": "Visit", "full_text": "Old Town square, then York, York and New York."},
        {"id": "4", "corpus": "s1_en", "title": "", "full_text": None},
    ]
    gaz = [{"place_name": "New York", "latitude": 1.0, "longitude": 2.0},
           {"place_name": "York", "latitude": 3.0, "longitude": 4.0},
           {"place_name": "Old Town Square", "latitude": 5.0, "longitude": 6.0}]
    pq.write_table(pa.Table.from_pylist(recs), f"{folder}/speech_records.parquet")
    pq.write_table(pa.Table.from_pylist(gaz), f"{folder}/gazetteer.parquet")
    got = {r.id: (r.location, r.source) for r in corpus.place_precedence(spark, folder).collect()}
    # 1: 'new york' twice and 'york' three times (every 'York' is a whole word) -> York, first seen 'York'
    assert got["1"] == ("York", "text_mentions")
    # 2: a one-word title matches 'York' once, and no n-gram longer than the text is formed
    assert got["2"] == ("York", "title_mentions")
    # 3: 'old town square' once, 'york' three times, 'new york' once -> York
    assert got["3"] == ("York", "text_mentions")
    assert got["4"] == ("", "none")
