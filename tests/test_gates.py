"""Input gates: each stops the job on a broken input and passes a sound one.

All tables here are small made-up inputs written for the test.
"""

import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from speechlink.operators.gates import GateError
from speechlink.plans import assignments, corpus


def folder_with(**tables):
    """A fresh folder holding the given tables (name -> list of row dicts) as Parquet."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), f"{folder}/{name}.parquet")
    return folder


RECORD = {c: "" for c in ["id", "corpus", "url", "title", "full_text", "stored_image_filepaths", "speakers"]}


def record(**kw):
    return {**RECORD, **kw}


def test_utf8_guard_passes_cyrillic_and_stops_on_replacement_mark(spark):
    good = folder_with(speech_records=[record(id="1", corpus="s1_ru", title="Заседание Совета", full_text="Текст речи.")])
    assert {r.bad_rows for r in corpus.utf8_guard(spark, good).collect()} == {0}
    # a replaced undecodable byte, made up for the test
    bad = folder_with(speech_records=[record(id="1", corpus="s1_en", title="Bro�en title", full_text="ok")])
    with pytest.raises(GateError):
        corpus.utf8_guard(spark, bad)


def test_required_columns_gate(spark, data_root):
    rows = assignments.required_columns_gate(spark, f"{data_root}/sf0.01").collect()
    assert rows and all(r.present for r in rows)
    missing = folder_with(
        speech_records=[{"ID": "1", "corpus": "s1_en", "title": "t", "full_text": "x"}],
        topic_assignments=[{"id": "1", "top_topic": 0, "top_prob": 0.5}],
        topic_dim=[{"corpus": "s1_en", "topic_id": 0, "topic_label": "a"}],
    )
    with pytest.raises(GateError) as err:
        assignments.required_columns_gate(spark, missing)
    assert "stored_image_filepaths" in str(err.value) and "topic_group" in str(err.value)
