"""Removal of repeated passages against a window-by-window version in plain Python."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from speechlink.llm import repeated_passages
from speechlink.llm.queries import documents_without_repeats
from speechlink.llm.repeated_passages import least_ahead, without_repeats

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain(rows, span):
    """{place in the list: (words, removed, kept text)}; rows are (key, text), keys unique."""
    seen, found = set(), {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - span + 1):
            window = tuple(words[at:at + span])
            if window in seen:
                gone.update(range(at, at + span))
            seen.add(window)
        found[key] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return found


def stored(spark, scratch, rows, columns="doc_id long, text string"):
    spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{scratch}/docs")
    return spark.read.parquet(f"{scratch}/docs")


def test_equals_plain_python_on_few_words(spark, scratch, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 700)
    rng = random.Random(1)
    passages = [" ".join(rng.choice("aébcd") for _ in range(rng.randrange(5, 40))) for _ in range(12)]
    texts = ["  ".join(rng.choice([*passages, "x\ty\n", "\u00a0", ""]) for _ in range(rng.randrange(6))) for _ in range(150)]
    rows = [*enumerate([*texts, None, "", " \n", texts[3], texts[3]])]
    rng.shuffle(rows)
    for span in (3, 8, 20):
        found = {r.doc_id: tuple(r)[1:] for r in without_repeats(stored(spark, f"{scratch}/{span}", rows), span=span).collect()}
        assert found == plain(rows, span)


def test_rows_without_id_come_last_and_other_columns_stay_out(spark, scratch):
    words = " ".join(f"w{k}" for k in range(30))
    docs = stored(spark, scratch, [(None, words, 1), (7, f"start {words}", 2), (7, f"start {words}", 3)], "doc_id long, text string, row int")
    found = sorted((r.doc_id or 0, r.n_removed) for r in without_repeats(docs).collect())
    assert found == [(0, 30), (7, 0), (7, 31)]
    assert without_repeats(docs.filter("false")).collect() == []


def test_whole_table_equals_plain_python(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    found = {r.doc_id: tuple(r)[1:] for r in documents_without_repeats(spark, f"{data_root}/sf0.01").collect()}
    assert found == {k: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for k, (n, gone, kept) in plain(docs, 20).items()}
    assert sum(gone for _, gone, _ in found.values()) > 1000


def covered(batch, parts):
    """The repeated words of a batch as {(row, place)}, without Spark."""
    sent = pa.Table.from_batches(repeated_passages._seeded(parts, 8)(iter([batch.slice(0, 30), batch.slice(30)])))
    tables = [repeated_passages._joined(8)(sent.filter(pc.equal(sent["part"], k))).to_pylist() for k in set(sent["part"].to_pylist())]
    return {(r["row"], at) for t in tables for r in t for at in range(r["start"], r["end"])}


def test_many_flushes_and_parts_change_nothing(monkeypatch):
    rng = random.Random(2)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randrange(60))) for _ in range(80)]
    numbers = pa.array(rng.sample(range(80), 80), pa.int64())
    batch = pa.record_batch([numbers, pa.array([1] * 80, pa.int64()), numbers, pa.array(texts)], ["key", "file", "row", "text"])
    whole = covered(batch, 1)
    assert len(whole) > 500
    monkeypatch.setattr(repeated_passages, "FLUSH", 100)
    monkeypatch.setattr("speechlink.llm.words.slices.__defaults__", (200,))
    assert covered(batch, 1) == covered(batch, 7) == whole


def test_least_ahead():
    values = np.random.default_rng(0).integers(0, 99, 50)
    for width in range(1, 20):
        assert least_ahead(values, width).tolist() == [min(values[k:k + width]) for k in range(50 - width + 1)]
