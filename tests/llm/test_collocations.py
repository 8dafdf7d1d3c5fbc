"""Mined phrases against counts of every word sequence in plain Python."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from speechlink.llm import collocations
from speechlink.llm.collocations import mine_collocations
from speechlink.llm.queries import collocated_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least=10, top=2000):
    by = {}
    for text, lang in rows:
        counts = by.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for n in (1, 2, 3):
                counts.update(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
    found = []
    for lang, counts in by.items():
        n = sum(c for w, c in counts.items() if len(w) == 1)
        often = {w: c for w, c in counts.items() if len(w) > 1 and c >= least}
        inner = Counter()
        for w, c in often.items():
            for part in (w[:2], w[1:]) if len(w) == 3 else ():
                inner[part] = max(inner[part], c)
        scored = []
        for w, a in often.items():
            score, k = min((1000000 * a * a // (counts[w[:k]] * counts[w[k:]]), k) for k in range(1, len(w)))
            if 100 * inner[w] < 50 * a:
                scored.append((-score, -a, " ".join(w).encode(), counts[w[:k]], counts[w[k:]]))
        found += [(lang, rank, w.decode(), -a, left, right, n, -score) for rank, (score, a, w, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def made_rows():
    rng = random.Random(3)
    words = ["The", "the", "of", "É", "é", "a\u00a0b", "x-y", "z", "rare", "New", "York", "City"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]) for _ in range(rng.randrange(60))), rng.choice(["en", "fr", None])) for _ in range(200)]
    return [*rows, (None, "en"), ("", "fr"), (" \n.", "de"), ("New York City", "en"), *[("New York City", "en")] * 40]


@pytest.mark.parametrize("frequent", [10**6, 200, 40])
def test_equals_plain_python(spark, monkeypatch, frequent):
    """Also where some or most words are very frequent."""
    monkeypatch.setattr(collocations, "FREQUENT", frequent)
    monkeypatch.setattr(collocations, "PART_BYTES", 3000)
    docs = spark.createDataFrame([(*r, 1) for r in made_rows()], "text string, lang string, code int")
    assert sorted(map(tuple, mine_collocations(docs, least=5, top=60).collect())) == plain(made_rows(), 5, 60)
    assert mine_collocations(docs.limit(0)).collect() == []


def counted(batch, frequent, parts=3):
    sent = pa.Table.from_batches(collocations._routed(SimpleNamespace(value=frequent), parts)(iter([batch, batch])))
    tables = [collocations._counted(5)(sent.filter(pc.equal(sent["part"], k))) for k in set(sent["part"].to_pylist())]
    rows = [(tuple(w), n) for t in tables for w, n in zip(t["words"].to_pylist(), t["n"].to_pylist(), strict=True)]
    assert len(rows) == len({w for w, _ in rows})
    return sorted(rows)


def test_pivots_and_many_flushes_change_nothing(monkeypatch):
    texts, langs = zip(*made_rows(), strict=True)
    batch = pa.record_batch([pa.array(texts), pa.array([x or "und" for x in langs])], ["text", "lang"])
    whole = counted(batch, np.zeros(0, np.uint64))
    assert len(whole) > 100
    codes, n = np.unique(np.concatenate([c for c, *_ in collocations.coded_words(batch)]), return_counts=True)
    for small, flush, often in ((5, 10**6, 10**6), (100, 300, 100), (1, 100, 0)):
        monkeypatch.setattr(collocations, "SMALL", small)
        monkeypatch.setattr(collocations, "FLUSH", flush)
        assert counted(batch, codes[n > often]) == whole


def test_whole_table_equals_plain_python(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text", "lang").collect()
    found = sorted(map(tuple, collocated_phrases(spark, f"{data_root}/sf0.01").collect()))
    assert len(found) > 100
    assert found == plain(docs)
