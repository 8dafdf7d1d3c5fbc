import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from speechlink.llm import language, quality_grades, quality_rules, toxicity


def test_language_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = language.learn_profiles(docs.filter(~held_out), sample=300)
    found = docs.filter(held_out).select("lang", language.language_column(F.col("text"), profiles).alias("p"))
    assert found.select(F.avg((F.col("p.lang") == F.col("lang")).cast("int"))).first()[0] > 0.98


def test_out_of_place_distance():
    codes, counts = language.ngrams("Ab, ab! c")
    letter = lambda *x: sum(ord(c) << 21 * k if c != "_" else 1 << 21 * k for k, c in enumerate(x))
    expected = Counter([letter("a"), letter("b"), letter("_", "a"), letter("a", "b"), letter("b", "_"), letter("_", "a", "b"), letter("a", "b", "_")] * 2
                       + [letter("c"), letter("_", "c"), letter("c", "_"), letter("_", "c", "_")])
    assert dict(zip(codes.tolist(), counts.tolist(), strict=True)) == expected


def test_language_of_odd_rows(odd_docs):
    profiles = language.learn_profiles(odd_docs)
    column = language.language_column(F.col("text"), profiles)
    found = {r.doc_id: r.p for r in odd_docs.select("doc_id", column.alias("p")).collect()}
    assert [found[k].lang for k in (2, 3, 30, 31, 32)] == ["fr", "en", "und", "und", "und"] and found[30].score == 0
    assert all(0 <= p.score <= 1 for p in found.values())
    assert language.learn_profiles(odd_docs.limit(0)) == {}
    assert {r.p.lang for r in odd_docs.select(language.language_column(F.col("text"), {}).alias("p")).collect()} == {"und"}


def counts(text):
    """The counts of the quality rules, the plain way."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
    repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_counts(spark, data_root, odd_docs):
    for docs in (odd_docs, spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")):
        references = quality_rules.learn_references(docs)
        found = docs.select("text", quality_rules.quality_column(F.col("text"), references).alias("q")).select("text", "q.*").collect()
        for r in found:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(r.text)
            assert not (r.kept and r.base_failed)
    assert docs.select(quality_rules.quality_column(F.col("text"), quality_rules.learn_references(docs.limit(0))).alias("q")).filter("q.kept = q.base_failed").count() == 0


def test_common_words_are_counted_over_all_texts(spark, monkeypatch):
    # Made-up words: 600 about equally rare ones, of which one occurs in every text and another in the first half only.
    words = [f"w{k}" for k in range(600) for _ in range(1 + k % 97)]
    random.Random(7).shuffle(words)
    texts = [" ".join(words[k::60] + ["all"] + ["half"] * (2 if k < 30 else 0)) for k in range(60)]
    counts = Counter(" ".join(texts).split())
    expected = sorted(counts.values(), reverse=True)[:quality_rules.COMMON_WORDS]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = []
    for parts, flush in ((1, 10**6), (2, 10**6), (7, 1)):
        monkeypatch.setattr(quality_rules, "FLUSH", flush)
        found.append(quality_rules.learn_references(docs.repartitionByRange(parts, "doc_id")))
        assert sorted(np.rint(found[-1].words[0][:-1] * counts.total()).astype(int), reverse=True) == expected
    assert all((f.common[0] == found[0].common[0]).all() and (f.words == found[0].words).all() and (f.chars == found[0].chars).all() for f in found)


def test_quality_rules_keep_sound_texts(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    references = quality_rules.learn_references(docs)
    found = docs.join(labels, "doc_id").select("quality", quality_rules.quality_column(F.col("text"), references).alias("q")).filter("not q.base_failed").toPandas()
    kept = np.array([q["kept"] for q in found.q])
    assert kept[found.quality == 1].mean() > 0.995 and kept[found.quality == 0].mean() < 0.2


def test_distance_bounds():
    a, b = np.array([[5, 0], [1, 1], [0, 0]]), np.array([0.0, 1.0])
    found = quality_rules.distance(a, b)
    assert found[0] == 1 and 0 < found[1] < 1 and found[2] == 1 and quality_rules.distance(np.array([[0, 3]]), b)[0] == 0


def labelled(spark, make, n=1200):
    """Made-up texts; a rude made-up word makes one toxic, and rude texts in upper case are threats."""
    rng, rows = random.Random(5), []
    for k in range(n):
        words, rude, threat = make(rng, "en", rng.randint(30, 90)).split(), k % 5 == 0, k % 10 == 0
        if rude:
            words[rng.randrange(len(words))] = rng.choice(["grumbo", "snarfel"])
        text = " ".join(words)
        rows.append((k, text.upper() if threat else text, int(rude), int(threat), 2 - int(rude) - int(threat)))
    return spark.createDataFrame(rows, "doc_id long, text string, insult int, threat int, grade int")


def test_toxicity_chain_on_held_out_texts(spark, make):
    docs = labelled(spark, make)
    chain = toxicity.learn_toxicity(docs, docs.filter("doc_id % 7 != 0"), ["insult", "threat"])
    assert [len(x) for x in chain.links] == [1, 2]
    found = docs.filter("doc_id % 7 = 0").select("insult", "threat", toxicity.toxicity_column(F.col("text"), chain).alias("p")).collect()
    for name in ("insult", "threat"):
        assert np.mean([(r.p[name] > 0.5) == r[name] for r in found]) > 0.97


def test_grades_on_held_out_texts(spark, make):
    docs = labelled(spark, make)
    grades = quality_grades.learn_grades(docs, docs.filter("doc_id % 7 != 0"), top=2)
    assert grades.thresholds[0] < grades.thresholds[1]
    found = docs.filter("doc_id % 7 = 0").select("grade", quality_grades.grade_column(F.col("text"), grades, 2).alias("g")).select("grade", "g.*").toPandas()
    assert ((found.tail_probability > 0.5) == (found.grade == 2)).mean() > 0.97
    means = found.groupby("grade").expected_grade.mean()
    assert means[0] < means[1] < means[2]


def test_models_take_odd_rows(odd_docs):
    labels = odd_docs.select("doc_id", (F.col("doc_id") % 2).alias("bad"))
    for given in (labels, labels.limit(0)):
        chain = toxicity.learn_toxicity(odd_docs, given, ["bad"])
        grades = quality_grades.learn_grades(odd_docs, given.withColumnRenamed("bad", "grade"), top=1)
        found = odd_docs.select(toxicity.toxicity_column(F.col("text"), chain).alias("t"), quality_grades.grade_column(F.col("text"), grades, 1).alias("g")).collect()
        assert len(found) == odd_docs.count() and all(0 <= r.t.bad <= 1 and 0 <= r.g.tail_probability <= 1 for r in found)
