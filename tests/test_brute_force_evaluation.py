"""Topic evaluation jobs against a plain Python count of hits, true and false positives per label."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from speechlink.plans import evaluation
from tests.test_brute_force import declared, norm_id
from tests.test_brute_force_vectors import model

SETS = {"all": {"high", "medium", "low"}, "high_medium": {"high", "medium"}, "high": {"high"}}


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def r9(x):
    return None if x is None else round(float(x), 9)


def same(got, exp):
    a, b = Counter(got), Counter(exp)
    assert a == b, (list((a - b).items())[:2], list((b - a).items())[:2])


def declared_docs(folder):
    """First s1_en row with non-empty labels per normalized id, and the label universe."""
    docs, universe = {}, set()
    for r in pq.read_table(f"{folder}/speech_records.parquet").to_pylist():
        if (r["id"] or "").strip() in ("ID", "id") or r["corpus"] != "s1_en":
            continue
        i, labels = norm_id(r["id"]), declared(r["declared_topics"])
        if i is None or not labels:
            continue
        universe |= set(labels)
        docs.setdefault(i, labels)
    return docs, universe


def evaluate(folder, confidences):
    docs, universe = declared_docs(folder)
    _, _, _, rows = model(folder)
    dominant = {i: int(q.argmax()) for (c, i), (_, _, q, _) in rows.items() if c == "s1_en"}
    themes = {t["topic_id"]: t["declared_theme"] for t in pq.read_table(f"{folder}/theme_map.parquet").to_pylist()
              if t["declared_theme"] != "none" and t["confidence"] in confidences}
    joined = [(i, labels, themes.get(dominant[i])) for i, labels in docs.items() if i in dominant]
    mapped = [(i, set(labels), th) for i, labels, th in joined if th is not None]
    per = {}
    for lab in universe:
        tp = sum(1 for _, ls, th in mapped if th == lab and lab in ls)
        fp = sum(1 for _, ls, th in mapped if th == lab and lab not in ls)
        fn = sum(1 for _, ls, th in mapped if th != lab and lab in ls)
        per[lab] = (tp, fp, fn)
    return joined, mapped, per


def prf(tp, fp, fn):
    p = tp / (tp + fp) if tp + fp else 0.0
    r = tp / (tp + fn) if tp + fn else 0.0
    return p, r, (2 * p * r / (p + r) if p + r else 0.0)


def test_label_universe(spark, folder):
    _, universe = declared_docs(folder)
    same([r.label for r in evaluation.label_universe(spark, folder).collect()], list(universe))


def test_topic_validation(spark, folder):
    _, _, per = evaluate(folder, SETS["all"])
    exp = [(lab, tp, fp, fn, *map(r9, prf(tp, fp, fn))) for lab, (tp, fp, fn) in per.items()]
    tp, fp, fn = (sum(v[k] for v in per.values()) for k in range(3))
    exp.append(("micro", tp, fp, fn, *map(r9, prf(tp, fp, fn))))
    scores = [prf(*v) for v in per.values()]
    exp.append(("macro", tp, fp, fn, *[r9(sum(s[k] for s in scores) / len(scores)) for k in range(3)]))
    got = [(g.label, g.tp, g.fp, g.fn, r9(g.precision), r9(g.recall), r9(g.f1)) for g in evaluation.topic_validation(spark, folder).collect()]
    same(got, exp)


def test_eval_by_mapping_set(spark, folder):
    exp = []
    for name, confidences in SETS.items():
        joined, mapped, per = evaluate(folder, confidences)
        if not mapped:
            exp.append((name, len(joined), 0) + (None,) * 8)
            continue
        hits = [1 if th is not None and th in labels else 0 for _, labels, th in joined]
        hits_mapped = [1 if th in labels else 0 for _, labels, th in mapped]
        tp, fp, fn = (sum(v[k] for v in per.values()) for k in range(3))
        scores = [prf(*v) for v in per.values()]
        macro = [sum(s[k] for s in scores) / len(scores) for k in range(3)]
        exp.append((name, len(joined), len(mapped), r9(sum(hits) / len(hits)), r9(sum(hits_mapped) / len(hits_mapped)),
                    *map(r9, prf(tp, fp, fn)), *map(r9, macro)))
    got = [(g[0], g[1], g[2], *map(r9, g[3:])) for g in evaluation.eval_by_mapping_set(spark, folder).collect()]
    same(got, exp)


def test_distinct_id_counts(spark, folder):
    best, _, _, rows = model(folder)
    docs, _ = declared_docs(folder)
    joined, mapped, _ = evaluate(folder, SETS["all"])
    exp = [("assigned", len({i for (c, i) in best if c == "s1_en"})), ("declared", len(docs)),
           ("joined", len(joined)), ("mapped", len(mapped))]
    same([tuple(g) for g in evaluation.distinct_id_counts(spark, folder).collect()], exp)


def test_declared_subset(spark, folder):
    exp = []
    for r in pq.read_table(f"{folder}/speech_records.parquet").to_pylist():
        if (r["id"] or "").strip() in ("ID", "id") or r["corpus"] != "s1_en":
            continue
        i, labels = norm_id(r["id"]), declared(r["declared_topics"])
        if i is not None and labels:
            exp.append((i, tuple(labels)))
    same([(g.id, tuple(g.labels)) for g in evaluation.declared_subset(spark, folder).collect()], exp)
