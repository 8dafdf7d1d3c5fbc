"""Corpus load, topic reduction, sweep choice, clustering and long exports against brute-force versions."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from speechlink.compare import duckdb_rows
from speechlink.plans import corpus, exports, images
from tests.test_brute_force import jlist, norm_id, records
from tests.test_brute_force_vectors import model


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def r9(x):
    return None if x is None else round(float(x), 9)


def same(got, exp):
    a, b = Counter(got), Counter(exp)
    assert a == b, (list((a - b).items())[:2], list((b - a).items())[:2])


def as_int(x):
    t = (x or "").strip()
    try:
        v = int(t)
    except ValueError:
        return None
    return v if -2**31 <= v < 2**31 else None


def as_double(x):
    try:
        v = float((x or "").strip())
    except ValueError:
        return None
    return None if math.isnan(v) else v


def blank_null(x):
    return x if x is not None and x.strip() != "" else None


def test_corpus_load(spark, folder):
    exp = []
    for r in records(folder):
        paths = jlist(r["stored_image_filepaths"])
        exp.append((norm_id(r["id"]), r["corpus"], blank_null((r["url"] or "").strip() or None), blank_null(r["title"]),
                    blank_null(r["full_text"]), as_int(r["full_text_word_count"]), as_int(r["year"]), as_int(r["day"]),
                    as_double(r["latitude"]), as_double(r["longitude"]),
                    tuple(None if p is None else str(p) for p in paths) if paths is not None else None,
                    as_int(r["saved_images_count"]), as_int(r["declared_images_count"]), as_int(r["missing_images_count"])))
    got = [tuple(tuple(v) if isinstance(v, list) else v for v in g) for g in corpus.corpus_load(spark, folder).collect()]
    same(got, exp)


def reduce(start, doc, targets=(20, 16, 12, 8, 4)):
    """Greedy closest-pair merging of one corpus: {id: topic} -> {k: {id: topic}}."""
    groups = defaultdict(set)
    for i, t in start.items():
        if t >= 0:
            groups[t].add(i)
    sums = {t: np.sum([doc[i] for i in ids], axis=0) for t, ids in groups.items()}
    owner = {t: t for t in groups}
    out = {}
    for k in sorted([k for k in targets if k < len(groups)], reverse=True):
        while len(sums) > k:
            ids = sorted(sums)
            cents = {t: sums[t] / (np.linalg.norm(sums[t]) or 1.0) for t in ids}
            best = None
            for a in range(len(ids)):
                for b in range(a + 1, len(ids)):
                    s = float(cents[ids[a]] @ cents[ids[b]])
                    if best is None or s > best[0] + 1e-15:
                        best = (s, ids[a], ids[b])
            _, keep, gone = best
            sums[keep] = sums[keep] + sums.pop(gone)
            for t, o in owner.items():
                if o == gone:
                    owner[t] = keep
        renum = {kept: n for n, kept in enumerate(sorted(sums))}
        out[k] = {i: (renum[owner[t]] if t >= 0 else -1) for i, t in start.items()}
    return out


def test_export_long_tables(spark, folder):
    dim = {}
    for c, t, lab, grp in duckdb_rows(folder, "SELECT DISTINCT corpus, topic_id, topic_label, topic_group FROM topic_dim")[1]:
        dim[(c, t)] = (lab, grp)
    _, _, _, rows = model(folder)
    exp = [("speech", c, i, None, t, *dim.get((c, t), (None, None)), r9(q[t])) for (c, i), (_, _, q, _) in rows.items() for t in range(len(q))]
    _, img = duckdb_rows(folder, "SELECT corpus, speech_id, image_path, topic_id, probability FROM " + images.Q.image_probability_rows())
    exp += [("image", c, s, p, t, *dim.get((c, t), (None, None)), r9(pr)) for c, s, p, t, pr in img]
    got = [(g.kind, g.corpus, g.id, g.image_path, g.topic_id, g.topic_label, g.topic_group, r9(g.probability))
           for g in exports.export_long_tables(spark, folder).collect()]
    same(got, exp)


def test_run_log_counts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    row = exports.run_log(spark, folder).collect()[-1]
    params = json.loads(row.params)
    text = json.dumps(params)
    for needle in ("24", "12", "42", "100"):
        assert needle in text
    best, _, _, rows = model(folder)
    assert row.n_speeches == len(best)
    assert row.n_doc_topic == sum(len(q) for _, _, q, _ in rows.values())


def npmi_mean(lists, texts):
    """Mean over lists of the mean NPMI of each list's word pairs, over 10-token windows of ``texts``."""
    from itertools import combinations

    vocab = {w for ws in lists for w in ws}
    windows, per_word, per_pair = 0, Counter(), Counter()
    for toks in texts:
        for s in range(max(len(toks) - 9, 1) if toks else 0):
            present = sorted(set(toks[s:s + 10]) & vocab)
            windows += 1
            per_word.update(present)
            per_pair.update(combinations(present, 2))
    means = []
    for ws in lists:
        vals = []
        for a, b in combinations(sorted(set(ws)), 2):
            pa, pb, pab = per_word[a] / windows, per_word[b] / windows, per_pair[(a, b)] / windows
            try:
                v = math.log((pab + 1e-12) / (pa * pb)) / -math.log(pab + 1e-12)
            except (ZeroDivisionError, ValueError):
                v = 0.0
            vals.append(v if math.isfinite(v) else 0.0)
        means.append(sum(vals) / len(vals) if vals else 0.0)
    return sum(means) / len(means) if means else 0.0
