"""Vector jobs against a numpy brute force of centroids, the probability ladder and rankings."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from speechlink.plans import vectors

K = {"s1_en": 24, "s1_ru": 24, "s2_en": 12, "s2_ru": 12}
WS = "[\\s\\x0b\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+"


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def norm_id(x):
    if x is None: return None
    t = x.strip()
    if t.lower() in ("", "id", "nan", "none"): return None
    m = re.fullmatch(r"([0-9]+)\.0", t)
    d = m.group(1) if m else (re.findall(r"[0-9]+", t) or [None])[-1]
    if d is None: return None
    return d.lstrip("0") or "0"


def r9(x):
    return None if x is None else round(float(x), 9)


def same(got, exp):
    a, b = Counter(got), Counter(exp)
    assert a == b, (list((a - b).items())[:2], list((b - a).items())[:2])


def model(folder):
    """Best rows, unit document vectors, centroids and probability rows, in plain numpy."""
    ta = pq.read_table(f"{folder}/topic_assignments.parquet").to_pylist()
    best = {}
    for r in ta:
        if r["id"] is not None and r["id"].strip() == "ID": continue
        i = norm_id(r["id"])
        if i is None: continue
        p = r["top_prob"]; p = None if p is not None and math.isnan(p) else p
        key = (r["corpus"], i)
        cand = (p is None, -(p or 0), r["top_topic"] if r["top_topic"] is not None else 10**9)
        if key not in best or cand < best[key][0]: best[key] = (cand, r["top_topic"], p)
    best = {k: (v[1], v[2]) for k, v in best.items()}

    cv = pq.read_table(f"{folder}/chunk_vectors.parquet").to_pylist()
    win, fb = defaultdict(list), defaultdict(list)
    for r in cv:
        (win if r["chunk_no"] is not None else fb)[r["id"]].append(np.array(r["embedding"], dtype=float))
    doc = {}
    for i in set(win) | set(fb):
        v = np.mean(win[i] if win[i] else fb[i], axis=0)
        n = np.linalg.norm(v); doc[i] = v / (n if n else 1.0)

    docs = []  # corpus, id, forced topic, forced prob, unit
    for (c, i), (t, p) in best.items():
        if i not in doc: continue
        ft = 0 if t == -1 else t
        if ft is None: continue
        fp = None if p is None else min(max(p, 0.0), 1.0)
        docs.append((c, i, ft, fp, doc[i], t == -1))
    sums = defaultdict(list)
    for c, i, ft, fp, u, _ in docs:
        if ft is not None: sums[(c, ft)].append(u)
    cent = {}
    for k, us in sums.items():
        m = np.mean(us, axis=0); n = np.linalg.norm(m); cent[k] = m / (n if n else 1.0)

    rows = {}
    for c, i, ft, fp, u, moved in docs:
        if fp is None or ft is None or c not in K or not (0 <= ft < K[c]): continue
        k = K[c]
        if not any((c, t) in cent for t in range(k)): continue
        s = np.array([float(u @ cent[(c, t)]) if (c, t) in cent else 0.0 for t in range(k)])
        even = (1 - fp) / max(k - 1, 1)
        if fp <= 1 / k + 1e-12:
            q = np.full(k, even); q[ft] = fp; tau = None
        else:
            def cand(tau):
                e = np.exp((s - s.max()) / tau)
                other = e.sum() - e[ft]
                if other / e.sum() <= 1e-12: q = np.full(k, even)
                else: q = e / other * (1 - fp)
                q[ft] = fp
                return q
            tau, q = 1e6, cand(1e6)
            for st in range(12):
                t = 1.7 ** st; qq = cand(t)
                if all(qq[x] < fp - 1e-9 for x in range(k) if x != ft):
                    tau, q = t, qq; break
        rows[(c, i)] = (ft, fp, q, tau)
    return best, doc, cent, rows


def test_doc_topic_probabilities(spark, folder):
    best, doc, cent, rows = model(folder)
    exp = [(c, i, t, r9(q[t]), r9(tau)) for (c, i), (ft, fp, q, tau) in rows.items() for t in range(len(q))]
    got = [(g.corpus, g.id, g.topic_id, r9(g.probability), r9(g.tau)) for g in vectors.doc_topic_probabilities(spark, folder).collect()]
    same(got, exp)


def test_dominant_topic(spark, folder):
    _, _, _, rows = model(folder)
    exp = [(c, i, int(np.argmax(q)), r9(q.max())) for (c, i), (ft, fp, q, tau) in rows.items()]
    same([(g.corpus, g.id, g.topic_id, r9(g.probability)) for g in vectors.dominant_topic(spark, folder).collect()], exp)


def test_curated_mismatch(spark, folder):
    _, _, _, rows = model(folder)
    counts = defaultdict(lambda: [0, 0])
    for (c, i), (ft, fp, q, tau) in rows.items():
        counts[c][0] += 1
        counts[c][1] += int(np.argmax(q)) != ft
    same([tuple(g) for g in vectors.curated_mismatch(spark, folder).collect()], [(c, a, b) for c, (a, b) in counts.items()])


def test_prob_matrix_qa(spark, folder):
    _, _, _, rows = model(folder)
    qa = defaultdict(lambda: [0.0, 0.0, 0, 0])
    for (c, i), (ft, fp, q, tau) in rows.items():
        a = qa[c]
        a[0] = max(a[0], abs(q[ft] - fp))
        a[1] = max(a[1], abs(q.sum() - 1))
        a[2] += any(q[x] >= q[ft] for x in range(len(q)) if x != ft)
        a[3] += fp <= 1 / len(q) + 1e-12
    exp = [(c, r9(a[0]), r9(a[1]), a[2], a[3]) for c, a in qa.items()]
    got = [(g.corpus, r9(g.max_fixed_err), r9(g.max_sum_err), g.n_not_dominant, g.n_infeasible) for g in vectors.prob_matrix_qa(spark, folder).collect()]
    same(got, exp)


def test_topic_representatives(spark, folder):
    best, doc, cent, _ = model(folder)
    first_text = {}
    for r in pq.read_table(f"{folder}/speech_records.parquet").to_pylist():
        if (r["id"] or "").strip() not in ("ID", "id"):
            first_text.setdefault((r["corpus"], norm_id(r["id"])), r["full_text"])

    def flat(t):
        t = re.sub(r"<[^>]+>", " ", (t or "").replace("\xa0", " "))
        return re.sub(WS, " ", t).strip()

    members = defaultdict(list)
    for (c, i), (t, p) in best.items():
        if t is not None and t >= 0 and i in doc and (c, t) in cent:
            members[(c, t)].append((-round(float(doc[i] @ cent[(c, t)]), 12), i))
    exp = []
    for (c, t), ms in members.items():
        for rank, (ns, i) in enumerate(sorted(ms)[:3], 1):
            preview = None
            if (c, i) in first_text:
                f = flat(first_text[(c, i)])
                preview = f[:600] + "…" if len(f) > 600 else f
            exp.append((c, t, rank, i, r9(-ns), preview))
    got = [(g.corpus, g.topic_id, g.rank, g.id, r9(g.similarity), g.preview) for g in vectors.topic_representatives(spark, folder).collect()]
    same(got, exp)
