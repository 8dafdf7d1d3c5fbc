"""Image jobs against brute-force Python versions: store alignment, dedupe, per-record arrays, master table, top images."""

import hashlib
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from speechlink.compare import duckdb_rows
from speechlink.plans import images
from tests.test_brute_force import canon, jlist, norm_id, records
from tests.test_brute_force_vectors import model


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def r9(x):
    return None if x is None else round(float(x), 9)


def same(got, exp):
    a, b = Counter(got), Counter(exp)
    assert a == b, (list((a - b).items())[:2], list((b - a).items())[:2])


def norm_path(x, sid):
    if x is None:
        return None
    p = str(x).replace("\\", "/").lstrip("/")
    if sid is None:
        return None
    if p.startswith(f"{sid}/"):
        return p
    if f"/{sid}/" in p:
        return p[p.find(f"/{sid}/") + 1:]
    return f"{sid}/{p.rsplit('/', 1)[-1]}"


def files(folder, columns):
    return pq.read_table(f"{folder}/image_files.parquet", columns=columns).to_pylist()


def test_image_ref_alignment(spark, folder):
    refs = set()
    for r in records(folder):
        sid = norm_id(r["id"])
        for x in jlist(r["stored_image_filepaths"]) or []:
            n = norm_path(x, sid)
            if n is not None:
                refs.add(n)
    store = {"/".join(f["image_path"].split("/")[2:]) for f in files(folder, ["image_path"]) if f["image_path"].startswith("images/")}
    exp = [(n, n.split("/")[0], n in store) for n in refs]
    same([tuple(g) for g in images.image_ref_alignment(spark, folder).collect()], exp)


def test_image_dedupe_renumber(spark, folder):
    seen, kept = set(), []
    for f in sorted(files(folder, ["speech_id", "image_path", "modified_at", "content"]),
                    key=lambda f: (f["speech_id"], f["modified_at"], f["image_path"])):
        h = hashlib.sha256(f["content"]).hexdigest()
        if (f["speech_id"], h) not in seen:
            seen.add((f["speech_id"], h))
            kept.append((f["speech_id"], f["image_path"], h))
    exp, per = [], Counter()
    for sid, path, h in kept:
        exp.append((sid, path, h, per[sid]))
        per[sid] += 1
    same([tuple(g) for g in images.image_dedupe_renumber(spark, folder).collect()], exp)


def test_image_manifest_update(spark, folder):
    exts = (".jpg", ".jpeg", ".png", ".webp", ".gif")
    exp = {(f["speech_id"], f["image_path"]) for f in files(folder, ["speech_id", "image_path", "embedding"])
           if f["image_path"].lower().endswith(exts) and f["embedding"] is not None}
    got = [(g.speech_id, g.image_path) for g in images.image_manifest_update(spark, folder).collect()]
    same(got, list(exp))


def image_lookup(folder):
    """(corpus, normalized folder id, norm_path) -> (topic, probability, label, group), from the reference SQL."""
    _, rows = duckdb_rows(folder, images.IMAGE_BEST_TOPIC_SQL.replace(
        "SELECT speech_id,", "SELECT split_part(image_path, '/', 2) AS corpus, speech_id,", 1))
    return {(c, norm_id(s), n): (t, p, lab, grp) for c, s, n, t, p, lab, grp in rows}


def arrays_of(r, lookup):
    items = jlist(r["stored_image_filepaths"]) or []
    sid = norm_id(r["id"])
    hits = [lookup.get((r["corpus"], sid, norm_path(x, sid))) if x is not None else None for x in items]
    return tuple(tuple(h[k] if h else None for h in hits) for k in range(4))


def test_image_topic_arrays(spark, folder):
    lookup = image_lookup(folder)
    exp = [(r["id"], r["corpus"], *[tuple(map(r9, a)) if k == 1 else a for k, a in enumerate(arrays_of(r, lookup))])
           for r in records(folder)]
    got = [(g.id, g.corpus, canon(g.image_topics), tuple(map(r9, g.image_scores)), canon(g.image_labels), canon(g.image_groups))
           for g in images.image_topic_arrays(spark, folder).collect()]
    same(got, exp)


def test_curated_master(spark, folder):
    best, _, _, _ = model(folder)
    dim = {}
    for d in pq.read_table(f"{folder}/topic_dim.parquet").to_pylist():
        dim[(d["corpus"], d["topic_id"])] = (d["topic_label"], d["topic_group"])
    lookup = image_lookup(folder)
    exp = []
    for r in records(folder):
        sid = norm_id(r["id"])
        t, p = best.get((r["corpus"], sid), (None, None))
        topic = t if t is not None and t >= 0 else None
        prob = p if topic is not None else None
        lab, grp = dim.get((r["corpus"], topic), (None, None))
        a = arrays_of(r, lookup)
        exp.append((r["id"], r["corpus"], sid, topic, r9(prob), lab, grp, a[0], tuple(map(r9, a[1])), a[2], a[3]))
    got = [(g.id, g.corpus, g.sid, g.topic, r9(g.prob), g.topic_label, g.topic_group, canon(g.image_topics),
            tuple(map(r9, g.image_scores)), canon(g.image_labels), canon(g.image_groups))
           for g in images.curated_master(spark, folder).collect()]
    same(got, exp)


def test_topic_top_images(spark, folder):
    best, _, _, _ = model(folder)
    _, scored = duckdb_rows(folder, images.IMAGE_ASSIGNED_TOPIC_SCORE_SQL)
    per_speech = {}
    for speech_id, path, topic, score in scored:
        corpus = path.split("/")[1]
        per_speech.setdefault((corpus, norm_id(speech_id)), []).append((path, speech_id, topic, score))
    members = {}
    for (c, i), (t, p) in best.items():
        if t is not None and t >= 0:
            members.setdefault((c, t), []).append((p is None or math.isnan(p), -(p or 0.0), i))
    exp = []
    for (c, t), ms in members.items():
        cands = []
        for _, _, i in sorted(ms):
            cands += sorted(per_speech.get((c, i), []))[:8]
        cands = cands[:300]
        ranked = sorted(range(len(cands)), key=lambda k: (-cands[k][3], k))[:10]
        exp += [(c, t, rank, cands[k][1], cands[k][0], r9(cands[k][3])) for rank, k in enumerate(ranked, 1)]
    got = [(g.corpus, g.topic_id, g.rank, g.speech_id, g.image_path, r9(g.score)) for g in images.topic_top_images(spark, folder).collect()]
    same(got, exp)
