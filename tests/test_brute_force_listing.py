"""Listing index, resume list and page ingestion against brute-force Python versions (regular and odd samples)."""

import re
from collections import Counter
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from speechlink.plans import pages
from speechlink.streaming import listing_index, speech_ingest


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def same(got, exp):
    a, b = Counter(got), Counter(exp)
    assert a == b, (list((a - b).items())[:2], list((b - a).items())[:2])


def okhtml(h):
    return h is not None and len(h) >= 200 and "/TSPD/" not in h and "Please enable JavaScript" not in h

HREF = re.compile(r"<a\b[^>]*?\shref\s*=\s*(\"[^\"]*\"|'[^']*')", re.I)
def hosts_of(rows):
    c = {}
    for r in rows:
        for m in HREF.finditer(r["html"] or ""):
            u = m.group(1)[1:-1].replace("&amp;", "&")
            h = None
            mm = re.match(r"https?://([^/]*)", u)
            if mm: h = mm.group(1)
            elif u.startswith("//"): h = re.match(r"//([^/]*)", u).group(1)
            if h: c.setdefault(r["corpus"], Counter())[h] += 1
    return {k: sorted(v.items(), key=lambda x: (-x[1], x[0]))[0][0] for k, v in c.items()}

def resolve(u, host, proto):
    u = u.replace("&amp;", "&")
    if re.match(r"https?://", u): return u
    if u.startswith("//"): return proto + ":" + u
    if u.startswith("/"): return "https://" + (host or "") + u if host else None
    return "https://" + host + "/" + u if host else None


def index(lp):
    valid = [r for r in lp if okhtml(r["html"])]
    Hv = hosts_of(valid)
    chosen = {}
    for r in sorted(valid, key=lambda r: (r["fetched_at"], r["listing_id"])):
        chosen.setdefault((r["run_id"], r["page_num"]), r)
    items = []
    for (run, pn), r in chosen.items():
        pos = 0
        for m in re.finditer(r"<div class=\"item\">\s*<a\b[^>]*?\shref\s*=\s*(\"[^\"]*\"|'[^']*')", r["html"]):
            url = resolve(m.group(1)[1:-1], Hv.get(r["corpus"]), "https")
            ds = re.findall(r"\d+", urlsplit(url).path) if url else []
            items.append((r["corpus"], run, pn, pos, url, ds[-1] if ds else None)); pos += 1
    maxp = {}
    for r in lp: maxp[r["run_id"]] = max(maxp.get(r["run_id"], 0), r["page_num"])
    has = {(it[1], it[2]) for it in items if it[5] is not None}
    cut = {}
    for run, mx in maxp.items():
        for p in range(1, mx + 1):
            if (run, p) not in has and (run, p + 1) not in has and p + 1 <= mx:
                cut[run] = p; break
    kept = [it for it in items if it[5] is not None and (it[1] not in cut or it[2] < cut[it[1]])]
    first = {}
    for it in sorted(kept, key=lambda it: (it[2], it[3], it[1])):
        first.setdefault((it[0], it[5]), it)
    return [(c, i, it[4], it[2], it[3]) for (c, i), it in first.items()]


def norm_id(x):
    if x is None: return None
    t = x.strip()
    if t.lower() in ("", "id", "nan", "none"): return None
    m = re.fullmatch(r"([0-9]+)\.0", t)
    d = m.group(1) if m else (re.findall(r"[0-9]+", t) or [None])[-1]
    if d is None: return None
    return d.lstrip("0") or "0"


def test_resolve_links(spark, folder):
    lp = read(folder, "listing_pages")
    hosts = hosts_of(lp)
    exp = []
    for r in lp:
        for pos, m in enumerate(HREF.finditer(r["html"] or "")):
            raw = m.group(1)[1:-1]
            a = resolve(raw, hosts.get(r["corpus"]), "http")
            hm = re.match(r"[A-Za-z][A-Za-z0-9+.-]*://([^/]*)", a or "")
            exp.append((r["listing_id"], pos, raw, a, hm.group(1) if hm else ("" if a is not None else None)))
    same([tuple(g) for g in pages.resolve_links(spark, folder).collect()], exp)


def test_listing_index_build(spark, folder):
    exp = index(read(folder, "listing_pages"))
    same([tuple(g) for g in pages.listing_index_build(spark, folder).collect()], exp)


def test_listing_index_stream_ends_equal_to_build(spark, folder):
    exp = index(read(folder, "listing_pages"))
    got = listing_index.listing_index_stream(spark, folder).select("corpus", "id", "url", "page_num", "position")
    same([tuple(g) for g in got.collect()], exp)


def test_pending_speeches(spark, folder):
    done = {(r["corpus"], norm_id(r["id"])) for r in read(folder, "speech_records")}
    todo = [x for x in index(read(folder, "listing_pages")) if (x[0], x[1]) not in done and x[1].strip() != ""]
    exp, per_corpus = [], Counter()
    for x in sorted(todo, key=lambda x: (x[3], x[4], x[1])):
        per_corpus[x[0]] += 1
        exp.append((x[0], x[1], x[2], per_corpus[x[0]]))
    same([tuple(g) for g in pages.pending_speeches(spark, folder).collect()], exp)


def test_speech_ingest_incremental(spark, folder):
    best = {}
    for r in sorted(read(folder, "article_pages"), key=lambda r: (r["fetched_at"], r["page_id"])):
        if r["http_status"] != 200 or not okhtml(r["html"]):
            continue
        ds = re.findall(r"\d+", urlsplit(r["url"]).path)
        sid = ds[-1] if ds else None
        best.setdefault((r["corpus"], sid), (r["corpus"], sid, r["page_id"], r["fetched_at"], r["url"].split("?")[0]))
    got = speech_ingest.speech_ingest_incremental(spark, folder).select("corpus", "speech_id", "page_id", "fetched_at", "url")
    same([tuple(g) for g in got.collect()], list(best.values()))
