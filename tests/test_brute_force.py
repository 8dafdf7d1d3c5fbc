"""Record-level jobs against brute-force Python versions of their rules.

Each test reads the sample tables with pyarrow, applies the rule row by row in
plain Python and compares the multiset of rows with the Spark job's output, on
the regular sample and on the odd sample (nulls, repeats, stray headers).
"""

import ast
import calendar
import datetime
import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from speechlink.plans import corpus

SAMPLES = ["sf0.01", "odd"]
MONTHS = [m.lower() for m in calendar.month_name[1:]]


def records(folder):
    recs = pq.read_table(f"{folder}/speech_records.parquet").to_pylist()
    return [r for r in recs if (r["id"] or "").strip() not in ("ID", "id")]


def tid(r):
    return r["id"].strip() if r["id"] is not None else None


def canon(v):
    if isinstance(v, list):
        return tuple(canon(x) for x in v)
    return v


def same(got, exp):
    a, b = Counter(got), Counter(exp)
    assert a == b, (list((a - b).items())[:2], list((b - a).items())[:2])


def norm_id(x):
    if x is None:
        return None
    t = x.strip()
    if t.lower() in ("", "id", "nan", "none"):
        return None
    m = re.fullmatch(r"([0-9]+)\.0", t)
    d = m.group(1) if m else (re.findall(r"[0-9]+", t) or [None])[-1]
    if d is None:
        return None
    return d.lstrip("0") or "0"


def jlist(s):
    if s is None:
        return None
    try:
        v = json.loads(s)
    except ValueError:
        return None
    return v if isinstance(v, list) else None


@pytest.fixture(params=SAMPLES)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_list_to_json(spark, folder):
    exp = []
    for r in records(folder):
        seen, out = set(), []
        for x in jlist(r["speakers"]) or []:
            x = "" if x is None else str(x).strip()
            if x and x not in seen:
                seen.add(x)
                out.append(x)
        exp.append((tid(r), tuple(out)))
    got = [(g.id, canon(json.loads(g.speakers_json))) for g in corpus.list_to_json(spark, folder).collect()]
    same(got, exp)


def test_cap_to_declared(spark, folder):
    exp = []
    for r in records(folder):
        p, c = jlist(r["stored_image_filepaths"]), jlist(r["image_captions"])
        d = (r["declared_images_count"] or "").strip()
        if re.fullmatch(r"[0-9]+", d):
            d = int(d)
            p = p[:d] if p is not None else None
            c = c[:d] if c is not None else None
        exp.append((tid(r), canon(p), canon(c)))
    got = [(g.id, canon(g.paths), canon(g.captions)) for g in corpus.cap_to_declared(spark, folder).collect()]
    same(got, exp)


def clean_lines(t):
    if t is None:
        return None
    for a, b in [("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", "\xa0")]:
        t = t.replace(a, b)
    t = t.replace("\r\n", "\n").replace("\r", "\n")
    t = re.sub(r"[ \t\xa0]+", " ", t)
    t = re.sub(r"\n{3,}", "\n\n", t)
    return t.strip()


def test_clean_text_lines(spark, folder):
    recs = records(folder)
    exp = [(r["id"], r["corpus"], clean_lines(r["full_text"])) for r in recs]
    got = [(g.id, g.corpus, g.clean_text) for g in corpus.clean_text_lines(spark, folder).collect()]
    same(got, exp)
    # cleaning twice changes nothing
    same([(i, c, clean_lines(t)) for i, c, t in got], got)


def test_normalize_image_path(spark, folder):
    exp = []
    for r in records(folder):
        items = jlist(r["stored_image_filepaths"])
        if items is None:
            continue
        sid = norm_id(r["id"])
        for i, x in enumerate(items):
            if x is None:
                exp.append((sid, i, None, None))
                continue
            p = str(x).replace("\\", "/").lstrip("/")
            at = -1
            if sid is not None:
                if p.startswith(f"{sid}/"):
                    at = 0
                elif f"/{sid}/" in p:
                    at = p.find(f"/{sid}/") + 1
            if at >= 0:
                n = p[at:]
            elif sid is None:
                n = None
            else:
                n = f"{sid}/{p.rsplit('/', 1)[-1]}"
            exp.append((sid, i, x, n))
    same([tuple(g) for g in corpus.normalize_image_path(spark, folder).collect()], exp)


def declared(s):
    if s is None:
        return None
    t = s.strip()
    if t.lower() in ("", "nan", "none", "null"):
        return None
    try:
        v = json.loads(t)
    except ValueError:
        try:
            v = ast.literal_eval(t)
        except (ValueError, SyntaxError):
            v = None
    flat = []

    def walk(z):
        for e in z:
            if isinstance(e, (list, tuple)):
                walk(e)
            elif e is not None and str(e).strip():
                flat.append(str(e).strip())

    if isinstance(v, (list, tuple)):
        walk(v)
    else:
        flat = [t]
    summary = re.compile(r"^(\d+\s+more|ещё\s+\d+|еще\s+\d+)$", re.I)
    return [e for e in flat if not summary.match(e) and not re.search(r"\banother\b", e, re.I)]


def test_declared_topics_parse(spark, folder):
    exp = [(norm_id(r["id"]), canon(declared(r["declared_topics"]))) for r in records(folder)]
    got = [(g.id, canon(g.labels)) for g in corpus.declared_topics_parse(spark, folder).collect()]
    same(got, exp)


def list_cell(s):
    if s is None or s == "":
        return None
    try:
        v = json.loads(s)
    except ValueError:
        try:
            v = ast.literal_eval(s)
        except (ValueError, SyntaxError):
            v = None
    if isinstance(v, list):
        return [None if e is None else str(e) for e in v]
    for sep in ("||", "|", ","):
        if sep in s:
            return [q for q in (p.strip().strip("'\"").strip() for p in s.split(sep)) if q]
    return [s]


def test_image_list_parse(spark, folder):
    exp = []
    for r in records(folder):
        p, c = list_cell(r["stored_image_filepaths"]), list_cell(r["image_captions"])
        exp.append((tid(r), canon(p), canon(c), p is not None and c is not None and len(p) == len(c)))
    got = [(g.id, canon(g.paths), canon(g.captions), g.aligned) for g in corpus.image_list_parse(spark, folder).collect()]
    same(got, exp)


def long_date(t):
    s = re.sub(r"(\d)(st|nd|rd|th)\b", r"\1", t, flags=re.I).strip()
    a = re.fullmatch(r"(\d{1,2})\s+([^\W\d_]+)\s+(\d{4})", s)
    b = re.fullmatch(r"([^\W\d_]+)\s+(\d{1,2}),?\s+(\d{4})", s)
    if a and a.group(2).lower() in MONTHS:
        d, m, y = int(a.group(1)), a.group(2).lower(), int(a.group(3))
    elif b and b.group(1).lower() in MONTHS:
        m, d, y = b.group(1).lower(), int(b.group(2)), int(b.group(3))
    else:
        nums = re.findall(r"\d+", s)
        years = [n for n in nums if len(n) == 4]
        days = [n for n in nums if len(n) != 4 and 1 <= int(n) <= 31]
        months = [w.lower() for w in re.findall(r"[^\W\d_]+", s) if w.lower() in MONTHS]
        y = int(years[0]) if years else None
        d = int(days[0]) if days else None
        m = months[0] if months else None
    value = None
    if y and m and d:
        try:
            value = datetime.date(y, MONTHS.index(m) + 1, d)
        except ValueError:
            value = None
    return y, (m.capitalize() if m else None), d, value


def test_parse_long_date(spark, folder):
    exp = [(tid(r), r["date"], *long_date(r["date"])) for r in records(folder) if r["date"] is not None and r["date"].strip()]
    same([tuple(g) for g in corpus.parse_long_date(spark, folder).collect()], exp)


def speakers(t):
    if t is None:
        return []
    starts = {0} | {m.end() for m in re.finditer(r"\n", t)} | {m.end() for m in re.finditer(r"[.!?]\s", t)}
    found = []
    for p in sorted(starts):
        q = p
        while q < len(t) and t[q] not in ":;\r\n" and q - p <= 180:
            q += 1
        if q < len(t) and t[q] in ":;" and 1 <= q - p <= 180:
            c = re.sub(r"^.*[.!?]\s+", "", t[p:q], flags=re.S)
            c = re.sub(r"^[\s\W_]+|[\s\W_]+$", "", c)
            if c:
                found.append((q, c))
    out = []
    for _, c in sorted(found):
        if c not in out:
            out.append(c)
    return out


def test_speaker_labels(spark, folder):
    exp = [(tid(r), tuple(speakers(r["full_text"]))) for r in records(folder)]
    same([(g.id, canon(g.speakers)) for g in corpus.speaker_labels(spark, folder).collect()], exp)


UNICODE_WS = "[\\s\\x0b\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+"


def test_token_windows(spark, folder):
    exp = []
    for r in records(folder):
        text = ((r["title"] or "") + ". " + (r["full_text"] or "")).strip(". ")
        text = re.sub(r"<[^>]+>", " ", text.replace("\xa0", " "))
        toks = [x for x in re.sub(UNICODE_WS, " ", text).strip().split(" ") if x]
        for w, start in enumerate(range(0, len(toks), 128)):
            if w >= 32:
                break
            exp.append((tid(r), w, len(toks), " ".join(toks[start:start + 448])))
    same([tuple(g) for g in corpus.token_windows(spark, folder).collect()], exp)


def place_key(x):
    if x is None:
        return None
    return re.sub(r"\s+", " ", x.lower().strip()) or None


def test_geocode_fill(spark, folder):
    gaz = pq.read_table(f"{folder}/gazetteer.parquet").to_pylist()
    lookup = {}
    for g in sorted(gaz, key=lambda g: (g["place_name"] != g["place_name"].strip(), g["place_name"])):
        lookup.setdefault(place_key(g["place_name"]), g)

    def num(x):
        try:
            return float((x or "").strip())
        except ValueError:
            return None

    exp = []
    for r in records(folder):
        lat, lon, src = num(r["latitude"]), num(r["longitude"]), "given"
        if lat is None or lon is None:
            g = lookup.get(place_key(r["location"]))
            if g and g["latitude"] is not None and g["longitude"] is not None:
                lat, lon, src = g["latitude"], g["longitude"], "gazetteer"
            else:
                lat = lon = src = None
        exp.append((tid(r), r["corpus"], r["location"], lat, lon, src))
    same([tuple(g) for g in corpus.geocode_fill(spark, folder).collect()], exp)


def test_place_precedence(spark, folder):
    gaz = pq.read_table(f"{folder}/gazetteer.parquet").to_pylist()
    names = {place_key(g["place_name"]) for g in gaz} - {None}

    def title_place(title):
        if title is None or not title.strip():
            return None
        segs = [s.strip() for s in title.split(",")]
        ok = [s for i, s in enumerate(segs) if i > 0 and s and not re.search(r"\d", s) and len(re.split(r"\s+", s)) <= 6]
        return ok[-1] if ok else None

    def mentions(text):
        counts, first, spelling = Counter(), {}, {}
        for m in re.finditer(r"\w+", text or ""):
            k = m.group(0).lower()
            if k in names:
                counts[k] += 1
                if k not in first:
                    first[k], spelling[k] = m.start(), m.group(0)
        if not counts:
            return None
        return spelling[min(counts, key=lambda k: (-counts[k], first[k]))]

    exp = []
    for r in records(folder):
        steps = [(title_place(r["title"]), "title"), (mentions(r["title"]), "title_mentions"),
                 (mentions((r["full_text"] or "")[:2500]), "text_mentions")]
        loc, src = next(((v, s) for v, s in steps if v is not None), ("", "none"))
        exp.append((tid(r), loc, src))
    same([tuple(g) for g in corpus.place_precedence(spark, folder).collect()], exp)
