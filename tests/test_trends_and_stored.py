"""Stored probabilities, trends, image ranks and translated titles against plain Python versions."""

import math
import re

import pytest

from speechlink.plans import assignments, corpus, images
from speechlink.sources.tables import table


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def place(title):
    parts = [re.sub(r"^\s+|\s+$", "", p) for p in (title or "").split(",")][1:]
    parts = [p for p in parts if p and not re.search(r"\d", p) and len(p.split()) <= 6]
    return parts[-1] if parts else None


def test_title_english_place(spark, folder):
    given = {(r.speech_id, r.corpus): r for r in table(spark, folder, "translated_titles").collect()}
    for r in corpus.title_english_place(spark, folder).collect():
        row = given[r.speech_id, r.corpus]
        own, english = place(row.title), place(row.title_english)
        assert (r.place, r.source) == (own or english, "title" if own else "title_english" if english else "none")


def norm(value):
    value = re.sub(r"\.0$", "", (value or "").strip())
    runs = re.findall(r"\d+", value)
    return (runs[-1].lstrip("0") or "0") if runs else None


def test_speech_top_topic(spark, folder):
    rows = {}
    for r in table(spark, folder, "stored_probabilities").collect():
        text = (r.prob or "").strip()
        if norm(r.id) and r.topic_id is not None and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) and math.isfinite(float(text)):
            rows.setdefault((r.corpus, norm(r.id)), []).append((float(text), -r.topic_id))
    found = assignments.speech_top_topic(spark, folder).collect()
    assert len(found) == assignments.best_row_per_speech(spark, folder).count()
    for r in found:
        own = rows.get((r.corpus, r.id), [])
        top = max(own, default=(None, None))
        assert (r.top_prob, r.top_prob_topic) == (top[0], None if top[1] is None else -top[1])
        assert r.assigned_prob == max((p for p, t in own if -t == r.top_topic), default=None)
        assert r.url and r.url == r.url.strip()


def test_topic_trends(spark, folder):
    years = {}
    for r in table(spark, folder, "speech_records").select("id", "corpus", "year").collect():
        if norm(r.id) and re.fullmatch(r"[0-9]{4}", (r.year or "").strip()):
            key = (r.corpus, norm(r.id))
            years[key] = min(int(r.year), years.get(key, 9999))
    speeches = [(r.corpus, r.top_topic, years[r.corpus, r.id]) for r in assignments.best_row_per_speech(spark, folder).collect()
                if r.top_topic is not None and r.top_topic >= 0 and (r.corpus, r.id) in years]
    found = {(r.corpus, r.topic_id, r.year): r for r in assignments.topic_trends(spark, folder).collect()}
    topics, times = {s[:2] for s in speeches}, {(s[0], s[2]) for s in speeches}
    assert set(found) == {(c, t, y) for c, t in topics for d, y in times if c == d}
    share = {(c, t, y): speeches.count((c, t, y)) / sum(s[0] == c and s[2] == y for s in speeches) for c, t, y in found}
    for (c, t, y), r in found.items():
        before = max((z for d, z in times if d == c and z < y), default=None)
        assert r.n_speeches == speeches.count((c, t, y)) and r.share == pytest.approx(share[c, t, y])
        assert r.change is None if before is None else r.change == pytest.approx(share[c, t, y] - share[c, t, before])


def test_image_topic_ranks(spark, folder):
    found = images.image_topic_ranks(spark, folder).collect()
    top = {r.image_path: r["rank"] for r in images.topic_top_images(spark, folder).collect()}
    scores = {r.image_path: r.score for r in images.image_assigned_topic_score(spark, folder).collect()}
    assert {r.image_path: r.rank_in_topic for r in found} == {p: top.get(p) for p in scores}
    assert len(found) == len(scores) and all(r.score == scores[r.image_path] and r.corpus == r.image_path.split("/")[1] and r.url for r in found)
