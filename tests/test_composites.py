"""Composite jobs agree with the jobs they are built from (each of those has its own brute-force test)."""

import pytest

from speechlink.plans import images, pages


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_article_record_matches_field_jobs(spark, folder):
    rec = {r.page_id: r for r in pages.article_record_extract(spark, folder).collect()}
    basic = {r.page_id: r for r in pages.article_fields_basic(spark, folder).collect()}
    assert set(rec) == set(basic)
    bold = {r.page_id: r.names for r in pages.bold_speakers(spark, folder).collect()}
    tags = {}
    for r in pages.tag_routing(spark, folder).collect():
        tags[(r.page_id, r.kind)] = list(r.tags)
    caps = {}
    for r in sorted(pages.caption_choice(spark, folder).collect(), key=lambda r: r.position):
        caps.setdefault(r.page_id, []).append((r.src, r.caption))
    photos = {r.page_id: r.declared for r in pages.declared_photo_count(spark, folder).collect()}
    for pid, r in rec.items():
        b = basic[pid]
        assert (r.speech_id, r.pub_date, r.pub_time, r.place) == (b.speech_id, b.pub_date, b.pub_time, b.place)
        if b.title is not None:
            assert r.title == b.title
        assert list(r.speakers) == list(bold[pid])
        for kind, col in [("geography", r.declared_geography), ("topics", r.declared_topics), ("persons", r.declared_persons)]:
            assert list(col) == tags.get((pid, kind), [])
        assert list(zip(r.image_sources, r.image_captions)) == caps.get(pid, [])
        assert r.saved_images_count == b.n_images == len(caps.get(pid, []))
        assert r.declared_images_count == photos[pid]
        if r.declared_images_count is not None:
            assert r.missing_images_count == r.declared_images_count - r.saved_images_count
