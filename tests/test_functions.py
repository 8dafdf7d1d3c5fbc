"""Edge rows for the column functions: ids, paths, list cells, dates, text, places, pages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from speechlink.functions import html as H
from speechlink.functions import lists as L
from speechlink.functions import text as T
from speechlink.functions.ids import id_from_url, norm_id
from speechlink.functions.paths import normalize_image_path
from speechlink.plans.corpus import pack_words_expr, speaker_labels_expr, title_place_expr
from speechlink.plans.pages import bold_names, page_images, photo_count


def one_col(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_norm_id(spark):
    raw = ["123.0", "0007", "000", "ab12cd034x", " 100042 ", "ID", "nan", "None", "", None, "abc"]
    want = ["123", "7", "0", "34", "100042", None, None, None, None, None, None]
    assert one_col(spark, raw, norm_id) == want


def test_id_from_url(spark):
    raw = ["https://h.example/ru/press/statements/100092/?utm_source=feed", "https://www2.example.com/news/0042#x",
           "/events/office/news/100095", "https://host9.example/", "", None]
    assert one_col(spark, raw, id_from_url) == ["100092", "0042", "100095", None, None, None]


def test_normalize_image_path(spark):
    rows = [("1234/img.jpg", "1234"), ("/x/y/1234/img.jpg", "1234"), ("img.jpg", "1234"), ("a\\b.png", "7"),
            ("112/a/12/img.jpg", "12"), ("x/112/a/12/img.jpg", "12"), (None, "5")]
    df = spark.createDataFrame(rows, "p string, sid string")
    got = [r[0] for r in df.select(normalize_image_path(F.col("p"), F.col("sid"))).collect()]
    assert got == ["1234/img.jpg", "1234/img.jpg", "1234/img.jpg", "7/b.png", "12/img.jpg", "12/img.jpg", None]


def test_declared_labels(spark):
    raw = ["[]", "", "nan", "NULL", None, "['A','B']", '[["A"],["B","3 more"]]', "['Ещё 5','Another topic','C']",
           "plain text", "['A', None, 'B']", '["x", "x", " y "]', "['еще 2', 'one more thing']"]
    want = [[], None, None, None, None, ["A", "B"], ["A", "B"], ["C"], ["plain text"], ["A", "B"], ["x", "x", "y"],
            ["one more thing"]]
    assert one_col(spark, raw, L.declared_labels) == want


def test_delimited_list(spark):
    raw = ["a||b", "a|b", "a,b", '["x","y"]', "path/img.jpg", '["x", null]', "", None, "'q' | \"r\" |  "]
    want = [["a", "b"], ["a", "b"], ["a", "b"], ["x", "y"], ["path/img.jpg"], ["x", None], None, None, ["q", "r"]]
    assert one_col(spark, raw, L.delimited_list) == want


def test_list_to_json_keeps_cyrillic_and_nulls(spark):
    got = one_col(spark, ['["Ещё", null, "Ещё", " b "]', "not a list", None],
                  lambda c: L.to_json_list(L.json_list(c)))
    assert got == ['["Ещё",null,"Ещё"," b "]', "[]", "[]"]
    got = one_col(spark, ['["Ещё", "b", "Ещё", " b ", ""]'], lambda c: L.to_json_list(L.distinct_keep_order(L.json_list(c))))
    assert got == ['["Ещё","b"]']


def test_word_counts(spark):
    raw = ["", "a  b", "Ещё 5 é", "NAME: x &amp; y", "a b", None]
    df = spark.createDataFrame([(v,) for v in raw], "v string")
    got = [tuple(r) for r in df.select(T.ws_count(F.col("v")), T.word_count(F.col("v"))).collect()]
    assert got == [(0, 0), (2, 2), (3, 3), (4, 4), (2, 2), (0, 0)]


def test_clean_flat_and_lines(spark):
    flat = one_col(spark, ["a <b>b</b>\r\n c ", None, "x &amp; y"], T.clean_flat)
    assert flat == ["a b c", "", "x &amp; y"]
    assert one_col(spark, flat, T.clean_flat) == flat
    lines = one_col(spark, ["  a &amp; b\r\n\r\n\r\n\r\nc\t  d  ", None, "&amp;lt;"], T.clean_lines)
    assert lines == ["a & b\n\nc d", None, "<"]


def test_doc_text(spark):
    df = spark.createDataFrame([("Title.", "Body text..."), (None, " . x"), ("", None)], "t string, b string")
    got = [r[0] for r in df.select(T.doc_text(F.col("t"), F.col("b"))).collect()]
    assert got == ["Title.. Body text", "x", ""]


def test_speaker_labels(spark):
    # Made-up speech text for the test.
    raw = ["V. PUTIN: text", "Question; text", "He said. Moderator: hi", "no delimiter", None,
           "A: x\nB: y\nA: z", "Intro.\n\nQ. Corgro: hello. b: yes"]
    want = [["PUTIN"], ["Question"], ["Moderator"], [], [], ["A", "B"], ["Corgro", "b"]]
    assert one_col(spark, raw, speaker_labels_expr) == want


def test_place_from_title(spark):
    raw = ["Meeting, Moscow", "Meeting", "Talk, 2024, Kazan", "Talk, Kazan, 12 May", "", None, "A, one two three four five six seven"]
    assert one_col(spark, raw, title_place_expr) == ["Moscow", None, "Kazan", "Kazan", None, None, None]


def test_pack_words(spark):
    long_word = "w" * 4100
    raw = ["", None, "a b c", f"x {long_word} y", " ".join(["abcd"] * 1000)]
    got = one_col(spark, raw, lambda c: pack_words_expr(c, 4000))
    assert got[0] == [""] and got[1] == [""]
    assert got[2] == ["a b c"]
    assert got[3] == ["x", long_word, "y"]
    # 'abcd' costs 5 per word: 800 words fill 4000, the rest start a new chunk.
    assert [len(c.split()) for c in got[4]] == [800, 200]


def test_page_helpers(spark):
    # Made-up page markup for the test; <b> is left unclosed on purpose.
    html = ('<html><title>T - News</title><article><h1>A &amp; B  C</h1>'
            '<p><b>V. Midor:</b> text <b class="x">K. Essan: more <p>para</p><strong>No colon</strong>'
            '<figure><img src="" data-src="/a.jpg" alt="alt a"><figcaption> Cap A </figcaption></figure>'
            '<img srcset="/b.jpg 1x, /b2.jpg 2x" title="tb"><img alt="  "><img src=\'/d.jpg\' alt="alt d">'
            '<a class="gallery" href="/photos/1">12 photos</a></article></html>')
    df = spark.createDataFrame([(html,), ('<a class="gallery">10 ФОТО</a>',), ('<a class="gallery">Gallery 7</a>',), ("<p>x</p>",)], "h string")
    assert [r[0] for r in df.select(photo_count(F.col("h"))).collect()] == [12, 10, 7, None]
    assert df.select(bold_names(F.col("h"))).first()[0] == ["V. Midor", "K. Essan"]
    assert df.select(H.page_title(F.col("h"))).first()[0] == "A & B C"
    imgs = [tuple(i) for i in df.select(page_images(F.col("h"))).first()[0]]
    assert imgs == [("/a.jpg", "Cap A"), ("/b.jpg", "tb"), (None, ""), ("/d.jpg", "alt d")]


@pytest.mark.parametrize("n,windows", [(0, 0), (1, 1), (128, 1), (129, 2), (300, 3), (5000, 32)])
def test_token_windows(spark, n, windows):
    from speechlink.plans.corpus import windows_of

    words = [f"w{i}" for i in range(n)]
    df = spark.createDataFrame([("7", None, " ".join(words))], "id string, title string, full_text string")
    rows = sorted(windows_of(df).collect(), key=lambda r: r.chunk_no)
    assert len(rows) == windows
    for r in rows:
        assert r.n_tokens == n
        assert r.chunk_text.split() == words[128 * r.chunk_no: 128 * r.chunk_no + 448]
