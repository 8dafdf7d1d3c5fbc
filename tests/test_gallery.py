"""Gallery images follow the main page's images and continue its numbering.

The pages here are small made-up article fetches written for the test.
"""

import tempfile
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from speechlink.plans import pages

FILLER = "<p>" + "Words of the speech. " * 20 + "</p>"


def page(page_id, url, body):
    html = f"<html><head><title>t</title></head><body><article><h1>Title</h1>{body}{FILLER}</article></body></html>"
    return {"page_id": page_id, "corpus": "s2_en", "url": url, "fetched_at": datetime(2024, 1, page_id % 27 + 1),
            "http_status": 200, "html": html}


def test_gallery_images_continue_numbering(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [
        page(1, "https://host.example/en/press/statements/501/",
             '<img src="/m/501/a.jpg" alt="first"><img data-src="/m/501/b.jpg"><a class="gallery" href="/photos/501">2 photos</a>'),
        page(2, "https://host.example/photos/501", '<img src="/m/501/g1.jpg" alt="g one"><img src="/m/501/g2.jpg">'),
        page(3, "https://host.example/photos/501", '<img src="/m/501/other.jpg">'),
        page(4, "https://host.example/en/press/statements/502/", '<img src="/m/502/x.jpg">'),
    ]
    pq.write_table(pa.Table.from_pylist(rows), f"{folder}/article_pages.parquet")
    got = sorted(tuple(r) for r in pages.append_gallery_images(spark, folder).collect())
    assert got == [
        (1, "501", 0, "/m/501/a.jpg", "first", "main"),
        (1, "501", 1, "/m/501/b.jpg", "", "main"),
        (1, "501", 2, "/m/501/g1.jpg", "g one", "gallery"),
        (1, "501", 3, "/m/501/g2.jpg", "", "gallery"),
        (4, "502", 0, "/m/502/x.jpg", "", "main"),
    ]
