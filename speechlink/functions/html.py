"""Regular-expression extraction from fetched HTML, evaluated JVM-side.

Pages are scraped markup, often with unclosed ``<p>`` and ``<b>``; the
patterns below take that into account instead of assuming well-formed trees.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from speechlink.functions.text import NBSP, decode_entities

# Markers of bot-challenge pages returned instead of content.
CHALLENGE_MARKERS = ["/TSPD/", "Please enable JavaScript"]
MIN_PAGE_CHARS = 200

# Entities decoded in page titles.
TITLE_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")]


def is_valid_page(html: Column) -> Column:
    ok = html.isNotNull() & (F.length(html) >= MIN_PAGE_CHARS)
    for m in CHALLENGE_MARKERS:
        ok = ok & ~html.contains(m)
    return F.coalesce(ok, F.lit(False))


def strip_tags(c: Column) -> Column:
    return F.regexp_replace(c, r"<[^>]*>", " ")


def squeeze(c: Column) -> Column:
    """Whitespace runs (NBSP included) to one space, ends trimmed."""
    return F.trim(F.regexp_replace(F.regexp_replace(c, NBSP, " "), r"(?U)\s+", " "))


def text_of(fragment: Column) -> Column:
    return squeeze(decode_entities(strip_tags(fragment), TITLE_ENTITIES))


def first_group(html: Column, pattern: str, group: int = 1) -> Column:
    """Group of the first match, NULL when the pattern does not match."""
    return F.when(html.rlike(pattern), F.regexp_extract(html, pattern, group))


def all_matches(html: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(html, F.lit(pattern), group)


def attr(tag: Column, name: str) -> Column:
    """Value of attribute ``name`` in one tag, in quotes of either kind or none; NULL if absent."""
    pat = r"(?is)(?<![\w-])" + name + r"""\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))"""
    return F.when(tag.rlike(pat), F.concat(*[F.regexp_extract(tag, pat, k) for k in (1, 2, 3)]))


def nonblank(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t != "", t)


H1 = r"(?is)<h1\b[^>]*>(.*?)</h1>"
TIME_TAG = r"(?is)<time\b[^>]*>"
DATE_P = r"""(?is)<p\b[^>]*class\s*=\s*["']date["'][^>]*>(.*?)(?:</p>|<)"""
PLACE_DIV = r"""(?is)<div\b[^>]*class\s*=\s*["']place["'][^>]*>(.*?)</div>"""
IMG_TAG = r"""(?is)<img\b(?:[^>"']++|"[^"]*"|'[^']*')*+>|<img\b[^>]*>"""  # a > inside quotes ends no tag
TITLE_TAG = r"(?is)<title\b[^>]*>(.*?)</title>"
META_DESC = r"""(?is)<meta\b[^>]*name\s*=\s*["']description["'][^>]*content\s*=\s*["']([^"']*)["']"""
GALLERY_LINK = r"""(?is)<a\b[^>]*class\s*=\s*["']gallery["'][^>]*>(.*?)</a>"""
GALLERY_HREF = r"""(?is)<a\b[^>]*class\s*=\s*["']gallery["'][^>]*href\s*=\s*["']([^"']*)["']"""
TAGS_DIV = r"""(?is)<div\b[^>]*class\s*=\s*["']tags["'][^>]*>(.*?)</div>"""
BOLD_SNIPPET = r"(?is)<(?:b|strong)\b[^>]*>(?=((?:(?!</).)*(?=</)|[^<]*))"  # to the next closing tag, else to the next tag; looks ahead, since snippets can overlap
A_HREF = r"""(?is)<a\b[^>]*?\bhref\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
ITEM_LINK = r"""(?is)<div\b[^>]*class\s*=\s*["']item["'][^>]*>\s*<a\b[^>]*?\bhref\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
FIGURE_OR_IMG = r"(?is)<figure\b.*?</figure>|" + IMG_TAG
FIGCAPTION = r"(?is)<figcaption\b[^>]*>(.*?)</figcaption>"


def unquote(c: Column) -> Column:
    return F.regexp_replace(c, r"""^["']|["']$""", "")


def page_title(html: Column) -> Column:
    """Text of the first <h1>, entities decoded, whitespace squeezed; NULL without <h1>."""
    return F.when(html.rlike(H1), text_of(F.regexp_extract(html, H1, 1)))


def n_images(html: Column) -> Column:
    return F.coalesce(F.regexp_count(html, F.lit(IMG_TAG)), F.lit(0)).cast("int")
