"""Text cleaning and counting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"

# HTML entities decoded by clean_lines, in the order they are replaced;
# '&amp;' goes last so that '&amp;lt;' decodes once, to '&lt;'.
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", NBSP), ("&amp;", "&")]


def clean_flat(c: Column) -> Column:
    """Flat text for modelling: NBSP and tags become spaces, whitespace collapses, ends trimmed.

    NBSP is replaced first because Java's plain ``\\s`` and ``trim`` skip it.
    NULL gives ''.
    """
    x = F.regexp_replace(c, NBSP, " ")
    x = F.regexp_replace(x, r"<[^>]+>", " ")
    x = F.regexp_replace(x, r"(?U)\s+", " ")
    return F.coalesce(F.trim(x), F.lit(""))


def decode_entities(c: Column, entities=ENTITIES) -> Column:
    x = c
    for ent, ch in entities:
        x = F.replace(x, F.lit(ent), F.lit(ch))
    return x


def clean_lines(c: Column) -> Column:
    """Body text with paragraph breaks kept.

    Entities decoded; CRLF and CR become LF; runs of space, tab and NBSP
    become one space; three or more LF become two; ends trimmed. NULL stays NULL.
    """
    x = decode_entities(F.regexp_replace(c, r"&(amp;)+", "&"))  # an ampersand encoded several times is one
    x = F.regexp_replace(x, r"\r\n?", "\n")
    x = F.regexp_replace(x, "[ \t" + NBSP + "]+", " ")
    x = F.regexp_replace(x, r"\n{3,}", "\n\n")
    return F.regexp_replace(x, r"^\s+|\s+$", "")


def strip_dots_spaces(c: Column) -> Column:
    return F.regexp_replace(c, r"^[. ]+|[. ]+\z", "")


def doc_text(title: Column, body: Column) -> Column:
    """Title and body joined with '. ', outer dots and spaces removed, then flattened."""
    joined = F.concat(F.coalesce(title, F.lit("")), F.lit(". "), F.coalesce(body, F.lit("")))
    return clean_flat(strip_dots_spaces(joined))


def ws_tokens(c: Column) -> Column:
    """Non-empty pieces after splitting on Unicode whitespace (NBSP included)."""
    return F.filter(F.split(F.coalesce(c, F.lit("")), r"(?U)\s+"), lambda p: p != "")


def ws_count(c: Column) -> Column:
    return F.size(ws_tokens(c))


WORD_RUN = r"[\p{L}\p{N}_]+"
TOKEN_RUN = r"[\p{L}\p{N}]+"


def word_count(c: Column) -> Column:
    """Maximal runs of Unicode letters, digits and underscore."""
    return F.coalesce(F.regexp_count(c, F.lit(WORD_RUN)), F.lit(0))


def tokens_lower(c: Column) -> Column:
    """Lower-cased runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(f"({TOKEN_RUN})"), 1)


def is_blank_text(c: Column) -> Column:
    """NULL or only whitespace (NBSP counts as whitespace)."""
    return c.isNull() | (F.regexp_replace(c, r"(?U)\s+", "") == "")


def preview(c: Column, n: int = 600) -> Column:
    """First n characters followed by an ellipsis when longer."""
    return F.when(F.length(c) > n, F.concat(F.substring(c, 1, n), F.lit("…"))).otherwise(c)
