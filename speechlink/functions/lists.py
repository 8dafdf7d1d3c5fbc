"""List cells stored as text: parsing, cleaning and writing back as JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STR_ARRAY = "array<string>"

# Cell texts that stand for a missing list (lower-cased, trimmed).
MISSING_LIST_WORDS = ["", "nan", "none", "null"]

# Summary tokens that are not labels: 'N more', 'Ещё N' / 'Еще N', and anything with the word 'another'.
SUMMARY_TOKEN_PATTERNS = [r"(?iu)^\d+\s+more$", r"(?iu)^(ещё|еще)\s+\d+$", r"(?iu)\banother\b"]


def json_list(c: Column, single_quotes: bool = False) -> Column:
    """Elements of a JSON list cell in order (null elements kept); NULL if it is not a list."""
    opts = {"allowSingleQuotes": "true" if single_quotes else "false"}
    return F.from_json(c, STR_ARRAY, opts)


def python_nulls_to_json(c: Column) -> Column:
    """Rewrite bare Python ``None`` list elements as JSON ``null``."""
    return F.regexp_replace(c, r"(?<=[\[,])\s*None\s*(?=[,\]])", "null")


def literal_list(c: Column) -> Column:
    """A JSON or Python-literal (single-quoted, None) list; NULL when it parses as neither."""
    return F.from_json(python_nulls_to_json(c), STR_ARRAY, {"allowSingleQuotes": "true"})


def flatten_nested(arr: Column) -> Column:
    """One level of list-of-lists flattened; nested lists arrive as their JSON text."""
    return F.flatten(
        F.transform(
            arr,
            lambda x: F.when(
                F.trim(x).startswith("["),
                F.coalesce(F.from_json(python_nulls_to_json(x), STR_ARRAY, {"allowSingleQuotes": "true"}), F.array(x)),
            ).otherwise(F.array(x)),
        )
    )


def trimmed_nonblank(arr: Column) -> Column:
    return F.filter(F.transform(arr, lambda x: F.trim(x)), lambda x: x.isNotNull() & (x != ""))


def is_summary_token(x: Column) -> Column:
    cond = None
    for p in SUMMARY_TOKEN_PATTERNS:
        m = x.rlike(p)
        cond = m if cond is None else (cond | m)
    return cond


def declared_labels(c: Column) -> Column:
    """Declared topic tags as a clean list of labels (repeats kept).

    Missing words give NULL, '[]' an empty list; JSON, single-quoted and
    nested lists are flattened in order, trimmed, blanks and nulls dropped;
    other text is one label; summary tokens are removed.
    """
    s = F.trim(c)
    parsed = literal_list(s)
    items = F.when(parsed.isNull(), F.array(s)).otherwise(trimmed_nonblank(flatten_nested(parsed)))
    cleaned = F.filter(items, lambda x: ~is_summary_token(x))
    return F.when(s.isNull() | F.lower(s).isin(*MISSING_LIST_WORDS), F.lit(None).cast(STR_ARRAY)).otherwise(cleaned)


def strip_quotes(x: Column) -> Column:
    return F.trim(F.regexp_replace(F.trim(x), r"""^["']+|["']+$""", ""))


def delimited_list(c: Column) -> Column:
    """A list cell of any export form.

    JSON or single-quoted lists keep order and null elements; '' or NULL give
    NULL; other text is split on '||', else '|', else ','; pieces are trimmed
    and stripped of quotes, blanks dropped; text without delimiter is one element.
    """
    s = F.trim(c)
    parsed = literal_list(s)

    def pieces(sep_regex: str) -> Column:
        return F.filter(F.transform(F.split(s, sep_regex), strip_quotes), lambda x: x != "")

    return (
        F.when(s.isNull() | (s == ""), F.lit(None).cast(STR_ARRAY))
        .when(parsed.isNotNull(), parsed)
        .when(s.contains("||"), pieces(r"\|\|"))
        .when(s.contains("|"), pieces(r"\|"))
        .when(s.contains(","), pieces(","))
        .otherwise(F.array(s))
    )


def distinct_keep_order(arr: Column) -> Column:
    """Trimmed, blanks dropped, first occurrence wins (array_distinct keeps order)."""
    return F.array_distinct(trimmed_nonblank(arr))


def to_json_list(arr: Column) -> Column:
    """JSON text of a list; non-ASCII written as is, null elements kept, NULL list gives '[]'."""
    return F.coalesce(F.to_json(arr), F.lit("[]"))
