"""Speech ids: normalization, header detection and ids taken from URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that stand for "no id" in exports (compared lower-cased, after trim).
MISSING_ID_WORDS = ["", "id", "nan", "none"]


def is_header_id(c: Column) -> Column:
    """True for a stray header line (trimmed id equal to 'ID' or 'id'); NULL id is not a header."""
    return F.coalesce(F.trim(c).isin("ID", "id"), F.lit(False))


def strip_leading_zeros(digits: Column) -> Column:
    """'0007' -> '7', '000' -> '0'."""
    return F.regexp_replace(digits, r"^0+(?=\d)", "")


def last_digit_run(c: Column) -> Column:
    """The last run of ASCII digits in the value, or '' when it has none."""
    return F.regexp_extract(c, r"(\d+)\D*$", 1)


def norm_id(c: Column) -> Column:
    """Canonical digit string of a raw speech id.

    Trim; blank, 'id', 'nan', 'none' (any case) and NULL give NULL; 'N.0'
    gives N; otherwise the last digit run; leading zeros are removed, all
    zeros giving '0'; a value without digits gives NULL.
    """
    t = F.trim(c)
    dot0 = F.regexp_extract(t, r"^(\d+)\.0$", 1)
    digits = F.when(dot0 != "", dot0).otherwise(last_digit_run(t))
    return (
        F.when(t.isNull() | F.lower(t).isin(*MISSING_ID_WORDS) | (digits == ""), F.lit(None).cast("string"))
        .otherwise(strip_leading_zeros(digits))
    )


def url_path(url: Column) -> Column:
    """Path part of a URL: scheme and host removed, query and fragment cut."""
    no_host = F.regexp_replace(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*", "")
    return F.regexp_replace(no_host, r"[?#].*$", "")


def id_from_url(url: Column) -> Column:
    """Last digit run of the URL path (leading zeros kept); NULL when there is none."""
    d = last_digit_run(url_path(url))
    return F.when(d == "", F.lit(None).cast("string")).otherwise(d)
