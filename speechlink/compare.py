"""Order-insensitive comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import math
from collections import Counter

TABLES = (
    "speech_records", "article_pages", "listing_pages", "chunk_vectors", "image_files", "topic_assignments",
    "topic_dim", "theme_map", "prompt_vectors", "gazetteer",
)


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm_value(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(norm_value(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x, digits)) for k, x in v.items()))
    return v


def multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(norm_value(v, digits) for v in r) for r in rows)


def diff(spark_rows, duck_rows, digits: int = 9):
    a, b = multiset(spark_rows, digits), multiset(duck_rows, digits)
    return a - b, b - a
