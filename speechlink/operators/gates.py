"""Quality gates: checks that stop a job with a clear message."""

from __future__ import annotations

from pyspark.sql import DataFrame


class GateError(RuntimeError):
    """A data-quality gate failed."""


def find_column(df: DataFrame, name: str) -> str | None:
    """Actual column of ``df`` matching ``name`` after trimming, case-insensitively."""
    for c in df.columns:
        if c.strip().lower() == name.lower():
            return c
    return None


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    return [r for r in required if find_column(df, r) is None]


def require_columns(df: DataFrame, required: list[str], table: str) -> None:
    missing = missing_columns(df, required)
    if missing:
        raise GateError(f"{table}: missing required columns {missing}")


def fail_if_rows(df: DataFrame, message: str, sample: int = 1) -> None:
    """Raise when ``df`` has a row; the first rows are named in the message."""
    rows = df.limit(sample).collect()
    if rows:
        raise GateError(f"{message}: {[r.asDict() for r in rows]}")
