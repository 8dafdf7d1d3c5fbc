"""Vector math on ``array<float|double>`` columns with higher-order functions.

Vectors are cast to double before any arithmetic. Divisions by a zero norm
use 1 instead, so a zero vector stays zero rather than failing under ANSI.

Inside a lambda every reference to an outer expression is evaluated once per
element, so helpers bind each intermediate value once with ``let`` (a
one-element ``transform``) and refer to it through the lambda variable. This
keeps a norm, a maximum or a softmax total from being recomputed per element.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.element_at(F.transform(F.array(value), body), 1)


def as_double(v: Column) -> Column:
    return v.cast("array<double>")


def array_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda s, x: s + x)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(as_double(a), as_double(b), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def norm(v: Column) -> Column:
    return F.sqrt(F.aggregate(as_double(v), F.lit(0.0), lambda s, x: s + x * x))


def nonzero(n: Column) -> Column:
    return F.when(n == 0, F.lit(1.0)).otherwise(n)


def safe_norm(v: Column) -> Column:
    return let(norm(v), nonzero)


def scale(v: Column, by: Column) -> Column:
    """v / by, with ``by`` evaluated once."""
    return let(F.struct(as_double(v).alias("v"), by.cast("double").alias("d")),
               lambda b: F.transform(b["v"], lambda x: x / b["d"]))


def l2_normalize(v: Column) -> Column:
    """v / |v|, with a zero norm counted as 1."""
    return let(as_double(v), lambda u: let(nonzero(norm(u)), lambda n: F.transform(u, lambda x: x / n)))


def cosine(a: Column, b: Column) -> Column:
    return let(F.struct(as_double(a).alias("a"), as_double(b).alias("b")),
               lambda p: dot(p["a"], p["b"]) / (nonzero(norm(p["a"])) * nonzero(norm(p["b"]))))


def add(a: Column, b: Column) -> Column:
    return F.zip_with(as_double(a), as_double(b), lambda x, y: x + y)


def argmax_first(arr: Column) -> Column:
    """0-based index of the largest element; ties go to the smaller index."""
    return let(arr, lambda a: (F.array_position(a, F.array_max(a)) - 1).cast("int"))


def softmax(scores: Column) -> Column:
    """exp(x - max) / sum, computed stably."""
    def with_max(s: Column) -> Column:
        return let(F.array_max(s), lambda m: let(F.transform(s, lambda x: F.exp(x - m)), lambda e: let(
            nonzero(array_sum(e)), lambda total: F.transform(e, lambda x: x / total))))
    return let(scores, with_max)
