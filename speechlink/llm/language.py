"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent runs of one to three letters of a language,
most frequent first. A text gets a profile of its own, and the language whose
profile is nearest by out-of-place distance wins: the sum over the text's
n-grams of how far each stands from its rank in the language's profile.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 300  # n-grams in a profile
SAMPLE = 3000  # texts per language, about, that profiles are learned from
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Lower-case letter of every code point, 1 for all that are no letters."""
    table = np.ones(0x110000, np.int64)
    for point in range(0x110000):
        if (char := chr(point)).isalpha():
            table[point] = ord(char.lower()[0])
    return table


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the runs of one to three letters of a text, in rising order, and their counts. Word ends count as a letter."""
    points = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
    gap = points == 1
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    a = np.concatenate([[1], points[keep], [1]])
    b = a[1:]
    pairs = a[:-1] | b << 21
    inner = b[:-1] != 1  # runs stay within one word
    return np.unique(np.concatenate([a[a != 1], pairs[(a[:-1] != 1) | (b != 1)], (pairs[:-1] | a[2:] << 42)[inner]]), return_counts=True)


def _count(batches):
    for frame in batches:
        for lang, texts in frame.groupby("lang")["text"]:
            codes, counts = zip(*map(ngrams, texts), strict=True)
            table = pd.Series(np.concatenate(counts)).groupby(np.concatenate(codes)).sum()
            yield pd.DataFrame({"lang": lang, "gram": table.index.to_numpy(np.int64), "n": table.to_numpy(np.int64)})


def learn_profiles(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """The profile of every language of ``docs``, as n-gram codes by rank.

    Learns from about ``sample`` texts per language, chosen by a hash of the
    key and the row's place, so reruns agree and rows without a key, or equal
    ones, are chosen one by one. Rows without text, letters or language teach nothing.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).filter("text is not null and lang is not null")
    rows = rows.withColumn("at", F.monotonically_increasing_id())
    rates = rows.groupBy("lang").agg((F.lit(float(sample)) / F.count(F.lit(1))).alias("rate"))  # a row per language
    chosen = rows.join(F.broadcast(rates), "lang").filter(F.pmod(F.xxhash64("key", "at"), F.lit(1_000_003)) < F.col("rate") * 1_000_003)
    counts = chosen.select("lang", "text").repartition(8).mapInPandas(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).filter(F.col("rank") <= PROFILE).toPandas()
    return {name: g.sort_values("rank")["gram"].to_numpy(np.int64) for name, g in top.groupby("lang")}


def nearest_language(text: str | None, names: list[str], grams: np.ndarray, ranks: np.ndarray) -> tuple[str, float]:
    """(language, score) of a text; the score is 1 for an equal profile and 0 for one without a common n-gram."""
    codes, counts = ngrams(text or "")
    if not len(codes) or not names:
        return UNKNOWN, 0.0
    own = codes[np.argsort(-counts, kind="stable")[:PROFILE]]
    at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
    known = grams[at] == own
    away = np.where(known[:, None], np.abs(ranks[at] - np.arange(len(own))[:, None]), PROFILE)
    away[known] = np.where(ranks[at[known]] < 0, PROFILE, away[known])
    total = np.minimum(away, PROFILE).sum(0)
    best = int(total.argmin())
    return names[best], 1 - float(total[best]) / (PROFILE * len(own))


def language_column(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """struct(lang, score) of a text column. NULL and texts without letters are ``und`` with score 0; of equally near languages the first by name wins."""
    names = sorted(profiles)
    grams = np.unique(np.concatenate([*profiles.values(), np.zeros(0, np.int64)]))
    ranks = np.full((len(grams), len(names)), -1)
    for k, name in enumerate(names):
        ranks[np.searchsorted(grams, profiles[name]), k] = np.arange(len(profiles[name]))

    @F.arrow_udf("lang string, score double")
    def nearest(texts: pa.Array) -> pa.Array:
        found = [nearest_language(t.as_py(), names, grams, ranks) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    return nearest(text)
