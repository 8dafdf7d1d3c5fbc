"""Find known names by a spelling that is a few letters off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST = 2  # letters added, left out or replaced


def with_letters_deleted(word: Column, most: int = MOST) -> Column:
    """The word and all its forms with up to ``most`` characters left out."""
    forms = F.array(word)
    for _ in range(most):
        less = lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1))), lambda at: F.concat(F.substr(w, F.lit(1), at - 1), F.substr(w, at + 1)))
        forms = F.array_distinct(F.concat(forms, F.flatten(F.transform(forms, less))))
    return forms


def nearest_spellings(words: DataFrame, known: DataFrame, most: int = MOST) -> DataFrame:
    """(spelling, distance, n_nearest, name) of the ``spelling`` values that have a ``name`` of ``known`` at most ``most`` edits away.

    Two words within ``most`` edits share a form with as many letters left out,
    so only those that do are compared by edit distance. ``n_nearest`` counts
    the names at the least ``distance``; ``name`` is the first of them. Words
    longer than any name could explain are left out at once.
    """
    names = known.select("name").distinct()
    longest = F.broadcast(names.agg((F.max(F.length("name")) + most).alias("longest")))  # one row
    some = words.select("spelling").distinct().join(longest, F.length("spelling") <= F.col("longest")).drop("longest")
    index = lambda df, column: df.select(column, F.explode(with_letters_deleted(F.col(column), most)).alias("form"))
    pairs = index(some, "spelling").join(index(names, "name"), "form").select("spelling", "name").distinct()
    near = pairs.withColumn("distance", F.levenshtein("spelling", "name")).filter(F.col("distance") <= most)
    best = near.groupBy("spelling", "distance").agg(F.count(F.lit(1)).cast("int").alias("n_nearest"), F.min("name").alias("name"))
    return best.groupBy("spelling").agg(F.min(F.struct("distance", "n_nearest", "name")).alias("best")).select("spelling", "best.*")
