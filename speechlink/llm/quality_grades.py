"""Document quality as an ordinal regression on graded ratings.

One set of text weights gives every document a score; ordered thresholds cut
the score into grades (a cumulative-link model). The result is the expected
grade and the probability of reaching a chosen grade, by which to select.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechlink.llm.hashed_text import SAMPLE, Rows, descend, features, labelled_sample, sigmoid


@dataclass(frozen=True)
class Grades:
    """``weights`` of the text columns; ``thresholds`` between grade 0 and 1, 1 and 2, and so on."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, rows: Rows) -> np.ndarray:
        """Probability of reaching grade 1, 2, ... (columns) of every row."""
        return sigmoid(rows.times(self.weights)[:, None] - self.thresholds)


def _thresholds(free: np.ndarray) -> np.ndarray:
    """Thresholds in rising order from any numbers: the first, then the logarithms of the steps."""
    return np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))


def fit_grades(rows: Rows, grades: np.ndarray, top: int) -> Grades:
    """Train on ``grades`` from 0 to ``top``."""
    grades = grades.astype(int)

    def slope(scores, free):
        cuts = np.concatenate([[-np.inf], _thresholds(free), [np.inf]])
        low, high = (1 / (1 + np.exp(np.clip(scores - cuts[grades + k], -500, 500))) for k in (0, 1))
        chance = np.maximum(high - low, 1e-9)
        d_low, d_high = low * (1 - low) / chance, high * (1 - high) / chance
        by_cut = np.bincount(grades, d_low, top + 1)[1:] - np.bincount(grades, d_high, top + 1)[:-1]
        below = np.cumsum(by_cut[::-1])[::-1]
        return d_high - d_low, np.concatenate([below[:1], below[1:] * np.exp(free[1:])])

    weights, free = descend(rows, (grades == top).astype(float), slope, np.concatenate([[-1.0], np.zeros(top - 1)]), steps=100, decay=1e-3)
    return Grades(weights.astype(np.float32), _thresholds(free))


def learn_grades(docs: DataFrame, ratings: DataFrame, top: int, key: str = "doc_id", text: str = "text", grade: str = "grade", sample: int = SAMPLE) -> Grades:
    """Train on at most ``sample`` rows of ``ratings``, a table of ``key`` and a grade from 0 to ``top``."""
    rows, grades = labelled_sample(docs, ratings, key, text, [grade], sample)
    return fit_grades(rows, grades[:, 0], top)


def grade_column(text: Column, grades: Grades, wanted: int) -> Column:
    """struct(expected_grade, tail_probability): the mean grade, and the probability of grade ``wanted`` or more. NULL is judged as an empty text."""

    @F.arrow_udf("expected_grade double, tail_probability double")
    def judged(texts: pa.Array) -> pa.Array:
        found = np.concatenate([np.zeros((0, len(grades.thresholds))), *(grades.at_least(rows) for rows in features(texts))])
        return pa.StructArray.from_arrays([pa.array(found.sum(1)), pa.array(found[:, wanted - 1])], ["expected_grade", "tail_probability"])

    return judged(text)
