"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other, and every model after the first
also sees the probabilities of the categories before it. In training those
come from models that did not see the row (out-of-fold), so later models learn
how far earlier ones can be trusted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechlink.llm.hashed_text import SAMPLE, Rows, descend, features, labelled_sample, sigmoid
from speechlink.llm.words import mix

FOLDS = 3


@dataclass(frozen=True)
class Chain:
    """``weights`` of every category's text model, and ``links``: its bias and its weights for earlier categories."""

    categories: list[str]
    weights: np.ndarray
    links: list[np.ndarray]

    def probabilities(self, rows: Rows) -> np.ndarray:
        before = np.ones((len(rows.bounds) - 1, 1))
        for weights, links in zip(self.weights, self.links, strict=True):
            before = np.column_stack([before, sigmoid(rows.times(weights) + before @ links)])
        return before[:, 1:]


def _fit(rows: Rows, earlier: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    def slope(scores, links):
        off = sigmoid(scores + earlier @ links) - labels
        return off, off @ earlier

    return descend(rows, labels, slope, np.zeros(earlier.shape[1]))


def fit_chain(rows: Rows, labels: np.ndarray, categories: list[str], folds: int = FOLDS) -> Chain:
    """Train the chain; ``labels`` has a column of 0 and 1 per category. Equal texts share a fold, so no probability comes from a model that has seen the text."""
    n = len(labels)
    digest = np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(rows.columns.astype(np.uint64) + np.uint64(1)))])[rows.bounds])
    fold, earlier, weights, links = (mix(digest) % np.uint64(folds)).astype(np.int64), np.ones((n, 1)), [], []
    for k in range(len(categories)):
        own = labels[:, k]
        model = _fit(rows, earlier, own)
        weights.append(model[0].astype(np.float32))
        links.append(model[1])
        if k + 1 < len(categories):
            held_out = np.zeros(n)
            for f in range(folds):
                train, test = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
                text, link = _fit(rows.take(train), earlier[train], own[train])
                held_out[test] = sigmoid(rows.take(test).times(text) + earlier[test] @ link)
            earlier = np.column_stack([earlier, held_out])
    return Chain(categories, np.array(weights), links)


def learn_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> Chain:
    """Train on at most ``sample`` rows of ``labels``, a table of ``key`` and one column of 0 and 1 per category."""
    return fit_chain(*labelled_sample(docs, labels, key, text, categories, sample), categories)


def toxicity_column(text: Column, chain: Chain) -> Column:
    """A struct with the probability of every category. NULL is judged as an empty text."""
    shared = chain  # sent to each task once, with the function

    @F.arrow_udf(", ".join(f"`{c}` double" for c in chain.categories))
    def judged(texts: pa.Array) -> pa.Array:
        found = np.concatenate([np.zeros((0, len(shared.categories))), *(shared.probabilities(rows) for rows in features(texts))])
        return pa.StructArray.from_arrays([pa.array(c) for c in found.T], shared.categories)

    return judged(text)
