"""Find place names in titles from how they are set, so that places on no list are found too.

Each word begins a place, continues one or lies outside. A linear model scores
these labels from the form of the word and its neighbours, never from the
letters of a name, and Viterbi decoding picks the best labels of a whole
title. The weights are those of an averaged structured perceptron.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

OUTSIDE, BEGIN, INSIDE = range(3)
NEVER = {(OUTSIDE, INSIDE)}  # a place has a beginning
ROUNDS = 5
_WORD = re.compile(r"\w+(?:[-'’.]\w+)*|[^\w\s]")


def words_of(title: str) -> list[tuple[int, int, str]]:
    """(start, end, form) of every word and mark; marks are their own form."""
    found = []
    for m in _WORD.finditer(title):
        word = m[0]
        form = "number" if word[0].isdigit() else "name" if word[0].isupper() else "word" if word[0].isalpha() else word
        found.append((m.start(), m.end(), form))
    return found


def clues(forms: list[str]) -> list[list[tuple]]:
    """What speaks for the label of every word: the forms around it."""
    f = ["", "", *forms, "", ""]
    return [[(0, f[k]), (1, f[k - 1], f[k]), (2, f[k], f[k + 1]), (3, f[k - 1], f[k], f[k + 1]), (4, f[k - 2], f[k - 1], f[k]), (5, f[k], f[k + 1], f[k + 2])] for k in range(2, len(f) - 2)]


def best_labels(weights: dict, seen: list[list[tuple]]) -> list[int]:
    """The labels with the highest total score, by Viterbi."""
    paths = {OUTSIDE: (0.0, [])}
    for own in seen:
        scores = [sum(weights.get((c, label), 0.0) for c in own) for label in (OUTSIDE, BEGIN, INSIDE)]
        paths = {label: max(((total + scores[label] + weights.get((before, label), 0.0), [*labels, label]) for before, (total, labels) in paths.items() if (before, label) not in NEVER),
                            key=lambda p: p[0]) for label in (OUTSIDE, BEGIN, INSIDE) if label != INSIDE or set(paths) - {OUTSIDE}}
    return max(paths.values(), key=lambda p: p[0])[1]


def labels_of(title: str, known: set[str]) -> list[int]:
    """The labels that names in ``known`` (lower case) give a title, longest first."""
    words, labels, k = words_of(title), [], 0
    longest = max((len(words_of(name)) for name in known), default=0)
    while k < len(words):
        n = next((n for n in range(min(longest, len(words) - k), 0, -1) if title[words[k][0]:words[k + n - 1][1]].lower() in known), 0)
        labels += [BEGIN, *[INSIDE] * (n - 1)] if n else [OUTSIDE]
        k += n or 1
    return labels


def learn(titles: list[str], known: set[str], seed: int = 0) -> dict:
    """Weights from titles that name a known place; others may name places nobody listed, and teach nothing."""
    examples = [(clues([form for _, _, form in words_of(t)]), labels_of(t, known)) for t in titles]
    examples = [e for e in examples if BEGIN in e[1]]
    weights, sums, step = defaultdict(float), defaultdict(float), 1
    for _ in range(ROUNDS):
        random.Random(seed).shuffle(examples)
        for seen, labels in examples:
            found = best_labels(weights, seen)
            if found != labels:
                for sign, own in ((1.0, labels), (-1.0, found)):
                    for k, label in enumerate(own):
                        for key in [*((c, label) for c in seen[k]), (own[k - 1] if k else OUTSIDE, label)]:
                            weights[key] += sign
                            sums[key] += sign * step
            step += 1
    return {key: w - sums[key] / step for key, w in weights.items() if w - sums[key] / step}


def mentions(title: str, weights: dict) -> list[dict]:
    """{start, place} of every place found in a title."""
    words, found = words_of(title), []
    for (start, end, _), label in zip(words, best_labels(weights, clues([w[2] for w in words])), strict=True):
        if label == BEGIN:
            found.append([start, end])
        elif label == INSIDE:
            found[-1][1] = end
    return [{"start": a, "place": title[a:z]} for a, z in found]


def tagged(title: Column, weights: dict) -> Column:
    """array<struct<start, place>> of a column of titles; NULL has none."""

    @F.arrow_udf("array<struct<start: int, place: string>>")
    def each(titles: pa.Array) -> pa.Array:
        return pa.array([mentions(t or "", weights) for t in titles.to_pylist()], pa.list_(pa.struct([("start", pa.int32()), ("place", pa.string())])))

    return each(title)
