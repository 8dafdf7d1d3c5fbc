"""Quality rules: counts that mark broken texts, and how far a text's make-up is from real language.

Every language of the corpus gets two reference distributions: how its
characters fall into classes, and how often its most common words occur. A
text is compared with both by Jensen-Shannon distance (0: equal, 1: nothing
in common) and judged by its nearest language. Short texts vary by chance, so
a comparison counts only from a minimum length on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechlink.llm.words import mix, row_sums, slices, window_hashes, word_hashes, word_starts

COMMON_WORDS = 50
FLUSH = 1_000_000  # distinct words of a language gathered before their counts are handed to the shuffle
CLASSES = ("lower", "upper", "digit", "space", "point", "symbol", "beyond ASCII")
MIN_WORDS, MAX_REPEATED = 50, 0.5
MIN_CHARS_COMPARED, MIN_WORDS_COMPARED = 400, 100
MAX_CHAR_DISTANCE, MAX_WORD_DISTANCE = 0.3, 0.42

_CLASS = np.full(256, 6, np.uint8)
_CLASS[:128] = 5
for _chars, _number in ((range(97, 123), 0), (range(65, 91), 1), (range(48, 58), 2), ((*range(9, 14), 32), 3), (b".,;:!?'\"()-", 4)):
    _CLASS[list(_chars)] = _number
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class References:
    """Distributions per language: ``chars`` (languages x classes), ``words`` (languages x common words and one column for all others)."""

    chars: np.ndarray
    words: np.ndarray
    common: list[np.ndarray]  # sorted word hashes of each language


def _classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Characters per class of every row; a character beyond ASCII counts once."""
    kind = _CLASS[data]
    first = (data & 0xC0) != 0x80
    return np.stack([row_sums((kind == k) & first, offsets) for k in range(len(CLASSES))], 1)


def _counts(lang: str, codes: np.ndarray, n: np.ndarray, word: bool) -> pa.RecordBatch:
    return pa.record_batch([pa.array([lang] * len(codes), pa.string()), pa.array([word] * len(codes), pa.bool_()), pa.array(codes.view(np.int64)), pa.array(n.astype(np.int64))],
                           ["lang", "word", "code", "n"])


def _language_counts(batches):
    """Counts of every word, and of character classes and all words (coded after the classes), to be summed over all tasks."""
    words, totals = {}, {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for first, end, data, offsets in slices(batch.column("text")):
            starts, _, rows = word_starts(data, offsets)
            hashes, chars = word_hashes(data, starts, lower=True), _classes(data, offsets)
            for lang in set(langs[first:end]):
                mine = langs[first:end] == lang
                keys, n = np.unique(hashes[mine[rows]], return_counts=True)
                totals[lang] = totals.get(lang, 0) + np.append(chars[mine].sum(0), n.sum())
                held = words.setdefault(lang, [])
                held.append((keys, n))
                if len(held) == 16:
                    held[:] = [_merged(held)]
                    if len(held[0][0]) >= FLUSH:
                        yield _counts(lang, *held.pop(), word=True)
    for lang, held in words.items():
        yield _counts(lang, np.arange(len(CLASSES) + 1), totals[lang], word=False)
        if held:
            yield _counts(lang, *_merged(held), word=True)


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in held]), len(keys)).astype(np.int64)


def learn_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> References:
    """Reference distributions of every language, counted over all texts that name their language."""
    rows = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).filter("text is not null and lang is not null")
    counts = rows.mapInArrow(_language_counts, "lang string, word boolean, code long, n long").groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang", "word").orderBy(F.desc("n"), "code"))
    found = counts.withColumn("rank", rank).filter(F.col("rank") <= COMMON_WORDS).toPandas()  # keeps all totals, which are fewer; each task passes on only its own first ones
    chars, words, common = [], [], []
    for _, own in sorted(found.groupby("lang"), key=lambda x: x[0]):
        totals = own[~own["word"]].set_index("code")["n"]
        top = own[own["word"]]
        keys = top["code"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        share = np.zeros(COMMON_WORDS + 1)
        share[:len(keys)] = top["n"].to_numpy()[order] / max(1, totals[len(CLASSES)])
        share[-1] = 1 - share[:-1].sum()
        chars.append(totals[list(range(len(CLASSES)))].to_numpy() / max(1, totals[list(range(len(CLASSES)))].sum()))
        words.append(share)
        common.append(keys[order])
    return References(np.array(chars).reshape(-1, len(CLASSES)), np.array(words).reshape(-1, COMMON_WORDS + 1), common)


def distance(own: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of every row of ``own`` (counts) to one distribution; 1 for a row without counts."""
    total = own.sum(1, keepdims=True)
    p = own / np.maximum(total, 1)
    middle = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        part = lambda a: np.where(a > 0, a * np.log2(a / middle), 0).sum(1)
        return np.where(total[:, 0] > 0, np.sqrt(np.clip((part(p) + part(np.broadcast_to(reference, p.shape))) / 2, 0, 1)), 1.0)


def _repeated_words(words: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Per row, the words that stand in a run of three words found at least twice in the row."""
    if len(words) < 3:
        return np.zeros(n, np.int64)
    inside = rows[:-2] == rows[2:]
    keys = window_hashes(words, 3) ^ mix(rows[:-2].astype(np.uint64) + np.uint64(1))
    at = np.flatnonzero(inside)
    order = at[np.argsort(keys[at], kind="stable")]
    same = keys[order][1:] == keys[order][:-1]
    marked = np.zeros(len(words), bool)
    for found in (order[1:][same], order[:-1][same]):
        for k in range(3):
            marked[found + k] = True
    return np.bincount(rows[marked], minlength=n)


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per row, the lines with a word that equal an earlier line of the row."""
    n = len(offsets) - 1
    heads = np.unique(np.concatenate([offsets[:-1][offsets[:-1] < offsets[1:]], np.flatnonzero(data[:-1] == 10) + 1]).astype(np.int64)) if len(data) else np.zeros(0, np.int64)
    if not len(heads):
        return np.zeros(n, np.int64)
    rows = np.searchsorted(offsets, heads, "right") - 1
    worded = np.bincount(np.searchsorted(heads, starts, "right") - 1, minlength=len(heads)) > 0
    keys = word_hashes(data, heads, apart=(10,)) ^ mix(rows.astype(np.uint64) + np.uint64(1))
    keys, rows = keys[worded], rows[worded]
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return np.bincount(rows[again], minlength=n)


FIELDS = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(), "base_failed": pa.bool_(),
          "char_distance": pa.float64(), "word_distance": pa.float64(), "kept": pa.bool_()}


def judge(texts: pa.Array, references: References) -> pa.StructArray:
    """All counts, distances and the verdict of every text of a column."""
    parts = []
    for first, end, data, offsets in slices(texts):
        n = end - first
        starts, _, rows = word_starts(data, offsets)
        words, lower = word_hashes(data, starts), word_hashes(data, starts, lower=True)
        n_words, repeated, classes = np.bincount(rows, minlength=n), _repeated_words(words, rows, n), _classes(data, offsets)
        failed = (n_words < MIN_WORDS) | (repeated > MAX_REPEATED * n_words)
        nearest = np.full((2, n), np.inf)
        for chars, shares, common in zip(references.chars, references.words, references.common, strict=True):
            histogram = np.zeros((n, COMMON_WORDS + 1), np.int64)
            if len(common):
                at = np.minimum(np.searchsorted(common, lower), len(common) - 1)
                known = common[at] == lower
                np.add.at(histogram, (rows[known], at[known]), 1)
            histogram[:, -1] = n_words - histogram.sum(1)
            own = np.stack([distance(classes, chars), distance(histogram, shares)])
            nearest = np.where(own.sum(0) < nearest.sum(0), own, nearest)
        chars = classes.sum(1)
        far = (chars >= MIN_CHARS_COMPARED) & (nearest[0] > MAX_CHAR_DISTANCE) | (n_words >= MIN_WORDS_COMPARED) & (nearest[1] > MAX_WORD_DISTANCE)
        far &= bool(len(references.common))
        nearest = np.where(np.isinf(nearest), np.nan, nearest)
        parts.append((n_words, chars - classes[:, 3], row_sums(_SYMBOL[data], offsets), _repeated_lines(data, offsets, starts), repeated, failed, *nearest, ~failed & ~far))
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [[] for _ in FIELDS]
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, FIELDS.values(), strict=True)], list(FIELDS))


def quality_column(text: Column, references: References) -> Column:
    """A struct of counts, distances and the verdict ``kept`` for a text column.

    NULL is a text without words, which fails. Distances are NaN when no
    language is known; then only the counts decide.
    """

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, char_distance double, word_distance double, kept boolean")
    def judged(texts: pa.Array) -> pa.Array:
        return judge(texts, references)

    return judged(text)
