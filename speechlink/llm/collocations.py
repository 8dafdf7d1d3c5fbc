"""Mine phrases whose words occur together more often than their parts suggest.

Phrases are counted by multikey quicksort: pointers to all places of the
corpus are sorted by the words that follow, one word after the other. Places
that agree in their first words form an equal partition, whose size is the
count of that phrase; a partition that is too small is given up at once, with
all longer phrases in it.

The places are first routed by their leading words, so that equal partitions
meet in one task: by the first word, and where it is a very frequent one, by
the next words too. So no task gets more than ``FREQUENT`` places for one word,
or phrases of very frequent words only, which each task sends once with their
count.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speechlink.llm.words import frugal, mix, slices, word_hashes, word_starts
from speechlink.sources.tables import written

LONGEST = 3  # words in a phrase
LEAST = 10  # occurrences of a phrase
TOP = 2000  # phrases per language
INSIDE = 50  # percent of a phrase's occurrences that lie in one longer phrase, to drop it
PART_BYTES = 16_000_000  # text behind one part
FLUSH = 1_000_000  # words a task gathers before it sends them; three of their numbers fit in 64 bits
FREQUENT = 1_000_000  # occurrences; a list of the words beyond it goes to all tasks, at most one for every million words
SMALL = 1 << 17  # partitions up to this size are sorted at once
END = np.uint64(0)  # stands after the last word of a piece
UNKNOWN = "und"

_SPLIT = np.arange(256, dtype=np.uint8)
_SPLIT[list(b".,;:!?")] = 10  # all that ends a piece: these and the bytes 10 to 13


def _language_codes(langs: pa.Array) -> np.ndarray:
    found = langs.dictionary_encode()
    codes = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in found.dictionary.to_pylist()]
    return np.array(codes, np.uint64)[found.indices.to_numpy(zero_copy_only=False)]


def coded_words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """(code, whether the next word is in the same piece, row, start, end) of all words, and the bytes they lie in, slice by slice. Codes differ by language."""
    langs = _language_codes(batch.column("lang"))
    for first, _, data, offsets in slices(batch.column("text")):
        data = _SPLIT[data]
        starts, ends, rows = word_starts(data, offsets)
        if len(starts):
            piece = np.cumsum((data >= 10) & (data <= 13))[starts]
            on = np.zeros(len(starts), bool)
            on[:-1] = (piece[1:] == piece[:-1]) & (rows[1:] == rows[:-1])
            yield mix(word_hashes(data, starts, lower=True) ^ langs[rows + first]), on, rows + first, starts, ends, data


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for codes, _, rows, starts, ends, data in coded_words(batch):
            codes, at, n = np.unique(codes, return_index=True, return_counts=True)
            size = ends[at] - starts[at]
            total = np.cumsum(size)
            letters = data[np.repeat(starts[at] - total + size, size) + np.arange(total[-1])]
            letters[(letters >= 65) & (letters <= 90)] += 32
            words = pa.StringArray.from_buffers(len(at), pa.py_buffer(np.concatenate([[0], total]).astype(np.int32)), pa.py_buffer(letters))
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), batch.column("lang").take(pa.array(rows[at])), words, pa.array(n)], ["code", "lang", "word", "n"])


def counted_places(codes: np.ndarray, on: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Equal places counted once: (known codes, numbers of the ``LONGEST`` words from a place on, leading words that route it, count).

    A place that starts with very frequent words only is routed by more words
    than its shorter phrases have, so these get places of their own.
    """
    known, number = np.unique(np.append(codes, END), return_inverse=True)  # END is number 0
    base, ahead = len(known), number[:-1]
    key, some = ahead, on
    for _ in range(LONGEST - 1):
        ahead = np.append(ahead[1:], 0) * on
        key = key * base + ahead
    key, n = np.unique(key[some], return_counts=True)
    words = lambda keys: np.stack([keys // base**k % base for k in range(LONGEST - 1, -1, -1)])
    places = words(key)
    lead = np.cumprod(np.isin(known, frequent)[places[:-1]], axis=0).sum(0)
    found = [(places, lead + 1, n)]
    for length in range(2, LONGEST):
        rest = base**(LONGEST - length)
        short, at = np.unique(key[lead >= length] // rest * rest, return_inverse=True)
        found.append((words(short), np.full(len(short), length), np.bincount(at, n[lead >= length], len(short)).astype(np.int64)))
        found[0][2][(lead >= length) & (places[length] == 0)] = 0
    places, routed, n = (np.concatenate(c, axis=-1) for c in zip(*found, strict=True))
    return known, places[:, n > 0], routed[n > 0], n[n > 0]


def _by_part(codes: np.ndarray, on: np.ndarray, frequent: np.ndarray, parts: int) -> pa.RecordBatch:
    """The counted places as one row per part; each row lists its distinct words once."""
    known, places, routed, n = counted_places(codes, on, frequent)
    route = mix(known[places[0]])
    for k in range(1, LONGEST):
        route = np.where(routed > k, mix(route ^ known[places[k]]), route)
    part = (route % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    rows = []
    for k in np.flatnonzero(bounds[1:] > bounds[:-1]).tolist():
        own = order[bounds[k]:bounds[k + 1]]
        words, at = np.unique(places[:, own], return_inverse=True)
        rows.append((k, known[words].tobytes(), at.astype(np.min_scalar_type(len(words))).tobytes(), np.maximum(routed[own], 2).astype(np.uint8).tobytes(), n[own].astype(np.uint32).tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), *[pa.binary()] * 4), strict=True)], ["part", "words", "places", "shortest", "counts"])


def _routed(frequent, parts: int):
    def run(batches):
        held, n = [], 0
        for batch in batches:
            for codes, on, *_ in coded_words(batch):
                if on.any():
                    held.append((codes, on))
                    n += len(codes)
                if n >= FLUSH:
                    yield _by_part(*map(np.concatenate, zip(*held, strict=True)), frequent.value, parts)
                    held, n = [], 0
        if n:
            yield _by_part(*map(np.concatenate, zip(*held, strict=True)), frequent.value, parts)

    return run


def equal_partitions(words: np.ndarray, shortest: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """(a place, length, count) of all phrases of two words or more found at least ``least`` times, as arrays per length.

    ``words`` has a column per place; a place counts for phrases of
    ``shortest`` words and more.
    """
    todo = [(np.arange(words.shape[1]), 0)]
    while todo:
        at, depth = todo.pop()
        if counts[at].sum() < least:
            continue
        if len(at) <= SMALL:
            yield from _sorted_partitions(words, shortest, counts, least, at, depth)
            continue
        key = words[depth][at]
        few = np.sort(key[::len(key) // 99 + 1])
        pivot = few[len(few) // 2]
        todo += [(at[key < pivot], depth), (at[key > pivot], depth)]
        at, depth = at[key == pivot], depth + 1
        if pivot != END:
            n = counts[at][shortest[at] <= depth].sum()
            if depth > 1 and n >= least:
                yield at[:1], depth, np.array([n])
            if depth < LONGEST:
                todo.append((at, depth))


def _sorted_partitions(words, shortest, counts, least: int, at: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """The same for few places, all equal in their first ``depth`` words: every partition of one length is cut in one sort."""
    group = np.zeros(len(at), np.int64)
    while depth < LONGEST and len(at):
        key, depth = words[depth][at], depth + 1
        order = np.lexsort((key, group))
        at, group, key = at[order], group[order], key[order]
        new = np.ones(len(at), bool)
        new[1:] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
        first = np.flatnonzero(new)
        total, n = (np.add.reduceat(c, first) for c in (counts[at], np.where(shortest[at] <= depth, counts[at], 0)))
        if depth > 1:
            found = (n >= least) & (key[first] != END)
            yield at[first[found]], depth, n[found]
        size = np.diff(first, append=len(at))
        stays = np.repeat((total >= least) & (key[first] != END), size)
        at, group = at[stays], np.repeat(np.arange(len(first)), size)[stays]


def _counted(least: int):
    def run(part: pa.Table) -> pa.Table:
        words, shortest, counts = [], [], []
        for row in part.select(["words", "places", "shortest", "counts"]).to_pylist():
            counts.append(np.frombuffer(row["counts"], np.uint32).astype(np.int64))
            shortest.append(np.frombuffer(row["shortest"], np.uint8))
            places = np.frombuffer(row["places"], f"u{len(row['places']) // (LONGEST * len(counts[-1]))}").reshape(LONGEST, -1)
            words.append(np.frombuffer(row["words"], np.uint64)[places])
        words = np.concatenate(words, axis=1)
        found = [(words[:length, at].T.view(np.int64), n) for at, length, n in equal_partitions(words, np.concatenate(shortest), np.concatenate(counts), least)]
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(w.ravel()), w.shape[1]).cast(pa.list_(pa.int64())) for w, _ in found if len(w)]
        return pa.table({"words": pa.chunked_array(lists, pa.list_(pa.int64())), "n": np.concatenate([np.zeros(0, np.int64), *(n for _, n in found)])})

    return run


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """(vocabulary, phrases): (code, lang, word, n) of every word, and (words, n) of what occurs at least ``least`` times, words as codes; single words are phrases too."""
    rows = docs.select(F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    vocabulary = rows.mapInArrow(frugal(_vocabulary), "code long, lang string, word string, n long").groupBy("code", "lang", "word").agg(F.sum("n").alias("n"))
    vocabulary = written(vocabulary, "vocabulary")
    frequent = np.array([r.code for r in vocabulary.filter(F.col("n") > FREQUENT).select("code").collect()], np.int64).view(np.uint64)
    sent = rows.mapInArrow(frugal(_routed(rows.sparkSession.sparkContext.broadcast(frequent), total // PART_BYTES + 1)), "part int, words binary, places binary, shortest binary, counts binary")
    phrases = sent.groupBy("part").applyInArrow(frugal(_counted(least)), "words array<long>, n long")
    return vocabulary, written(phrases.union(vocabulary.filter(F.col("n") >= least).select(F.array("code"), "n")), "phrases")


def mine_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of every language: (lang, rank, phrase, a, l, r, n, score).

    Texts are read with A-Z in lower case and cut into pieces at punctuation
    and line ends; a phrase is two or three words of one piece. It occurs ``a``
    times, its first part ``l`` and the rest ``r`` times, cut where the score
    1,000,000 a^2 / (l r) is least; ``n`` is the number of words of the
    language. A phrase half of whose occurrences lie in one longer phrase is
    left out. Ties go to the more frequent, then to the first in byte order.
    Rows without language are ``und``; NULL and texts without words add
    nothing, repeated rows count each. An empty table gives no rows; other
    columns are not read.
    """
    vocabulary, phrases = frequent_phrases(docs, text, lang, least)
    size = F.size("words")
    several = phrases.filter(size > 1)
    part = lambda name: phrases.select(F.col("words").alias(f"{name}_words"), F.col("n").alias(name))
    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumn("l_words", F.slice("words", F.lit(1), F.col("k"))).withColumn("r_words", F.slice("words", F.col("k") + 1, size - F.col("k")))
    exact = {c: f"cast({c} as decimal(15, 0))" for c in ("n", "l", "r")}
    cuts = cuts.join(part("l"), "l_words").join(part("r"), "r_words").withColumn("score", F.expr(f"({exact['n']} * {exact['n']} * 1000000) div ({exact['l']} * {exact['r']})"))
    scored = cuts.groupBy("words", F.col("n").alias("a")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(F.sequence(F.lit(1), size - m + 1), lambda at: F.slice("words", at, m)))))
    longer = several.filter(size > 2).select(inner.alias("words"), "n").groupBy("words").agg(F.max("n").alias("most"))
    kept = scored.join(longer, "words", "left").filter(f"most is null or 100 * most < {INSIDE} * a")

    spelt = kept.select("words", "a", "cut", F.posexplode("words").alias("at", "code")).join(vocabulary.select("code", "lang", "word"), "code")
    spelt = spelt.groupBy("words", "lang", "a", "cut").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = spelt.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    totals = F.broadcast(vocabulary.groupBy("lang").agg(F.sum("n").alias("n")))  # a row per language
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
