"""Pack tokenised documents into as few fixed-length sequences as best-fit decreasing finds.

Best-fit decreasing places pieces from longest to shortest, each into the open
sequence with the least room that still holds it. Pieces of one length are
interchangeable, so the placement needs only how many pieces each length has:
at most ``capacity`` numbers, however large the corpus. A segment tree over
the remaining room finds the tightest open sequences in logarithmic time, and
whole runs of equal pieces go into whole runs of equal sequences. The pieces
themselves look up their place as they stream by.
"""

from __future__ import annotations

import json
import os
import zlib
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speechlink.llm.words import frugal, slices, word_hashes, word_starts
from speechlink.sources.tables import written

CAPACITY = 4096
END = 1  # id that closes every document
SLICE_BYTES = 2_000_000  # text whose distinct words are looked up at once
KNOWN_WORDS = 500_000  # words whose ids a task remembers
GROUP = 64  # words tokenised at once

_KIND = np.zeros(256, np.uint8)  # 1: ASCII letter or digit, 2: ASCII punctuation but the apostrophe, which may belong to letters
_KIND[33:127] = 2
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
_KIND[39] = 0


class RoomTree:
    """How many sequences are open for every amount of remaining room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)

    def add(self, room: int, n: int) -> None:
        at = room + self.leaves
        while at:
            self.open[at] += n
            at >>= 1

    def tightest(self, need: int) -> int | None:
        """The least room of at least ``need`` that some open sequence has."""
        at = need + self.leaves
        while not self.open[at]:
            while at & 1:  # a right child: nothing larger below this parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        return at - self.leaves


def place_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Runs of placements: columns length, first piece of that length, pieces, first sequence, offset."""
    tree, rooms, runs, sequences = RoomTree(capacity), {}, [], 0

    def keep(room: int, first: int, n: int) -> None:
        if room and n:
            rooms.setdefault(room, []).append((first, n))
            tree.add(room, n)

    for length in sorted(counts, reverse=True):
        done, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            else:
                first, n = rooms[room].pop()
                tree.add(room, -n)
            each = room // length  # the next equal piece finds the sequence just used the tightest
            full = min(n, left // each)
            for start, many, per in ((first, full, each), (first + full, int(full < n and left > full * each), left - full * each)):
                for k in range(per if many else 0):
                    runs.append((length, done, many, start, capacity - room + k * length))
                    done += many
                keep(room - per * length if many else 0, start, many)
                first, n = (start + many, n - many)
            keep(room, first, n)
            left = counts[length] - done
    return np.array(runs, np.int64).reshape(-1, 5)


def _parted(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of words cut where ASCII letters or digits meet ASCII punctuation, as the vocabulary cuts them too."""
    kind = _KIND[data]
    cuts = np.flatnonzero(kind[1:] * kind[:-1] == 2) + 1
    edges = []
    for known in (starts, ends):
        marked = np.zeros(len(data) + 1, bool)
        marked[known] = marked[cuts] = True
        edges.append(np.flatnonzero(marked))
    return *edges, np.searchsorted(offsets, edges[0], "right") - 1


class WordTokens:
    """Token ids of texts, made word by word: this vocabulary never joins what white space parts."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.model, self.exact = Tokenizer.from_str(definition), False
        self.closing = np.zeros(self.model.get_vocab_size(), bool)  # tokens that end a run of letters
        if suffix := json.loads(definition)["model"].get("end_of_word_suffix"):
            self.closing[[i for token, i in self.model.get_vocab().items() if token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.words, self.at, self.ids = np.zeros(0, np.uint64), np.zeros((0, 2), np.int64), np.zeros(0, np.uint32)

    def learn(self, words: np.ndarray, texts: list[str]) -> None:
        """Remember the ids of new words.

        Words of letters only are tokenised many at a time, which is cheaper.
        Each has at least one closing token, so if a group has as many as
        words, these tell the words apart; else its words are taken one by one.
        """
        at, ids, total = np.zeros((len(texts), 2), np.int64), [self.ids], len(self.ids)
        letters, alone = [], []
        for k, text in enumerate(texts):
            (letters if text.isalpha() else alone).append(k)
        groups = [letters[k:k + GROUP] for k in range(0, len(letters), GROUP)]
        for group, found in zip(groups, self.model.encode_batch_fast([" ".join([texts[k] for k in g]) for g in groups], add_special_tokens=False), strict=True):
            own = np.array(found.ids, np.uint32)
            ends = np.flatnonzero(self.closing[own]) + 1
            if len(ends) == len(group):
                sizes = np.diff(ends, prepend=0)
                at[group] = np.stack([total + ends - sizes, sizes], 1)
                ids.append(own)
                total += len(own)
            else:
                alone += group
        found = [x.ids for x in self.model.encode_batch_fast([texts[k] for k in alone], add_special_tokens=False)]
        sizes = np.array([len(x) for x in found], np.int64)
        at[alone] = np.stack([total + np.cumsum(sizes) - sizes, sizes], 1)
        self.ids = np.concatenate([*ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        place = np.searchsorted(self.words, words)
        self.words, self.at = np.insert(self.words, place, words), np.insert(self.at, place, at, 0)

    def documents(self, texts: pa.Array):
        """The ids of every text in row order, closed by ``END``."""
        for first, end, data, offsets in slices(texts, SLICE_BYTES):
            starts, ends, rows = word_starts(data, offsets)
            raw = data.tobytes()
            if b"<|" not in raw:
                starts, ends, rows = _parted(data, offsets, starts, ends)
            hashes = word_hashes(data, starts, lower=b"<|" not in raw)  # the vocabulary ignores case, but not in its special tokens
            words, place, which = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.words) > KNOWN_WORDS or (b"<|" in raw) != self.exact:
                self.forget()
                self.exact = b"<|" in raw
            at = np.searchsorted(self.words, words)
            new = at == len(self.words)
            new[~new] = self.words[at[~new]] != words[~new]
            if new.any():
                self.learn(words[new], [raw[starts[k]:ends[k]].decode("utf-8", "replace") for k in place[new]])
            begin, size = self.at[np.searchsorted(self.words, words)][which].T if len(words) else np.zeros((2, 0), np.int64)
            total = np.concatenate([[0], np.cumsum(size)])
            ids = self.ids[np.repeat(begin - total[:-1], size) + np.arange(total[-1])]
            bounds = total[np.searchsorted(rows, np.arange(end - first + 1))]
            for a, z in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                yield np.append(ids[a:z], np.uint32(END))


def _cut(definition, capacity: int, keep_ids: bool):
    def run(batches):
        tokens, task, seen = WordTokens(definition.value), TaskContext.get().partitionId(), {}
        for batch in batches:
            rows, out, kept = [], [], []
            for row, ids in enumerate(tokens.documents(batch.column("_text"))):
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    nth = seen[len(piece)] = seen.get(len(piece), -1) + 1
                    rows.append(row)
                    out.append((start // capacity, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), task, nth))
                    if keep_ids:
                        kept.append(piece.astype(np.int32))
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("_id").take(pa.array(rows)), *columns, *([pa.array(kept, pa.list_(pa.int32()))] if keep_ids else [])],
                                             ["_id", "piece", "start", "length", "ids_crc32", "task", "nth", *["ids"] * keep_ids])

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """One row per piece: (key, piece, start, length, ids_crc32, sequence_id, offset), and ``ids`` if asked for.

    A document is its token ids and the id ``END``; only one longer than
    ``capacity`` is cut, into pieces of that length and a rest. Pieces of a
    sequence follow each other without a gap from offset 0. NULL is an empty
    text, a document of one token. Rows that repeat are packed each on its
    own. An empty table gives no rows; other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    schema = f"_id {rows.schema['_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, task int, nth long" + ", ids array<int>" * keep_ids
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    pieces = written(rows.mapInArrow(frugal(_cut(definition, capacity, keep_ids)), schema), "pieces")

    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    firsts = counts.select("length", "task", before.alias("before"))
    runs = place_lengths({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    runs = spark.sparkContext.broadcast(runs[np.lexsort((runs[:, 1], runs[:, 0]))])

    @F.arrow_udf("sequence_id long, offset long")
    def placed(length: pa.Array, nth: pa.Array) -> pa.Array:
        table, length, nth = runs.value, length.to_numpy(zero_copy_only=False), nth.to_numpy(zero_copy_only=False)
        run = table[np.searchsorted(table[:, 0] << 44 | table[:, 1], length << 44 | nth, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 3] + nth - run[:, 1]), pa.array(run[:, 4])], ["sequence_id", "offset"])

    found = pieces.join(firsts, ["length", "task"]).withColumn("_place", placed("length", F.col("nth") + F.col("before")))
    return found.select(F.col("_id").alias(key), "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset", *["ids"] * keep_ids)
