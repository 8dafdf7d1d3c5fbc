"""Remove passages that already occur earlier in the corpus.

A passage is a repeat when ``SPAN`` words in a row also start earlier. Such
windows are found by seed and extend:

* Of all runs of ``SEED`` words inside a window, the one with the least hash
  is its seed (winnowing). Equal windows have equal seeds, and neighbouring
  windows mostly share one, so few seeds stand for all windows.
* Documents are joined on their seeds. Each seed brings along hashes of all
  its extensions, to the left and to the right, to ``SPAN`` words.
* Of equal extensions the earliest stays; the others are repeats. Touching
  repeats of a document are put together to maximal spans.

Each task sends only the first of the equal windows it has seen and settles
the others itself. So a passage that a third of all documents share reaches
the join a few times per task, and no pairs of documents are ever formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechlink.llm.words import frugal, row_sums, slices, window_hashes, word_hashes, word_starts

SPAN = 20
SEED = 5
PART_BYTES = 16_000_000  # text behind one part of the join
FLUSH = 1_000_000  # windows a task compares before it sends them

DOCUMENT = [("key", "<i8"), ("file", "<i8"), ("row", "<i8")]  # in this order, documents come before one another
HEAD = np.dtype([*DOCUMENT, ("seed", "<u8"), ("at", "<i4"), ("windows", "<i4")])  # consecutive windows of one seed
REPEAT = np.dtype([("file", "<i8"), ("row", "<i8"), ("start", "<i4"), ("end", "<i4")])
CHECK = 6  # bytes kept of a window's hash; its seed adds 8


def least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def windows_of(texts: pa.Array, span: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, place in the text, seed, hash) of all windows, slice by slice."""
    for first, _, data, offsets in slices(texts):
        starts, _, rows = word_starts(data, offsets)
        n = len(starts) - span + 1
        if n > 0:
            words = word_hashes(data, starts)
            seeds = least_ahead(window_hashes(words, min(SEED, span)), span - min(SEED, span) + 1)
            whole = rows[:n] == rows[span - 1:]
            place = np.arange(n) - np.searchsorted(rows, rows[:n])
            yield rows[:n][whole] + first, place[whole], seeds[whole], window_hashes(words, span)[whole]


def merged(file: np.ndarray, row: np.ndarray, at: np.ndarray, span: int) -> np.ndarray:
    """Repeated windows, put together where they overlap or touch."""
    order = np.lexsort((at, row, file))
    file, row, at = file[order], row[order], at[order]
    new = np.ones(len(at), bool)
    new[1:] = (file[1:] != file[:-1]) | (row[1:] != row[:-1]) | (at[1:] > at[:-1] + span)
    heads = np.flatnonzero(new)
    found = np.empty(len(heads), REPEAT)
    found["file"], found["row"], found["start"], found["end"] = file[heads], row[heads], at[heads], at[np.append(heads[1:], len(at))[:len(heads)] - 1] + span
    return found


def _take_runs(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of all runs, one run after the other."""
    total = np.cumsum(size)
    return np.repeat(start - total + size, size) + np.arange(total[-1] if len(total) else 0)


def _send(documents: np.ndarray, found: list[tuple[np.ndarray, ...]], parts: int, span: int) -> pa.RecordBatch:
    """The first of equal windows by part of the join, and the others as repeats."""
    document, at, seed, check = (np.concatenate(c) for c in zip(*found, strict=True))
    rank = np.empty(len(documents), np.int64)
    rank[np.argsort(documents, order=["key", "file", "row"])] = np.arange(len(documents))
    order = np.lexsort((rank[document] << 32 | at, check))
    later = np.zeros(len(order), bool)
    later[order[1:]] = (check[order[1:]] == check[order[:-1]]) & (seed[order[1:]] == seed[order[:-1]])
    owners = documents[document[later]]
    repeats = merged(owners["file"], owners["row"], at[later], span)

    kept = np.flatnonzero(~later)
    document, at, seed, check = document[kept], at[kept], seed[kept], check[kept]
    new = np.ones(len(kept), bool)
    new[1:] = (kept[1:] != kept[:-1] + 1) | (document[1:] != document[:-1]) | (seed[1:] != seed[:-1])
    first = np.flatnonzero(new)
    size = np.diff(first, append=len(kept))
    heads = np.empty(len(first), HEAD)
    for name in documents.dtype.names:
        heads[name] = documents[name][document[first]]
    heads["seed"], heads["at"], heads["windows"] = seed[first], at[first], size
    part = (heads["seed"] % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    heads, bounds = heads[order], np.searchsorted(part[order], np.arange(parts + 1))
    check = check.view(np.uint8).reshape(-1, 8)[_take_runs(first[order], size[order]), :CHECK]
    ends = np.concatenate([[0], np.cumsum(size[order])])
    full = np.flatnonzero(bounds[1:] > bounds[:-1]).tolist()
    rows = [(k, heads[bounds[k]:bounds[k + 1]].tobytes(), check[ends[bounds[k]]:ends[bounds[k + 1]]].tobytes(), b"") for k in full]
    if len(repeats):
        rows.append((int(repeats["row"][0]) % parts, b"", b"", repeats.tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), *[pa.binary()] * 3), strict=True)], ["part", "heads", "checks", "repeats"])


def _seeded(parts: int, span: int):
    def run(batches):
        documents, found, held, base = [], [], 0, 0
        for batch in batches:
            own = np.empty(len(batch), DOCUMENT)
            for name, _ in DOCUMENT:
                own[name] = batch.column(name).to_numpy(zero_copy_only=False)
            documents.append(own)
            for row, *rest in windows_of(batch.column("text"), span):
                found.append((row + base, *rest))
                held += len(row)
                if held >= FLUSH:
                    yield _send(np.concatenate(documents), found, parts, span)
                    documents, found, held, base = [own], [], 0, 0
            base += len(own)
        if held:
            yield _send(np.concatenate(documents), found, parts, span)

    return run


def _joined(span: int):
    def run(part: pa.Table) -> pa.Table:
        heads, repeats = (np.frombuffer(b"".join(part[c].to_pylist()), t) for c, t in (("heads", HEAD), ("repeats", REPEAT)))
        check = np.zeros((int(heads["windows"].sum()), 8), np.uint8)
        check[:, :CHECK] = np.frombuffer(b"".join(part["checks"].to_pylist()), np.uint8).reshape(-1, CHECK)
        check = check.view(np.uint64).ravel()
        owner = np.repeat(np.arange(len(heads)), heads["windows"])
        both = check * np.uint64(0x9E3779B97F4A7C15) + heads["seed"][owner]  # most windows have no equal: one sort sets them aside
        order = np.argsort(both)
        equal = np.zeros(len(both) + 1, bool)
        equal[1:-1] = both[order[1:]] == both[order[:-1]]
        some = order[equal[1:] | equal[:-1]]
        head, check = heads[owner[some]], check[some]
        at = head["at"] + (some - (np.cumsum(heads["windows"]) - heads["windows"])[owner[some]])
        order = np.lexsort((at, head["row"], head["file"], head["key"], check, head["seed"]))
        head, check, at = head[order], check[order], at[order]
        later = np.flatnonzero((head["seed"][1:] == head["seed"][:-1]) & (check[1:] == check[:-1])) + 1
        found = np.concatenate([repeats, merged(head["file"][later], head["row"][later], at[later], span)])
        return pa.table({name: np.ascontiguousarray(found[name]) for name in REPEAT.names})

    return run


def _rows(docs: DataFrame, key: str, text: str) -> DataFrame:
    place = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    return docs.select(F.col(key).alias("_id"), F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)).alias("key"), F.xxhash64(place[0]).alias("file"), place[1].alias("row"), F.col(text).alias("text"))


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", span: int = SPAN) -> DataFrame:
    """(file, row, start, end): words ``start`` to ``end`` of a row that repeat an earlier passage. Spans of one row can overlap.

    ``file`` is a hash of the row's file path. Earlier means a smaller ``key``
    (an integer; NULL comes last), then file and row, then the place in the text.
    """
    rows = _rows(docs, key, text)
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sent = rows.drop("_id").mapInArrow(frugal(_seeded(total // PART_BYTES + 1, span)), "part int, heads binary, checks binary, repeats binary")
    return sent.groupBy("part").applyInArrow(frugal(_joined(span)), "file long, row long, start int, end int")


def cut_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """struct(n_words, n_removed, kept) of every text: its words outside ``spans``, with one space between them."""
    if isinstance(spans, pa.ChunkedArray):
        spans = spans.combine_chunks()
    sizes = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    owner, flat = np.repeat(np.arange(len(spans)), sizes), spans.flatten()
    start, end = (flat.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
    columns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [pa.array([], pa.string())]
    for first, last, data, offsets in slices(texts):
        starts, ends, rows = word_starts(data, offsets)
        bounds = np.searchsorted(rows, np.arange(last - first + 1))
        a, z = np.searchsorted(owner, [first, last])
        cover = np.zeros(len(starts) + 1, np.int64)
        np.add.at(cover, bounds[owner[a:z] - first] + start[a:z], 1)
        np.add.at(cover, bounds[owner[a:z] - first] + end[a:z], -1)
        kept = np.cumsum(cover[:-1]) == 0
        edge = np.zeros(len(data) + 1, np.int8)
        edge[starts[kept]] += 1
        edge[ends[kept]] -= 1
        stays = np.cumsum(edge[:-1], dtype=np.int8) > 0
        rows = rows[kept]
        gaps = ends[kept][:-1][rows[1:] == rows[:-1]]  # after every word but the last of a text
        stays[gaps] = True
        data = data.copy()
        data[gaps] = 32
        lengths = np.concatenate([[0], np.cumsum(row_sums(stays, offsets))]).astype(np.int32)
        n = np.diff(bounds)
        columns[0].append(n)
        columns[1].append(n - np.bincount(rows, minlength=last - first))
        columns[2].append(pa.StringArray.from_buffers(last - first, pa.py_buffer(lengths), pa.py_buffer(data[stays])))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(columns[0])), pa.array(np.concatenate(columns[1])), pa.concat_arrays(columns[2])], ["n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", span: int = SPAN) -> DataFrame:
    """(key, n_words, n_removed, kept) of every row: its text without the words of repeated passages.

    Of a passage of ``span`` words or more that occurs several times, the first
    occurrence stays (see ``repeated_spans``). NULL and texts without words
    give an empty ``kept``. Words are compared as they are, and white space of
    any kind between them becomes one space. Rows that repeat a whole text
    lose it. ``docs`` must be read from files; other columns are not read. An
    empty table gives no rows.
    """
    spans = repeated_spans(docs, key, text, span).groupBy("file", "row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = F.arrow_udf(cut_words, "n_words long, n_removed long, kept string")
    return _rows(docs, key, text).join(spans, ["file", "row"], "left").select(F.col("_id").alias(key), cut("text", "spans").alias("_cut")).select(key, "_cut.*")
