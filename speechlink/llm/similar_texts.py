"""Exact Jaccard join of documents on word shingles, with the groups its links form.

A document's set holds the hashes of its distinct runs of ``WIDTH`` words. Two
documents link when their sets' Jaccard similarity is 0.8 or more. Set
relations keep the work near the size of the input:

* Equal sets are one set from the start; copies are never compared.
* A set is listed only under its first shingles in one global order that puts
  frequent shingles last, so lists stay short. A list is sorted by set size
  and read block by block: a block ends where sizes no longer fit, and
  entries whose position leaves too few shingles to reach the threshold are
  skipped.
* Sets that consist mostly of frequent shingles, such as a large group of near
  copies, form families. Each family has a leader, and its members are
  compared with the leader first. Those that link to it are one group, so no
  two of them are compared to find it; only the others are compared with the
  family, in blocks of bounded size, of which those that can't link are
  skipped.
* The number of a document's links follows from its distance to the centre of
  its group wherever that decides; only sets farther out are compared.

Only a table of the most frequent shingles (at most ``MAX_FREQUENT`` rows) and
a bitmap of fixed size are sent to all tasks. Neither changes the result: both
decide only how much is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechlink.llm.components import connected_components
from speechlink.llm.set_blocks import count_partners, family_links
from speechlink.llm.tables import Scratch
from speechlink.llm.words import frugal, mix, slices, window_hashes, word_hashes, word_starts
from speechlink.sources.tables import written

WIDTH = 5
SHARD_BYTES = 16_000_000  # text behind one part of the shingle index
FREQUENT = 50  # a shingle found in more documents counts as frequent
MAX_FREQUENT = 1_000_000
BITMAP = 1 << 23
SIGNATURE = 1024  # bits
FLUSH = 1_000_000  # shingles gathered before they are handed to the shuffle

ENTRY = np.dtype([("token", "<u8"), ("set", "<i8"), ("size", "<i4"), ("place", "<i4")])


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, in row order; a text of fewer words has one shingle, all of it."""
    for first, end, data, offsets in slices(texts):
        starts, _, rows = word_starts(data, offsets)
        words = word_hashes(data, starts, lower=True)
        shingles = window_hashes(words, width)
        bounds = np.searchsorted(rows, np.arange(end - first + 1))
        for a, z in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if z - a >= width:
                yield np.unique(shingles[a:z - width + 1])
            else:
                yield window_hashes(words[a:z], z - a) if z > a else np.zeros(0, np.uint64)


def set_digest(tokens: np.ndarray) -> int:
    """One 64-bit value for a whole set."""
    total = (int(mix(tokens + np.uint64(len(tokens))).sum(dtype=np.uint64)) + len(tokens)) & 0xFFFFFFFFFFFFFFFF
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def short_key(tokens: np.ndarray, shards: int) -> np.ndarray:
    """Index part and 32 further bits of a shingle, as one number."""
    part = (tokens >> np.uint64(32)) % np.uint64(shards)
    return ((part << np.uint64(32)) | (tokens & np.uint64(0xFFFFFFFF))).view(np.int64)


def split_prefix(tokens: np.ndarray, frequent: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The shingles one of which every similar set shares: (rare ones, frequent ones, number of frequent ones in the set)."""
    size = len(tokens)
    need = size - (4 * size + 4) // 5 + 1 if size else 0
    if not len(frequent) or not size:
        return tokens[:need], tokens[:0], 0
    keys = short_key(tokens, shards)
    at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
    common = frequent[at] == keys
    rare = tokens[~common][:need]
    return rare, tokens[common][:need - len(rare)], int(common.sum())


def _parts(values: np.ndarray, part: np.ndarray, shards: int) -> pa.RecordBatch:
    """One row per index part with its values as bytes."""
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(shards + 1))
    values = values[order]
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    return pa.record_batch([pa.array(full.astype(np.int32)), pa.array([values[bounds[k]:bounds[k + 1]].tobytes() for k in full], pa.binary())], ["part", "held"])


def _count_parts(shards: int):
    def run(batches):
        held, n = [], 0

        def flush():
            keys = short_key(np.concatenate(held), shards)
            return _parts((keys & 0xFFFFFFFF).astype(np.uint32), keys >> 32, shards)

        for batch in batches:
            for tokens in shingle_sets(batch.column(0)):
                held.append(tokens)
                n += len(tokens)
                if n >= FLUSH:
                    yield flush()
                    held, n = [], 0
        if n:
            yield flush()

    return run


def _frequent_keys(group: pa.Table) -> pa.Table:
    keys, n = np.unique(np.concatenate([np.frombuffer(x, np.uint32) for x in group["held"].to_pylist()]), return_counts=True)
    part, often = group["part"][0].as_py(), n > FREQUENT
    return pa.table({"key": (keys[often].astype(np.int64) | (part << 32)), "documents": n[often].astype(np.int64)})


def frequent_shingles(texts: DataFrame, shards: int) -> np.ndarray:
    """Sorted keys of shingles in more than ``FREQUENT`` documents; of more than ``MAX_FREQUENT`` such, the most frequent."""
    keys = (texts.mapInArrow(frugal(_count_parts(shards)), "part int, held binary").groupBy("part")
            .applyInArrow(frugal(_frequent_keys), "key long, documents long").orderBy(F.desc("documents"), "key").limit(MAX_FREQUENT))
    return np.sort(keys.select("key").toArrow()["key"].to_numpy())


def signature(tokens: np.ndarray) -> np.ndarray:
    """For each of ``SIGNATURE`` hash classes, whether the set has an odd number of shingles in it.

    Two signatures differ in no more bits than their sets differ in shingles.
    """
    odd = np.bincount((tokens >> np.uint64(20)).astype(np.int64) % SIGNATURE, minlength=SIGNATURE) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _describe(frequent, shards: int):
    def run(batches):
        for batch in batches:
            sizes, digests, rares, hot, marks = [], [], [], [], []
            for tokens in shingle_sets(batch.column("_text")):
                _, common, n = split_prefix(tokens, frequent.value, shards)
                sizes.append(len(tokens))
                digests.append(set_digest(tokens) if len(tokens) else None)
                rares.append(len(tokens) - n)
                hot.append(common.view(np.int64))
                marks.append(signature(tokens))
            yield pa.record_batch([batch.column("_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(rares, pa.int64()),
                                   pa.array(hot, pa.list_(pa.int64())), pa.array(marks, pa.list_(pa.int64()))], ["_id", "size", "set", "rare", "hot", "signature"])

    return run


def _index_parts(frequent, shards: int):
    def run(batches):
        held, n = [], 0

        def flush():
            entries = np.concatenate(held)
            return _parts(entries, (entries["token"] >> np.uint64(32)) % np.uint64(shards), shards)

        for batch in batches:
            for tokens in shingle_sets(batch.column(0)):
                rare, _, _ = split_prefix(tokens, frequent.value, shards)
                if len(rare):
                    entries = np.empty(len(rare), ENTRY)
                    entries["token"], entries["set"], entries["size"], entries["place"] = rare, set_digest(tokens), len(tokens), np.arange(len(rare))
                    held.append(entries)
                    n += len(entries)
                if n >= FLUSH // 2:
                    yield flush()
                    held, n = [], 0
        if n:
            yield flush()

    return run


def list_pairs(entries: np.ndarray) -> np.ndarray:
    """Pairs of sets that share a list and can still reach the threshold, each once."""
    entries = entries[np.lexsort((entries["set"], entries["size"], entries["token"]))]
    fresh = np.ones(len(entries), bool)
    fresh[1:] = (entries["token"][1:] != entries["token"][:-1]) | (entries["set"][1:] != entries["set"][:-1])
    entries = entries[fresh]
    token, size, reach = entries["token"], entries["size"].astype(np.int64), (entries["size"] - entries["place"]).astype(np.int64)
    found, step, left = [np.zeros((0, 2), np.int64)], 1, np.arange(len(entries))
    while len(left := left[left + step < len(entries)]):
        right = left + step
        left = left[(token[left] == token[right]) & (5 * size[left] >= 4 * size[right])]  # sizes only grow: the scan of this entry ends
        right = left + step
        able = 9 * np.minimum(reach[left], reach[right]) >= 4 * (size[left] + size[right])
        found.append(np.stack([entries["set"][left[able]], entries["set"][right[able]]], 1))
        step += 1
    pairs = np.concatenate(found)
    return np.unique(np.sort(pairs, 1), axis=0)


def _pairs(group: pa.Table) -> pa.Table:
    pairs = list_pairs(np.concatenate([np.frombuffer(x, ENTRY) for x in group["held"].to_pylist()]))
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _needed_sets(bitmap):
    def run(batches):
        given = set()
        for batch in batches:
            digests, sets = [], []
            for tokens in shingle_sets(batch.column(0)):
                if len(tokens) and (digest := set_digest(tokens)) not in given:
                    bit = digest % BITMAP
                    if int(bitmap.value[bit >> 5]) >> (bit & 31) & 1:
                        given.add(digest)
                        digests.append(digest)
                        sets.append(tokens.view(np.int64))
            yield pa.record_batch([pa.array(digests, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["set", "tokens"])

    return run


def sets_of(texts: DataFrame, needed: DataFrame, scratch: Scratch) -> DataFrame:
    """(set, tokens) of the digests in ``needed``; a bitmap of fixed size keeps most other texts from the shuffle."""
    bit = F.pmod("set", F.lit(BITMAP))
    words = needed.groupBy((bit / 32).cast("int").alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int"))).alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP // 32, np.uint32)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    near = texts.mapInArrow(frugal(_needed_sets(texts.sparkSession.sparkContext.broadcast(bitmap))), "set long, tokens array<long>")
    return scratch.written(near.dropDuplicates(["set"]).join(needed, "set", "left_semi"), "sets")


def set_figures() -> list[Column]:
    """What is known of a set from all documents that have it."""
    return [F.first("size").alias("size"), F.count(F.lit(1)).alias("copies"), F.first(F.size("hot") > 0).alias("hot")]


def near_pairs(pairs: DataFrame, described: DataFrame, scratch: Scratch) -> DataFrame:
    """The pairs (a, b) whose signatures allow a Jaccard similarity of 0.8, with their sizes; similar sets differ in at most a ninth of their sizes' sum."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    marks = described.join(named, "set", "left_semi").groupBy("set").agg(*set_figures(), F.first("signature").alias("bits"))
    marks = scratch.written(marks, "signatures")
    a, b = (marks.select(F.col("set").alias(k), *(F.col(c).alias(f"{k}_{c}") for c in ("size", "copies", "hot", "bits"))) for k in "ab")
    differ = F.aggregate(F.zip_with("a_bits", "b_bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    near = pairs.join(a, "a").join(b, "b").filter(9 * differ <= F.col("a_size") + F.col("b_size")).drop("a_bits", "b_bits")
    near = scratch.written(near, "near_pairs")
    scratch.remove("signatures")
    return near


def similar(near: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets have a Jaccard similarity of 0.8 or more, and in how many shingles they ``differ``."""
    a, b = (sets.select(F.col("set").alias(k), F.col("tokens").alias(f"{k}_tokens")) for k in "ab")
    both = F.col("a_size") + F.col("b_size")
    differ = both - 2 * F.size(F.array_intersect("a_tokens", "b_tokens"))
    return near.join(a, "a").join(b, "b").withColumn("differ", differ).filter(9 * F.col("differ") <= both).drop("a_tokens", "b_tokens")


def linked_documents(links: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """(set, partners): the number of documents with another set that each set links with.

    A link is listed in ``links`` unless both its sets have frequent shingles
    among their first; partners of that kind are counted within the component.
    """
    side = lambda a, b: F.struct(F.col(a).alias("set"), F.col(b).alias("other"), F.col(f"{b}_copies").alias("partners"))
    sides = links.select("differ", (F.col("a_hot") & F.col("b_hot")).alias("hot"), F.explode(F.array(side("a", "b"), side("b", "a"))).alias("side")).select("differ", "hot", "side.*")
    listed = sides.filter("not hot").groupBy("set").agg(F.sum("partners").alias("partners"))
    rows = nodes.filter("hot and component is not null").select("component", "set", "size", "copies")
    near = sides.filter("hot")
    busiest = (near.groupBy("set").agg(F.count(F.lit(1)).alias("n")).join(rows, "set").groupBy("component").agg(F.max(F.struct("n", "set"))["set"].alias("other")).select("other"))
    busiest = written(busiest, "busiest_sets")
    centres = near.join(busiest, "other").select("set", "differ").unionByName(busiest.select(F.col("other").alias("set"), F.lit(0).cast("long").alias("differ")))
    return listed.unionByName(count_partners(rows, written(centres, "centres"), sets)).groupBy("set").agg(F.sum("partners").alias("partners"))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", count_links: bool = False) -> DataFrame:
    """(key, n_shingles, component_id) of every row: the size of its set and the least key its links reach.

    With ``count_links`` also ``n_links``, the number of other rows it links
    with, copies included. A text without words, NULL included, has an empty
    set and links with nothing; its component is its own key. Rows that repeat
    are copies of one set. Other columns of ``docs`` are not read. An empty
    table gives no rows.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    texts = rows.select("_text")
    total = texts.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    shards = total // SHARD_BYTES + 1
    frequent = context.broadcast(frequent_shingles(texts, shards))

    described = written(rows.mapInArrow(frugal(_describe(frequent, shards)), f"_id {rows.schema['_id'].dataType.simpleString()}, size long, set long, rare long, hot array<long>, signature array<long>"), "shingle_counts")
    hot = described.filter(F.size("hot") > 0).select("set", "size", "rare", F.explode("hot").alias("token"))
    leaders = hot.groupBy("token").agg(F.min(F.struct("rare", "set"))["set"].alias("leader"))
    scratch = Scratch(docs.sparkSession)
    family = scratch.written(hot.join(leaders, "token").select("leader", "set", "size", "rare").distinct(), "families")
    lists = texts.mapInArrow(frugal(_index_parts(frequent, shards)), "part int, held binary").groupBy("part").applyInArrow(frugal(_pairs), "a long, b long")
    pairs = scratch.written(lists.unionByName(family.filter("leader != set").select(F.least("leader", "set").alias("a"), F.greatest("leader", "set").alias("b"))).distinct(), "pairs")

    near = near_pairs(pairs, described, scratch)
    scratch.remove("pairs")
    sets = sets_of(texts, near.select(F.explode(F.array("a", "b")).alias("set")).unionByName(family.select("set")).distinct(), scratch)
    links = scratch.written(similar(near, sets), "links")
    scratch.remove("near_pairs")
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("leader"), F.col("b").alias("set")), F.struct(F.col("b").alias("leader"), F.col("a").alias("set")))).alias("end")).select("end.*")
    linked = ends.union(family.filter("leader = set").select("leader", "set"))
    components = connected_components(links.select("a", "b").unionByName(family_links(family, linked, sets)))

    groups = described.filter("set is not null").groupBy("set").agg(F.min("_id").alias("least"), *set_figures())
    nodes = scratch.written(groups.join(components.withColumnRenamed("node", "set"), "set", "left"), "nodes")
    component = F.coalesce("component", "set")
    least = nodes.groupBy(component.alias("component")).agg(F.min("least").alias("component_id"))
    known = nodes.withColumn("component", component).join(least, "component").select("set", "component_id", "copies")
    if count_links:
        partners = linked_documents(links, nodes, sets)
        known = known.join(partners, "set", "left").withColumn("n_links", F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).drop("partners")
    known = written(known.drop("copies"), "components")
    scratch.remove("sets", "links", "families", "nodes")
    counts = [F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []
    return described.join(known, "set", "left").select(F.col("_id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "_id").alias("component_id"), *counts)
