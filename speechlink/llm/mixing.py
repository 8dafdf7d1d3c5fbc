"""Mix sources to target weights, with exact quotas for every output shard.

The words of all sources together are shared out by weight; a source can be
repeated up to ``MAX_REPEATS`` times, and what it cannot give goes to the
others. Documents, also those that share an id, are hashed into blocks of about ``BLOCK_WORDS`` words, each
round over a source takes its blocks in a new random order, and the last round
stops where the target is met. How many blocks of each source a shard gets is
drawn by splitting the shards in halves again and again, with a multivariate
hypergeometric draw at each split, so quotas add up exactly. Shards then take
disjoint runs of blocks and order their rows at random.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from speechlink.llm.tables import repeats, with_tie
from speechlink.llm.words import count_words
from speechlink.session import run_path
from speechlink.sources.tables import written

MAX_REPEATS = 3
BLOCK_WORDS = 100_000
SHARDS = 16
RUNS = 1024  # runs of blocks whose words are added up first
CHOICE = 100  # documents before the target that are chosen anew to meet it
PIECE_WORDS = 10_000_000  # words of the mix that one task puts in order


def share_out(sizes: list[int], weights: list[float], repeats: int = MAX_REPEATS) -> list[float]:
    """Targets by weight that add up to all sizes; none is above ``repeats`` times its size, and the rest is shared again."""
    targets, open_, left = [0.0] * len(sizes), [k for k, n in enumerate(sizes) if n], float(sum(sizes))
    while open_:
        per = left / sum(weights[k] for k in open_)
        full = [k for k in open_ if weights[k] * per > repeats * sizes[k]]
        for k in full or open_:
            targets[k] = float(repeats * sizes[k]) if full else weights[k] * per
        if not full:
            break
        left -= sum(targets[k] for k in full)
        open_ = [k for k in open_ if k not in full]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of every source (columns) for every shard (rows): a tree of multivariate hypergeometric draws."""
    if shards == 1:
        return quotas[None]
    half = shards // 2
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards)
    return np.concatenate([split_quotas(left, half, rng), split_quotas(quotas - left, shards - half, rng)])


@dataclass(frozen=True)
class Mix:
    """``sizes``: (id, source, size, _tie) of every row. ``sources``: (source, source_size, target, blocks), one row per source.
    ``draws``: (source, block, draws), what is taken of each block. ``repeated``: the repeated keys, to tell their rows apart again."""

    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame
    repeated: DataFrame
    seed: int

    def drawn(self, rows: DataFrame, key: Column, source: Column) -> DataFrame:
        """``rows``, which have a ``_tie``, with the size and target of their source, and ``_draws``: (round, shard) of every time the row is taken."""
        place = rows.withColumn("_source", _name(source)).join(F.broadcast(self.sources.withColumnRenamed("source", "_source")), "_source")
        place = place.withColumn("_block", _block(key, F.col("blocks"), self.seed)).withColumn("_at", _at(key, self.seed))
        found = place.join(self.draws.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "draws"), ["_source", "_block"], "left")
        at = F.col("_at")
        chosen = lambda d: d["until"].isNull() | ((at <= d["until"]) & ~F.array_contains(d["skipped"], at)) | F.coalesce(F.array_contains(d["extra"], at), F.lit(False))
        taken = F.filter(F.coalesce("draws", F.array().cast(self.draws.schema["draws"].dataType)), chosen)
        return found.withColumn("_draws", F.transform(taken, lambda d: F.struct(d["round"], d["shard"]))).drop("_source", "_block", "_at", "blocks", "draws")


def _name(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))  # NULL is a source too


def _block(key: Column, blocks: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(key, "_tie", F.lit(seed)), blocks)


def _at(key: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), key, "_tie")


def _ordered_turns(blocks: DataFrame, seed: int) -> DataFrame:
    """Every block once per round over its source, in random order: ``nth``, and what is ``left`` of the target when its turn comes.

    Words are added up within ``RUNS`` runs of blocks per round and then over
    the runs, so that no task needs all blocks of a source.
    """
    turns = blocks.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)))).withColumn("order", F.xxhash64("block", "round", F.lit(seed)))
    turns = turns.withColumn("run", F.pmod(F.shiftrightunsigned("order", 40), F.lit(RUNS)))
    runs, whole = turns.groupBy("source", "round", "run").agg(F.sum("words").alias("run_words"), F.count(F.lit(1)).alias("run_blocks")), Window.partitionBy("source", "round")
    earlier = whole.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("source", "round", "run", F.coalesce(F.sum("run_words").over(earlier), F.lit(0)).alias("words_before"),
                       F.coalesce(F.sum("run_blocks").over(earlier), F.lit(0)).alias("blocks_before"), F.sum("run_blocks").over(whole).alias("all_blocks"))
    inside = Window.partitionBy("source", "round", "run").orderBy("order", "block")
    done = F.col("round") * F.col("source_size") + F.col("words_before") + F.sum("words").over(inside) - F.col("words")
    nth = F.col("round") * F.col("all_blocks") + F.col("blocks_before") + F.row_number().over(inside) - 1
    return turns.join(runs, ["source", "round", "run"]).select("source", "block", "round", "words", (F.col("target") - done).alias("left"), nth.alias("nth"))


def nearest_subset(sizes: np.ndarray, target: int) -> list[int]:
    """Indices of some sizes whose sum comes as near to ``target`` as any, looking no further once it is met."""
    last = np.full(2 * target + 1, -1)  # the size that first made a sum possible
    last[0] = len(sizes)
    for k, size in enumerate(sizes.tolist()):
        if last[target] >= 0:
            break
        if size < len(last):
            last[np.flatnonzero((last[:len(last) - size] >= 0) & (last[size:] < 0)) + size] = k
    sums = np.flatnonzero(last >= 0)
    total, found = int(sums[np.abs(sums - target).argmin()]), []
    while total:
        found.append(int(last[total]))
        total -= int(sizes[found[-1]])
    return found


def _last_documents(block: pa.Table) -> pa.Table:
    """Which documents of a source's last block are taken: in random order up to ``until`` but for those ``skipped``, and ``extra`` ones that meet the target best."""
    order = np.argsort(block["at"].to_numpy(), kind="stable")
    at, size, left = block["at"].to_numpy()[order], block["size"].to_numpy()[order], block["left"][0].as_py()
    fits = size <= left
    first = max(0, int(np.searchsorted(np.cumsum(size * fits), left, "right")) - CHOICE)
    extra = nearest_subset(size[first:], round(left - int((size * fits)[:first].sum())))
    lists = [pa.array([at[:first][~fits[:first]].tolist()], pa.list_(pa.int64())), pa.array([at[first:][extra].tolist()], pa.list_(pa.int64()))]
    return pa.table([*(block[c].slice(0, 1) for c in ("source", "block", "round")), pa.array([int(at[first - 1]) if first else -(1 << 63)]), *lists],
                    ["source", "block", "round", "until", "skipped", "extra"])


def plan_mix(docs: DataFrame, weights, key: str = "doc_id", source: str = "source", text: str = "text", shards: int = SHARDS, seed: int = 0) -> Mix:
    """Decide how often every document is taken and for which shard.

    ``weights`` gives the weights of a list of sources, which come in code
    point order with NULL last. Reruns over the same files agree, and over the
    same rows in other files if no two are equal in key, source and text.
    Sources without words have a target of 0 and are never taken. ``docs`` must
    be read from files.
    """
    spark = docs.sparkSession
    repeated = repeats(docs, key, [source, text])
    sizes = with_tie(docs, key, [source, text], repeated).select(F.col(key).alias("id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"), "_tie")
    sizes = written(sizes, "sizes")
    totals = sorted((r.source is None, r.source or "", r.n) for r in sizes.groupBy("source").agg(F.sum("size").alias("n")).collect())  # a number per source
    names = [None if null else name for null, name, _ in totals]
    targets = share_out([n for *_, n in totals], weights(names))
    sources = spark.createDataFrame([("" if a is None else f"={a}", n, t, -(-n // BLOCK_WORDS) or 1) for a, (*_, n), t in zip(names, totals, targets, strict=True)],
                                    "source string, source_size long, target double, blocks long")

    rows = sizes.withColumn("source", _name(F.col("source"))).join(F.broadcast(sources), "source").withColumn("block", _block(F.col("id"), F.col("blocks"), seed))
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    turns = written(_ordered_turns(blocks, seed).filter("left > 0"), "turns")

    last = turns.filter("left < words").select("source", "block", "round", "left")  # where a target is met, single documents are taken
    ends = (rows.filter("size > 0").join(last, ["source", "block"]).select("source", "block", "round", "left", "size", _at(F.col("id"), seed).alias("at"))
            .groupBy("source").applyInArrow(_last_documents, "source string, block long, round int, until long, skipped array<long>, extra array<long>"))

    quotas = {r.source: r.n for r in turns.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    split = split_quotas(np.array(list(quotas.values()), np.int64), shards, np.random.default_rng(seed)) if quotas else np.zeros((shards, 0), np.int64)
    ends_at = np.cumsum(split, 0)
    runs = spark.createDataFrame([(name, j, int(ends_at[j, k] - split[j, k]), int(ends_at[j, k])) for k, name in enumerate(quotas) for j in range(shards)],
                                 "source string, shard int, start long, end long")  # a row per source and shard
    draws = (turns.join(F.broadcast(runs), "source").filter("nth >= start and nth < end").join(ends, ["source", "block", "round"], "left")
             .groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct("round", "shard", "until", "skipped", "extra"))).alias("draws")))  # at most MAX_REPEATS
    return Mix(sizes, sources, written(draws, "draws"), repeated, seed)


def mixed_sizes(mix: Mix) -> DataFrame:
    """One row per document: (id, size, source_size, target, taken), ``taken`` being its words in the mix, repeats counted."""
    rows = mix.drawn(mix.sizes, F.col("id"), F.col("source"))
    return rows.select("id", "size", "source_size", "target", (F.col("size") * F.size("_draws")).alias("taken"))


def drawn_rows(docs: DataFrame, mix: Mix, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mix in its order: (_row, _tie, _draw), ``_row`` holding the columns of ``docs`` and ``_draw`` its shard.

    The mix is cut at random into pieces of about ``PIECE_WORDS``, so tasks
    stay small however large it is; each holds a part of every shard, in random
    order. A row that several shards take is shuffled once and repeated in its
    piece. If a shard takes it more than once, every copy is shuffled by itself,
    so that they don't end up close together.
    """
    whole = with_tie(docs, key, [source, text], mix.repeated).select(F.struct(*docs.columns).alias("_row"), "_tie")
    rows = mix.drawn(whole, F.col(f"_row.{key}"), F.col(f"_row.{source}"))
    apart = F.size(F.array_distinct("_draws.shard")) == F.size("_draws")
    together = F.when(apart, F.array("_draws")).otherwise(F.transform("_draws", lambda draw: F.array(draw)))
    sent = rows.select("_row", "_tie", F.explode(together).alias("_sent")).filter(F.size("_sent") > 0)
    order = lambda draw: F.xxhash64(f"_row.{key}", "_tie", draw["round"], F.lit(mix.seed))
    pieces = int(mix.sources.agg(F.sum("target")).first()[0] or 0) // PIECE_WORDS + 1
    copies = sent.repartition(pieces, order(F.col("_sent")[0])).select("_row", "_tie", F.explode("_sent").alias("_draw"))
    return copies.sortWithinPartitions("_draw.shard", order(F.col("_draw")))


def mixed_documents(docs: DataFrame, mix: Mix, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, shard by shard in random order, with its columns as they are."""
    return drawn_rows(docs, mix, key, source, text).select(*[F.col(f"_row.{c}").alias(c) for c in docs.columns])


def write_mix(docs: DataFrame, mix: Mix, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Write the mix as a table with a folder per shard; returns the sizes as ``mixed_sizes`` does, with the words that were written as ``taken``."""
    columns = StructType([*docs.schema, StructField("_tie", LongType()), StructField("_shard", IntegerType())])
    path = run_path(docs.sparkSession, "mix")
    rows = drawn_rows(docs, mix, key, source, text).select(*[F.col(f"_row.{c}").alias(c) for c in docs.columns], "_tie", F.col("_draw.shard").alias("_shard"))
    rows.write.partitionBy("_shard").parquet(path)
    copies = docs.sparkSession.read.schema(columns).parquet(path).groupBy(F.col(key).alias("_id"), F.col("_tie").alias("_copy")).agg(F.count(F.lit(1)).alias("copies"))
    sizes = mix.sizes.withColumn("source", _name(F.col("source"))).join(F.broadcast(mix.sources), "source")
    found = sizes.join(copies, F.col("id").eqNullSafe(F.col("_id")) & F.col("_tie").eqNullSafe(F.col("_copy")), "left")
    return found.select("id", "size", "source_size", "target", (F.col("size") * F.coalesce("copies", F.lit(0))).alias("taken"))
