"""URL filter: host and path rules, and gradient-boosted trees for all other addresses.

The trees see only the address itself: its length and depth, the share of
digits, the entropy of its characters, the number of parameters, and how often
its ending was blocked among the labelled addresses. Everything runs as Spark
SQL functions and Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 20_000  # labelled addresses the trees are trained on, at most
PRIOR = 20  # labelled addresses an ending needs to outweigh the overall rate
MIN_LEAF = 50  # labelled addresses behind every decision of a tree
FEATURES = ["length", "host_length", "depth", "dots", "digits", "entropy", "parameters", "suffix_rate"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest of ``rules`` that fits, else NULL.

    A rule is ``host/path`` with its verdict. It fits its host and all hosts
    below it, for paths that start with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        own, slash, start = text.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def with_features(urls: DataFrame, url: str) -> DataFrame:
    """Adds the features that need no labels, and ``suffix``, the last two parts of the host."""
    text, host, path = F.coalesce(F.col(url), F.lit("")), host_of(F.col(url)), path_of(F.col(url))
    size = F.greatest(F.length(text), F.lit(1))
    count = lambda c, char: (F.length(c) - F.length(F.replace(c, F.lit(char)))).cast("double")
    chars = F.array_sort(F.split(text, ""))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c))) / size
    entropy = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda sum_, c: sum_ - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))
    return urls.withColumns({
        "length": F.length(text).cast("double"), "host_length": F.length(host).cast("double"), "depth": count(path, "/"), "dots": count(host, "."),
        "digits": F.length(F.regexp_replace(text, "[^0-9]", "")) / size, "entropy": entropy, "parameters": count(text, "=") + count(text, "&"),
        "suffix": F.substring_index(host, ".", -2)})


@dataclass(frozen=True)
class UrlModel:
    """The trees, the rate of blocked addresses per ending (of at most ``SAMPLE`` addresses) and over all."""

    trees: GBTClassificationModel | None
    rates: DataFrame
    rate: float


def _assembled(rows: DataFrame, rates: DataFrame, rate: float) -> DataFrame:
    rows = rows.join(F.broadcast(rates), "suffix", "left").withColumn("suffix_rate", F.coalesce("suffix_rate", F.lit(rate)))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def learn_urls(labelled: DataFrame, url: str = "url", label: str = "blocked", sample: int = SAMPLE, trees: int = 10) -> UrlModel:
    """Train on at most ``sample`` rows of ``labelled`` (an address and 0 or 1), chosen by a hash of the address.

    Rows with a NULL are not used. With only one kind of label there are no
    trees: every address then gets the overall rate.
    """
    rows = labelled.select(F.col(url).alias("url"), F.col(label).cast("double").alias("label")).dropna()
    rows = with_features(rows.orderBy(F.xxhash64("url"), "url", "label").limit(sample), "url").select("suffix", "label", *FEATURES[:-1]).cache()
    n, blocked = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    rate = blocked / n if n else 0.0
    rates = rows.groupBy("suffix").agg(((F.sum("label") + PRIOR * rate) / (F.count("label") + PRIOR)).alias("suffix_rate"))
    rates = labelled.sparkSession.createDataFrame([tuple(r) for r in rates.collect()], "suffix string, suffix_rate double")
    model = GBTClassifier(maxIter=trees, maxDepth=4, minInstancesPerNode=MIN_LEAF, seed=1).fit(_assembled(rows, rates, rate)) if 0 < blocked < n else None
    rows.unpersist()
    return UrlModel(model, rates, rate)


def judge_urls(urls: DataFrame, rules: list[tuple[str, str]], model: UrlModel, url: str = "url", key: str = "page_id") -> DataFrame:
    """(key, host, path, rule, verdict, score) of every row.

    The longest rule that fits decides; else the trees do, which block from a
    probability (``score``) of one half on. NULL and addresses without ``://``
    have an empty host and path and fit no rule.
    """
    rows = urls.select(F.col(key).alias("_key"), F.col(url).alias("_url"))
    host, path = host_of(F.col("_url")), path_of(F.col("_url"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    rows = _assembled(with_features(rows.withColumn("host", host).withColumn("path", path), "_url"), model.rates, model.rate)
    if model.trees is None:
        rows = rows.withColumn("score", F.lit(model.rate))
    else:
        rows = model.trees.transform(rows).withColumn("score", vector_to_array("probability")[1])
    return rows.select(F.col("_key").alias(key), "host", "path", rule.alias("rule"), F.coalesce(verdict, F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "score")
