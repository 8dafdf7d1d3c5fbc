"""Document jobs with production settings, each over the whole tables of a folder.

Every job is ``job(spark, folder) -> DataFrame``; the folder holds the Parquet
tables ``documents``, ``labels`` and ``pages``. ``tokenizer_file`` is found
through the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlink.llm import collocations, exact_copies, language, mixing, packing, quality_grades, quality_rules, repeated_passages, sharding, similar_texts, toxicity, url_filter
from speechlink.sources.tables import table

URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_weights(sources: list[str | None]) -> list[float]:
    """Weights 1, 2, 3, repeating, in the order of the sources."""
    return [float(k % 3 + 1) for k in range(len(sources))]


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are toxic: (doc_id, toxic, toxic_probability, junk_probability).

    The chain first predicts whether a text is junk, then whether it is toxic.
    """
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    chain = toxicity.learn_toxicity(docs, labels, ["junk", "toxic"])
    found = docs.select("doc_id", toxicity.toxicity_column(F.col("text"), chain).alias("p"))
    return found.select("doc_id", (F.col("p.toxic") >= 0.5).alias("toxic"), F.col("p.toxic").alias("toxic_probability"), F.col("p.junk").alias("junk_probability"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document: (doc_id, held_out, lang_pred, score). A quarter of the documents, ``held_out``, teaches nothing."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = language.learn_profiles(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_column(F.col("text"), profiles).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies: (doc_id, n_shingles, component_id, n_links)."""
    return similar_texts.similar_groups(table(spark, folder, "documents"), count_links=True)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to 40 shuffled shards, and tell where each went and what was written of it."""
    shards = sharding.write_shards(table(spark, folder, "documents"), 40)
    text = F.coalesce("text", F.lit(""))
    return shards.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Write a mix of all sources, and tell how much it holds of every document: (doc_id, size, source_size, target, taken), in words."""
    docs = table(spark, folder, "documents")
    return mixing.write_mix(docs, mixing.plan_mix(docs, source_weights)).withColumnRenamed("id", "doc_id")


def copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies: (doc_id, keep_id, group_size, kept, text_sha256)."""
    return exact_copies.exact_copies(table(spark, folder, "documents")).drop("place")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances from real language and the verdict ``kept`` of every document."""
    docs = table(spark, folder, "documents")
    references = quality_rules.learn_references(docs)
    return docs.select("doc_id", quality_rules.quality_column(F.col("text"), references).alias("q")).select("doc_id", "q.*")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of 4096 tokens: where every piece of every document lies."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file())


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document: (doc_id, expected_grade, tail_probability, selected).

    Ratings: 0 for junk, 1 for sound but toxic texts, 2 for sound and clean
    ones. Documents that reach grade 2 more likely than not are selected.
    """
    docs = table(spark, folder, "documents")
    grade = F.when(F.col("quality") == 0, 0).otherwise(2 - F.col("toxic"))
    grades = quality_grades.learn_grades(docs, table(spark, folder, "labels").select("doc_id", grade.alias("grade")), top=2)
    found = docs.select("doc_id", quality_grades.grade_column(F.col("text"), grades, wanted=2).alias("g"))
    return found.select("doc_id", "g.*", (F.col("g.tail_probability") >= 0.5).alias("selected"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur earlier: (doc_id, n_words, n_removed, kept_sha256)."""
    found = repeated_passages.without_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def collocated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of every language: (lang, rank, phrase, a, l, r, n, score)."""
    return collocations.mine_collocations(table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which page addresses to crawl: (page_id, host, path, rule, verdict, score).

    An address is labelled when its last number is that of a labelled
    document: ``blocked`` if that document is junk or toxic.
    """
    pages, labels = table(spark, folder, "pages"), table(spark, folder, "labels")
    number = F.regexp_extract(url_filter.path_of(F.col("url")), r"(\d+)\D*$", 1).try_cast("long")
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    labelled = pages.select("url", number.alias("doc_id")).join(labels.select("doc_id", bad.alias("blocked")), "doc_id")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.learn_urls(labelled))
