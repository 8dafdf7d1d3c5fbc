"""Views across the tables of a corpus: release checks, speakers, images against texts, topics with texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speechlink.functions.geo import to_double
from speechlink.functions.ids import norm_id
from speechlink.functions.lists import json_list, trimmed_nonblank
from speechlink.functions.text import is_blank_text
from speechlink.operators.ranking import first_per_group
from speechlink.plans.assignments import assert_unique, best_row_per_speech, speech_years, stored_rows
from speechlink.plans.images import image_best_of, image_prob_rows
from speechlink.sources.tables import assignment_rows, speech_rows, table, written

SPEECH = ["corpus", "id"]
TRANSLATED = ["s1_ru", "s2_ru"]  # corpora whose English texts are translations


def _stripped(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")


def _has(rows: DataFrame, name: str) -> DataFrame:
    """The distinct rows with a flag ``name``, to be joined to speeches."""
    return rows.distinct().withColumn(name, F.lit(True))


def release_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus, how many speeches lack a text, year, topic, vector, image or coordinates, repeat, or lie nowhere on Earth."""
    lat, lon = (to_double(_stripped(F.col(c))) for c in ("latitude", "longitude"))
    placed = (F.abs(lat) < float("inf")) & (F.abs(lon) < float("inf"))
    some = lambda c: F.coalesce(F.bool_or(c), F.lit(False))
    speeches = speech_rows(spark, folder).withColumn("id", norm_id(F.col("id"))).filter("id is not null").groupBy(*SPEECH).agg(
        F.count(F.lit(1)).alias("n"), some(~is_blank_text(F.col("full_text"))).alias("text"), some(_stripped(F.col("year")).rlike(r"^[+-]?[0-9]+\z")).alias("year"),
        some(placed).alias("placed"), some(placed & ((F.abs(lat) > 90) | (F.abs(lon) > 180))).alias("misplaced"))
    topics = assignment_rows(spark, folder).filter("top_topic >= 0").select("corpus", norm_id(F.col("id")).alias("id"))
    vectors = table(spark, folder, "chunk_vectors").select(norm_id(F.col("id")).alias("id"))
    images = table(spark, folder, "image_files").select(F.split_part("image_path", F.lit("/"), F.lit(2)).alias("corpus"), norm_id(F.col("speech_id")).alias("id"))
    found = speeches.join(_has(topics, "topic"), SPEECH, "left").join(_has(images, "image"), SPEECH, "left").join(_has(vectors, "vector"), "id", "left")
    return found.groupBy("corpus").agg(
        F.sum("n").alias("n_records"), F.count(F.lit(1)).alias("n_speeches"), F.count_if(F.col("n") > 1).alias("n_repeated"),
        F.count_if(~F.col("text")).alias("no_text"), F.count_if(~F.col("year")).alias("no_year"), F.count_if(F.col("topic").isNull()).alias("no_topic"),
        F.count_if(F.col("vector").isNull()).alias("no_vector"), F.count_if(F.col("image").isNull()).alias("no_image"),
        F.count_if(~F.col("placed")).alias("no_coordinates"), F.count_if("misplaced").alias("bad_coordinates"))


def speaker_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Every speaker's speeches, years and topics, and the topic they speak on most.

    Speeches are first counted per speaker and topic, so a speaker who is in
    every speech is never gathered in one task.
    """
    names = F.explode(trimmed_nonblank(json_list(F.col("speakers"))))
    spoken = speech_rows(spark, folder).select("corpus", norm_id(F.col("id")).alias("id"), names.alias("speaker")).filter("id is not null").distinct()
    topic = F.when(F.col("top_topic") >= 0, F.col("top_topic"))
    speeches = spoken.join(speech_years(spark, folder), SPEECH, "left").join(
        best_row_per_speech(spark, folder).select(*SPEECH, topic.alias("topic")), SPEECH, "left")
    per_topic = speeches.groupBy("corpus", "speaker", "topic").agg(F.count(F.lit(1)).alias("n"), F.min("year").alias("first"), F.max("year").alias("last"))
    main = F.max(F.when(F.col("topic").isNotNull(), F.struct("n", (-F.col("topic")).alias("order"))))
    speakers = per_topic.groupBy("corpus", "speaker").agg(
        F.sum("n").alias("n_speeches"), F.min("first").alias("first_year"), F.max("last").alias("last_year"), F.count("topic").alias("n_topics"), main.alias("main"))
    labels = table(spark, folder, "topic_dim").dropDuplicates(["corpus", "topic_id"]).select("corpus", F.col("topic_id").alias("main_topic"), F.col("topic_label").alias("main_label"))
    return speakers.withColumn("main_topic", (-F.col("main.order")).cast("int")).join(F.broadcast(labels), ["corpus", "main_topic"], "left").select(
        "corpus", "speaker", "n_speeches", "first_year", "last_year", "n_topics", "main_topic", "main_label", F.coalesce("main.n", F.lit(0)).alias("main_speeches"))


def image_text_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often images of a topic illustrate speeches of each topic, as a share and against chance (``lift``)."""
    images = image_best_of(image_prob_rows(spark, folder), table(spark, folder, "topic_dim")).select(
        "corpus", norm_id(F.col("speech_id")).alias("id"), F.col("topic_id").alias("image_topic"))
    texts = best_row_per_speech(spark, folder).filter("top_topic >= 0").select(*SPEECH, F.col("top_topic").alias("text_topic"))
    per_speech = images.groupBy(*SPEECH, "image_topic").agg(F.count(F.lit(1)).alias("n"))
    cells = per_speech.join(texts, SPEECH).groupBy("corpus", "text_topic", "image_topic").agg(F.sum("n").alias("n_images"), F.count(F.lit(1)).alias("n_speeches"))
    total = lambda *by: F.sum("n_images").over(Window.partitionBy("corpus", *by))  # over a row per pair of topics
    share = F.col("n_images") / total("text_topic")
    return cells.select("corpus", "text_topic", "image_topic", "n_images", "n_speeches", share.alias("share"), (share / (total("image_topic") / total())).alias("lift"))


def speech_texts(spark: SparkSession, folder: str) -> DataFrame:
    """English title and text of every speech; of several records the one with the longest text."""
    english = lambda c: F.when(F.col("corpus").isin(TRANSLATED), F.col(f"{c}_english")).otherwise(F.col(c)).alias(c)
    rows = speech_rows(spark, folder).select("corpus", norm_id(F.col("id")).alias("id"), english("title"), english("full_text")).filter("id is not null")
    size = F.coalesce(F.length("full_text"), F.lit(0))
    return first_per_group(rows, SPEECH, [size.desc(), F.col("full_text").asc_nulls_last(), F.col("title").asc_nulls_last()])


def long_topics_with_text(spark: SparkSession, folder: str) -> DataFrame:
    """The stored speech-topic rows with topic labels and English texts, written as a table; fails if a speech has two texts."""
    texts = written(speech_texts(spark, folder), "speech_texts")
    assert_unique(texts, SPEECH, "speech texts")
    dim = table(spark, folder, "topic_dim").dropDuplicates(["corpus", "topic_id"]).select("corpus", "topic_id", "topic_label", "topic_group")
    rows = stored_rows(spark, folder).join(F.broadcast(dim), ["corpus", "topic_id"], "left").join(texts, SPEECH, "left")
    return written(rows.select(*SPEECH, "title", "full_text", "topic_id", "topic_label", "topic_group", F.col("prob").alias("probability")), "topics_with_text")
