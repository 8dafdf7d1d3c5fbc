"""Speeches by how near their vectors lie: related speeches and topics by density."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlink.functions.ids import norm_id
from speechlink.operators.density import density_groups
from speechlink.operators.neighbours import nearest_neighbours
from speechlink.plans.vectors import unit_doc_vectors
from speechlink.sources.tables import speech_rows, written

RELATED = 10


def speech_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """(corpus, id, unit) of every speech of a corpus that has a vector; a zero vector stays zero."""
    ids = speech_rows(spark, folder).select("corpus", norm_id(F.col("id")).alias("id")).filter("id is not null").distinct()
    return written(ids.join(unit_doc_vectors(spark, folder), "id").select("corpus", "id", "unit"), "speech_vectors")


def unlikeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return -(a @ b.T)


def related_speeches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar speeches of the same corpus for every speech."""
    near = nearest_neighbours(speech_vectors(spark, folder), RELATED, unlikeness)
    return near.select("corpus", "id", F.col("rank").cast("int").alias("rank"), F.col("other").alias("related_id"), (-F.col("score")).alias("similarity"))


def density_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Topics as dense groups of similar speeches, however many there are; speeches that fit nowhere are noise."""
    return density_groups(speech_vectors(spark, folder))
