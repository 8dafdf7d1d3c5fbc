"""Places named in speech titles, found by a tagger that learns from the gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlink.functions.place_tagger import learn, tagged
from speechlink.plans.corpus import location_key
from speechlink.sources.tables import table, written

SAMPLE = 3000  # titles that teach the tagger, at most about


def title_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(speech_id, field, title) of both titles of every speech."""
    titles = table(spark, folder, "translated_titles")
    return titles.select("speech_id", F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("title")) for c in ("title", "title_english")])).alias("t")).select("speech_id", "t.*")


def listed_places(spark: SparkSession, folder: str) -> DataFrame:
    """(name, known) of every gazetteer name; ``known`` places have coordinates in some row."""
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return table(spark, folder, "gazetteer").groupBy(location_key(F.col("place_name")).alias("name")).agg(F.max(both).alias("known")).filter("name is not null")


def found_shares(titles: DataFrame, found: DataFrame, places: DataFrame) -> DataFrame:
    """(known, mentions, found): how many true mentions the tagger found, of known places and of places it never saw.

    A true mention is a listed name that fills the whole part of a title after a comma.
    """
    part = F.posexplode(F.split("title", ","))
    true = titles.select("speech_id", "field", part.alias("at", "part")).filter("at > 0").select("speech_id", "field", location_key(F.col("part")).alias("name"))
    true = true.join(F.broadcast(places), "name").distinct()
    hits = found.select("speech_id", "field", location_key(F.col("place")).alias("name"), F.lit(1).alias("hit")).distinct()
    return true.join(hits, ["speech_id", "field", "name"], "left").groupBy("known").agg(F.count(F.lit(1)).alias("mentions"), F.count("hit").alias("found"))


def tagged_places(spark: SparkSession, folder: str) -> DataFrame:
    """Every place named in a title, also those that no list holds: (speech_id, field, start, place, is_known).

    Only places with coordinates teach the tagger. How many mentions of the
    others it finds is written as the table ``place_tagger_report``.
    """
    titles, places = title_rows(spark, folder), listed_places(spark, folder)
    known = {r.name for r in places.filter("known").collect()}  # the gazetteer has a fixed size
    rate = min(1.0, SAMPLE / max(1, titles.count()))
    chosen = titles.filter("title is not null").filter(F.pmod(F.xxhash64("speech_id", "field"), F.lit(10**6)) < rate * 10**6)
    weights = learn([r.title for r in chosen.select("title").orderBy("title").collect()], known)
    found = titles.select("speech_id", "field", F.explode(tagged(F.col("title"), weights)).alias("m")).select("speech_id", "field", "m.*")
    found = found.join(F.broadcast(places), location_key(F.col("place")) == F.col("name"), "left")
    found = written(found.select("speech_id", "field", "start", "place", F.coalesce("known", F.lit(False)).alias("is_known")), "tagged_places")
    written(found_shares(titles, found, places), "place_tagger_report")
    return found
