"""Evaluation against human labels: declared site topics and hand-checked coordinates.

Topic evaluation joins each declared speech to its dominant predicted topic,
maps the topic to a site theme, and counts true/false positives and false
negatives per label with one aggregation over the marks of every doc;
the label universe is every label declared anywhere in the evaluated corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlink.functions import geo as G
from speechlink.functions.ids import norm_id
from speechlink.functions.lists import declared_labels
from speechlink.operators.gates import require_columns
from speechlink.plans import sqltext as Q
from speechlink.plans.assignments import best_row_per_speech, stored_rows
from speechlink.plans.vectors import dominant_topic
from speechlink.sources.tables import TABLE_ORDER, speech_rows, table, written

EVAL_CORPUS = "s1_en"
NO_THEME = "none"
# Mapping confidence sets and the confidences each one keeps.
MAPPING_SETS = [("all", ["high", "medium", "low"]), ("high_medium", ["high", "medium"]), ("high", ["high"])]


def declared_rows(spark: SparkSession, folder: str, corpus: str = EVAL_CORPUS) -> DataFrame:
    """Rows of ``corpus`` with a non-empty declared label list and a non-NULL id (with table ordinal)."""
    recs = speech_rows(spark, folder, with_ordinal=True).filter(F.col("corpus") == corpus)
    df = recs.select(TABLE_ORDER, norm_id(F.col("id")).alias("id"), declared_labels(F.col("declared_topics")).alias("labels"))
    return df.filter(F.col("id").isNotNull() & (F.size("labels") > 0))


def declared_subset(spark: SparkSession, folder: str) -> DataFrame:
    """The evaluated speeches: every s1_en record with a normalized id and a non-empty declared label list."""
    return declared_rows(spark, folder).select("id", "labels")


def label_universe(spark: SparkSession, folder: str) -> DataFrame:
    return declared_rows(spark, folder).select(F.explode("labels").alias("label")).distinct()


def declared_docs(spark: SparkSession, folder: str) -> DataFrame:
    """One declared row per normalized id: the first in table order."""
    rows = declared_rows(spark, folder)
    return rows.groupBy("id").agg(F.min_by("labels", TABLE_ORDER).alias("labels"))


def themes(spark: SparkSession, folder: str, confidences: list[str] | None = None) -> DataFrame:
    """topic_id -> theme of the mapping; 'none' counts as no theme."""
    t = table(spark, folder, "theme_map").filter(F.col("declared_theme") != NO_THEME)
    if confidences is not None:
        t = t.filter(F.col("confidence").isin(*confidences))
    return t.select("topic_id", F.col("declared_theme").alias("theme"))


def joined_docs(spark: SparkSession, folder: str, corpus: str = EVAL_CORPUS) -> DataFrame:
    dom = dominant_topic(spark, folder).filter(F.col("corpus") == corpus).select("id", "topic_id")
    return declared_docs(spark, folder).join(dom, "id")


def prf(tp, fp, fn):
    p = F.coalesce(F.try_divide(tp.cast("double"), (tp + fp).cast("double")), F.lit(0.0))
    r = F.coalesce(F.try_divide(tp.cast("double"), (tp + fn).cast("double")), F.lit(0.0))
    f = F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))
    return p, r, f


def label_counts(mapped: DataFrame, universe: DataFrame) -> DataFrame:
    """tp, fp, fn per row of ``universe`` over mapped docs (theme, labels).

    ``universe`` has the labels and whatever columns its counts are split by.
    A doc tells in its own row which labels it declares and which it is given,
    so only counts are shuffled.
    """
    marks = F.transform(F.array_distinct(F.concat("labels", F.array("theme"))), lambda x: F.struct(
        x.alias("label"), F.array_contains("labels", x).alias("declared"), (x == F.col("theme")).alias("given")))
    by = [c for c in universe.columns if c != "label"]
    counts = mapped.select(*by, F.inline(marks)).groupBy(*by, "label").agg(
        F.count_if(F.col("declared") & F.col("given")).alias("tp"), F.count_if(~F.col("declared")).alias("fp"), F.count_if(~F.col("given")).alias("fn"))
    return universe.join(counts, [*by, "label"], "left").select(*by, "label", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("tp", "fp", "fn")])


def topic_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per-label and micro/macro precision, recall and F1 of mapped dominant topics vs declared labels."""
    universe = label_universe(spark, folder)
    mapped = joined_docs(spark, folder).join(F.broadcast(themes(spark, folder)), "topic_id")
    per = label_counts(mapped, universe)
    p, r, f = prf(F.col("tp"), F.col("fp"), F.col("fn"))
    # a row per label, read three times
    per = written(per.select("label", "tp", "fp", "fn", p.alias("precision"), r.alias("recall"), f.alias("f1")), "label_scores")
    sums = per.agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"),
                   F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"))
    mp_, mr_, mf_ = prf(F.col("tp"), F.col("fp"), F.col("fn"))
    micro = sums.select(F.lit("micro").alias("label"), "tp", "fp", "fn", mp_.alias("precision"), mr_.alias("recall"), mf_.alias("f1"))
    macro = sums.select(F.lit("macro").alias("label"), "tp", "fp", "fn", F.col("mp").alias("precision"),
                        F.col("mr").alias("recall"), F.col("mf").alias("f1"))
    return per.unionByName(micro).unionByName(macro)


def eval_by_mapping_set(spark: SparkSession, folder: str) -> DataFrame:
    """Hit rates and averaged scores for the mapping sets all, high+medium and high."""
    return scores_by_mapping_set(written(joined_docs(spark, folder), "evaluated_docs"), table(spark, folder, "theme_map"), label_universe(spark, folder))


def stored_topic_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """The scores of ``eval_by_mapping_set`` for the stored probability export, which may have been edited by hand.

    Nothing is computed anew: a speech's topic is the one with its highest
    stored probability. Every declared record counts, repeated ids too. The
    evaluated records are written with their topic, theme and hit.
    """
    require_columns(table(spark, folder, "stored_probabilities"), ["id", "topic_id", "prob"], "stored_probabilities")
    top = F.max(F.struct("prob", (-F.col("topic_id")).alias("order")))["order"]
    dominant = stored_rows(spark, folder).filter(F.col("corpus") == EVAL_CORPUS).groupBy("id").agg((-top).cast("int").alias("topic_id"))
    mapping = table(spark, folder, "theme_map").select("topic_id", F.trim("declared_theme").alias("declared_theme"), F.lower(F.trim("confidence")).alias("confidence")).distinct()
    theme = mapping.filter(F.col("declared_theme") != NO_THEME).select("topic_id", F.col("declared_theme").alias("theme")).distinct()
    details = declared_subset(spark, folder).join(dominant, "id").join(F.broadcast(theme), "topic_id", "left")
    details = written(details.withColumn("hit", F.coalesce(F.array_contains("labels", F.col("theme")), F.lit(False))), "stored_evaluation")
    return scores_by_mapping_set(details.select("id", "labels", "topic_id"), mapping, label_universe(spark, folder))


def scores_by_mapping_set(joined: DataFrame, mapping: DataFrame, universe: DataFrame) -> DataFrame:
    """One row of scores per mapping set, over docs (labels, topic_id).

    Each theme row is expanded to the sets its confidence belongs to, so
    every metric is one aggregation grouped by mapping_set.
    """
    spark = joined.sparkSession
    sets = spark.createDataFrame([(n, c) for n, cs in MAPPING_SETS for c in cs], "mapping_set string, confidence string")
    set_names = spark.createDataFrame([(n,) for n, _ in MAPPING_SETS], "mapping_set string")
    every_set = F.explode(F.array(*[F.lit(n) for n, _ in MAPPING_SETS]))
    t = mapping.filter(F.col("declared_theme") != NO_THEME).select(
        "topic_id", F.col("declared_theme").alias("theme"), "confidence").join(sets, "confidence").drop("confidence")
    docs = joined.withColumn("mapping_set", every_set)
    docs = docs.join(F.broadcast(t), ["mapping_set", "topic_id"], "left")
    docs = docs.withColumn("hit", F.coalesce(F.array_contains("labels", F.col("theme")), F.lit(False)).cast("int"))
    head = docs.groupBy("mapping_set").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count("theme").alias("n_mapped"), F.avg("hit").alias("hit_rate_all"),
        F.avg(F.when(F.col("theme").isNotNull(), F.col("hit"))).alias("hit_rate_mapped"))
    per = label_counts(docs.filter(F.col("theme").isNotNull()), universe.withColumn("mapping_set", every_set))
    p, r, f = prf(F.col("tp"), F.col("fp"), F.col("fn"))
    per = per.select("mapping_set", "tp", "fp", "fn", p.alias("p"), r.alias("r"), f.alias("f"))
    agg = per.groupBy("mapping_set").agg(
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"),
        F.avg("p").alias("macro_precision"), F.avg("r").alias("macro_recall"), F.avg("f").alias("macro_f1"))
    mp_, mr_, mf_ = prf(F.col("tp"), F.col("fp"), F.col("fn"))
    agg = agg.select("mapping_set", mp_.alias("micro_precision"), mr_.alias("micro_recall"), mf_.alias("micro_f1"),
                     "macro_precision", "macro_recall", "macro_f1")
    row = set_names.join(head, "mapping_set", "left").join(agg, "mapping_set", "left")
    mapped_any = F.coalesce(F.col("n_mapped"), F.lit(0)) > 0
    metrics = ("hit_rate_all", "hit_rate_mapped", "micro_precision", "micro_recall", "micro_f1",
               "macro_precision", "macro_recall", "macro_f1")
    return row.select("mapping_set", F.coalesce("n_docs", F.lit(0)).alias("n_docs"), F.coalesce("n_mapped", F.lit(0)).alias("n_mapped"),
                      *[F.when(mapped_any, F.col(c)).alias(c) for c in metrics])


def distinct_id_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalized ids at each stage of the topic evaluation."""
    assigned = best_row_per_speech(spark, folder).filter(F.col("corpus") == EVAL_CORPUS).select("id")
    declared = declared_rows(spark, folder).select("id")
    joined = written(joined_docs(spark, folder).select("id", "topic_id"), "joined_ids")
    mapped = joined.join(F.broadcast(themes(spark, folder)), "topic_id")
    stages = [("assigned", assigned), ("declared", declared), ("joined", joined.select("id")), ("mapped", mapped.select("id"))]
    out = None
    for name, df in stages:
        part = df.agg(F.count_distinct("id").alias("n")).select(F.lit(name).alias("stage"), "n")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- coordinates


def geo_rows(spark: SparkSession, folder: str) -> DataFrame:
    recs = speech_rows(spark, folder)
    lat1, lon1 = G.to_double(F.col("latitude")), G.to_double(F.col("longitude"))
    lat2, lon2 = G.to_double(F.col("manual_latitude")), G.to_double(F.col("manual_longitude"))
    d = F.round(G.haversine_km(lat1, lon1, lat2, lon2), 6)
    return recs.select(F.trim(F.col("id")).alias("id"), "corpus", d.alias("distance_km"))


def geo_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Distance between machine and manual coordinates of every record, bucketed."""
    df = geo_rows(spark, folder)
    return df.select("id", "corpus", "distance_km", G.distance_bucket(F.col("distance_km")).alias("bucket"),
                     G.distance_match(F.col("distance_km")).alias("match"))


def geo_bucket_counts(spark: SparkSession, folder: str) -> DataFrame:
    return geo_validation(spark, folder).groupBy("corpus", "bucket").agg(F.count(F.lit(1)).alias("n"))


def _dbl(x: str) -> str:
    return f"(CASE WHEN isnan(TRY_CAST(trim({x}) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim({x}) AS DOUBLE) END)"


_HAV = (
    "round(2 * 6371.0088 * asin(sqrt(pow(sin(radians(la2 - la1) / 2), 2) + "
    "cos(radians(la1)) * cos(radians(la2)) * pow(sin(radians(lo2 - lo1) / 2), 2))), 6)"
)

GEO_VALIDATION_SQL = f"""
SELECT id, corpus, d AS distance_km,
  CASE WHEN d IS NULL THEN 'MISSING_COORDS' WHEN d <= 5 THEN '<= 5 km' WHEN d <= 10 THEN '<= 10 km'
       WHEN d <= 50 THEN '<= 50 km' WHEN d <= 100 THEN '<= 100 km' ELSE '> 100 km' END AS bucket,
  CASE WHEN d IS NULL THEN 'MISSING_COORDS' WHEN d <= 100 THEN 'MATCH' ELSE 'NO_MATCH' END AS match
FROM (SELECT trim(id) AS id, corpus, {_HAV} AS d FROM (
  SELECT id, corpus, {_dbl('latitude')} AS la1, {_dbl('longitude')} AS lo1,
         {_dbl('manual_latitude')} AS la2, {_dbl('manual_longitude')} AS lo2
  FROM speech_records WHERE {Q.not_header()}))
"""

GEO_BUCKET_COUNTS_SQL = f"SELECT corpus, bucket, count(*) AS n FROM ({GEO_VALIDATION_SQL}) GROUP BY ALL"
