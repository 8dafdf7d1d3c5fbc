"""Topic-model output: one row per speech, outliers, sizes, top speeches, gates.

``best_rows`` is the reduction every other topic job starts from: one row
per (corpus, normalized id), highest probability first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speechlink.functions.geo import to_double
from speechlink.functions.ids import norm_id
from speechlink.operators.gates import GateError
from speechlink.operators.ranking import first_per_group, nan_to_null, top_k
from speechlink.plans import sqltext as Q
from speechlink.sources.tables import assignment_rows, speech_rows, table, written

# Topics per corpus in the topic model (ids 0..K-1; -1 is the outlier topic).
TOPIC_COUNTS = {"s1_en": 24, "s1_ru": 24, "s2_en": 12, "s2_ru": 12}

# Speech URL of an id, per corpus, used when an assignment carries no URL.
URL_TEMPLATES = {
    "s1_en": "https://www.state-portal.example/events/office/news/{id}",
    "s1_ru": "https://ru.www.state-portal.example/events/office/news/{id}",
    "s2_en": "https://news.foreign-office.example/en/press/statements/{id}/",
    "s2_ru": "https://news.foreign-office.example/ru/press/statements/{id}/",
}


def best_rows_of(assignments: DataFrame) -> DataFrame:
    """One row per (corpus, normalized id): highest top_prob (NaN and NULL lowest), then smaller topic."""
    df = assignments.select(
        "corpus", norm_id(F.col("id")).alias("id"), "top_topic", nan_to_null(F.col("top_prob")).alias("top_prob"),
        "topic_keywords", "url",
    ).filter(F.col("id").isNotNull())
    return first_per_group(df, ["corpus", "id"], [F.col("top_prob").desc_nulls_last(), F.col("top_topic").asc_nulls_last()])


def best_row_per_speech(spark: SparkSession, folder: str) -> DataFrame:
    return best_rows_of(assignment_rows(spark, folder))


BEST_ROW_PER_SPEECH_SQL = f"SELECT * FROM {Q.best_rows()}"


def forced_rows(best: DataFrame) -> DataFrame:
    """Outliers forced into topic 0, probability clipped to [0, 1]."""
    return best.select(
        "corpus", "id",
        F.when(F.col("top_topic") == -1, F.lit(0)).otherwise(F.col("top_topic")).alias("forced_topic"),
        F.when(F.col("top_prob").isNotNull(), F.least(F.greatest(F.col("top_prob"), F.lit(0.0)), F.lit(1.0))).alias("forced_prob"),
        F.coalesce(F.col("top_topic") == -1, F.lit(False)).alias("moved"),
    )


def outlier_to_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Outlier speeches forced into topic 0; the moved count per corpus is logged."""
    out = forced_rows(best_row_per_speech(spark, folder))
    moved = {r["corpus"]: r["n"] for r in out.groupBy("corpus").agg(F.count_if("moved").alias("n")).collect()}
    print(f"outlier_to_zero: moved outliers per corpus {moved}")
    return out


OUTLIER_TO_ZERO_SQL = f"""
SELECT corpus, id, CASE WHEN top_topic = -1 THEN 0 ELSE top_topic END AS forced_topic,
       CASE WHEN top_prob IS NOT NULL THEN least(greatest(top_prob, 0.0), 1.0) END AS forced_prob, coalesce(top_topic = -1, false) AS moved
FROM {Q.best_rows()}
"""


def keep_mapped_topic(spark: SparkSession, folder: str) -> DataFrame:
    best = best_row_per_speech(spark, folder)
    topic = F.when(F.col("top_topic") >= 0, F.col("top_topic"))
    return best.select("corpus", "id", topic.alias("topic"), F.when(topic.isNotNull(), F.col("top_prob")).alias("prob"))


KEEP_MAPPED_TOPIC_SQL = f"""
SELECT corpus, id, CASE WHEN top_topic >= 0 THEN top_topic END AS topic,
       CASE WHEN top_topic >= 0 THEN top_prob END AS prob FROM {Q.best_rows()}
"""


def speech_url() -> Column:
    """The trimmed ``url`` of a row, or if that is blank the pattern of its ``corpus`` with its ``id``."""
    template = F.lit(None).cast("string")
    for corpus, t in URL_TEMPLATES.items():
        before, after = t.split("{id}")
        template = F.when(F.col("corpus") == corpus, F.concat(F.lit(before), F.col("id"), F.lit(after))).otherwise(template)
    own = F.trim(F.col("url"))
    return F.when(own != "", own).when(F.col("id").isNotNull(), template)


def url_or_template(spark: SparkSession, folder: str) -> DataFrame:
    df = assignment_rows(spark, folder).select(norm_id(F.col("id")).alias("id"), "corpus", "url")
    return df.select("id", "corpus", speech_url().alias("url_out"))


def _template_sql() -> str:
    cases = " ".join(
        f"WHEN corpus = '{c}' THEN '{t.split('{id}')[0]}' || nid || '{t.split('{id}')[1]}'" for c, t in URL_TEMPLATES.items()
    )
    return f"CASE {cases} END"


URL_OR_TEMPLATE_SQL = f"""
SELECT nid AS id, corpus,
       CASE WHEN trim(url) <> '' THEN trim(url) WHEN nid IS NOT NULL THEN {_template_sql()} END AS url_out
FROM (SELECT {Q.norm_id('id')} AS nid, corpus, url FROM topic_assignments WHERE {Q.not_header_ta()})
"""


def topic_sizes_of(best: DataFrame) -> DataFrame:
    sizes = best.filter(F.col("top_topic") >= 0).groupBy("corpus", F.col("top_topic").alias("topic_id")).agg(
        F.count(F.lit(1)).alias("n_speeches"))
    w = Window.partitionBy("corpus").orderBy(F.col("n_speeches").desc(), "topic_id")
    return sizes.withColumn("size_rank", F.row_number().over(w).cast("int"))


def topic_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Speeches per topic and corpus (outliers excluded), ranked by size.

    The window runs over the aggregated sizes: one row per topic.
    """
    return topic_sizes_of(best_row_per_speech(spark, folder))


TOPIC_SIZES_SQL = f"""
SELECT corpus, topic_id, n_speeches,
       CAST(row_number() OVER (PARTITION BY corpus ORDER BY n_speeches DESC, topic_id) AS INTEGER) AS size_rank
FROM (SELECT corpus, top_topic AS topic_id, count(*) AS n_speeches FROM {Q.best_rows()} WHERE top_topic >= 0 GROUP BY ALL)
"""


def topic_top_docs_of(best: DataFrame, k: int = 6) -> DataFrame:
    df = best.filter((F.col("top_topic") >= 0) & F.col("top_prob").isNotNull()).select(
        "corpus", F.col("top_topic").alias("topic_id"), "id", "top_prob")
    ranked = top_k(df, ["corpus", "topic_id"], [F.col("top_prob").desc(), F.col("id")], k)
    return ranked.select("corpus", "topic_id", F.col("rank").cast("int"), "id", "top_prob")


def topic_top_docs(spark: SparkSession, folder: str) -> DataFrame:
    return topic_top_docs_of(best_row_per_speech(spark, folder))


TOPIC_TOP_DOCS_SQL = f"""
SELECT corpus, topic_id, rank, id, top_prob FROM (
  SELECT corpus, top_topic AS topic_id, id, top_prob,
         CAST(row_number() OVER (PARTITION BY corpus, top_topic ORDER BY top_prob DESC, id) AS INTEGER) AS rank
  FROM {Q.best_rows()} WHERE top_topic >= 0 AND top_prob IS NOT NULL) WHERE rank <= 6
"""


def topic_keyword_text(best: DataFrame) -> DataFrame:
    """Keywords text of each topic: its most frequent topic_keywords value, ties to the smaller text."""
    counts = best.filter(F.col("top_topic") >= 0).groupBy("corpus", F.col("top_topic").alias("topic_id"), "topic_keywords").agg(
        F.count(F.lit(1)).alias("_n"))
    return first_per_group(counts, ["corpus", "topic_id"], [F.col("_n").desc(), F.col("topic_keywords")]).select(
        "corpus", "topic_id", F.col("topic_keywords").alias("keywords"))


def label_template(spark: SparkSession, folder: str) -> DataFrame:
    """Topics with empty label and group columns, for hand curation."""
    best = best_row_per_speech(spark, folder)
    return topic_sizes_of(best).join(topic_keyword_text(best), ["corpus", "topic_id"], "left").select(
        "corpus", "topic_id", "keywords", "n_speeches", F.lit("").alias("topic_label"), F.lit("").alias("topic_group"))


LABEL_TEMPLATE_SQL = f"""
WITH b AS {Q.best_rows()},
s AS (SELECT corpus, top_topic AS topic_id, count(*) AS n_speeches FROM b WHERE top_topic >= 0 GROUP BY ALL),
k AS (SELECT corpus, topic_id, keywords FROM (
        SELECT corpus, top_topic AS topic_id, topic_keywords AS keywords,
               row_number() OVER (PARTITION BY corpus, top_topic ORDER BY count(*) DESC, topic_keywords) AS rn
        FROM b WHERE top_topic >= 0 GROUP BY corpus, top_topic, topic_keywords) WHERE rn = 1)
SELECT s.corpus, s.topic_id, k.keywords, s.n_speeches, '' AS topic_label, '' AS topic_group
FROM s LEFT JOIN k USING (corpus, topic_id)
"""

# ---------------------------------------------------------------- gates

REQUIRED = {
    "speech_records": ["id", "corpus", "title", "full_text", "stored_image_filepaths"],
    "topic_assignments": ["id", "top_topic", "top_prob"],
    "topic_dim": ["corpus", "topic_id", "topic_label", "topic_group"],
}


def required_columns_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Presence of each required input column (names trimmed, id in any case); fails listing what is missing."""
    rows = []
    for name, cols in REQUIRED.items():
        df = table(spark, folder, name)
        for c in cols:
            if c == "id":
                present = any(x.strip() in ("id", "ID", "Id") for x in df.columns)
            else:
                present = any(x.strip() == c for x in df.columns)
            rows.append((name, c, present))
    missing = [(t, c) for t, c, ok in rows if not ok]
    if missing:
        raise GateError(f"missing required columns: {missing}")
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def gate_unique_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized ids occurring more than once per corpus in speech and topic inputs (empty = pass)."""
    parts = [
        speech_rows(spark, folder).select(F.lit("speech_records").alias("table_name"), "corpus", norm_id(F.col("id")).alias("id")),
        assignment_rows(spark, folder).select(F.lit("topic_assignments").alias("table_name"), "corpus", norm_id(F.col("id")).alias("id")),
    ]
    df = parts[0].unionByName(parts[1]).filter(F.col("id").isNotNull())
    return df.groupBy("table_name", "corpus", "id").agg(F.count(F.lit(1)).alias("n")).filter("n >= 2")


GATE_UNIQUE_IDS_SQL = f"""
SELECT table_name, corpus, id, count(*) AS n FROM (
  SELECT 'speech_records' AS table_name, corpus, {Q.norm_id('id')} AS id FROM speech_records WHERE {Q.not_header()}
  UNION ALL
  SELECT 'topic_assignments', corpus, {Q.norm_id('id')} FROM topic_assignments WHERE {Q.not_header_ta()})
WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""


def gate_topic_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Forced topics with no (corpus, topic_id) in the topic dictionary, with their speech counts."""
    forced = forced_rows(best_row_per_speech(spark, folder))
    dim = table(spark, folder, "topic_dim").select("corpus", F.col("topic_id").alias("forced_topic")).distinct()
    bad = forced.join(F.broadcast(dim), ["corpus", "forced_topic"], "left_anti")
    return bad.groupBy("corpus", F.col("forced_topic").alias("topic_id")).agg(F.count(F.lit(1)).alias("n"))


GATE_TOPIC_DOMAIN_SQL = f"""
SELECT corpus, forced_topic AS topic_id, count(*) AS n FROM (
  SELECT corpus, CASE WHEN top_topic = -1 THEN 0 ELSE top_topic END AS forced_topic FROM {Q.best_rows()}) f
WHERE NOT EXISTS (SELECT 1 FROM topic_dim d WHERE d.corpus = f.corpus AND d.topic_id = f.forced_topic)
GROUP BY ALL
"""


def dim_completeness(spark: SparkSession, folder: str, mapped_corpus: str = "s1_en") -> DataFrame:
    """Dictionary rows with a label but no group, and mapped topics the dictionary lacks."""
    dim = table(spark, folder, "topic_dim")
    no_group = dim.filter(F.col("topic_label").isNotNull() & (F.col("topic_group").isNull() | (F.trim("topic_group") == ""))).select(
        F.lit("no_group").alias("kind"), "corpus", "topic_id")
    theme = table(spark, folder, "theme_map").select("topic_id")
    known = dim.filter(F.col("corpus") == mapped_corpus).select("topic_id")
    not_in_dim = theme.join(known, "topic_id", "left_anti").select(F.lit("not_in_dim").alias("kind"), F.lit(mapped_corpus).alias("corpus"), "topic_id")
    return no_group.unionByName(not_in_dim).distinct()


DIM_COMPLETENESS_SQL = """
SELECT DISTINCT 'no_group' AS kind, corpus, topic_id FROM topic_dim
WHERE topic_label IS NOT NULL AND (topic_group IS NULL OR trim(topic_group) = '')
UNION
SELECT DISTINCT 'not_in_dim', 's1_en', topic_id FROM theme_map t
WHERE NOT EXISTS (SELECT 1 FROM topic_dim d WHERE d.corpus = 's1_en' AND d.topic_id = t.topic_id)
"""


def assert_unique(df: DataFrame, keys: list[str], side: str) -> None:
    """Raise naming the first repeated key (in key order); only repeated keys are sorted."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").orderBy(*keys).limit(1).collect()
    if dup:
        raise GateError(f"{side}: key {dup[0].asDict()} occurs more than once; a one-to-one join needs unique keys")


def one_to_one_join(spark: SparkSession, folder: str) -> DataFrame:
    """Top topics joined to speech texts by normalized id after proving both sides unique per corpus."""
    left = assignment_rows(spark, folder).select("corpus", norm_id(F.col("id")).alias("id"), "top_topic")
    right = speech_rows(spark, folder).select("corpus", norm_id(F.col("id")).alias("id"), "title", "full_text")
    assert_unique(left.filter(F.col("id").isNotNull()), ["corpus", "id"], "topic_assignments")
    assert_unique(right.filter(F.col("id").isNotNull()), ["corpus", "id"], "speech_records")
    return left.join(right, ["corpus", "id"], "left").select("corpus", "id", "top_topic", "title", "full_text")


# ---------------------------------------------------------------- stored probabilities and trends


def stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows of the stored probability export: (corpus, id, topic_id, prob) with a normalized id and a finite number."""
    rows = table(spark, folder, "stored_probabilities").select("corpus", norm_id(F.col("id")).alias("id"), "topic_id", to_double(F.col("prob")).alias("prob"))
    return rows.filter(F.col("id").isNotNull() & F.col("topic_id").isNotNull() & (F.abs("prob") < float("inf")))


def speech_top_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Every speech's model topic next to the highest stored probability of its row, which may belong to another topic."""
    per_topic = stored_rows(spark, folder).groupBy("corpus", "id", "topic_id").agg(F.max("prob").alias("prob"))
    row = per_topic.groupBy("corpus", "id").agg(
        F.max(F.struct("prob", (-F.col("topic_id")).alias("rank"))).alias("top"),
        F.map_from_entries(F.collect_list(F.struct("topic_id", "prob"))).alias("by_topic"))  # one entry per topic of the corpus
    best = best_row_per_speech(spark, folder).drop("top_prob").join(row, ["corpus", "id"], "left")
    return best.select("corpus", "id", "top_topic", F.col("top.prob").alias("top_prob"), (-F.col("top.rank")).cast("int").alias("top_prob_topic"),
                       F.try_element_at("by_topic", F.col("top_topic")).alias("assigned_prob"), "topic_keywords", speech_url().alias("url"))


def speech_years(spark: SparkSession, folder: str) -> DataFrame:
    """(corpus, id, year) of every speech with a year of four digits; of several years the first."""
    year = F.trim("year")
    rows = speech_rows(spark, folder).select("corpus", norm_id(F.col("id")).alias("id"), F.when(year.rlike(r"^[0-9]{4}\z"), year).try_cast("int").alias("year"))
    return rows.filter("id is not null and year is not null").groupBy("corpus", "id").agg(F.min("year").alias("year"))


def topic_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Speeches and share of speeches per corpus, topic and year, with the change since the previous year."""
    speeches = best_row_per_speech(spark, folder).filter("top_topic >= 0").join(speech_years(spark, folder), ["corpus", "id"])
    counts = written(speeches.groupBy("corpus", F.col("top_topic").alias("topic_id"), "year").agg(F.count(F.lit(1)).alias("n")), "topic_years")
    totals = counts.groupBy("corpus", "year").agg(F.sum("n").alias("total"))
    grid = counts.select("corpus", "topic_id").distinct().join(totals, "corpus").join(counts, ["corpus", "topic_id", "year"], "left")
    grid = grid.withColumn("n_speeches", F.coalesce("n", F.lit(0))).withColumn("share", F.col("n_speeches") / F.col("total"))
    labels = table(spark, folder, "topic_dim").select("corpus", "topic_id", "topic_label").dropDuplicates(["corpus", "topic_id"])
    change = F.col("share") - F.lag("share").over(Window.partitionBy("corpus", "topic_id").orderBy("year"))
    return grid.withColumn("change", change).join(F.broadcast(labels), ["corpus", "topic_id"], "left").select(
        "corpus", "topic_id", "topic_label", "year", "n_speeches", "share", "change")
