"""Image jobs: file listing and dedupe, the vector manifest, text-prompt topic
vectors, image-topic scores and probabilities, top images per topic, and the
per-record image arrays of the master table.

Per-image work is row-local: the topic vectors of a corpus (one per topic,
bounded by the model) are joined to each image as one array. Numbering inside
a speech folder uses ``dense_position`` because one archive folder may hold
a large share of all files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlink.functions import vectors as V
from speechlink.functions.ids import norm_id
from speechlink.functions.lists import json_list
from speechlink.functions.paths import normalize_image_path as norm_path_expr
from speechlink.functions.paths import path_corpus, store_relative
from speechlink.operators.gates import GateError, require_columns
from speechlink.operators.ranking import dense_position, top_k
from speechlink.operators.vectors import mean_vectors
from speechlink.plans import sqltext as Q
from speechlink.plans.assignments import best_row_per_speech, speech_url
from speechlink.session import run_path, source_path
from speechlink.sources.manifest import update_manifest
from speechlink.sources.tables import speech_rows, table

IMAGE_EXTENSIONS = ["jpg", "jpeg", "png", "webp"]
MANIFEST_EXTENSIONS = ["jpg", "jpeg", "png", "webp", "gif"]
ENSEMBLE_PROMPTS = [0, 1, 2, 3, 4]
SINGLE_PROMPT = 5
SOFTMAX_SCALE = 100.0
FIRST_IMAGES = 8
CANDIDATES_PER_TOPIC = 300
TOP_IMAGES = 10
NORM_EPS = 1e-12


def extension(path: Column) -> Column:
    return F.lower(F.regexp_extract(path, r"\.([^./]+)$", 1))


# ---------------------------------------------------------------- files


def content_hashes(spark: SparkSession, folder: str) -> DataFrame:
    f = table(spark, folder, "image_files")
    return f.select("image_path", F.sha2(F.col("content"), 256).alias("content_sha256"), F.md5(F.col("image_path")).alias("path_md5"))


CONTENT_HASHES_SQL = "SELECT image_path, sha256(content) AS content_sha256, md5(image_path) AS path_md5 FROM image_files"


def image_file_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Image files per speech folder with an allowed extension, numbered by path (content not read)."""
    f = table(spark, folder, "image_files").select("speech_id", "image_path", "file_size")
    f = f.withColumn("ext", extension(F.col("image_path"))).filter(F.col("ext").isin(*IMAGE_EXTENSIONS))
    return dense_position(f, ["speech_id"], ["image_path"], "position").select("speech_id", "image_path", "ext", "file_size", "position")


IMAGE_FILE_LISTING_SQL = """
SELECT speech_id, image_path, ext, file_size,
       CAST(row_number() OVER (PARTITION BY speech_id ORDER BY image_path COLLATE "C") - 1 AS INTEGER) AS position
FROM (SELECT speech_id, image_path, file_size, lower(regexp_extract(image_path, '\\.([^./]+)$', 1)) AS ext FROM image_files)
WHERE ext IN ('jpg', 'jpeg', 'png', 'webp')
"""


def image_dedupe_renumber(spark: SparkSession, folder: str) -> DataFrame:
    """Drop files repeating an earlier file's bytes within a folder, renumber survivors from 0.

    The earliest file per (folder, content hash) is found with an
    aggregation (map-side combine), so even a hash shared by a third of all
    files is pre-reduced before the shuffle.
    """
    f = table(spark, folder, "image_files").select("speech_id", "image_path", "modified_at", F.sha2(F.col("content"), 256).alias("content_sha256"))
    first = f.groupBy("speech_id", "content_sha256").agg(F.min(F.struct("modified_at", "image_path")).alias("first"))
    kept = first.select("speech_id", "content_sha256", F.col("first.modified_at").alias("modified_at"), F.col("first.image_path").alias("image_path"))
    return dense_position(kept, ["speech_id"], ["modified_at", "image_path"], "new_index").select(
        "speech_id", "image_path", "content_sha256", "new_index")


def manifest_files(spark: SparkSession, folder: str) -> DataFrame:
    f = table(spark, folder, "image_files").select("speech_id", "image_path", "embedding")
    return f.filter(extension(F.col("image_path")).isin(*MANIFEST_EXTENSIONS) & F.col("embedding").isNotNull())


def image_manifest_update(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the manifest of the folder up to date with its image files."""
    return update_manifest(spark, manifest_files(spark, folder), source_path(spark, "image_manifest", folder))


# ---------------------------------------------------------------- topic vectors


def prompt_rows(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "prompt_vectors").dropDuplicates(["corpus", "topic_id", "prompt_no"])


def prompt_ensemble_of(prompts: DataFrame) -> DataFrame:
    unit = prompts.filter(F.col("prompt_no").isin(*ENSEMBLE_PROMPTS)).withColumn("unit", V.l2_normalize(F.col("embedding")))
    m = mean_vectors(unit, ["corpus", "topic_id"], "unit", "mean", "n_prompts")
    return m.select("corpus", "topic_id", F.col("n_prompts").cast("int"), V.l2_normalize(F.col("mean")).alias("embedding"))


def prompt_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """One unit text vector per topic: prompt vectors 0-4 normalized, averaged, normalized."""
    return prompt_ensemble_of(prompt_rows(spark, folder))


PROMPT_ENSEMBLE_SQL = f"SELECT corpus, topic_id, n_prompts, embedding FROM {Q.prompt_ensemble_rows()}"


def topic_vector_arrays(topics: DataFrame) -> DataFrame:
    """One row per corpus: topic ids (ascending) and their vectors in the same order."""
    grouped = topics.groupBy("corpus").agg(F.array_sort(F.collect_list(F.struct("topic_id", "embedding"))).alias("t"))
    return grouped.select("corpus", F.transform("t", lambda x: x["topic_id"]).alias("topic_ids"),
                          F.transform("t", lambda x: x["embedding"]).alias("topic_vecs"))


def readable_images(spark: SparkSession, folder: str) -> DataFrame:
    f = table(spark, folder, "image_files").select("speech_id", "image_path", "embedding")
    return f.filter(F.col("embedding").isNotNull()).withColumn("corpus", path_corpus(F.col("image_path")))


def image_prob_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per image: topic ids of its corpus and the softmax of scaled cosines (same order)."""
    imgs = readable_images(spark, folder)
    topics = topic_vector_arrays(prompt_ensemble(spark, folder))
    # one row per corpus holding its K topic vectors (bounded by the model): broadcast
    rows = imgs.join(F.broadcast(topics), "corpus")
    scores = V.let(V.l2_normalize(F.col("embedding")), lambda u: F.transform(
        "topic_vecs", lambda t: V.dot(u, t) * SOFTMAX_SCALE))  # topic vectors have unit length
    return rows.select("corpus", "speech_id", "image_path", "topic_ids", V.softmax(scores).alias("probs"))


def image_topic_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable image with a probability for every topic of its corpus; unreadable files are counted."""
    unreadable = table(spark, folder, "image_files").filter(F.col("embedding").isNull()).count()
    print(f"image_topic_probabilities: {unreadable} image files left out (no vector)")
    rows = image_prob_rows(spark, folder)
    return rows.select("speech_id", "image_path", "topic_ids", F.posexplode("probs").alias("pos", "probability")).select(
        "speech_id", "image_path", F.element_at("topic_ids", F.col("pos") + 1).alias("topic_id"), "probability")


IMAGE_TOPIC_PROBABILITIES_SQL = f"SELECT speech_id, image_path, topic_id, probability FROM {Q.image_probability_rows()}"


def image_best_of(rows: DataFrame, dim: DataFrame) -> DataFrame:
    idx = V.argmax_first(F.col("probs"))
    best = rows.select("corpus", "speech_id", "image_path", F.element_at("topic_ids", idx + 1).alias("topic_id"),
                       F.element_at("probs", idx + 1).alias("probability"))
    d = dim.dropDuplicates(["corpus", "topic_id"]).select("corpus", "topic_id", "topic_label", "topic_group")
    return best.join(F.broadcast(d), ["corpus", "topic_id"], "left").select(
        "corpus", "speech_id", store_relative(F.col("image_path")).alias("norm_path"), "topic_id", "probability", "topic_label", "topic_group")


def image_best_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Most probable topic of every image (ties to the smaller topic id) with its label and group."""
    return image_best_of(image_prob_rows(spark, folder), table(spark, folder, "topic_dim")).drop("corpus")


IMAGE_BEST_TOPIC_SQL = f"""
SELECT speech_id, regexp_replace(image_path, '^images/[^/]+/', '') AS norm_path, b.topic_id, probability, d.topic_label, d.topic_group
FROM (SELECT *, row_number() OVER (PARTITION BY image_path ORDER BY probability DESC, topic_id) AS rn
      FROM {Q.image_probability_rows()}) b
LEFT JOIN (SELECT DISTINCT corpus, topic_id, topic_label, topic_group FROM topic_dim) d
  ON d.corpus = b.corpus AND d.topic_id = b.topic_id
WHERE rn = 1
"""


# ---------------------------------------------------------------- assigned-topic scores and top images


def assigned_scores(spark: SparkSession, folder: str, imgs: DataFrame | None = None) -> DataFrame:
    """Image score against the single prompt vector of its speech's assigned topic.

    ``imgs`` (readable images with ``sid``) defaults to every readable image.
    """
    best = best_row_per_speech(spark, folder).filter(F.col("top_topic") >= 0).select(
        "corpus", F.col("id").alias("sid"), F.col("top_topic").alias("topic_id"), "top_prob")
    if imgs is None:
        imgs = readable_images(spark, folder).withColumn("sid", norm_id(F.col("speech_id")))
    single = prompt_rows(spark, folder).filter(F.col("prompt_no") == SINGLE_PROMPT).select(
        "corpus", "topic_id", V.l2_normalize(F.col("embedding")).alias("pvec"))
    # prompt vectors are fixed-size (one per topic): broadcast, never a shuffle on the topic key
    rows = imgs.join(best, ["corpus", "sid"]).join(F.broadcast(single), ["corpus", "topic_id"])
    unit = V.scale(F.col("embedding"), V.norm(F.col("embedding")) + NORM_EPS)
    extra = [c for c in imgs.columns if c not in ("corpus", "sid", "speech_id", "image_path", "embedding")]
    return rows.select("corpus", "sid", "speech_id", "image_path", F.col("topic_id").cast("int"), "top_prob",
                       V.dot(unit, F.col("pvec")).alias("score"), *extra)


def image_assigned_topic_score(spark: SparkSession, folder: str) -> DataFrame:
    return assigned_scores(spark, folder).select("speech_id", "image_path", "topic_id", "score")


IMAGE_ASSIGNED_TOPIC_SCORE_SQL = f"""
SELECT i.speech_id, i.image_path, CAST(b.top_topic AS INTEGER) AS topic_id,
       {Q.vdot("list_transform(CAST(i.embedding AS DOUBLE[]), lambda e: e / (" + Q.vnorm("i.embedding") + " + 1e-12))", Q.vunit("p.embedding"))} AS score
FROM (SELECT speech_id, image_path, embedding, split_part(image_path, '/', 2) AS corpus, {Q.norm_id("speech_id")} AS sid
      FROM image_files WHERE embedding IS NOT NULL) i
JOIN {Q.best_rows()} b ON b.corpus = i.corpus AND b.id = i.sid AND b.top_topic >= 0
JOIN (SELECT DISTINCT corpus, topic_id, embedding FROM prompt_vectors WHERE prompt_no = 5) p
  ON p.corpus = i.corpus AND p.topic_id = b.top_topic
"""


def topic_top_images(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best images per topic among the first images of its most probable speeches.

    The first 8 images of every speech are cut before any join (they do not
    depend on the topic), so a folder holding a large share of all files
    contributes 8 rows. All three rankings are row_number filters, which
    Spark pre-limits in every map task (first 8 per speech, first 300
    candidates per topic, then top 10).
    """
    imgs = readable_images(spark, folder).withColumn("sid", norm_id(F.col("speech_id")))
    first8 = top_k(imgs, ["corpus", "sid"], [F.col("image_path")], FIRST_IMAGES, "img_pos")
    scored = assigned_scores(spark, folder, first8)
    walk = [F.col("top_prob").desc_nulls_last(), F.col("sid"), F.col("img_pos")]
    cands = top_k(scored, ["corpus", "topic_id"], walk, CANDIDATES_PER_TOPIC, "walk_pos")
    top = top_k(cands, ["corpus", "topic_id"], [F.col("score").desc(), F.col("walk_pos")], TOP_IMAGES, "rank")
    return top.select("corpus", "topic_id", F.col("rank").cast("int"), "speech_id", "image_path", "score")


def image_topic_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Every scored image with its topic, score and speech link, and its rank among the topic's ten best, NULL beyond them."""
    urls = best_row_per_speech(spark, folder).select("corpus", F.col("id").alias("sid"), speech_url().alias("url"))
    ranks = topic_top_images(spark, folder).select("image_path", F.col("rank").alias("rank_in_topic"))
    scored = assigned_scores(spark, folder).join(urls, ["corpus", "sid"]).join(ranks, "image_path", "left")
    return scored.select("corpus", "speech_id", "image_path", "topic_id", "score", "rank_in_topic", "url")


# ---------------------------------------------------------------- references


def reference_rows(spark: SparkSession, folder: str) -> DataFrame:
    recs = speech_rows(spark, folder)
    refs = recs.select(norm_id(F.col("id")).alias("sid"), F.explode(json_list(F.col("stored_image_filepaths"))).alias("raw"))
    return refs.select(norm_path_expr(F.col("raw"), F.col("sid")).alias("norm_path")).filter(F.col("norm_path").isNotNull()).distinct()


def image_ref_alignment(spark: SparkSession, folder: str, sample: int = 20) -> DataFrame:
    """Referenced image paths against the image store; fails when none of them exists."""
    refs = reference_rows(spark, folder)
    files = table(spark, folder, "image_files").select(store_relative(F.col("image_path")).alias("norm_path")).distinct()
    aligned = refs.join(files.withColumn("exists", F.lit(True)), "norm_path", "left").select(
        "norm_path", F.substring_index("norm_path", "/", 1).alias("ref_id"), F.coalesce("exists", F.lit(False)).alias("exists"))
    # written once: the counts, the missing sample and the returned rows all read the same table
    path = run_path(spark, "image_ref_alignment")
    aligned.write.mode("error").parquet(path)
    out = spark.read.parquet(path)
    counts = out.agg(F.count_if("exists").alias("n_exists"), F.count_if(~F.col("exists")).alias("n_missing")).first()
    missing = [r[0] for r in out.filter(~F.col("exists")).orderBy("norm_path").limit(sample).collect()]
    print(f"image_ref_alignment: {counts['n_exists']} existing, {counts['n_missing']} missing; first missing: {missing}")
    if counts["n_exists"] == 0:
        raise GateError("no referenced image exists in the image store")
    return out


# ---------------------------------------------------------------- per-record image arrays

LIST_KEY = ["corpus", "sid", "stored_image_filepaths"]


def image_arrays_by_list(records: DataFrame, best: DataFrame) -> DataFrame:
    """Four arrays per distinct (corpus, sid, image list): topic, score, label, group per element.

    Elements are exploded with their position, looked up by (corpus, sid,
    normalized path), and collected back in position order; struct fields
    keep NULLs in place. The result is keyed by the list itself so repeated
    records share one computation and keep their own rows.
    """
    keys = records.filter("sid is not null").select(*LIST_KEY).distinct()
    elems = keys.select(*LIST_KEY, F.posexplode(json_list(F.col("stored_image_filepaths"))).alias("pos", "raw"))
    elems = elems.withColumn("norm_path", norm_path_expr(F.col("raw"), F.col("sid")))
    b = best.select("corpus", norm_id(F.col("speech_id")).alias("sid"), "norm_path", "topic_id", "probability", "topic_label", "topic_group")
    looked = elems.join(b, ["corpus", "sid", "norm_path"], "left")
    agg = looked.groupBy(*LIST_KEY).agg(F.array_sort(F.collect_list(F.struct(
        "pos", "topic_id", "probability", "topic_label", "topic_group"))).alias("el"))
    return agg.select(
        *LIST_KEY,
        F.transform("el", lambda e: e["topic_id"]).alias("image_topics"),
        F.transform("el", lambda e: e["probability"]).alias("image_scores"),
        F.transform("el", lambda e: e["topic_label"]).alias("image_labels"),
        F.transform("el", lambda e: e["topic_group"]).alias("image_groups"),
    )


# Join key of a record and its speech.
SPEECH_KEY = "_speech_key"
ARRAY_TYPES = {"image_topics": "array<int>", "image_scores": "array<double>", "image_labels": "array<string>",
               "image_groups": "array<string>"}


def speech_key() -> Column:
    """The normalized id of a record; without one, a value that no speech has and that differs from record to record, so they spread over all tasks."""
    return F.coalesce("sid", F.concat(F.lit("-"), F.xxhash64("url", "title", "full_text").cast("string")))


def attach_image_arrays(records: DataFrame, arrays: DataFrame) -> DataFrame:
    """Records (with corpus, ``SPEECH_KEY`` and stored_image_filepaths) with their four image arrays.

    The arrays of a speech's distinct image lists (a few at most, one per
    differing refetch) are grouped per (corpus, speech) and joined on that
    key; each record then picks the entry of its own list. Joining on the
    speech key, not the list text, lets this join share the partitioning of
    the record's other joins on the same key, so the wide record rows are
    shuffled once. Images of a record without an id have no topic.
    """
    per_speech = arrays.withColumn(SPEECH_KEY, F.col("sid")).groupBy("corpus", SPEECH_KEY).agg(
        F.collect_list(F.struct(F.col("stored_image_filepaths").alias("list"), *ARRAY_TYPES)).alias("_lists"))
    out = records.join(per_speech, ["corpus", SPEECH_KEY], "left")
    own = F.try_element_at(F.filter(F.coalesce(F.col("_lists"), F.array()),
                                    lambda e: e["list"].eqNullSafe(F.col("stored_image_filepaths"))), F.lit(1))
    for c, t in ARRAY_TYPES.items():
        unknown = F.when(F.col("sid").isNull(), F.transform(json_list(F.col("stored_image_filepaths")), lambda _: F.lit(None)).cast(t))
        out = out.withColumn(c, F.coalesce(own[c], unknown, F.array().cast(t)))
    return out.drop("_lists")


def image_topic_arrays(spark: SparkSession, folder: str) -> DataFrame:
    recs = speech_rows(spark, folder).withColumn("sid", norm_id(F.col("id")))
    best = image_best_of(image_prob_rows(spark, folder), table(spark, folder, "topic_dim"))
    keyed = recs.select("id", *LIST_KEY, speech_key().alias(SPEECH_KEY))
    out = attach_image_arrays(keyed, image_arrays_by_list(recs, best))
    return out.select("id", "corpus", "image_topics", "image_scores", "image_labels", "image_groups")


MASTER_REQUIRED = {
    "speech_records": ["id", "corpus", "title", "full_text", "stored_image_filepaths"],
    "topic_assignments": ["id", "corpus", "top_topic", "top_prob"],
    "topic_dim": ["corpus", "topic_id", "topic_label", "topic_group"],
}

MASTER_COLUMNS = ["id", "corpus", "sid", "topic", "prob", "topic_label", "topic_group",
                  "image_topics", "image_scores", "image_labels", "image_groups"]


def master_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every record (repeats kept, original columns kept) with topic, label, group and image arrays."""
    for name, cols in MASTER_REQUIRED.items():
        require_columns(table(spark, folder, name), cols, name)
    recs = speech_rows(spark, folder).withColumn("sid", norm_id(F.col("id")))
    best = best_row_per_speech(spark, folder).select("corpus", F.col("id").alias(SPEECH_KEY), "top_topic", "top_prob")
    dim = table(spark, folder, "topic_dim").dropDuplicates(["corpus", "topic_id"]).select(
        "corpus", F.col("topic_id").alias("topic"), "topic_label", "topic_group")
    m = recs.withColumn(SPEECH_KEY, speech_key()).join(best, ["corpus", SPEECH_KEY], "left")
    m = m.withColumn("topic", F.when(F.col("top_topic") >= 0, F.col("top_topic")))
    m = m.withColumn("prob", F.when(F.col("topic").isNotNull(), F.col("top_prob"))).drop("top_topic", "top_prob")
    m = m.join(F.broadcast(dim), ["corpus", "topic"], "left")
    ibest = image_best_of(image_prob_rows(spark, folder), table(spark, folder, "topic_dim"))
    return attach_image_arrays(m, image_arrays_by_list(recs, ibest)).drop(SPEECH_KEY)


def curated_master(spark: SparkSession, folder: str) -> DataFrame:
    """The master table, written partitioned by corpus; returns its main columns."""
    out = run_path(spark, "curated_master")
    master_table(spark, folder).write.mode("error").partitionBy("corpus").parquet(out)
    return spark.read.parquet(out).select(*MASTER_COLUMNS)
