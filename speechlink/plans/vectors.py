"""Document vectors, topic centroids and the full speech-by-topic probability table.

Pipeline: text-window vectors -> document vector (mean) -> unit vector ->
topic centroids -> per-speech cosine row -> probability row that keeps the
model's fixed top-topic probability -> long (speech, topic) table.

All per-speech work is row-local: the centroids of a corpus (one row per
topic, bounded by the topic count of the model) are joined to every speech
as one array, and the probability row is computed in-row with higher-order
functions. The only shuffles are the vector means and that small join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from speechlink.functions import vectors as V
from speechlink.functions.ids import norm_id
from speechlink.functions.text import clean_flat, preview
from speechlink.operators.gates import GateError
from speechlink.operators.ranking import first_per_group, top_k
from speechlink.operators.vectors import mean_vectors
from speechlink.plans import sqltext as Q
from speechlink.plans.assignments import TOPIC_COUNTS, best_row_per_speech, forced_rows
from speechlink.session import run_path
from speechlink.sources.tables import TABLE_ORDER, speech_rows, table

TAU_BASE = 1.7
TAU_STEPS = 12
TAU_FALLBACK = 1e6
FEASIBLE_EPS = 1e-12
DOMINANCE_EPS = 1e-9
SUM_TOLERANCE = 1e-6


def topic_count_column(counts: dict[str, int] = TOPIC_COUNTS) -> Column:
    expr = F.lit(None).cast("int")
    for corpus, k in counts.items():
        expr = F.when(F.col("corpus") == corpus, F.lit(k)).otherwise(expr)
    return expr


# ---------------------------------------------------------------- document vectors


def pool_chunk_vectors(chunks: DataFrame) -> DataFrame:
    """Mean of a speech's window vectors, or of its first-characters vectors when it has no window.

    Means are taken per (id, kind) with map-side combine; each id then has
    at most two rows, of which the window row wins.
    """
    kinds = chunks.withColumn("fallback", F.col("chunk_no").isNull())
    means = mean_vectors(kinds, ["id", "fallback"], "embedding", "embedding", "n_chunks")
    return first_per_group(means, ["id"], [F.col("fallback").asc()]).select(
        "id", F.col("n_chunks").cast("int"), "fallback", "embedding")


def doc_vectors_pool(spark: SparkSession, folder: str) -> DataFrame:
    return pool_chunk_vectors(table(spark, folder, "chunk_vectors"))


DOC_VECTORS_POOL_SQL = f"""
SELECT id, n_chunks, fallback, embedding FROM {Q.vmean(
    "(SELECT c.id, NOT h.has_windows AS fallback, c.embedding FROM chunk_vectors c "
    "JOIN (SELECT id, bool_or(chunk_no IS NOT NULL) AS has_windows FROM chunk_vectors GROUP BY id) h ON h.id = c.id "
    "WHERE (c.chunk_no IS NOT NULL) = h.has_windows)",
    "id, fallback", "embedding", "n_chunks")}
"""


def unit_doc_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return doc_vectors_pool(spark, folder).select("id", V.l2_normalize(F.col("embedding")).alias("unit"))


# ---------------------------------------------------------------- centroids


def forced_with_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Speeches with a topic (-1 forced to 0), clipped probability and unit vector."""
    forced = forced_rows(best_row_per_speech(spark, folder)).filter(F.col("forced_topic").isNotNull())
    return forced.join(unit_doc_vectors(spark, folder), "id")


def centroids_of(docs: DataFrame, topic_col: str = "forced_topic") -> DataFrame:
    """Unit centroid per (corpus, topic): normalized mean of member unit vectors."""
    m = mean_vectors(docs, ["corpus", topic_col], "unit", "mean", "n_docs")
    return m.select("corpus", F.col(topic_col).alias("topic_id"), "n_docs", V.l2_normalize(F.col("mean")).alias("centroid"))


def check_complete(cents: DataFrame, counts: dict[str, int] = TOPIC_COUNTS) -> None:
    """Fail when a topic 0..K-1 of a corpus has no document."""
    spark = cents.sparkSession
    expected = spark.createDataFrame([(c, t) for c, k in counts.items() for t in range(k)], "corpus string, topic_id int")
    present = cents.select("corpus", "topic_id")
    missing = expected.join(present, ["corpus", "topic_id"], "left_anti").orderBy("corpus", "topic_id").collect()
    if missing:
        raise GateError(f"topics without any document: {[tuple(r) for r in missing]}")


def topic_centroids(spark: SparkSession, folder: str, counts: dict[str, int] = TOPIC_COUNTS) -> DataFrame:
    """One unit centroid per topic, outliers counted in topic 0; fails on an empty topic."""
    docs = forced_with_vectors(spark, folder)
    m = mean_vectors(docs, ["corpus", "forced_topic"], "unit", "mean", "n_docs", (F.count_if("moved").alias("n_moved"),))
    # one row per topic, written once: the completeness check, the moved count and the result read it
    path = run_path(spark, "topic_centroids")
    m.select("corpus", F.col("forced_topic").cast("int").alias("topic_id"), "n_docs", "n_moved",
             V.l2_normalize(F.col("mean")).alias("centroid")).write.mode("error").parquet(path)
    cents = spark.read.parquet(path)
    check_complete(cents, counts)
    moved = {r["corpus"]: r["n"] for r in cents.groupBy("corpus").agg(F.sum("n_moved").alias("n")).collect()}
    print(f"topic_centroids: outliers moved to topic 0 per corpus {moved}")
    return cents.select("corpus", "topic_id", "n_docs", "centroid")


def centroid_arrays(cents: DataFrame, counts: dict[str, int] = TOPIC_COUNTS) -> DataFrame:
    """One row per corpus: its K centroids ordered by topic id.

    K is the model's topic count; a topic without any document gets a zero
    vector (cosine 0), so positions always equal topic ids. The grouped rows
    are K per corpus, bounded by the model, not by the data.
    """
    by_corpus = cents.groupBy("corpus").agg(
        F.map_from_entries(F.collect_list(F.struct("topic_id", "centroid"))).alias("cmap"),
        F.max(F.size("centroid")).alias("d"),
    ).withColumn("k", topic_count_column(counts)).filter(F.col("k").isNotNull())
    zeros = F.array_repeat(F.lit(0.0), F.col("d"))
    return by_corpus.select(
        "corpus", "k",
        F.transform(F.sequence(F.lit(0), F.col("k") - 1), lambda t: F.coalesce(F.try_element_at(F.col("cmap"), t), zeros)).alias("centroids"),
    )


# ---------------------------------------------------------------- probability rows


def spread_probabilities(s: Column, j: Column, p: Column, k: Column) -> Column:
    """struct<tau, probs>: a distribution with probs[j] = p, shaped by the scores s.

    For tau = 1.7^0 .. 1.7^11 the softmax of s/tau has topic j removed, the
    rest rescaled to 1 - p (uniform when its mass is ~0) and j set to p; the
    first tau where every other topic stays below p - 1e-9 is taken, else
    tau = 1e6. When p <= 1/K the other topics share 1 - p evenly (tau NULL).

    The ladder is built in stages so that every intermediate (exponentials,
    totals, remaining mass) is bound once to a lambda variable: each
    candidate costs O(K), not O(K^2).
    """
    return V.let(F.array_max(s), lambda m: _ladder(s, j, p, k, m))


def _ladder(s: Column, j: Column, p: Column, k: Column, m: Column) -> Column:
    even = (F.lit(1.0) - p) / F.greatest(k - 1, F.lit(1))
    taus = F.concat(F.transform(F.sequence(F.lit(0), F.lit(TAU_STEPS - 1)), lambda i: F.pow(F.lit(TAU_BASE), i)),
                    F.array(F.lit(TAU_FALLBACK)))
    exps = F.transform(taus, lambda t: F.struct(t.alias("tau"), F.transform(s, lambda x: F.exp((x - m) / t)).alias("e")))
    sums = F.transform(exps, lambda c: F.struct(
        c["tau"].alias("tau"), c["e"].alias("e"),
        V.array_sum(c["e"]).alias("total"),
        F.aggregate(F.filter(c["e"], lambda x, i: i != j), F.lit(0.0), lambda a, x: a + x).alias("other")))
    cands = F.transform(sums, lambda c: F.struct(
        c["tau"].alias("tau"),
        F.transform(c["e"], lambda x, i: F.when(i == j, p)
                    .when(c["other"] / c["total"] <= FEASIBLE_EPS, even)
                    .otherwise(x / c["other"] * (F.lit(1.0) - p))).alias("probs")))
    dominant = F.filter(F.slice(cands, 1, TAU_STEPS),
                        lambda c: F.forall(F.filter(c["probs"], lambda x, i: i != j), lambda x: x < p - DOMINANCE_EPS))
    chosen = F.coalesce(F.try_element_at(dominant, F.lit(1)), F.element_at(cands, TAU_STEPS + 1))
    infeasible = F.struct(F.lit(None).cast("double").alias("tau"),
                          F.transform(s, lambda x, i: F.when(i == j, p).otherwise(even)).alias("probs"))
    return F.when(p <= F.lit(1.0) / k + FEASIBLE_EPS, infeasible).otherwise(chosen)


def doc_topic_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per speech with its probability row over the topics of its corpus.

    Columns: corpus, id, forced_topic, forced_prob, moved, k, infeasible, tau, probs.
    """
    docs = forced_with_vectors(spark, folder)
    cents = centroid_arrays(centroids_of(docs))
    docs = docs.filter(F.col("forced_prob").isNotNull())
    # one row per corpus with its K centroids (bounded by the model): broadcast, so speeches are
    # never shuffled on the 4-value corpus key
    rows = docs.join(F.broadcast(cents), "corpus").filter((F.col("forced_topic") >= 0) & (F.col("forced_topic") < F.col("k")))
    scores = V.let(F.col("unit"), lambda u: F.transform("centroids", lambda c: V.dot(u, c)))
    spread = V.let(scores, lambda s: spread_probabilities(s, F.col("forced_topic"), F.col("forced_prob"), F.col("k")))
    rows = rows.withColumn("spread", spread)
    return rows.select(
        "corpus", "id", "forced_topic", "forced_prob", "moved", "k",
        (F.col("forced_prob") <= F.lit(1.0) / F.col("k") + FEASIBLE_EPS).alias("infeasible"),
        F.col("spread.tau").alias("tau"), F.col("spread.probs").alias("probs"),
    )


def explode_probs(rows: DataFrame) -> DataFrame:
    return rows.select("corpus", "id", F.posexplode("probs").alias("topic_id", "probability"), "tau").select(
        "corpus", "id", F.col("topic_id").cast("int"), "probability", "tau")


def doc_topic_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Long (speech, topic) probability table, written with its infeasible-speech side table.

    The row-sum check is an observed metric of the write itself, so the
    table is computed once; the job fails when a row sum is off by > 1e-6.
    """
    rows = doc_topic_rows(spark, folder).withColumn("_sum_err", F.abs(V.array_sum(F.col("probs")) - 1.0))
    obs = Observation("row_sums")
    rows = rows.observe(obs, F.coalesce(F.max("_sum_err"), F.lit(0.0)).alias("max_sum_err"))
    base = run_path(spark, "doc_topic")
    rows.drop("_sum_err").write.parquet(f"{base}/rows")
    err = obs.get["max_sum_err"]
    if not err <= SUM_TOLERANCE:  # NaN fails too
        raise GateError(f"probability rows do not sum to 1 (max error {err})")
    written = spark.read.parquet(f"{base}/rows")
    written.filter("infeasible").select("corpus", "id", "forced_topic", "forced_prob", "k").write.parquet(f"{base}/infeasible")
    return explode_probs(written)


def dominant_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Each speech's most probable topic in its probability row, ties to the smaller topic."""
    return dominant_of(doc_topic_rows(spark, folder))


def dominant_of(rows: DataFrame) -> DataFrame:
    idx = V.argmax_first(F.col("probs"))
    return rows.select("corpus", "id", idx.alias("topic_id"), F.element_at("probs", idx + 1).alias("probability"))


def prob_matrix_qa(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus: fixed-probability error, row-sum error, non-dominant and infeasible speeches."""
    rows = doc_topic_rows(spark, folder)
    assigned = F.element_at("probs", F.col("forced_topic") + 1)
    others_reach = F.exists(F.filter("probs", lambda x, i: i != F.col("forced_topic")), lambda x: x >= assigned)
    out = rows.groupBy("corpus").agg(
        F.max(F.abs(assigned - F.col("forced_prob"))).alias("max_fixed_err"),
        F.max(F.abs(V.array_sum(F.col("probs")) - 1.0)).alias("max_sum_err"),
        F.count_if(others_reach).alias("n_not_dominant"),
        F.count_if("infeasible").alias("n_infeasible"),
    )
    # one row per corpus, written once: the row-sum gate and the result read the same table
    path = run_path(spark, "prob_matrix_qa")
    out.write.mode("error").parquet(path)
    out = spark.read.parquet(path)
    worst = out.agg(F.max("max_sum_err")).first()[0]
    if worst is not None and not worst <= SUM_TOLERANCE:  # NaN fails too
        raise GateError(f"probability rows do not sum to 1 (max error {worst})")
    return out


def curated_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """How often the forced top topic differs from the dominant topic of the probability row."""
    rows = doc_topic_rows(spark, folder)
    dom = V.argmax_first(F.col("probs"))
    return rows.filter(F.col("id").isNotNull()).groupBy("corpus").agg(
        F.count(F.lit(1)).alias("n_compared"), F.count_if(dom != F.col("forced_topic")).alias("n_mismatch"))


# ---------------------------------------------------------------- representatives

PREVIEW_CHARS = 600
# Cosines equal to 12 decimals count as ties (they differ only by summation order), so the id decides.
SIMILARITY_DIGITS = 12


def topic_representatives(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Three speeches per topic nearest to its centroid, with a text preview."""
    docs = forced_with_vectors(spark, folder)
    cents = centroids_of(docs)
    members = docs.filter(~F.col("moved") & (F.col("forced_topic") >= 0)).withColumnRenamed("forced_topic", "topic_id")
    # one centroid per topic of the model: broadcast, so a large topic never fills one task
    scored = members.join(F.broadcast(cents.select("corpus", "topic_id", "centroid")), ["corpus", "topic_id"]).withColumn(
        "similarity", V.dot(F.col("unit"), F.col("centroid")))
    reps = top_k(scored.select("corpus", "topic_id", "id", "similarity"), ["corpus", "topic_id"],
                 [F.round("similarity", SIMILARITY_DIGITS).desc(), F.col("id")], k)
    texts = speech_rows(spark, folder, with_ordinal=True).select(
        "corpus", norm_id(F.col("id")).alias("id"), TABLE_ORDER, "full_text")
    texts = texts.join(reps.select("corpus", "id").distinct(), ["corpus", "id"], "left_semi")
    first = texts.groupBy("corpus", "id").agg(F.min_by("full_text", TABLE_ORDER).alias("full_text"),
                                              F.count(F.lit(1)).alias("_n"))
    out = reps.join(first, ["corpus", "id"], "left")
    return out.select("corpus", "topic_id", F.col("rank").cast("int"), "id", "similarity",
                      F.when(F.col("_n").isNotNull(), preview(clean_flat(F.col("full_text")), PREVIEW_CHARS)).alias("preview"))
