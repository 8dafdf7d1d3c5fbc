"""Record-level jobs over scraped speech records.

Every job here is row-local (no shuffle) unless it says otherwise: ids,
cleaning, counts, list cells, dates, places, token windows, translation
chunks, coordinates. Each public job is ``(spark, folder) -> DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speechlink.functions import lists as L
from speechlink.functions import text as T
from speechlink.functions import vectors as V
from speechlink.functions.dates import parse_long_date as parse_date_expr
from speechlink.functions.geo import to_double, to_int
from speechlink.functions.ids import norm_id
from speechlink.functions.paths import normalize_image_path as norm_path_expr
from speechlink.operators.gates import GateError, require_columns
from speechlink.operators.near_spelling import nearest_spellings
from speechlink.plans import sqltext as Q
from speechlink.session import path_exists, run_path, source_path
from speechlink.sources.tables import ORDINAL, speech_rows, table

# ---------------------------------------------------------------- ids


def normalize_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw id of speech_records and topic_assignments with its canonical form."""
    parts = [
        table(spark, folder, name).select(F.lit(name).alias("source"), F.col("id").alias("raw_id"))
        for name in ("speech_records", "topic_assignments")
    ]
    df = parts[0].unionByName(parts[1])
    return df.withColumn("norm_id", norm_id(F.col("raw_id")))


NORMALIZE_ID_SQL = f"""
SELECT 'speech_records' AS source, id AS raw_id, {Q.norm_id('id')} AS norm_id FROM speech_records
UNION ALL
SELECT 'topic_assignments', id, {Q.norm_id('id')} FROM topic_assignments
"""

# ---------------------------------------------------------------- text


def clean_text_flat(spark: SparkSession, folder: str) -> DataFrame:
    return speech_rows(spark, folder).select(F.col("id"), "corpus", T.clean_flat(F.col("full_text")).alias("clean_text"))


CLEAN_TEXT_FLAT_SQL = f"""
SELECT id, corpus, {Q.clean_flat('full_text')} AS clean_text FROM speech_records WHERE {Q.not_header()}
"""


def clean_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return speech_rows(spark, folder).select("id", "corpus", T.clean_lines(F.col("full_text")).alias("clean_text"))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Two word counts per body: whitespace tokens and Unicode word-character runs."""
    body = F.col("full_text")
    return speech_rows(spark, folder).select(
        "id", "corpus", T.ws_count(body).cast("int").alias("ws_count"), T.word_count(body).cast("int").alias("word_count")
    )


WORD_COUNTS_SQL = f"""
SELECT id, corpus,
  CAST(coalesce(len(list_filter(regexp_split_to_array(full_text, '{Q.WS_CLASS}+'), lambda x: x <> '')), 0) AS INTEGER) AS ws_count,
  CAST(coalesce(len(regexp_extract_all(full_text, '[\\p{{L}}\\p{{N}}_]+')), 0) AS INTEGER) AS word_count
FROM speech_records WHERE {Q.not_header()}
"""


def doc_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text a speech is modelled on: title + '. ' + body, outer dots/spaces trimmed, flattened."""
    return speech_rows(spark, folder).select(
        F.trim(F.col("id")).alias("id"), "corpus", T.doc_text(F.col("title"), F.col("full_text")).alias("doc")
    )


DOC_TEXT_SQL = f"""
SELECT trim(id) AS id, corpus,
  {Q.clean_flat("trim(coalesce(title, '') || '. ' || coalesce(full_text, ''), '. ')")} AS doc
FROM speech_records WHERE {Q.not_header()}
"""


def missing_text_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Speeches with neither title nor body (NBSP counts as blank), one row per corpus and id."""
    df = speech_rows(spark, folder)
    return (
        df.filter(T.is_blank_text(F.col("title")) & T.is_blank_text(F.col("full_text")))
        .select("corpus", norm_id(F.col("id")).alias("id"))
        .filter(F.col("id").isNotNull())
        .distinct()
    )


MISSING_TEXT_IDS_SQL = f"""
SELECT DISTINCT corpus, {Q.norm_id('id')} AS id FROM speech_records
WHERE {Q.not_header()}
  AND (title IS NULL OR trim(replace(title, chr(160), ' ')) = '')
  AND (full_text IS NULL OR trim(regexp_replace(replace(full_text, chr(160), ' '), '\\s+', '', 'g')) = '')
  AND {Q.norm_id('id')} IS NOT NULL
"""

# ---------------------------------------------------------------- list cells


def declared_topics_parse(spark: SparkSession, folder: str) -> DataFrame:
    return speech_rows(spark, folder).select(
        norm_id(F.col("id")).alias("id"), L.declared_labels(F.col("declared_topics")).alias("labels")
    )


def image_list_parse(spark: SparkSession, folder: str) -> DataFrame:
    df = speech_rows(spark, folder).select(
        F.trim(F.col("id")).alias("id"),
        L.delimited_list(F.col("stored_image_filepaths")).alias("paths"),
        L.delimited_list(F.col("image_captions")).alias("captions"),
    )
    return df.withColumn(
        "aligned", F.coalesce(F.size("paths") == F.size("captions"), F.lit(False))
    )


def list_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Speakers written back as a JSON array (distinct, first occurrence wins, Cyrillic kept)."""
    speakers = L.distinct_keep_order(L.json_list(F.col("speakers"), single_quotes=True))
    return speech_rows(spark, folder).select(F.trim(F.col("id")).alias("id"), L.to_json_list(speakers).alias("speakers_json"))


def image_counts(spark: SparkSession, folder: str) -> DataFrame:
    paths = L.json_list(F.col("stored_image_filepaths"))
    saved = F.when(paths.isNotNull(), F.size(paths)).cast("int")
    declared = to_int(F.col("declared_images_count"))
    return speech_rows(spark, folder).select(
        F.trim(F.col("id")).alias("id"), saved.alias("saved"), declared.alias("declared"), (declared - saved).alias("missing")
    )


IMAGE_COUNTS_SQL = f"""
SELECT trim(id) AS id, saved, declared, declared - saved AS missing FROM (
  SELECT id,
    CAST(CASE WHEN {Q.json_list_ok('stored_image_filepaths')} THEN json_array_length(CAST(stored_image_filepaths AS JSON)) END AS INTEGER) AS saved,
    TRY_CAST(trim(declared_images_count) AS INTEGER) AS declared
  FROM speech_records WHERE {Q.not_header()})
"""


def cap_to_declared(spark: SparkSession, folder: str) -> DataFrame:
    """First declared-count elements of the image paths and captions."""
    d = to_int(F.col("declared_images_count"))

    def cap(arr: Column) -> Column:
        return F.when(d.isNotNull() & (d >= 0), F.slice(arr, 1, F.greatest(d, F.lit(0)))).otherwise(arr)

    df = speech_rows(spark, folder).select(
        F.trim(F.col("id")).alias("id"),
        L.json_list(F.col("stored_image_filepaths")).alias("p"),
        L.json_list(F.col("image_captions")).alias("c"),
        F.col("declared_images_count"),
    )
    return df.select("id", F.when(F.col("p").isNotNull(), cap(F.col("p"))).alias("paths"),
                     F.when(F.col("c").isNotNull(), cap(F.col("c"))).alias("captions"))


def image_path_elements(df: DataFrame) -> DataFrame:
    """One row per element of stored_image_filepaths: sid, position, raw_path, norm_path."""
    return (
        df.select(norm_id(F.col("id")).alias("sid"), F.posexplode(L.json_list(F.col("stored_image_filepaths"))).alias("position", "raw_path"))
        .withColumn("position", F.col("position").cast("int"))
        .withColumn("norm_path", norm_path_expr(F.col("raw_path"), F.col("sid")))
    )


def normalize_image_path(spark: SparkSession, folder: str) -> DataFrame:
    return image_path_elements(speech_rows(spark, folder))


def first_images_per_speech(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Elements 0..n-1 of each record's image list, as candidates for topic image ranking."""
    return speech_rows(spark, folder).select(
        norm_id(F.col("id")).alias("id"),
        F.posexplode(F.slice(L.json_list(F.col("stored_image_filepaths")), 1, n)).alias("position", "path"),
    ).withColumn("position", F.col("position").cast("int"))


FIRST_IMAGES_PER_SPEECH_SQL = f"""
WITH r AS (
  SELECT {Q.norm_id('id')} AS id, CAST(stored_image_filepaths AS JSON) AS j FROM speech_records
  WHERE {Q.not_header()} AND {Q.json_list_ok('stored_image_filepaths')}),
e AS (SELECT id, j, unnest(range(0, CAST(least(json_array_length(j), 8) AS BIGINT))) AS i FROM r)
SELECT id, CAST(i AS INTEGER) AS position, json_extract_string(j, '$[' || i || ']') AS path FROM e
"""

# ---------------------------------------------------------------- speakers, places, dates

SPEAKER_CANDIDATE = r"(?:\A|(?<=\n)|(?<=[.!?]\s))([^:;\r\n]{1,180})(?=[:;])"


def speaker_labels_expr(body: Column) -> Column:
    cands = F.regexp_extract_all(F.coalesce(body, F.lit("")), F.lit(SPEAKER_CANDIDATE), 1)
    tail = F.transform(cands, lambda c: F.regexp_replace(c, r"^.*[.!?]\s+", ""))
    stripped = F.transform(tail, lambda c: F.regexp_replace(c, r"^[\p{P}\s]+|[\p{P}\s]+$", ""))
    return F.array_distinct(F.filter(stripped, lambda c: c != ""))


def speaker_labels(spark: SparkSession, folder: str) -> DataFrame:
    return speech_rows(spark, folder).select(F.trim(F.col("id")).alias("id"), speaker_labels_expr(F.col("full_text")).alias("speakers"))


def title_place_expr(title: Column) -> Column:
    segs = F.transform(F.split(title, ","), lambda s: F.trim(s))
    ok = F.filter(
        segs,
        lambda s, i: (i > 0) & ~s.rlike(r"\d") & (s != "") & (F.size(F.split(s, r"\s+")) <= 6),
    )
    return F.when(F.trim(title) != "", F.try_element_at(ok, F.lit(-1)))


def spaced_title_place(title: Column) -> Column:
    """``title_place_expr`` for titles in which NBSP, too, is white space."""
    segments = F.transform(F.split(title, ","), lambda s: F.regexp_replace(s, r"(?U)^\s+|\s+\z", ""))
    places = F.filter(segments, lambda s, i: (i > 0) & ~s.rlike(r"\d") & (s != "") & (F.size(F.split(s, r"(?U)\s+")) <= 6))
    return F.try_element_at(places, F.lit(-1))


def title_english_place(spark: SparkSession, folder: str) -> DataFrame:
    """The place of a Russian-language speech, from its title or else from the title's English translation."""
    own, english = spaced_title_place(F.col("title")), spaced_title_place(F.col("title_english"))
    source = F.when(own.isNotNull(), "title").when(english.isNotNull(), "title_english").otherwise("none")
    return table(spark, folder, "translated_titles").select("speech_id", "corpus", F.coalesce(own, english).alias("place"), source.alias("source"))


PLACE_FROM_TITLE_SQL = f"""
SELECT trim(id) AS id,
  CASE WHEN trim(title, ' ') <> '' THEN list_filter(list_transform(string_split(title, ','), lambda x: trim(x, ' ')),
       lambda x, i: i > 1 AND x <> '' AND NOT regexp_matches(x, '[0-9]') AND len(string_split_regex(x, '\\s+')) <= 6)[-1] END AS title_place
FROM speech_records WHERE {Q.not_header()}
"""


def place_from_title(spark: SparkSession, folder: str) -> DataFrame:
    return speech_rows(spark, folder).select(F.trim(F.col("id")).alias("id"), title_place_expr(F.col("title")).alias("title_place"))


def parse_long_date(spark: SparkSession, folder: str) -> DataFrame:
    df = speech_rows(spark, folder).filter(F.coalesce(F.trim(F.col("date")) != "", F.lit(False)))
    p = parse_date_expr(F.col("date"))
    return df.select(F.trim(F.col("id")).alias("id"), F.col("date").alias("date_text"), p.year.alias("year"),
                     p.month.alias("month"), p.day.alias("day"), p.date_value.alias("date_value"))


def gazetteer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct place keys of the gazetteer: trimmed, lower-cased, single-spaced."""
    g = table(spark, folder, "gazetteer")
    return g.select(F.lower(F.regexp_replace(F.trim("place_name"), r"\s+", " ")).alias("key")).filter("key <> ''").distinct()


PIECE = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+"  # a word, or what stands between two words


def _mentions(rows: DataFrame, names: DataFrame, text_col: str, step: str, max_words: int) -> DataFrame:
    """Gazetteer mentions in ``text_col``: the chosen mention per row (most mentions, then first seen).

    Runs of up to ``max_words`` words, with what stands between the words, are built
    inside each row with array functions (no shuffle), exploded and
    equi-joined with the gazetteer keys; only the hits are aggregated.
    """
    spaced = F.regexp_replace(F.col(text_col), r"\s+", " ")
    pieces = F.regexp_extract_all(spaced, F.lit(PIECE), 0)

    def grams(t: Column) -> Column:
        empty = F.array().cast("array<struct<pos:int,raw:string>>")

        def of_length(n: int) -> Column:
            # words and what stands between them alternate, so n words span 2n - 1 pieces from a word on
            span = 2 * n - 1
            gram = F.transform(F.sequence(F.lit(0), F.size(t) - span),
                               lambda i: F.struct(i.alias("pos"), F.array_join(F.slice(t, i + 1, span), "").alias("raw")))
            return F.when(F.size(t) >= span, F.filter(gram, lambda g: g["raw"].rlike(r"^[\p{L}\p{N}_]"))).otherwise(empty)

        return F.flatten(F.array(*[of_length(n) for n in range(1, max_words + 1)]))

    g = rows.select(ORDINAL, F.explode(V.let(F.coalesce(pieces, F.array().cast("array<string>")), grams)).alias("g"))
    hits = g.select(ORDINAL, F.col("g.pos").alias("pos"), F.col("g.raw").alias("raw")).withColumn("key", F.lower("raw")).join(names, "key")
    agg = hits.groupBy(ORDINAL, "key").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos"),
                                           F.min_by("raw", "pos").alias("spelling"))
    w = Window.partitionBy(ORDINAL).orderBy(F.col("n").desc(), F.col("first_pos"))
    return agg.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        ORDINAL, F.col("spelling").alias(step))


def place_precedence(spark: SparkSession, folder: str, text_chars: int = 2500) -> DataFrame:
    """One location per speech: title place, else most mentioned place in the title, else in the text start."""
    rows = speech_rows(spark, folder, with_ordinal=True).select(
        ORDINAL, F.trim(F.col("id")).alias("id"), "title", F.substring(F.col("full_text"), 1, text_chars).alias("head")
    )
    names = gazetteer_names(spark, folder)
    max_words = max(1, int(names.select(F.max(F.regexp_count("key", F.lit(T.WORD_RUN)))).first()[0] or 1))
    in_title = _mentions(rows, names, "title", "title_mention", max_words)
    in_text = _mentions(rows, names, "head", "text_mention", max_words)
    out = rows.withColumn("title_place", title_place_expr(F.col("title"))).join(in_title, ORDINAL, "left").join(in_text, ORDINAL, "left")
    return out.select(
        "id",
        F.coalesce("title_place", "title_mention", "text_mention", F.lit("")).alias("location"),
        F.when(F.col("title_place").isNotNull(), "title").when(F.col("title_mention").isNotNull(), "title_mentions")
        .when(F.col("text_mention").isNotNull(), "text_mentions").otherwise("none").alias("source"),
    )


# ---------------------------------------------------------------- windows and chunks

WINDOW_TOKENS = 448
WINDOW_STRIDE = 128
MAX_WINDOWS = 32


def token_windows(spark: SparkSession, folder: str, size: int = WINDOW_TOKENS, stride: int = WINDOW_STRIDE,
                  max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Overlapping token windows of each speech's flat text, for embedding."""
    return windows_of(speech_rows(spark, folder), size, stride, max_windows)


def windows_of(records: DataFrame, size: int = WINDOW_TOKENS, stride: int = WINDOW_STRIDE,
               max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Windows of ``size`` tokens every ``stride`` tokens (at most ``max_windows``) of id/title/full_text rows."""
    df = records.select(
        F.trim(F.col("id")).alias("id"), F.split(T.doc_text(F.col("title"), F.col("full_text")), " ").alias("toks")
    )
    df = df.withColumn("toks", F.filter("toks", lambda t: t != "")).withColumn("n_tokens", F.size("toks").cast("int"))
    n_win = F.least(F.ceil(F.col("n_tokens") / stride).cast("int"), F.lit(max_windows))
    starts = F.when(F.col("n_tokens") > 0, F.sequence(F.lit(0), (n_win - 1) * stride, F.lit(stride))).otherwise(F.array().cast("array<int>"))
    return df.select("id", "n_tokens", "toks", F.posexplode(starts).alias("chunk_no", "start")).select(
        "id", F.col("chunk_no").cast("int"), "n_tokens",
        F.array_join(F.slice("toks", F.col("start") + 1, F.lit(size)), " ").alias("chunk_text"),
    )


PACK_CHARS = 4000


def pack_words_expr(body: Column, limit: int = PACK_CHARS) -> Column:
    """Greedy packing of words into chunks of at most ``limit`` characters.

    The fold keeps only chunk start indices, so a long text is packed in one
    pass; chunks are then cut with ``slice``. The word list is bound once
    with ``let`` so the split is not repeated for every chunk.
    """
    init = F.struct(F.array(F.lit(0)).alias("starts"), F.lit(0).alias("n"), F.lit(0).alias("i"), F.lit(0).alias("cur"))

    def step(acc, w):
        ln = F.length(w)
        flush = (acc["n"] + ln + 1 > limit) & (acc["cur"] > 0)
        return F.struct(
            F.when(flush, F.concat(acc["starts"], F.array(acc["i"]))).otherwise(acc["starts"]).alias("starts"),
            F.when(flush, ln).otherwise(acc["n"] + ln + 1).alias("n"),
            (acc["i"] + 1).alias("i"),
            F.when(flush, F.lit(1)).otherwise(acc["cur"] + 1).alias("cur"),
        )

    def cut(words: Column) -> Column:
        def chunks(starts: Column) -> Column:
            ends = F.concat(F.slice(starts, 2, F.greatest(F.size(starts) - 1, F.lit(0))), F.array(F.size(words)))
            return F.transform(F.arrays_zip(starts.alias("s"), ends.alias("e")),
                               lambda z: F.array_join(F.slice(words, z["s"] + 1, F.greatest(z["e"] - z["s"], F.lit(0))), " "))

        return F.when(F.size(words) == 0, F.array(F.lit(""))).otherwise(
            V.let(F.aggregate(words, init, step)["starts"], chunks))

    return V.let(T.ws_tokens(body), cut)


def pack_words(spark: SparkSession, folder: str, limit: int = PACK_CHARS) -> DataFrame:
    return speech_rows(spark, folder).select(
        F.trim(F.col("id")).alias("id"), F.posexplode(pack_words_expr(F.col("full_text"), limit)).alias("chunk_no", "chunk_text")
    ).withColumn("chunk_no", F.col("chunk_no").cast("int"))


# ---------------------------------------------------------------- coordinates


def location_key(c: Column) -> Column:
    k = F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))
    return F.when(k != "", k)


def gazetteer_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One gazetteer row per place key; a name without surrounding spaces wins."""
    g = table(spark, folder, "gazetteer").withColumn("key", location_key(F.col("place_name")))
    g = g.filter(F.col("key").isNotNull())
    w = Window.partitionBy("key").orderBy((F.col("place_name") != F.trim("place_name")).cast("int"), "place_name")
    return g.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select("key", F.col("latitude").alias("g_lat"), F.col("longitude").alias("g_lon"))


def look_up_places(spark: SparkSession, keys: DataFrame, gazetteer: DataFrame, path: str) -> DataFrame:
    """(key, g_lat, g_lon) of all places ever looked up; only ``keys`` that the cache at ``path`` lacks are looked up now, and those not found are kept with NULLs."""
    fresh = keys.join(spark.read.parquet(path).select("key"), "key", "left_anti") if path_exists(spark, path) else keys
    fresh.join(gazetteer, "key", "left").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def geocode_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing machine coordinates from the gazetteer, looking each distinct location up once.

    What was looked up is kept for later runs, places not found too. Those
    found are at most the gazetteer's, so they are sent to the records, which
    never meet by place.
    """
    rows = speech_rows(spark, folder).select(
        F.trim(F.col("id")).alias("id"), "corpus", "location", to_double(F.col("latitude")).alias("lat"),
        to_double(F.col("longitude")).alias("lon"), location_key(F.col("location")).alias("key"),
    )
    keys = rows.filter(F.col("key").isNotNull() & (F.col("lat").isNull() | F.col("lon").isNull())).select("key").distinct()
    places = look_up_places(spark, keys, gazetteer_lookup(spark, folder), source_path(spark, "geocode_cache", folder))
    out = rows.join(F.broadcast(places.filter("g_lat is not null")), "key", "left")
    given = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    found = F.col("g_lat").isNotNull() & F.col("g_lon").isNotNull()
    return out.select(
        "id", "corpus", "location",
        F.when(given, F.col("lat")).when(found, F.col("g_lat")).alias("latitude"),
        F.when(given, F.col("lon")).when(found, F.col("g_lon")).alias("longitude"),
        F.when(given, "given").when(found, "gazetteer").alias("geo_source"),
    )


def places_by_spelling(spark: SparkSession, folder: str, spellings: DataFrame) -> DataFrame:
    """(spelling, distance, n_nearest, place, latitude, longitude) of every distinct ``spelling``: the gazetteer place spelt most like it.

    An ambiguous spelling, with several places equally near, gets no place.
    """
    gazetteer = gazetteer_lookup(spark, folder)
    near = nearest_spellings(spellings, gazetteer.withColumnRenamed("key", "name"))
    near = near.withColumn("place", F.when(F.col("n_nearest") == 1, F.col("name"))).join(F.broadcast(gazetteer), F.col("place") == F.col("key"), "left")
    found = spellings.select("spelling").distinct().join(near, "spelling", "left")
    return found.select("spelling", "distance", F.coalesce("n_nearest", F.lit(0)).alias("n_nearest"), "place", F.col("g_lat").alias("latitude"), F.col("g_lon").alias("longitude"))


# ---------------------------------------------------------------- corpus table

REQUIRED_RECORD_COLUMNS = ["id", "corpus", "title", "full_text", "stored_image_filepaths"]


def blank_to_null(c: Column) -> Column:
    return F.when(F.trim(c) != "", c)


def load_corpus(records: DataFrame) -> DataFrame:
    """Typed, cleaned corpus rows from raw records (header lines already dropped)."""
    return records.select(
        norm_id(F.col("id")).alias("id"), "corpus", blank_to_null(F.trim(F.col("url"))).alias("url"),
        blank_to_null(F.col("title")).alias("title"), blank_to_null(F.col("full_text")).alias("full_text"),
        to_int(F.col("full_text_word_count")).alias("word_count"), to_int(F.col("year")).alias("year"),
        to_int(F.col("day")).alias("day"), to_double(F.col("latitude")).alias("latitude"),
        to_double(F.col("longitude")).alias("longitude"), L.json_list(F.col("stored_image_filepaths")).alias("image_paths"),
        to_int(F.col("saved_images_count")).alias("saved_images"), to_int(F.col("declared_images_count")).alias("declared_images"),
        to_int(F.col("missing_images_count")).alias("missing_images"),
    )


def corpus_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load records into the typed corpus table, written partitioned by corpus."""
    raw = table(spark, folder, "speech_records")
    require_columns(raw, REQUIRED_RECORD_COLUMNS, "speech_records")
    out = run_path(spark, "corpus")
    load_corpus(speech_rows(spark, folder)).write.mode("error").partitionBy("corpus").parquet(out)
    return spark.read.parquet(out).select(*load_corpus_columns())


def load_corpus_columns() -> list[str]:
    return ["id", "corpus", "url", "title", "full_text", "word_count", "year", "day", "latitude", "longitude",
            "image_paths", "saved_images", "declared_images", "missing_images"]


# ---------------------------------------------------------------- encoding


def utf8_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Bad-row counts per text column; fails when any text is not valid UTF-8.

    Spark replaces undecodable bytes with U+FFFD while reading, so the mark
    is counted together with strings that are not valid UTF-8.
    """
    df = table(spark, folder, "speech_records")
    cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    counts = df.agg(*[F.count_if(F.col(c).contains("\ufffd") | ~F.is_valid_utf8(F.col(c))).alias(c) for c in cols]).first()
    rows = [(c, int(counts[c])) for c in cols]
    bad = [r for r in rows if r[1] > 0]
    if bad:
        raise GateError(f"speech_records is not valid UTF-8: {bad}")
    return spark.createDataFrame(rows, "column_name string, bad_rows bigint")
