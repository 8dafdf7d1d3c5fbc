"""Long speech-topic probability tables as text exports: write them, and read them back.

An export has one row per (speech, topic) with headers ``Corpus``, ``ID``, ``Topic ID``,
``Topic Name``, ``Topic Group Name`` and ``Probability score``. Topic ids are
those of the corpus; an export of one corpus may leave its column out. The reader
accepts any header case and extra columns, coerces the three needed columns
to numbers, and drops rows where any of them is missing or not numeric, so
an edited or hand-assembled export can feed the evaluation jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlink.operators.gates import GateError, find_column

# Header names of the three columns the reader needs, matched case-insensitively after trimming.
NEEDED = {"id": "id", "topic id": "topic_id", "probability score": "prob"}
CORPUS = "Corpus"
EXPORT_HEADERS = ["ID", "Topic ID", "Topic Name", "Topic Group Name", "Probability score"]


def write_long_probability_csv(long_rows: DataFrame, path: str) -> None:
    """Write (corpus, id, topic_id, topic_label, topic_group, probability) rows as a headed CSV export."""
    long_rows.select(
        F.col("corpus").alias(CORPUS),
        F.col("id").alias(EXPORT_HEADERS[0]), F.col("topic_id").alias(EXPORT_HEADERS[1]),
        F.col("topic_label").alias(EXPORT_HEADERS[2]), F.col("topic_group").alias(EXPORT_HEADERS[3]),
        F.col("probability").alias(EXPORT_HEADERS[4]),
    ).write.mode("error").option("header", True).option("escape", '"').csv(path)


def _number(c: Column) -> Column:
    d = F.trim(c).try_cast("double")
    return F.when(~F.isnan(d), d)


def read_long_probabilities(spark: SparkSession, path: str) -> DataFrame:
    """(corpus, id, topic_id, prob) of a long probability export; fails naming the columns it found when one is missing.

    Numbers are read as doubles and truncated to whole ids and topics, as a
    numeric coercion of the text would; rows missing any of the three are dropped.
    ``corpus`` is NULL if the export doesn't name it.
    """
    raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    found = {name: find_column(raw, name) for name in NEEDED}
    missing = [n for n, c in found.items() if c is None]
    if missing:
        raise GateError(f"probability export lacks {missing}; found columns {raw.columns}")
    corpus = find_column(raw, CORPUS)
    corpus = F.trim(F.col(f"`{corpus}`")) if corpus else F.lit(None).cast("string")
    df = raw.select(corpus.alias("corpus"), *[_number(F.col(f"`{found[n]}`")).alias(alias) for n, alias in NEEDED.items()]).dropna(subset=list(NEEDED.values()))
    return df.select("corpus", F.col("id").cast("long").cast("string").alias("id"), F.col("topic_id").cast("int").alias("topic_id"),
                     F.col("prob").alias("prob"))
