"""Label counts and P/R/F1 against a direct count."""

from speechlink.plans.evaluation import label_counts, prf
from pyspark.sql import functions as F


def test_label_counts_rules(spark):
    # Made-up evaluation rows: declared labels and the mapped theme of each document.
    docs = [("1", "economy", ["economy", "economy", "health"]),
            ("2", "health", ["economy"]),
            ("3", "space", ["health"]),          # theme outside the universe: no false positive
            ("4", "economy", ["sport"])]
    universe = spark.createDataFrame([("economy",), ("health",), ("sport",), ("youth",)], "label string")
    mapped = spark.createDataFrame(docs, "id string, theme string, labels array<string>")
    got = {r.label: (r.tp, r.fp, r.fn) for r in label_counts(mapped, universe).collect()}
    assert got == {"economy": (1, 1, 1), "health": (0, 1, 2), "sport": (0, 0, 1), "youth": (0, 0, 0)}
    df = spark.createDataFrame([(1, 1, 1), (0, 0, 0)], "tp long, fp long, fn long")
    p, r, f = prf(F.col("tp"), F.col("fp"), F.col("fn"))
    rows = df.select(p, r, f).collect()
    assert tuple(rows[0]) == (0.5, 0.5, 0.5) and tuple(rows[1]) == (0.0, 0.0, 0.0)
