import random

import pytest

SYLLABLES = {"en": ["th", "er", "ing", "on", "st", "ow"], "fr": ["eau", "oi", "qu", "ez", "ç", "é"]}


def made_text(rng: random.Random, lang: str, n: int) -> str:
    """Made-up words of a made-up language."""
    common = ["".join(SYLLABLES[lang][k:k + 2]) for k in range(4)]
    return " ".join(rng.choice(common) if rng.random() < 0.3 else "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture()
def make():
    return made_text


@pytest.fixture()
def odd_docs(spark, scratch):
    """A table read from files, with NULLs, empty, long and repeated texts, ties and extra columns whose names clash with results."""
    rng = random.Random(3)
    rows = [(k, made_text(rng, "en" if k % 2 else "fr", 120), "en" if k % 2 else "fr", f"s{k % 3}", 1, "x", 0.5) for k in range(30)]
    rows += [(30, None, None, None, 2, None, None), (31, "", "en", "", 2, "y", 1.0), (32, "  \n\t ", None, "s1", 3, "y", 1.0), (33, "one two", "en", None, 3, "", 0.0)]
    rows += [(34, "Ä 12 !? \u3042\n\n#$%", "fr", "s2", 4, "", 0.0), (35, made_text(rng, "en", 60_000), "en", "s0", 4, "", 0.0), (36, "x" * 200_000, "en", "s0", 4, "", 0.0)]
    rows += [rows[0], (None, rows[1][1].upper(), "en", "s1", 5, "z", 2.0), (37, rows[1][1], "en", "s1", 5, "z", 2.0)]
    path = f"{scratch}/documents.parquet"
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int, piece string, score double").repartition(3).write.parquet(path)
    return spark.read.parquet(path)
