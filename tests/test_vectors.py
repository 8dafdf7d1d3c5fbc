"""Vector jobs against plain numpy versions of the same rules."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from speechlink.functions import vectors as V
from speechlink.plans.images import prompt_ensemble_of
from speechlink.plans.vectors import pool_chunk_vectors, spread_probabilities


def ladder_numpy(s, j, p, k):
    """The fixed-probability spread, written directly."""
    s = np.asarray(s, float)
    even = (1 - p) / max(k - 1, 1)
    if p <= 1.0 / k + 1e-12:
        q = np.full(k, even)
        q[j] = p
        return None, q
    def cand(tau):
        e = np.exp((s - s.max()) / tau)
        q = e / e.sum()
        rest = q.sum() - q[j]
        out = np.full(k, even) if rest <= 1e-12 else q / rest * (1 - p)
        out[j] = p
        return out
    for i in range(12):
        tau = 1.7 ** i
        q = cand(tau)
        if all(q[t] < p - 1e-9 for t in range(k) if t != j):
            return tau, q
    return 1e6, cand(1e6)


def test_spread_matches_numpy(spark):
    rng = np.random.default_rng(7)
    cases = []
    for k in (2, 5, 12):
        for _ in range(15):
            s = rng.uniform(-1, 1, k).tolist()
            j = int(rng.integers(0, k))
            p = float(rng.uniform(0, 1))
            cases.append((s, j, p, k))
        s = rng.uniform(-1, 1, k).tolist()
        cases += [(s, 0, 1.0 / k, k), (s, 1, 1.0, k), (s, 0, 1.0 / k + 1e-6, k), ([0.9] + [0.1] * (k - 1), k - 1, 0.6, k)]
    df = spark.createDataFrame(cases, "s array<double>, j int, p double, k int")
    got = df.select(spread_probabilities(F.col("s"), F.col("j"), F.col("p"), F.col("k")).alias("r")).collect()
    for (s, j, p, k), row in zip(cases, got):
        tau, q = ladder_numpy(s, j, p, k)
        assert (row.r.tau is None) == (tau is None)
        if tau is not None:
            assert abs(row.r.tau - tau) < 1e-9 * max(1, tau)
        np.testing.assert_allclose(row.r.probs, q, rtol=1e-9, atol=1e-12)
        assert abs(sum(row.r.probs) - 1) < 1e-9


def test_softmax_cosine_normalize(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], [0.0, 0.0, 0.0])], "a array<double>, z array<double>")
    r = df.select(V.softmax(F.col("a")).alias("sm"), V.l2_normalize(F.col("z")).alias("nz"),
                  V.cosine(F.col("a"), F.col("a")).alias("c"), V.argmax_first(F.array(F.lit(1), F.lit(3), F.lit(3))).alias("am")).first()
    e = np.exp(np.array([1, 2, 3]) - 3)
    np.testing.assert_allclose(r.sm, e / e.sum())
    assert r.nz == [0.0, 0.0, 0.0] and abs(r.c - 1) < 1e-12 and r.am == 1


def test_pool_chunk_vectors(spark):
    rows = [("1", 0, [1.0, 2.0]), ("1", 1, [3.0, 4.0]), ("1", 1, [3.0, 4.0]), ("1", None, [9.0, 9.0]),
            ("2", None, [1.0, 1.0]), ("2", None, [3.0, 5.0])]
    df = spark.createDataFrame(rows, "id string, chunk_no int, embedding array<float>")
    got = {r.id: r for r in pool_chunk_vectors(df).collect()}
    np.testing.assert_allclose(got["1"].embedding, [7 / 3, 10 / 3])
    assert got["1"].n_chunks == 3 and got["1"].fallback is False
    np.testing.assert_allclose(got["2"].embedding, [2.0, 3.0])
    assert got["2"].n_chunks == 2 and got["2"].fallback is True


def test_prompt_ensemble(spark):
    rng = np.random.default_rng(3)
    rows = []
    for t in range(3):
        for n in range(6):
            v = rng.normal(size=4) if (t, n) != (1, 2) else np.zeros(4)
            rows.append(("c", t, n, f"p{n}", v.tolist()))
    df = spark.createDataFrame(rows, "corpus string, topic_id int, prompt_no int, prompt string, embedding array<double>")
    got = {r.topic_id: r for r in prompt_ensemble_of(df).collect()}
    pdf = pd.DataFrame(rows, columns=["corpus", "topic_id", "prompt_no", "prompt", "embedding"])
    for t in range(3):
        vs = [np.array(v) for v in pdf[(pdf.topic_id == t) & (pdf.prompt_no < 5)].embedding]
        units = [v / (np.linalg.norm(v) or 1.0) for v in vs]
        m = np.mean(units, axis=0)
        np.testing.assert_allclose(got[t].embedding, m / (np.linalg.norm(m) or 1.0), rtol=1e-9)
        assert got[t].n_prompts == 5
