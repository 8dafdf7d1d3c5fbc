"""Near neighbours and density groups against versions that compare all pairs. Points are made up for the tests."""

import numpy as np
import pytest

from speechlink.operators.density import dense_groups, density_groups, spanning_tree
from speechlink.operators.neighbours import in_cells, least_scores, nearest_neighbours
from speechlink.plans.similarity import related_speeches, speech_vectors


def made_points(n, seed, dims=8):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dims))
    points = centres[rng.integers(0, 6, n)] + rng.normal(size=(n, dims)) * rng.choice([0.1, 0.4, 1.2], n)[:, None]
    points[n // 2:n // 2 + 15] = points[0]  # equal ones
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def plain_groups(points, least):
    """The same groups by cutting the whole into parts again at every level."""
    d = np.sqrt(np.maximum(2 - 2 * points @ points.T, 0))
    np.fill_diagonal(d, np.inf)
    core = np.sort(d, axis=1)[:, least - 1]
    reach = np.maximum(np.maximum(d, 1e-6), np.maximum(core[:, None], core))
    reach = np.round(reach, 9)

    def parts(members, below):
        rest, found = set(members), []
        while rest:
            part, todo = set(), [rest.pop()]
            while todo:
                k = todo.pop()
                part.add(k)
                near = {j for j in rest if reach[k, j] < below}
                rest -= near
                todo += near
            found.append(part)
        return found

    def best(members, start):
        """(own stability, chosen groups below with their total) of a group that starts at 1/d = start."""
        inside, own, left = members, 0.0, {}
        while True:
            inner = sorted({reach[i, j] for i in inside for j in inside if i < j}, reverse=True)
            level = next(x for x in inner if len(parts(inside, x)) > 1)
            split = parts(inside, level)
            large = [p for p in split if len(p) >= least]
            for p in split if len(large) != 1 else [p for p in split if p is not large[0]]:
                own += len(p) * (1 / level - start)
                left |= dict.fromkeys(p, 1 / level)
            if len(large) != 1:
                break
            inside = large[0]
        below = [best(p, 1 / level) for p in large]
        total, groups = sum(b[0] for b in below), [g for b in below for g in b[1]]
        if start is not None and members is not everything and own >= total:
            return own, [left]
        return total, groups

    everything = set(range(len(points)))
    return best(everything, 0.0)[1]


@pytest.mark.parametrize("seed", range(4))
def test_groups_equal_cutting_level_by_level(seed):
    points = made_points(110, seed)
    d = np.maximum(2 - 2 * points @ points.T, 0)
    np.fill_diagonal(d, np.inf)
    core = np.sqrt(np.sort(d, axis=1)[:, 7])
    a, b, length = spanning_tree(points, core)
    group, strength = dense_groups(len(points), a, b, np.round(length, 9), 8)
    expected = plain_groups(points, 8)
    assert len(expected) > 1
    assert sorted(map(sorted, expected)) == sorted(sorted(np.flatnonzero(group == g).tolist()) for g in range(group.max() + 1))
    for found in expected:
        most = max(found.values())
        assert all(abs(strength[k] - gone / most) < 1e-6 for k, gone in found.items())


def as_rows(spark, points, corpus="c"):
    return spark.createDataFrame([(corpus, f"{k:05d}", p.tolist()) for k, p in enumerate(points)], "corpus string, id string, unit array<double>")


def test_neighbours_over_many_cells_and_blocks(spark):
    points = made_points(3000, 9)
    score = np.round(2 - 2 * points @ points.T, 9)
    np.fill_diagonal(score, np.inf)
    rows = as_rows(spark, points)
    for cells, recall in (({"cell": 200}, 0.95), ({"block": 700, "cell": 10_000}, 1.0)):
        found = nearest_neighbours(rows, 10, **cells).toPandas()
        assert len(found) == 30_000 and not found.duplicated(["id", "other"]).any() and (found.id != found.other).all()
        limit = np.sort(score, axis=1)[:, 9]
        hits = [score[i, j] <= limit[i] + 1e-9 for i, j in zip(found.id.astype(int), found.other.astype(int), strict=True)]
        assert np.mean(hits) >= recall


def test_least_scores_equal_a_full_sort():
    scores = np.random.default_rng(2).integers(0, 400, (50, 1003)) / 7  # many ties
    scores[:, 5] = np.inf
    for width in (1003, 8):
        row, column, least = least_scores(scores[:, :width], 10)
        order = np.argsort(np.round(scores[:, :width], 12), axis=1, kind="stable")[:, :min(10, width - 1)]
        assert column.tolist() == order.ravel().tolist() and row.tolist() == np.repeat(np.arange(50), order.shape[1]).tolist()
        assert np.allclose(least, np.take_along_axis(scores, order, 1).ravel())


def test_points_are_sent_once_to_each_of_their_cells(spark):
    points = made_points(8000, 4, 4)
    cells = in_cells(as_rows(spark, points), cell=1000)
    assert cells.count() == 6 * 8000 and cells.distinct().count() == 6 * 8000


def test_groups_over_many_cells_are_nearly_those_of_one(spark):
    points = made_points(1500, 3)
    rows = as_rows(spark, points).unionByName(as_rows(spark, points[:1], "alone"))
    one, many = (density_groups(rows, **c).toPandas().sort_values(["corpus", "id"]).reset_index() for c in ({}, {"cell": 150}))
    assert len(one) == 1501 and one.topic[one.corpus == "alone"].tolist() == [-1] and one.topic.max() > 0
    best = one.assign(other=many.topic).groupby("topic").other.agg(lambda s: s.value_counts().iloc[0]).sum()
    assert best / len(one) > 0.95


def test_related_speeches_equal_all_pairs(spark, data_root):
    found = related_speeches(spark, f"{data_root}/sf0.01").toPandas()
    vectors = speech_vectors(spark, f"{data_root}/sf0.01").toPandas()
    for corpus, own in vectors.groupby("corpus"):
        units = np.stack(own.unit)
        near = np.round(units @ units.T, 12)
        for k, name in enumerate(own.id):
            ranked = sorted((-near[k, j], other) for j, other in enumerate(own.id) if j != k)[:10]
            rows = found[(found.corpus == corpus) & (found.id == name)].sort_values("rank")
            assert rows.related_id.tolist() == [other for _, other in ranked]
            assert np.allclose(rows.similarity, [-s for s, _ in ranked])
