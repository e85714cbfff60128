"""Exact nearest neighbours against all distances."""

from __future__ import annotations

import numpy as np
import pytest

from tallyloom.operators.nearest import nearest

ROWS = "id long, vector array<float>"


def plain(vectors, k):
    ids = [i for i, v in vectors if v is not None]
    points = np.array([v for _, v in vectors if v is not None], np.float32).astype(float)
    away = np.sqrt(((points[:, None] - points) ** 2).sum(-1))
    return {i: sorted((d, j) for d, j in zip(row, ids) if j != i)[:k] for i, row in zip(ids, away)}


@pytest.mark.parametrize("list_size", [5000, 25])
def test_equals_all_distances(spark, list_size):
    rnd = np.random.default_rng(5)
    points = np.concatenate([rnd.normal(c, 0.3, (60, 4)) for c in (0, 3, 50)] + [np.full((40, 4), 0.5)])
    vectors = [(i * 3, [float(x) for x in p]) for i, p in enumerate(rnd.permutation(points))] + [(1, None)]
    found = {}
    for row in nearest(spark.createDataFrame(vectors, ROWS), "id", "vector", 10, list_size).collect():
        found.setdefault(row.id, {})[row["rank"]] = (row.distance, row.neighbour_id)
    want = plain(vectors, 10)
    assert found.keys() == want.keys()
    for i, near in want.items():
        assert sorted(found[i]) == list(range(1, 11))
        assert np.allclose([found[i][n + 1][0] for n in range(10)], [d for d, _ in near], atol=1e-9)
        assert [found[i][n + 1][1] for n in range(10)] == [j for _, j in near]


def test_few_rows(spark):
    df = spark.createDataFrame([(1, [0.0]), (2, [3.0]), (3, None)], ROWS)
    assert sorted(map(tuple, nearest(df, "id", "vector").collect())) == [(1, 1, 2, 3.0), (2, 1, 1, 3.0)]
    assert nearest(df.filter("id = 3"), "id", "vector").count() == 0
