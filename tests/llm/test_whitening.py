"""Whitened components against plain arithmetic over all rows (random vectors made up for the test)."""

from fractions import Fraction

import numpy as np
import pytest

from tunelens.llm.whitening import exact_covariance, whiten


def _vectors(count: int, size: int = 5) -> list[list[float]]:
    pick = np.random.default_rng(6)
    return (pick.normal(size=(count, size)) @ pick.normal(size=(size, size)) + 3).astype(np.float32).tolist()


def _integers(vectors: list) -> np.ndarray:
    return np.floor(1024 * np.array(vectors, np.float64)).astype(np.int64) + 100_000


@pytest.mark.parametrize("scale", [1, 2.0**35])
def test_covariances_are_exact(spark, scale):
    vectors = [[scale * x for x in vector] for vector in _vectors(50, 3)]
    n, sums, covariance = exact_covariance(spark.createDataFrame([(vector,) for vector in vectors], "v array<double>").repartition(7))
    x = [[Fraction(int(value)) for value in row] for row in _integers(vectors)]
    means = [sum(column) / 50 for column in zip(*x)]
    assert n == 50 and [total / Fraction(50) for total in map(int, sums)] == means
    for i in range(3):
        for j in range(3):
            assert covariance[i, j] == float(sum((row[i] - means[i]) * (row[j] - means[j]) for row in x) / 50)


def test_whitened_components(spark):
    vectors = _vectors(300)
    got = whiten(spark.createDataFrame(list(enumerate(vectors)), "id long, embedding array<float>"), components=3).orderBy("id").collect()
    x = _integers(vectors)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ axes[:, :1:-1] / np.sqrt(values[:1:-1])
    whitened = np.array([row.whitened for row in got])
    assert np.allclose(whitened * np.sign(whitened[0]), expected * np.sign(expected[0]))
    assert got[0].explained == pytest.approx(values[:1:-1] / values.sum())
    assert [int(row.deviation) for row in got] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert {row.n for row in got} == {300} and 0 <= got[0].identity_error < 1e-9


def test_odd_rows(spark):
    vectors = [*_vectors(40), None, [], [1.0] * 4, [None] * 5, [float("nan")] * 5, [float("inf")] * 5, [1e30] * 5]
    rows = spark.createDataFrame([(i // 2, vector, "x") for i, vector in enumerate(vectors)], "id long, embedding array<float>, whitened string")
    got = whiten(rows)
    assert got.columns == ["id", "deviation", "whitened", "n", "explained", "identity_error"]
    assert sorted(row.id for row in got.collect()) == [i // 2 for i in range(40)]
    assert whiten(rows.limit(0)).collect() == []
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, "id long, embedding array<float>")).collect()
    assert [(row.whitened, row.explained, row.identity_error) for row in same] == [([], [], None)] * 3
