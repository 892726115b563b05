"""Whitening of made-up vectors against NumPy's own eigenvectors."""

import numpy as np
import pytest

from cartlens.llm.whitening import principal_axes, whiten

SCHEMA = "vec_id bigint, embedding array<float>, n string"


@pytest.mark.parametrize("n", [1, 2, 7, 64])
def test_axes_are_eigenvectors(n):
    x = np.random.default_rng(n).standard_normal((300, n)) * np.linspace(1, 4, n)
    covariance = np.cov(x.T, bias=True).reshape(n, n)
    values, axes = principal_axes(covariance)
    expected, vectors = np.linalg.eigh(covariance)
    assert np.allclose(values, expected[::-1], rtol=1e-12)
    assert np.allclose(abs((axes * vectors[:, ::-1]).sum(axis=0)), 1, atol=1e-12)


def test_equal_and_missing_variances():
    q, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((9, 9)))
    covariance = q @ np.diag([4, 4, 4, 2, 2, 1, 0, 0, 0.0]) @ q.T
    values, axes = principal_axes((covariance + covariance.T) / 2)
    assert np.allclose(values, [4, 4, 4, 2, 2, 1, 0, 0, 0], atol=1e-12)
    assert np.allclose(axes.T @ axes, np.eye(9), atol=1e-12)
    assert np.allclose(axes @ np.diag(values) @ axes.T, covariance, atol=1e-12)


def test_whitened_vectors(spark):
    random = np.random.default_rng(5)
    vectors = (random.standard_normal((400, 6)) * [3, 1, 2, 0.5, 0.2, 4]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(7, vectors[7].tolist(), "x")] * 2
    odd = [(900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (902, [float("nan")] * 6, "x"), (903, [float("inf")] * 6, "x"), (904, [], "x")]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA), components=4).toPandas().sort_values(["vec_id", "component"])
    rows.sort()
    grid = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64) + 1_000_000
    n, total = len(grid), grid.sum(axis=0)
    centred = grid - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ axes / np.sqrt(values))[:, ::-1][:, :4]
    assert (found["n"] == n).all() and found["vec_id"].tolist() == [r[0] for r in rows for _ in range(4)]
    assert found["deviation"][::4].tolist() == ((n * grid - total) ** 2).sum(axis=1).tolist()
    for component, values_of in found.groupby("component"):
        own, wanted = values_of["whitened"].to_numpy(), expected[:, component - 1]
        assert np.allclose(own * np.sign(own @ wanted), wanted, atol=1e-9)
    assert np.allclose(found["explained"][:4].sort_values(ascending=False), values[::-1][:4] / values.sum())
    assert found["identity_error"].max() < 1e-12


def test_without_variance_or_vectors(spark):
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0], "x")] * 3, SCHEMA)).collect()
    assert [(r.vec_id, r.component, r.n, r.deviation, r.whitened) for r in same] == [(1, c, 3, 0, None) for c in (1, 2)] * 3
    assert whiten(spark.createDataFrame([(1, None, "x")], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([], SCHEMA)).columns[:2] == ["vec_id", "component"]
