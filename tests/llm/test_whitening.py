"""Whitening against plain linear algebra in double precision."""

import numpy as np
import pytest

from emporium.llm import whitening as W


@pytest.mark.parametrize("values", [np.linspace(1, 9, 24), np.r_[5, 5 + 1e-7, 5 + 2e-7, np.linspace(0.1, 4, 21)], np.r_[np.full(6, 2.0), np.zeros(18)], np.zeros(24)])
def test_eigenvectors_are_right_to_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(24, 24)))[0].astype(np.longdouble)
    matrix = (turn * values) @ turn.T
    found, vectors = W.corrected_eigenvectors((matrix + matrix.T) / 2)
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-14)
    assert np.abs(vectors.T @ vectors - np.eye(24)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14
    for value in values:  # vectors of eigenvalues that stand apart are those that went in
        if (np.abs(values - value) < 1e-6).sum() == 1:
            own = turn[:, values == value][:, 0].astype(float)
            assert np.abs(vectors.T @ own).max() > 1 - 1e-14


def test_whitened_rows(spark):
    x = np.random.default_rng(4).normal(size=(300, 6)) @ np.random.default_rng(5).normal(size=(6, 6))
    odd = [(1000, None), (1001, []), (1002, [1.0, None] * 3), (1003, [float("nan")] * 6), (1004, [float("inf")] * 6), (1005, [1.0, 2.0])]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)] + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 as vector", "2 as at")
    got = W.whiten(W.fixed_point(table, 1000, 7_000_000), 4).toPandas()
    fixed = np.floor(x * 1000).astype(np.int64) + 7_000_000
    apart = fixed - fixed.mean(axis=0)
    values, vectors = np.linalg.eigh(apart.T @ apart / 300)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    white = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(white), np.abs(apart @ vectors / np.sqrt(values)), atol=1e-9)
    assert np.allclose(got.explained[:4], values / np.trace(apart.T @ apart / 300))
    assert (got.deviation.to_numpy()[::4] == ((300 * fixed - fixed.sum(axis=0)) ** 2).sum(axis=1)[got.vec_id[::4]]).all()
    assert got.identity_error.max() < 1e-12 and set(got.n) == {300}


def test_tables_without_rows_or_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 3.0])], "vec_id long, embedding array<double>")
    assert W.whiten(W.fixed_point(table.limit(0), 10)).count() == 0
    assert W.whiten(W.fixed_point(table.where("vec_id = 1"), 10)).count() == 0
    assert W.whiten(W.fixed_point(table, 10)).count() == 3
