"""Whitening against a full eigendecomposition. All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyflow.llm import eigen_intervals, whitening

SCHEMA = "vec_id long, embedding array<double>, whitened string"


@pytest.mark.parametrize("size, power", [(1, 1), (3, 1), (40, 0), (40, 1), (40, 12), (200, 2)])
def test_greatest_eigenvalues_equal_a_full_decomposition(size, power):
    rng = np.random.default_rng(size + power)
    points = rng.normal(size=(3 * size + 2, size)) * np.linspace(1, 3, size) ** power
    matrix = np.cov(points.T).reshape(size, size) if power else np.eye(size) * 2.5
    values, vectors = eigen_intervals.greatest(matrix, 4)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], rtol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * np.trace(matrix))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_directions_without_variance_are_no_components():
    matrix = np.diag([3.0, 0, 1, 0])
    assert np.allclose(eigen_intervals.greatest(matrix, 4)[0], [3, 1])
    assert len(eigen_intervals.greatest(np.zeros((3, 3)), 4)[0]) == 0


def test_copies_and_broken_vectors_do_not_change_the_components(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) * [9, 7, 5, 3, 2, 1] + 1000).tolist()
    broken = [None, [], [1.0], [None, *vectors[0][1:]], [math.nan, *vectors[0][1:]], [math.inf, *vectors[0][1:]], [1e300, *vectors[0][1:]]]
    rows = [*vectors, *[vectors[7]] * 200, *broken]
    df = spark.createDataFrame([(i, row, "x") for i, row in enumerate(rows)], SCHEMA)
    model = whitening.whitening_model(df)
    whole = np.floor(np.array(vectors) * 256).astype(np.int64)
    total = whole.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    assert (model.n, model.sums) == (300, tuple(total.tolist())) and model.identity_error < 1e-10
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-10)
    got = {r["vec_id"]: r for r in whitening.whiten(df, model).collect()}
    assert set(got) == set(range(500))
    want = (whole - total / 300) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([got[i]["whitened"] for i in range(300)])
    assert np.allclose(np.abs((found * want).sum(axis=0)), (want**2).sum(axis=0)) and np.allclose(np.abs(found), np.abs(want), atol=1e-8)
    assert all(got[i]["deviation"] == int(((300 * whole[i] - total) ** 2).sum()) for i in range(300))


def test_tables_without_variance_or_vectors(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], SCHEMA)
    assert [r["whitened"] for r in whitening.whiten(same, whitening.whitening_model(same)).collect()] == [[], []]
    for none in (same.limit(0), spark.createDataFrame([(1, None, "x"), (2, [None], "x")], SCHEMA)):
        assert whitening.whiten(none, whitening.whitening_model(none)).count() == 0
