"""Eigenvalues by spectrum slicing, and whitening of vectors against plain numpy."""

from __future__ import annotations

import numpy as np
import pytest

from apportion.llm.eigen import count_above, leading_eigenpairs, tridiagonal
from apportion.llm.whitening import whiten, whitened_embeddings


def _covariance(kind: str, size: int) -> np.ndarray:
    draw = np.random.default_rng(size)
    basis = np.linalg.qr(draw.standard_normal((size, size)))[0]
    values = {
        "plain": draw.random(size),
        "threefold": np.repeat(draw.random(size // 3 + 1), 3)[:size],
        "thin": np.where(np.arange(size) < 3, 1.0 + np.arange(size), 0.0),
        "equal": np.full(size, 7.0),
    }[kind]
    return (basis * values) @ basis.T


@pytest.mark.parametrize("kind", ["plain", "threefold", "thin", "equal"])
@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_leading_eigenpairs_match_numpy(kind, size):
    matrix = _covariance(kind, size)
    values, vectors = leading_eigenpairs(matrix, 16)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    expected = expected[expected > 1e-9][:16]
    np.testing.assert_allclose(values, expected, rtol=1e-11)
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * expected[0])


def test_counts_number_the_eigenvalues():
    matrix = _covariance("plain", 30)
    for shift in np.linspace(-0.1, 1.1, 25):
        assert count_above(*tridiagonal(matrix), shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_a_matrix_without_variance_has_no_components():
    assert len(leading_eigenpairs(np.zeros((4, 4)), 16)[0]) == 0


ODD_VECTORS = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("inf"), 0.0, 0.0], [1e300, 0.0, 0.0], [1.0, 2.0]]


def test_whitened_vectors_match_numpy_on_odd_rows(spark, tmp_path):
    draw = np.random.default_rng(5)
    good = (draw.standard_normal((40, 3)) * [3, 1, 0.5]).tolist()
    rows = [(i, v, 0) for i, v in enumerate(good + good[:25] + ODD_VECTORS)] + [(None, good[0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = whitened_embeddings(spark, str(tmp_path)).collect()
    points = np.floor(64 * np.array(good)).astype(int) + 1_000_000
    distinct = np.unique(points, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    covariance = np.cov((distinct - 1_000_000.0).T, bias=True)
    assert len(got) == 3 * 66 and {r.n for r in got} == {n}
    by_row = {(r.vec_id, r.component): r for r in got}
    for i, point in enumerate(points):
        assert by_row[i, 1].deviation == int(((n * point - total) ** 2).sum())
    whitened = np.array([[by_row[i, k].whitened for k in (1, 2, 3)] for i in range(40)])
    values = np.linalg.eigvalsh(covariance)[::-1]
    # lengths in whitened space do not depend on the signs of the components
    centred = points - total / n
    np.testing.assert_allclose((whitened**2).sum(axis=1), np.einsum("ij,jk,ik->i", centred, np.linalg.inv(covariance), centred), rtol=1e-6)
    np.testing.assert_allclose([by_row[0, k].explained for k in (1, 2, 3)], values / values.sum(), rtol=1e-9)
    assert max(r.identity_error for r in got) < 1e-9


def test_empty_and_constant_tables_have_no_components(spark):
    schema = "vec_id long, embedding array<double>"
    rows, model = whiten(spark.createDataFrame([], schema))
    assert model is None and rows.count() == 0
    rows, model = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema))
    assert [len(r.whitening.whitened) for r in rows.collect()] == [0, 0] and model.n == 1


def test_deviations_beyond_a_long_are_null(spark):
    rows, _ = whiten(spark.createDataFrame([(1, [1e9]), (2, [-1e9]), (3, [0.0])], "vec_id long, embedding array<double>"))
    assert {r.vec_id: r.whitening.deviation for r in rows.collect()} == {1: None, 2: None, 3: 0}
