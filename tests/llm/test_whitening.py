"""Whitening against NumPy's eigenvectors and plain integer sums."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer.llm import whitening

SCHEMA = "id long, row string, n string, embedding array<float>"


def given(spark, vectors):
    odd = [None, [], [1.0, None, 2.0], [float("nan")] * 3, [1.0, float("inf"), 0.0], [1.0, 2.0]]
    rows = [(i, "r", None, v) for i, v in enumerate([*vectors, *odd])]
    return spark.createDataFrame(rows, SCHEMA)


def whole(vectors):
    return np.floor(1024 * np.array(vectors, dtype=np.float32).astype(np.float64)).astype(np.int64)


def check(rows, vectors, count):
    """Compare with a decomposition in doubles; axes of well separated eigenvalues agree up to sign."""
    x = whole(vectors)
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    got = np.array([r.whitened for r in rows])
    assert got.shape == (n, count) and all(r.n == n for r in rows)
    assert [r.deviation for r in rows] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(axis=0))) for v in x]
    assert np.allclose(rows[0].explained, values[:count] / values.sum())
    assert np.allclose(got.T @ got / n, np.eye(count), atol=1e-9)
    assert rows[0].identity_error < 1e-9
    return got, centred @ axes[:, :count] / np.sqrt(values[:count])


def test_components_match_a_decomposition_in_doubles(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(60, 3)) * [3, 1, 0.2]).tolist()
    vectors += vectors[:5]
    rows = whitening.whiten(given(spark, vectors)).orderBy("row.id").collect()
    got, want = check(rows, vectors, 3)
    assert np.allclose(got * np.sign(got[0]), want * np.sign(want[0]), atol=1e-9)


def test_equal_eigenvalues_and_missing_variance(spark):
    corners = [[a, b, 5.0] for a in (0.0, 1.0) for b in (0.0, 1.0)]
    check(whitening.whiten(given(spark, corners)).orderBy("row.id").collect(), corners, 2)
    same = whitening.whiten(given(spark, [[1.0, 2.0, 3.0]] * 3)).collect()
    assert [(r.n, r.deviation, r.whitened, r.identity_error) for r in same] == [(3, 0, [], None)] * 3
    assert whitening.whiten(given(spark, []).where(F.size("embedding") != 2)).count() == 0


def test_large_entries_stay_exact(spark):
    vectors = [[3.0e9, 1.0, 0.0], [-3.0e9, 5.0, 1.0], [2.5, 7.0, 2.0], [1.0e30, 0.0, 3.0], [0.0, 0.0, 0.0]]
    _, sums, matrix = whitening.scatter(given(spark, vectors[:3]).where("id < 3").select("embedding"), 3)
    x = whole(vectors[:3]).astype(object)
    assert (sums == x.sum(axis=0)).all()
    assert (matrix == 3 * x.T @ x - np.outer(x.sum(axis=0), x.sum(axis=0))).all()
    assert whitening.whiten(given(spark, vectors)).where("deviation is null").count() == 5


@pytest.mark.parametrize("size", [1, 2, 5, 12])
def test_characteristic_polynomial_and_roots(spark, size):
    made = np.random.default_rng(size).integers(-9, 9, (size + 1, size)).astype(object)
    matrix = made.T @ made
    poly = whitening.characteristic_polynomial(spark, matrix)
    assert np.allclose(np.array(poly, dtype=float), np.poly(matrix.astype(float)), rtol=1e-6)
    roots = [float(r) for r in whitening.largest_roots(poly, size)]
    assert np.allclose(roots, np.linalg.eigvalsh(matrix.astype(float))[::-1])
