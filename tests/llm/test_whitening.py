"""Whitened vectors against numpy's eigenvectors.  All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from orderscope.llm.bidiagonal import leading_vectors, squared_singular_values
from orderscope.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, x long, part string"


def clusters():
    q = np.linalg.qr(np.random.default_rng(2).normal(size=(30, 30)))[0]
    return np.diag([5.0] * 5 + [3.0] * 10 + [3 + 1e-12] * 5 + [1.0] * 10) @ q


@pytest.mark.parametrize(
    "matrix",
    [np.random.default_rng(1).normal(size=(40, 40)), np.eye(20), clusters(), np.zeros((5, 5)), np.ones((1, 1)), np.diag([3.0, 0.0, 2.0, 0.0])],
    ids=["random", "identity", "clusters", "zero", "one entry", "singular"],
)
def test_leading_vectors(matrix):
    values, vectors = leading_vectors(matrix, 16)
    want = np.linalg.svd(matrix)[1] ** 2
    want = want[want > 1e-12 * want.max(initial=0)][:16]
    assert np.allclose(values, want, rtol=1e-12) and vectors.shape == (len(matrix), len(want))
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values, atol=1e-12 * want.max(initial=1))


def test_small_values_keep_their_digits():
    """The last value of this matrix is 1e-20 of its first; a product with itself would lose it."""
    diagonal, upper = np.array([1.0, 1e-5, 1e-10]), np.array([0.5, 1e-6])
    got = squared_singular_values(diagonal, upper)
    assert math.isclose(np.prod(got), np.prod(diagonal) ** 2, rel_tol=1e-13)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20)) / 4).astype(np.float32)
    rows = [(i, v.tolist(), 0, "") for i, v in enumerate(vectors)]
    rows += [(1000, rows[3][1], 0, ""), (None, rows[3][1], 0, ""), rows[5]]
    unusable = [None, [None] * 20, [float("nan")] * 20, [math.inf] + [0.0] * 19]
    table = spark.createDataFrame(rows + [(2000 + i, v, 0, "") for i, v in enumerate(unusable)], SCHEMA).repartition(7)
    model = fit_whitening(table)
    got = whiten(table, model).collect()
    assert len(got) == len(rows) and sorted(r.vec_id or -1 for r in got) == sorted(r[0] or -1 for r in rows)

    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    x = np.unique(x, axis=0)
    n, sums = len(x), x.sum(axis=0)
    assert (model.count, model.sums) == (n, sums.tolist())
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    assert np.allclose(model.variances, values, rtol=1e-10) and math.isclose(model.total_variance, (centred**2).sum() / n, rel_tol=1e-10)
    assert model.identity_error < 1e-10
    for r in got[:50]:
        v = np.array(next(row[1] for row in rows if row[0] == r.vec_id), np.float32).astype(float)
        v = np.floor(64 * v).astype(np.int64) + 1_000_000
        assert int(r.deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums, strict=True))
        assert np.allclose(np.abs(r.whitened), np.abs((v - sums / n) @ axes / np.sqrt(values)), atol=1e-8)


def test_few_short_and_huge_vectors(spark):
    def fitted(*vectors):
        table = spark.createDataFrame([(i, v, 0, "") for i, v in enumerate(vectors)], SCHEMA)
        model = fit_whitening(table)
        return model, whiten(table, model).orderBy("vec_id").collect()

    assert fitted()[1] == [] and fitted(None, [])[1] == []
    assert [r.whitened for r in fitted([1.0, 2.0], [1.0, 2.0])[1]] == [[], []]
    model, rows = fitted([1.0, 2.0], [1.0], [1.0, 0.0])
    assert model.count == 2 and np.allclose([r.whitened for r in rows], [[1], [-1], [-1]])
    model, rows = fitted([3e38], [-3e38], [0.0])
    assert int(rows[2].deviation) == 0 or abs(rows[2].whitened[0]) < 1e-6
    assert int(rows[0].deviation) == (3 * (1 << 40)) ** 2
