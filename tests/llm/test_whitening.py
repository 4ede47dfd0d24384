"""Exact spectra and whitened vectors against numpy on made-up vectors."""

import random
from fractions import Fraction

import numpy as np
import pytest

from plateflow.llm.exact_spectrum import FRACTION_BITS, combine, largest_roots, null_vectors, polynomial_modulo, primes_above
from plateflow.llm.whitening import whiten


def polynomial(matrix):
    primes = primes_above((2 + sum(matrix[i][i] for i in range(len(matrix)))) ** len(matrix))
    return combine({p: polynomial_modulo((np.array(matrix, object) % p).astype(np.int64), p) for p in primes})


def plain_polynomial(matrix):
    """det(t - matrix) by the traces of its powers."""
    n, m, power, found = len(matrix), np.array(matrix, object), np.eye(len(matrix), dtype=int).astype(object), [Fraction(1)]
    for k in range(1, n + 1):
        product = m @ power
        found.append(Fraction(-int(np.trace(product)), k))
        power = product + np.eye(n, dtype=int).astype(object) * int(found[-1])
    return [int(c) for c in reversed(found)]


@pytest.mark.parametrize("matrix", [[[3]], [[2, 0], [0, 2]], [[0, 0], [0, 5]], [[1, 2, 3], [2, 4, 6], [3, 6, 9]]])
def test_small_polynomials(matrix):
    assert polynomial(matrix) == plain_polynomial(matrix)


def test_spectra_equal_numpy():
    rng = random.Random(5)
    for size, rank in [(2, 2), (5, 5), (7, 3), (12, 12)]:
        x = np.array([[rng.randrange(-50, 50) for _ in range(size)] for _ in range(rank)], object)
        matrix = (x.T @ x).tolist()
        found = polynomial(matrix)
        assert found == plain_polynomial(matrix)
        roots = list(largest_roots(found, int(np.trace(np.array(matrix))), 4))
        values, vectors = np.linalg.eigh(np.array(matrix, float))
        assert len(roots) == min(4, rank)
        assert np.allclose([r / 2 ** FRACTION_BITS for r in roots], values[::-1][:len(roots)], rtol=1e-12)
        assert np.allclose(abs(null_vectors(matrix, roots) @ vectors[:, ::-1][:, :len(roots)]), np.eye(len(roots)), atol=1e-9)


def test_equal_and_nearly_equal_eigenvalues():
    matrix = np.diag([10 ** 12, 10 ** 12, 10 ** 12 - 1, 7]).tolist()
    roots = list(largest_roots(polynomial(matrix), 4 * 10 ** 12, 4))
    assert [r / 2 ** FRACTION_BITS for r in roots] == [10 ** 12, 10 ** 12, 10 ** 12 - 1, 7]
    vectors = null_vectors(matrix, roots)
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-14)
    assert np.allclose(abs(vectors[2:]), np.eye(4)[2:], atol=1e-14)


def made_up_vectors(n=400, size=6):
    rng = np.random.default_rng(1)
    return (rng.normal(size=(n, size)) @ rng.normal(size=(size, size))).astype(np.float32)


def test_whitened_vectors_equal_plain_numpy(spark):
    vectors = made_up_vectors()
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(900 + i, vectors[0].tolist(), 1) for i in range(50)]
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1e30] * 6, [1.0] * 5]
    df = spark.createDataFrame(rows + [(2000 + i, v, 1) for i, v in enumerate(odd)], "vec_id long, embedding array<float>, n int")
    got = whiten(df.repartition(5)).toPandas()
    x = np.floor(256 * vectors.astype(float))
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert set(got.vec_id) == {r[0] for r in rows} and len(got) == 4 * len(rows) and set(got.n) == {len(fit)}
    for k in range(4):
        part = got[got.component == k + 1].set_index("vec_id").loc[range(len(x))]
        want = (x - fit.mean(0)) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.allclose(part.whitened * np.sign(part.whitened[0] * want[0]), want, atol=1e-9)
        assert np.allclose(part.explained, values[-1 - k] / values.sum(), rtol=1e-9)
    whole, sums = x.astype(int), fit.sum(0).astype(int)
    assert part.deviation.astype(int).tolist() == ((len(fit) * whole - sums) ** 2).sum(1).tolist()
    assert got.identity_error.max() < 1e-9


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(spark.createDataFrame(rows, schema)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1e6]) for i in range(5)], schema)
    assert {r.component for r in whiten(line).collect()} == {1}
