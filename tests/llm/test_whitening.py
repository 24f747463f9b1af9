"""Whitening against numpy's decomposition, and its exact steps against plain versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from larder.llm.whitening import (
    _primes,
    characteristic_polynomial,
    fit_whitening,
    largest_roots,
    polynomials_modulo,
    usable,
    whiten,
)

SCHEMA = "vec_id long, embedding array<float>, vector string, component int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "theirs", None) for i, v in enumerate(vectors)], SCHEMA)


def result(rows, fit):
    found = {}
    for r in whiten(rows, fit).select("doc.vec_id", "component", "deviation", "whitened").collect():
        found.setdefault(r["vec_id"], {})[r["component"]] = (int(r["deviation"]), r["whitened"])
    return found


def test_whitened_vectors_are_uncorrelated_and_deviations_exact(spark):
    rng = np.random.default_rng(0)
    good = (rng.normal(size=(200, 12)) * np.linspace(0.1, 1, 12)).astype(np.float32).tolist()
    odd = [None, [], [None, *good[0][1:]], [math.nan, *good[0][1:]], [math.inf, *good[0][1:]], good[0][:5]]
    rows = usable(table(spark, [*good, *good[:3], *odd]), carry=["vec_id"])
    fit = fit_whitening(rows)
    found = result(rows, fit)
    assert fit.n == 203
    assert sorted(found) == list(range(203))

    x = np.floor(np.array([*good, *good[:3]]) * 1024).astype(np.int64)
    centred = 203 * x - x.sum(axis=0)
    assert [found[i][1][0] for i in range(203)] == (centred * centred).sum(axis=1).tolist()
    values = np.array([[found[i][k][1] for k in range(1, 9)] for i in range(203)])
    assert np.abs(np.cov(values.T, bias=True) - np.eye(8)).max() < 1e-10
    assert fit.identity_error < 1e-10
    own = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(fit.eigenvalues, own[:8], rtol=1e-10)
    assert np.allclose(fit.explained, own[:8] / own.sum(), rtol=1e-10)


def test_repeated_eigenvalues_and_flat_dimensions(spark):
    corners = [[s * (i == k) for i in range(3)] + [0.5] for k in range(3) for s in (-1.0, 1.0)]
    fit = fit_whitening(usable(table(spark, corners)))
    assert np.allclose(fit.vectors @ fit.vectors.T, np.eye(3))
    assert np.allclose(fit.eigenvalues, 1024 ** 2 / 3)
    assert fit.identity_error < 1e-10


def test_equal_rows_have_no_component_and_empty_tables_no_fit(spark):
    same = usable(table(spark, [[0.5, 0.25]] * 4))
    assert whiten(same, fit_whitening(same)).count() == 0
    empty = usable(table(spark, [None]))
    assert fit_whitening(empty) is None
    assert whiten(empty, None).count() == 0


def test_very_large_entries_stay_exact(spark):
    vectors = [[2.0 ** 50, 1.0], [-(2.0 ** 50), 2.0], [3.0, 3.0]]
    rows = usable(table(spark, vectors))
    x = [[int(v * 1024) for v in own] for own in vectors]
    sums = [sum(column) for column in zip(*x, strict=True)]
    want = [sum((3 * v - s) ** 2 for v, s in zip(own, sums, strict=True)) for own in x]
    assert {i: own[1][0] for i, own in result(rows, fit_whitening(rows)).items()} == dict(enumerate(want))


@pytest.mark.parametrize("size", [1, 2, 5, 9])
def test_polynomial_equals_the_product_of_its_roots(spark, size):
    rng = np.random.default_rng(size)
    a = rng.integers(-50, 50, (size, size))
    matrix = (a @ a.T).tolist()
    # Traces of the powers give the same coefficients.
    power, want = np.eye(size, dtype=object), [1]
    for k in range(1, size + 1):
        power = np.array(matrix, dtype=object) @ power
        want.append(-int(np.trace(power)) // k)
        power = power + want[-1] * np.eye(size, dtype=object)
    assert characteristic_polynomial(spark.range(1), matrix) == [int(c) for c in want]


def test_zero_pivots_need_swaps():
    matrix, prime = np.array([[[0, 0, 3], [0, 5, 1], [3, 1, 0]]]), np.array([101])
    assert polynomials_modulo(matrix, prime).tolist() == [[1, 96, -10 % 101, 45]]


def test_roots_come_as_often_as_they_occur():
    polynomial = [1]
    for root in (0, 0, 2, 7, 7, 7, 1000):
        polynomial = [a - root * b for a, b in zip([*polynomial, 0], [0, *polynomial], strict=True)]
    assert [round(float(root), 12) for root in largest_roots(polynomial, 1023, 8)] == [1000, 7, 7, 7, 2]


def test_primes():
    found = _primes(3000)
    assert len(set(found)) == len(found)
    assert math.prod(found).bit_length() > 3000
    assert all(pow(2, p - 1, p) == 1 and p < 2 ** 31 for p in found)
