"""Whitening of embeddings by exact arithmetic.

Entries become whole numbers, so their scatter matrix M = n * sum(x x') - s s' is
exact however the rows are dealt. Its characteristic polynomial is found modulo
many primes, each by reduction to Hessenberg form in a task of its own, and put
together by Chinese remaindering. All roots of the polynomial are real: counting
them above a point takes only the signs of the polynomial shifted there, which
isolates each root, repeated ones included, to any precision. A component is then
a vector of the null space of M minus its root, found by inverse iteration.

Nothing rests on a floating-point decomposition, so close or repeated eigenvalues,
constant dimensions and fewer rows than dimensions need no special treatment. The
work per prime grows with the cube of the number of dimensions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCALE = 1024
COMPONENTS = 8
DIGITS = 60  # decimal digits that roots and components are worked out to
_ROOT_BITS = 160  # binary places of a root
_LIMB_BITS = 40
_LIMBS = 5


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: ``n`` fitted rows with per-dimension ``sums``, and
    per component its unit vector, eigenvalue and share of the total variance."""

    n: int
    sums: tuple[int, ...]
    vectors: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable(vectors: DataFrame, vector_col: str = "embedding", carry: list[str] | None = None) -> DataFrame:
    """The rows whose vector has only finite entries: ``doc``, a struct of the
    ``carry`` columns (by default all but the vector), and ``vector``, an array of doubles.

    A null or empty vector goes, as does one with an entry beyond 2**52.
    """
    carry = carry or [c for c in vectors.columns if c != vector_col]
    rows = vectors.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"),
                          F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    within = F.forall("vector", lambda entry: F.coalesce(F.abs(entry) <= 2.0 ** 52, F.lit(False)))
    return rows.where(within & (F.size("vector") > 0))


def _whole(vectors: pa.Array, dims: int) -> np.ndarray:
    """Entries as whole numbers, a row per vector."""
    return np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * SCALE).astype(np.int64).reshape(-1, dims)


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to the column ``vector`` of all ``rows``; None if there are none.

    Of vectors of different lengths, the most frequent length counts (the shorter
    one of a tie) and the others take no part. Directions without any variance are
    not components, so there may be fewer than ``components``, or none where all
    rows are equal. Repeated rows count as often as they occur.
    """
    n, dims, sums, products = _moments(rows)
    if not n:
        return None
    scatter = [[n * products[i][j] - sums[i] * sums[j] for j in range(dims)] for i in range(dims)]
    trace = sum(scatter[i][i] for i in range(dims))
    if not trace:
        return Whitening(n, tuple(sums), np.zeros((0, dims)), np.zeros(0), np.zeros(0), 0.0)
    polynomial = characteristic_polynomial(rows, scatter)
    roots = largest_roots(polynomial, trace, components)
    vectors = null_vectors(scatter, roots)
    with localcontext(prec=DIGITS):
        matrix = np.array([[Decimal(v) for v in row] for row in scatter], dtype=object)
        scaled = np.array([v / root.sqrt() for v, root in zip(vectors, roots, strict=True)])
        covariance = scaled @ matrix @ scaled.T
        error = max(abs(own - (i == j)) for (i, j), own in np.ndenumerate(covariance))
        return Whitening(n, tuple(sums), vectors.astype(float), np.array([float(root / n / n) for root in roots]),
                         np.array([float(root / trace) for root in roots]), float(error))


def _moments(rows: DataFrame) -> tuple[int, int, list[int], list[list[int]]]:
    """Number of rows and dimensions, sum of each dimension, and sums of products, all exact."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            vectors = batch.column("vector")
            lengths = vectors.value_lengths().to_numpy()
            for dims in np.unique(lengths).tolist():
                x = _whole(vectors.filter(pa.array(lengths == dims)), dims)
                x = np.hstack([np.ones((len(x), 1), dtype=np.int64), x])
                if int(np.abs(x).max()) ** 2 * len(x) < 2 ** 53:  # floating-point sums are exact then, and much faster
                    own = (x.T.astype(float) @ x.astype(float)).astype(np.int64).astype(object)
                else:
                    own = x.T.astype(object) @ x.astype(object)
                totals[dims] = totals[dims] + own if dims in totals else own
        for dims, total in totals.items():
            i, j = np.triu_indices(dims + 1)
            rest, limbs = total[i, j], []
            for _ in range(_LIMBS - 1):
                limbs.append(rest & ((1 << _LIMB_BITS) - 1))
                rest = rest >> _LIMB_BITS
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), dims), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                 *[pa.array(limb.tolist(), pa.int64()) for limb in [*limbs, rest]]], names)

    limbs = [f"limb{k}" for k in range(_LIMBS)]
    names = ["dims", "i", "j", *limbs]
    sums = (rows.select("vector").mapInArrow(add_up, "dims int, i int, j int, " + ", ".join(f"{c} long" for c in limbs))
            .groupBy("dims", "i", "j").agg(*[F.sum(limb).alias(limb) for limb in limbs]))
    found: dict[int, dict[tuple[int, int], int]] = {}
    for dims, i, j, *parts in sums.collect():
        found.setdefault(dims, {})[i, j] = sum(part << _LIMB_BITS * k for k, part in enumerate(parts))
    if not found:
        return 0, 0, [], []
    dims = min(found, key=lambda d: (-found[d][0, 0], d))
    own, every = found[dims], range(1, dims + 1)
    return own[0, 0], dims, [own[0, j] for j in every], [[own[min(i, j), max(i, j)] for j in every] for i in every]


def whiten(rows: DataFrame, fit: Whitening | None) -> DataFrame:
    """A row per vector and component: ``doc``, ``component`` (from 1, falling
    eigenvalues), ``deviation``, ``whitened`` and ``explained``, the component's
    share of the variance.

    ``whitened`` is the centred vector's projection on the component in units of
    its standard deviation. ``deviation`` is the squared distance from the mean,
    times ``n`` squared, exact. Vectors of another length than the fitted ones give
    no rows.
    """
    schema = (T.StructType([rows.schema["doc"]]).add("component", T.IntegerType())
              .add("deviation", T.DecimalType(38, 0)).add("whitened", T.DoubleType())
              .add("explained", T.DoubleType()))
    if fit is None:
        return rows.sparkSession.createDataFrame([], schema)
    count, dims = fit.vectors.shape
    scaled = (fit.vectors / np.sqrt(fit.eigenvalues)[:, None]).T
    sums, square = np.array(fit.sums, dtype=object), sum(s * s for s in fit.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _whole(batch.column("vector"), dims)
            reach = int(np.abs(x).max(initial=0))
            largest = max(fit.n * reach, *map(abs, fit.sums), 1)
            exact = x if 2 * dims * reach * largest < 2 ** 62 else x.astype(object)
            own = sums.astype(exact.dtype)
            centred = (fit.n * exact - own).astype(float) / fit.n
            deviation = [Decimal(fit.n * fit.n * a - 2 * fit.n * b + square) for a, b in zip(
                (exact * exact).sum(axis=1).tolist(), (exact @ own).tolist(), strict=True)]
            row = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(row), pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                 pa.array(deviation, pa.decimal128(38)).take(row), pa.array((centred @ scaled).reshape(-1)),
                 pa.array(np.tile(fit.explained, len(x)))], schema.names)

    return rows.where(F.size("vector") == dims).mapInArrow(project, schema)


def characteristic_polynomial(rows: DataFrame, matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(x - matrix), highest power first, for a symmetric matrix without negative eigenvalues."""
    dims, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    # No coefficient exceeds what equal eigenvalues would give.
    bound = max(math.comb(dims, k) * -(-trace ** k // dims ** k) for k in range(dims + 1))
    primes = _primes((2 * bound).bit_length())

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["prime"].to_numpy()
            found = polynomials_modulo(np.array([[[v % int(p) for v in row] for row in matrix] for p in own],
                                                dtype=np.int64), own)
            yield pd.DataFrame({"prime": own, "coefficients": list(found)})

    spark = rows.sparkSession
    tasks = min(len(primes), max(1, spark.sparkContext.defaultParallelism))
    found = spark.createDataFrame(pd.DataFrame({"prime": primes})).repartition(tasks).mapInPandas(
        reduce, "prime long, coefficients array<long>").collect()
    modulus = math.prod(row["prime"] for row in found)
    total = [0] * (dims + 1)
    for prime, coefficients in found:
        others = modulus // prime
        unit = others * pow(others, -1, prime)
        total = [t + unit * c for t, c in zip(total, coefficients, strict=True)]
    # Remainders stand for the numbers around zero.
    return [(t + modulus // 2) % modulus - modulus // 2 for t in total]


def _primes(bits: int) -> list[int]:
    """The largest primes below 2**31 whose product has more than ``bits`` bits."""
    small = [p for p in range(3, 46341, 2) if all(p % d for d in range(3, math.isqrt(p) + 1, 2))]
    found, top = [], 1 << 31
    while 30 * len(found) <= bits:
        block = np.ones(1 << 16, dtype=bool)
        numbers = np.arange(top - len(block), top)
        for p in [2, *small]:
            block[-(top - len(block)) % p::p] = False
        found += numbers[block][::-1].tolist()
        top -= len(block)
    return found[:bits // 30 + 1]


def polynomials_modulo(matrices: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Characteristic polynomial of each matrix modulo its prime, by similarity to Hessenberg form."""
    h, p, size = matrices.copy(), primes.astype(np.int64), matrices.shape[1]
    every = np.arange(len(p))
    for k in range(size - 2):
        pivot = k + 1 + np.argmax(h[:, k + 1:, k] != 0, axis=1)
        row = h[:, k + 1].copy()
        h[:, k + 1], h[every, pivot] = h[every, pivot], row
        column = h[:, :, k + 1].copy()
        h[:, :, k + 1], h[every, :, pivot] = h[every, :, pivot], column
        factor = h[:, k + 2:, k] * _inverse(h[:, k + 1, k], p)[:, None] % p[:, None]
        h[:, k + 2:] = (h[:, k + 2:] - factor[:, :, None] * h[:, k + 1, None, :] % p[:, None, None]) % p[:, None, None]
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factor[:, None, :] % p[:, None, None]).sum(axis=2)) % p[:, None]

    found = [np.zeros((len(p), size + 1), dtype=np.int64)]  # lowest power first
    found[0][:, 0] = 1
    for k in range(size):
        own = np.roll(found[k], 1, axis=1) - h[:, k, k, None] * found[k] % p[:, None]
        below = np.ones(len(p), dtype=np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % p
            own -= (below * h[:, i, k] % p)[:, None] * found[i] % p[:, None]
        found.append(own % p[:, None])
    return found[-1][:, ::-1]


def _inverse(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Inverses modulo the primes; 0 for 0."""
    return np.array([pow(int(v), -1, int(p)) if v else 0 for v, p in zip(values, primes, strict=True)], dtype=np.int64)


def largest_roots(polynomial: list[int], above: int, count: int) -> list[Decimal]:
    """The largest positive roots, as often as they occur, of a polynomial with only real roots.

    ``above`` is at least as large as any root. After a shift to a point, the
    coefficients change sign once for each root beyond it.
    """
    while len(polynomial) > 1 and not polynomial[-1]:
        polynomial = polynomial[:-1]  # roots at zero
    count = min(count, len(polynomial) - 1)
    scaled = [c << _ROOT_BITS * k for k, c in enumerate(polynomial)]

    def beyond(point: int) -> int:
        shifted = scaled.copy()
        for end in range(len(shifted) - 1, 0, -1):
            for k in range(1, end + 1):
                shifted[k] += point * shifted[k - 1]
        signs = [c > 0 for c in shifted if c]
        return sum(a != b for a, b in zip(signs, signs[1:], strict=False))

    roots = []
    known = {0: len(polynomial) - 1, above << _ROOT_BITS: 0}
    for nth in range(1, count + 1):
        low = max(point for point, n in known.items() if n >= nth)
        high = min(point for point, n in known.items() if n < nth)
        while known[low] - known[high] > 1 and high - low > 1:
            middle = (low + high) // 2
            known[middle] = beyond(middle)
            low, high = (middle, high) if known[middle] >= nth else (low, middle)
        if high - low > 1:
            low = _bisect(scaled, low, high)
        roots.append(low)
    with localcontext(prec=2 * DIGITS):
        return [Decimal(root) / (1 << _ROOT_BITS) for root in roots]


def _bisect(polynomial: list[int], low: int, high: int) -> int:
    """The only root between two points, rounded down; it may lie on ``high``."""

    def value(point: int) -> int:
        total = 0
        for c in polynomial:
            total = total * point + c
        return total

    end = value(high)
    if not end:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        own = value(middle)
        if not own:
            return middle
        low, high = (low, middle) if (own > 0) == (end > 0) else (middle, high)
    return low


def null_vectors(matrix: list[list[int]], roots: list[Decimal]) -> np.ndarray:
    """A unit vector for every root, at right angles to those before it, its largest entry positive."""
    with localcontext(prec=DIGITS):
        whole = np.array([[Decimal(v) for v in row] for row in matrix], dtype=object)
        found: list[np.ndarray] = []
        start = np.random.default_rng(1)
        for root in roots:
            # Just beside the root the system can be solved, and what the null space holds outgrows the rest.
            factors = _factorised(whole - np.diag([root * (1 + Decimal(10) ** (8 - DIGITS // 2))] * len(whole)))
            vector = np.array([Decimal(int(v)) for v in start.integers(-999, 1000, len(whole))], dtype=object)
            for _ in range(4):
                vector = _solved(*factors, vector / max(abs(vector)))
                for _ in range(2):
                    for other in found:
                        vector = vector - (vector @ other) * other
                    vector = vector / (vector @ vector).sqrt()
            found.append(vector if vector[np.argmax(np.abs(vector.astype(float)))] > 0 else -vector)
        return np.array(found, dtype=object).reshape(len(found), len(whole))


def _factorised(a: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Triangular factors of ``a`` with its rows swapped, and their order."""
    a, order = a.copy(), list(range(len(a)))
    for k in range(len(a)):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], order[k], order[pivot] = a[[pivot, k]], order[pivot], order[k]
        a[k + 1:, k] /= a[k, k]
        a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])
    return a, order


def _solved(a: np.ndarray, order: list[int], b: np.ndarray) -> np.ndarray:
    x = b[order]
    for k in range(1, len(a)):
        x[k] -= a[k, :k] @ x[:k]
    for k in reversed(range(len(a))):
        x[k] = (x[k] - a[k, k + 1:] @ x[k + 1:]) / a[k, k]
    return x
