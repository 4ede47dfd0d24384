"""Whitening of embeddings on their main components.

Vectors are turned into whole numbers, so their scatter matrix is exact at any
number of rows and does not depend on how they are split into tasks.  Its
characteristic polynomial, taken modulo one prime per row of a Spark job,
gives the eigenvalues (see ``exact_spectrum``).  Only the matrix, whose size is
the square of the vectors' length, comes to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import checkpointed, shuffle_partitions
from .exact_spectrum import FRACTION_BITS, combine, largest_roots, null_vectors, polynomial_modulo, primes_above

SCALE = 256
LARGEST = 2 ** 31 // SCALE  # entries must be smaller, so that scaled ones fit 32 bits
COMPONENTS = 4

_SUMS = pa.schema([("i", pa.int32()), ("j", pa.int32()), ("total", pa.decimal128(38))])


@dataclass
class Whitening:
    """Rows fitted to, their sums by dimension, components (one per row), their
    eigenvalues and the trace of the covariance."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: list[float]
    trace: float


def whole_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """``vectors`` with ``_x``, the whole part of ``SCALE`` times each entry.

    Rows go whose vector is NULL, empty, holds an entry that is NULL, not
    finite or ``LARGEST`` or more in size, or is not as long as most are."""
    usable = vectors.where(F.forall(column, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
                           & (F.size(column) > 0))
    length = usable.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return (usable.where(F.size(column) == (length.length if length else 0))
            .withColumn("_x", F.transform(column, lambda c: F.floor(c.cast("double") * SCALE).cast("int"))))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _exact_product(x: np.ndarray) -> np.ndarray:
    """x' x without rounding: in floating point where every sum fits its 53 bits."""
    most = int(abs(x).max())
    if most * most * len(x) < 2 ** 53:
        return (x.T.astype(np.float64) @ x.astype(np.float64)).astype(np.int64).astype(object)
    return x.T.astype(object) @ x.astype(object)


def scatter(x: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """Number of the vectors ``_x``, their sums S, and n * sum(x x') - S S'."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | int = 0
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(0))
                total = total + _exact_product(np.hstack([np.ones((len(rows), 1), np.int64), rows]))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                              pa.array(map(Decimal, total[i, j]), pa.decimal128(38))], schema=_SUMS)

    rows = (x.select("_x").mapInArrow(partial, "i int, j int, total decimal(38,0)")
            .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    sums = {(r.i, r.j): int(r.total) for r in rows}
    size = max((j for _, j in sums), default=0)
    n, s = sums.get((0, 0), 0), [sums[0, j] for j in range(1, size + 1)]
    return n, s, [[n * sums[min(i, j), max(i, j)] - s[i - 1] * s[j - 1] for j in range(1, size + 1)] for i in range(1, size + 1)]


def characteristic_polynomial(x: DataFrame, matrix: list[list[int]]) -> list[int]:
    """det(t - matrix), constant first, with one prime per row of a Spark job."""
    trace, size = sum(matrix[i][i] for i in range(len(matrix))), len(matrix)
    primes = primes_above((2 + trace // size) ** size)  # no coefficient is larger

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = np.array(matrix, object)
        for batch in batches:
            found = [polynomial_modulo((exact % p).astype(np.int64), p).tolist() for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["prime", "found"])

    rows = x.sparkSession.createDataFrame([(p,) for p in primes], "prime bigint")
    rows = rows.repartition(min(len(primes), shuffle_partitions(x)), "prime").mapInArrow(residues, "prime bigint, found array<bigint>")
    return combine({r.prime: np.array(r.found, np.int64) for r in rows.collect()})


def fit_whitening(x: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Largest components of the distinct vectors ``_x``; fewer where the
    covariance has fewer positive eigenvalues."""
    n, sums, matrix = scatter(x)
    trace = sum(matrix[i][i] for i in range(len(matrix)))
    if not trace:
        return Whitening(n, sums, np.zeros((0, len(sums))), [], 0.0)
    roots = list(largest_roots(characteristic_polynomial(x, matrix), trace, components))
    # The matrix is n * n times the covariance.
    return Whitening(n, sums, null_vectors(matrix, roots), [r / (n * n << FRACTION_BITS) for r in roots], trace / (n * n))


def project(x: str, fit: Whitening) -> Column:
    """Struct of ``deviation`` (sum of (n * x - S)**2, exact) and ``whitened``
    (one value for each component)."""
    scale = fit.n * np.sqrt(np.array(fit.eigenvalues))

    @F.arrow_udf("deviation decimal(38,0), whitened array<double>")
    def of(vectors: pa.Array) -> pa.Array:
        rows = _matrix(vectors) if len(vectors) else np.zeros((0, len(fit.sums)), np.int64)
        most = fit.n * int(abs(rows).max(initial=0)) + max(map(abs, fit.sums))
        kind = np.int64 if most * most * len(fit.sums) < 2 ** 63 else object  # else Python's own whole numbers
        centred = rows.astype(kind) * fit.n - np.array(fit.sums, kind)
        values = centred.astype(np.float64) @ fit.components.T / scale
        return pa.StructArray.from_arrays([pa.array(map(Decimal, (centred * centred).sum(1).tolist()), pa.decimal128(38)),
                                           pa.array(list(values), pa.list_(pa.float64()))], ["deviation", "whitened"])

    return of(x)


def identity_error(x: DataFrame, fit: Whitening) -> float:
    """Largest entry, in size, of the covariance of the whitened vectors less
    the identity matrix."""
    values = x.select(project("_x", fit)["whitened"].alias("w"))
    count = len(fit.eigenvalues)
    pairs = [F.abs(F.covar_pop(F.col("w")[i], F.col("w")[j]) - float(i == j)) for i in range(count) for j in range(i, count)]
    return values.agg(F.greatest(*pairs, F.lit(0.0), F.lit(0.0))).first()[0]


def whiten(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """Whitened value of every usable vector on each of the main components.

    Covariance and mean are those of the distinct vectors, so copies carry no
    weight.  One row for each row of ``vectors`` and component (from 1, by
    falling eigenvalue), with the number of vectors fitted to, the vector's
    exact squared ``deviation`` from the mean, the share of all variance that
    the component explains, and how far the covariance of the whitened vectors
    is from the identity.  Unusable vectors (see ``whole_vectors``) give no
    rows; nor does a table without variance, an empty one included.
    """
    scaled = whole_vectors(vectors.select(key, column), column).select(key, "_x")
    distinct = checkpointed(scaled.select("_x").distinct())
    fit = fit_whitening(distinct, components)
    error = identity_error(distinct, fit) if fit.eigenvalues else 0.0
    explained = F.array(*[F.lit(e / fit.trace) for e in fit.eigenvalues]).cast("array<double>")
    found = scaled.where(F.lit(bool(fit.eigenvalues))).select(key, project("_x", fit).alias("_found"))
    return (found.select(key, "_found.deviation", F.posexplode("_found.whitened").alias("_at", "whitened"))
            .select(key, (F.col("_at") + 1).cast("int").alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("_at")).alias("explained"), F.lit(error).alias("identity_error")))
