"""Whitening of embeddings: principal directions with unit variance.

The fit counts every distinct vector once, so copies do not pull the
directions. Spark sums the vectors, then the products of their centred
entries; each task reduces its rows to one matrix, and only matrices of the
size of one covariance reach the driver. The covariance is factored there by a pivoted Cholesky
decomposition, which stops at its rank. One-sided Jacobi rotations then make
the factor's columns orthogonal: their squared norms are the eigenvalues and
the scaled columns are the components. Working on the factor instead of on
the covariance keeps small eigenvalues accurate.

Left out are rows whose vector is null, is empty, has null or non-finite entries, or
has another length than most vectors (the longer one of equally frequent
lengths). Directions without variance give no component, so a table with one
distinct vector, or with none, has no components.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinledger.plans.workspace import new_run_dir

MAX_SWEEPS = 60


class Whitening(NamedTuple):
    """What a fit found: components are the columns of ``components``, by falling variance."""

    count: int
    sums: list
    variances: np.ndarray
    total_variance: float
    components: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums])


def usable_vectors(table: DataFrame, column: str) -> DataFrame:
    """The rows whose vector can be whitened."""
    vector = F.col(column)
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < F.lit(float("inf"))))
    good = table.where(vector.isNotNull() & (F.size(vector) > 0) & finite)
    lengths = good.groupBy(F.size(vector).alias("length")).agg(F.count(F.lit(1)).alias("n"))
    common = lengths.agg(F.max(F.struct("n", "length")).alias("best")).first()["best"]
    return good.where(F.size(vector) == (common["length"] if common else 0))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """The rows of a list column of equal lengths."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def _covariance(vectors: DataFrame, count: int, mean: np.ndarray) -> np.ndarray:
    """Covariance of the column ``vector`` around ``mean``, with divisor ``count``."""
    size = len(mean)
    upper = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch.column("vector")) - mean
            scatter += centred.T @ centred
        yield pa.record_batch([pa.array(np.arange(len(upper[0]))), pa.array(scatter[upper])], ["place", "product"])

    # tasks add up their own rows, and the shuffle adds up tasks, so the driver gets one matrix
    summed = vectors.select("vector").mapInArrow(run, "place long, product double").groupBy("place").agg(F.sum("product").alias("product")).toArrow()
    covariance = np.zeros((size, size))
    place = summed["place"].to_numpy()
    covariance[upper[0][place], upper[1][place]] = summed["product"].to_numpy() / count
    return covariance + np.triu(covariance, 1).T


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``L`` with ``L @ L.T`` equal to a positive semidefinite matrix and as many columns as its rank.

    Each step takes the largest variance that is left; with rows in the order
    of the steps the factor is lower triangular.
    """
    left = np.diag(matrix).astype(float).copy()
    tolerance = len(matrix) * np.finfo(float).eps * max(left.max(initial=0.0), 0.0)
    columns = np.zeros((len(matrix), 0))
    while columns.shape[1] < len(matrix):
        pivot = int(np.argmax(left))
        if left[pivot] <= tolerance:
            break
        column = (matrix[:, pivot] - columns @ columns[pivot]) / np.sqrt(left[pivot])
        columns = np.column_stack([columns, column])
        left -= column**2
        left[pivot] = 0.0
    return columns


def _rounds(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of ``n`` columns once, in rounds of disjoint pairs."""
    ring = np.arange(n + n % 2)  # an odd column out pairs with a number that does not exist
    for _ in range(len(ring) - 1):
        a, b = ring[: len(ring) // 2], ring[len(ring) // 2 :][::-1]
        real = (a < n) & (b < n)
        yield a[real], b[real]
        ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])


def jacobi_components(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors of ``factor @ factor.T``, by falling eigenvalue.

    Rotates pairs of columns until all are orthogonal to working precision.
    """
    columns = factor.copy()
    for _ in range(MAX_SWEEPS):
        worst = 0.0
        for a, b in _rounds(columns.shape[1]):
            x, y = columns[:, a], columns[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            angle = np.abs(xy) / np.sqrt(xx * yy)
            worst = max(worst, angle.max(initial=0.0))
            turn = angle > np.finfo(float).eps
            zeta = (yy - xx) / np.where(turn, 2 * xy, 1.0)
            tangent = np.where(turn, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            columns[:, a], columns[:, b] = cosine * (x - tangent * y), cosine * (y + tangent * x)
        if worst <= len(factor) * np.finfo(float).eps:
            break
    variances = (columns**2).sum(0)
    order = np.argsort(-variances, kind="stable")
    return variances[order], columns[:, order] / np.sqrt(variances[order])


def distinct_vectors(table: DataFrame, column: str) -> DataFrame:
    """Each distinct vector once, as a written table with the column ``vector``."""
    path = new_run_dir(table.sparkSession, "distinct-vectors")
    table.select(F.col(column).alias("vector")).distinct().write.parquet(path)
    return table.sparkSession.read.parquet(path)


def fit_whitening(distinct: DataFrame) -> Whitening:
    """Learn the components of the column ``vector``; sums of whole numbers are exact."""
    entries = distinct.select(F.posexplode("vector").alias("place", "entry"))
    summed = entries.groupBy("place").agg(F.sum("entry").alias("s"), F.count(F.lit(1)).alias("n")).orderBy("place").collect()
    if not summed:
        return Whitening(0, [], np.zeros(0), 0.0, np.zeros((0, 0)))
    count, sums = summed[0]["n"], [row["s"] for row in summed]
    covariance = _covariance(distinct, count, np.array([s / count for s in sums]))
    variances, components = jacobi_components(pivoted_cholesky(covariance))
    return Whitening(count, sums, variances, float(np.trace(covariance)), components)


def whitened(vector: Column, model: Whitening, components: int | None = None) -> Column:
    """The vector in terms of the first ``components`` components, each scaled to unit variance."""
    mean, weights = model.mean, (model.components / np.sqrt(model.variances))[:, :components]

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        out = (_matrix(vectors) - mean) @ weights
        return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * out.shape[1], pa.int32()), pa.array(out.ravel()))

    return project(vector) if len(mean) else F.array().cast("array<double>")


def identity_error(distinct: DataFrame, model: Whitening, components: int | None = None) -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest entry of the difference."""
    size = len(model.variances[:components])
    if not size:
        return 0.0
    projected = distinct.select(whitened(F.col("vector"), model, components).alias("vector"))
    return float(np.abs(_covariance(projected, model.count, np.zeros(size)) - np.eye(size)).max())
