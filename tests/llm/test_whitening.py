"""Whitened vectors equal those of a plain eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinledger.llm import whitening as W

SCHEMA = "vec_id long, vector array<double>, whitened string"


def test_factor_and_components_equal_an_eigendecomposition():
    rng = np.random.default_rng(1)
    for size, rank in ((1, 1), (7, 7), (12, 5), (40, 40)):
        points = rng.normal(size=(3 * size, rank)) @ (rng.normal(size=(rank, size)) * 10.0 ** -np.arange(rank)[:, None].clip(0, 6))
        matrix = points.T @ points
        factor = W.pivoted_cholesky(matrix)
        assert factor.shape[1] <= rank and np.allclose(factor @ factor.T, matrix, atol=1e-12 * np.trace(matrix))
        variances, components = W.jacobi_components(factor)
        assert np.allclose(components.T @ components, np.eye(len(variances)), atol=1e-12)
        assert np.allclose(variances, np.linalg.eigvalsh(matrix)[::-1][: len(variances)], rtol=1e-9, atol=1e-13 * variances[0])
    assert W.pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


def test_vectors_become_uncorrelated(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 1e6
    rows = [(i, p.tolist(), "") for i, p in enumerate(points)] + [(1000 + i, points[0].tolist(), "") for i in range(500)]
    bad = [None, [], [1.0, 2.0], [None] * 6, [float("nan")] * 6, [1.0] * 5 + [float("inf")]]
    table = spark.createDataFrame(rows + [(-1, b, None) for b in bad], SCHEMA)
    good = W.usable_vectors(table, "vector")
    distinct = W.distinct_vectors(good, "vector")
    model = W.fit_whitening(distinct)
    assert model.count == 300
    assert W.identity_error(distinct, model) < 1e-9
    found = good.withColumn("whitened", W.whitened(F.col("vector"), model, 4)).collect()
    assert len(found) == 800
    centred = points - points.mean(0)
    variances, vectors = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ vectors[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    for r in found:
        assert np.allclose(np.abs(r.whitened), np.abs(expected[r.vec_id if r.vec_id < 1000 else 0]), atol=1e-6)


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [2.0, 3.0], ""), (2, [2.0, 3.0], "")]])
def test_vectors_without_variance_have_no_components(spark, rows):
    good = W.usable_vectors(spark.createDataFrame(rows, SCHEMA), "vector")
    distinct = W.distinct_vectors(good, "vector")
    model = W.fit_whitening(distinct)
    assert W.identity_error(distinct, model) == 0
    assert all(r.w == [] for r in good.select(W.whitened(F.col("vector"), model).alias("w")).collect())
