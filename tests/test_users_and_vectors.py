"""Current properties, and sums over vectors. Events and vectors are made up."""

import os
import random

import numpy as np
import pytest

from lodestar.operators import matrices
from lodestar.plans import vectors


EVENTS = [
    (1, "2024-01-01 00:00:00", 7, '{"plan": "free", "Plan": "other", "age": 1.50}'),
    (2, "2024-01-02 00:00:00", 7, '{"plan": "paid", "tags": [1, 2]}'),
    (2, "2024-01-02 00:00:00", 7, '{"plan": "paid", "tags": [1, 2]}'),
    (3, "2024-01-02 00:00:00", 7, '{"plan": null}'),
    (4, "2024-01-03 00:00:00", 7, "[1]"), (5, "2024-01-03 00:00:00", 7, "not json"), (6, "2024-01-03 00:00:00", 7, None),
    (7, None, 7, '{"plan": "lost"}'), (8, "2024-01-09 00:00:00", None, '{"plan": "nobody"}'), (9, "2024-01-01 00:00:00", 8, "{}"),
]


def test_components_against_numpy(spark, sf001):
    found = vectors.embedding_principal_components(spark, sf001).orderBy("component").collect()
    data = np.stack([r.embedding for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]).astype("f8")
    covariance = np.cov(data.T)
    assert np.allclose([r.variance for r in found], np.linalg.eigvalsh(covariance)[::-1])
    ways = np.array([r.direction for r in found])
    assert np.allclose(ways @ ways.T, np.eye(64)) and np.allclose(ways @ covariance @ ways.T, np.diag([r.variance for r in found]))
    assert found[-1].cumulative_share == pytest.approx(1)


def test_products_with_an_offset_and_odd_vectors(spark):
    """A common offset of a billion; NULLs, wrong lengths and missing numbers are left out."""
    rng = np.random.default_rng(3)
    data = rng.normal(size=(300, 3)) + 1e9
    odd = [(None,), ([1.0],), ([1.0, None, 2.0],), ([float("nan")] * 3,), ([float("inf"), 1.0, 1.0],)]
    df = spark.createDataFrame([(v.tolist(),) for v in data] + odd, "v array<double>").repartition(7)
    found = {(r.i, r.j): r for r in matrices.dimension_products(df, "v", 3).collect()}
    assert len(found) == 6 and {r.n for r in found.values()} == {300}
    for (i, j), r in found.items():
        assert r.product / 299 == pytest.approx(np.cov(data.T - 1e9)[i - 1, j - 1], rel=1e-5, abs=1e-6)


@pytest.mark.parametrize("rows,expected", [([], 0), ([([1.0, 2.0],)], 0), ([([1.0, 2.0],)] * 2, 2)])
def test_few_vectors(spark, rows, expected):
    found = matrices.principal_components(matrices.dimension_products(spark.createDataFrame(rows, "v array<float>"), "v", 2)).collect()
    assert len(found) == expected and all(r.variance == 0 and r.cumulative_share is None for r in found)
