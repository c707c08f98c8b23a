"""Sums over a column of vectors: totals, and the products of every two dimensions.

Each task multiplies its own rows, which gives a small square matrix however many
rows it has. These are merged in two steps, first by groups and then all groups,
so no task has to take the matrices of all others. Sums are kept as distances
from the mean, which costs no digits if all values share a large offset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "n long, mean binary, products binary"


def _added(a: tuple, b: tuple) -> tuple:
    """Count, means and products around the mean of two sets of rows together."""
    n = a[0] + b[0]
    gap = b[1] - a[1]
    return n, a[1] + gap * (b[0] / n), a[2] + b[2] + np.outer(gap, gap) * (a[0] * b[0] / n)


def _row(total: tuple | None) -> Iterator[pa.RecordBatch]:
    if total is not None:
        yield pa.record_batch([pa.array([total[0]]), *(pa.array([x.tobytes()], pa.binary()) for x in total[1:])], names=["n", "mean", "products"])


def complete(vector: Column, size: int) -> Column:
    """True for vectors of ``size`` finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) == size) & F.forall(vector, finite), F.lit(False))


def dimension_products(vectors: DataFrame, column: str, size: int) -> DataFrame:
    """One row for every two dimensions i <= j (from 1): n, the means of both and
    ``product``, the sum of the products of their distances from the mean.

    Vectors that aren't ``size`` finite numbers are left out; without any there
    are no rows.
    """
    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype("f8")
                mean = rows.mean(axis=0)
                part = len(rows), mean, (rows - mean).T @ (rows - mean)
                total = part if total is None else _added(total, part)
        yield from _row(total)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for n, mean, products in zip(*(c.to_pylist() for c in batch.columns)):
                part = n, np.frombuffer(mean), np.frombuffer(products).reshape(size, size)
                total = part if total is None else _added(total, part)
        yield from _row(total)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in merged(batches):
            n, mean, products = (c[0].as_py() for c in batch.columns)
            i, j = np.triu_indices(size)
            mean = np.frombuffer(mean)
            yield pa.record_batch([pa.array(i + 1, pa.int32()), pa.array(j + 1, pa.int32()), pa.array([n] * len(i), pa.int64()),
                                   pa.array(mean[i]), pa.array(mean[j]), pa.array(np.frombuffer(products).reshape(size, size)[i, j])],
                                  names=["i", "j", "n", "mean_i", "mean_j", "product"])

    parts = vectors.where(complete(F.col(column), size)).select(column).mapInArrow(multiplied, PART)
    groups = max(1, int(vectors.sparkSession.sparkContext.defaultParallelism))
    return (parts.repartition(groups).mapInArrow(merged, PART).coalesce(1)
            .mapInArrow(listed, "i int, j int, n long, mean_i double, mean_j double, product double"))


def principal_components(products: DataFrame) -> DataFrame:
    """Directions of falling variance from the rows of ``dimension_products``.

    Only the square of the number of dimensions comes to the driver.
    """
    spark = products.sparkSession
    schema = "component int, variance double, cumulative_share double, direction array<double>"
    rows = products.collect()
    if not rows or rows[0]["n"] < 2:
        return spark.createDataFrame([], schema)
    size = max(r["j"] for r in rows)
    covariance = np.zeros((size, size))
    for r in rows:
        covariance[r["i"] - 1, r["j"] - 1] = covariance[r["j"] - 1, r["i"] - 1] = r["product"] / (r["n"] - 1)
    values, directions = np.linalg.eigh(covariance)
    values, directions = np.maximum(values[::-1], 0), directions[:, ::-1].T
    total = values.sum()
    shares = np.cumsum(values) / total if total else [None] * size
    return spark.createDataFrame([(k + 1, float(v), None if s is None else float(s), d.tolist())
                                  for k, (v, s, d) in enumerate(zip(values, shares, directions))], schema)
