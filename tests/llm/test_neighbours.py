"""Search in an index against all pairs. Vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, node string"


def brute(rows, k=5):
    """Nearest by cosine in double precision, ties to the smaller id."""
    good = {i: np.array(v, "f4").astype("f8") for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in (i for i in good if i % 50 == 0):
        cos = lambda i: float(good[i] @ good[q] / (np.sqrt(good[i] @ good[i]) * np.sqrt(good[q] @ good[q])))
        out[q] = sorted((-round(cos(i), 12), i) for i in good if i != q)[:k]
    return out


def found(spark, rows):
    out = {}
    for r in neighbours.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((-round(r.score, 12), r.vec_id))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_recall_on_scattered_vectors(spark):
    """Groups around centres, which a search has to tell apart."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16)).astype("f4").tolist(), "x") for i in range(3000)]
    right, mine = brute(rows), found(spark, rows)
    assert mine.keys() == right.keys()
    assert np.mean([len(set(mine[q]) & set(right[q])) / 5 for q in right]) >= 0.95


def test_copies_and_odd_vectors(spark):
    """More copies than a graph node has neighbours; NULLs, zeros, infinities, huge and tiny values."""
    rng = np.random.default_rng(5)
    rows = [(i, [1.0, 2.0, 3.0], "copy") for i in range(130)]
    rows += [(200 + i, rng.normal(size=3).astype("f4").tolist(), None) for i in range(101)]
    rows += [(400, None, ""), (450, [0.0, 0.0, 0.0], ""), (500, [1.0, None, 2.0], ""), (550, [float("nan"), 1.0, 1.0], ""), (600, [float("inf"), 1.0, 1.0], "")]
    rows += [(650, [1e30, 2e30, 1e30], ""), (651, [1e-20, 2e-20, 1e-20], ""), (None, [1.0, 2.0, 3.0], ""), (50, [1.0, 2.0, 3.0], "again")]
    assert found(spark, rows) == brute(rows)


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_vectors(spark, n):
    rows = [(50 * i, [1.0, float(i)], "") for i in range(n)]
    assert found(spark, rows) == {q: v for q, v in brute(rows).items() if v}


def test_only_queries_are_copied_to_cells(spark, monkeypatch):
    """Every vector is in one cell, also with cells dealt out to several tasks; a search opens
    as many cells as scattered vectors need and few where vectors lie in tight groups."""
    monkeypatch.setattr(neighbours, "CELL", 50)
    monkeypatch.setattr(neighbours, "MOST", 40)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(20, 16))
    needed = []
    for spread in (0.02, 5.0):
        rows = [(i, (centres[i % 20] + spread * rng.normal(size=16)).astype("f4").tolist(), "x") for i in range(2001)]
        nodes = spark.createDataFrame(rows, SCHEMA).select(F.col("vec_id").alias("node"), neighbours.packed(F.col("embedding")).alias("unit"))
        indexed, found_centres = neighbours.in_cells(nodes)
        assert indexed.count() == indexed.select("node").distinct().count() == 2001 and len(found_centres) == 40
        needed.append(neighbours.cells_needed(indexed, nodes.where("node % 50 = 0"), found_centres, 5))
        right, mine = brute(rows), found(spark, rows)
        assert mine.keys() == right.keys()
        assert np.mean([len(set(mine[q]) & set(right[q])) / 5 for q in right]) >= 0.9
    assert needed[0] <= 10 < needed[1] <= 40
