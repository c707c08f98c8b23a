"""Nearest neighbours by cosine, from an index of cells.

Each vector lies in the cell of the centre closest to it; centres are a sample of
the vectors, so dense places have more of them. A search looks through the cells
whose centres are closest to the query. How many it needs depends on the data, so
this is measured: some queries are compared with all vectors, which tells how far
down their lists of cells the right answers lie.

Rows with equal vectors are one node, so any number of copies costs one search.
Only queries are copied to several cells; every other vector moves once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.frames import join_counted, staged

#: Vectors in a cell, on average, until there are CELLS of them; then cells grow.
CELL, CELLS = 1_000, 256
#: Vectors, and queries, that a task compares at most; larger cells are dealt out.
MOST = 100_000
#: Queries compared with all vectors, and the share of their neighbours to be found.
MEASURED, RECALL = 200, 0.98


def packed(vector: Column) -> Column:
    """The unit vector in single precision, enough to compare; scores come from the original."""
    @F.pandas_udf("binary")
    def unit(vectors):
        rows = np.stack(vectors.to_numpy()).astype("f8") if len(vectors) else np.empty((0, 1))
        rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
        rows /= np.sqrt((rows * rows).sum(axis=1, keepdims=True))
        return vectors.__class__([r.tobytes() for r in rows.astype("f4")], dtype=object)

    return unit(vector)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), "f4").reshape(len(rows), -1 if rows else 0)


def _order(units: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The cells for each of ``units``, closest centre first."""
    return np.argsort(-(units @ centres.T), axis=1, kind="stable")


def _closest(asking: np.ndarray, units: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of ``asking``, places and scores of its ``most`` closest ``units``."""
    most, step = min(most, len(units)), max(1, 2**22 // max(1, len(units)))
    for i in range(0, len(asking), step):
        scores = asking[i:i + step] @ units.T
        first = np.argpartition(-scores, most - 1, axis=1)[:, :most]
        yield from zip(first, np.take_along_axis(scores, first, 1))


def in_cells(nodes: DataFrame, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """``nodes`` (node, unit) with their cell, and the centres of all cells."""
    cells = max(1, min(CELLS, nodes.count() // CELL))
    chosen = nodes.orderBy(F.xxhash64("node", F.lit(seed)), "node").limit(cells).select("unit").toArrow()
    centres = _matrix(chosen["unit"])

    @F.pandas_udf("int")
    def cell(units):
        rows = _matrix(pa.chunked_array([pa.array(units, pa.binary())]))
        return units.__class__((rows @ centres.T).argmax(axis=1) if len(rows) else [], dtype="int32")

    return staged(nodes.select("node", "unit", cell("unit").alias("cell")), "cells"), centres


def cells_needed(indexed: DataFrame, asking: DataFrame, centres: np.ndarray, k: int, recall: float = RECALL) -> int:
    """In how many cells a search has to look to find ``recall`` of the ``k`` closest.

    Measured on up to ``MEASURED`` of the queries ``asking`` (node, unit).
    """
    some = asking.orderBy(F.xxhash64("node"), "node").limit(MEASURED).select("node", "unit").toArrow()
    if len(centres) < 2 or not len(some):
        return len(centres)
    ids, units = some["node"].to_numpy(), _matrix(some["unit"])
    rank = np.argsort(_order(units, centres), axis=1)

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                nodes, cells = batch["node"].to_numpy(), batch["cell"].to_numpy()
                for q, (at, scores) in enumerate(_closest(units, _matrix(pa.chunked_array([batch["unit"]])), k + 1)):
                    other = nodes[at] != ids[q]
                    yield pa.record_batch([pa.array(np.full(other.sum(), q)), pa.array(scores[other]), pa.array(rank[q, cells[at[other]]])], names=["q", "score", "rank"])

    best = F.slice(F.sort_array(F.collect_list(F.struct("score", "rank")), asc=False), 1, k)
    found = indexed.mapInArrow(ranked, "q long, score float, rank long").groupBy("q").agg(best.alias("best")).select(F.explode("best.rank").alias("rank"))
    ranks = np.sort(found.toArrow()["rank"].to_numpy())
    return int(ranks[int(np.ceil(recall * len(ranks))) - 1]) + 1 if len(ranks) else len(centres)


def _searched(nodes: DataFrame, starts: DataFrame, k: int, most: int) -> DataFrame:
    """The ``most`` closest nodes found for each of ``starts`` (node), closest first, as near."""
    indexed, centres = in_cells(nodes)
    asking = staged(starts.join(nodes, "node").select("node", "unit"), "asking")
    needed, sets = cells_needed(indexed, asking, centres, k), max(1, -(-asking.count() // MOST))

    @F.pandas_udf("array<int>")
    def cells(units):
        rows = _matrix(pa.chunked_array([pa.array(units, pa.binary())]))
        return units.__class__(list(_order(rows, centres)[:, :needed].astype("int32")) if len(rows) else [], dtype=object)

    def compared(asking: pa.Table, vectors: pa.Table) -> pa.Table:
        ids, found = vectors["node"].to_numpy(), []
        if len(ids) and len(asking):
            found = list(_closest(_matrix(asking["unit"]), _matrix(vectors["unit"]), most))
        return pa.table({"node": asking["node"][:len(found)], "near": pa.array([ids[at] for at, _ in found], pa.list_(pa.int64())),
                         "score": pa.array([scores for _, scores in found], pa.list_(pa.float32()))})

    parts = F.broadcast(indexed.groupBy("cell").agg(F.ceil(F.count("*") / MOST).cast("int").alias("parts")))
    upto = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    vectors = (indexed.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
               .select("cell", "part", upto(F.lit(sets)).alias("set"), "node", "unit"))
    visits = (asking.select("node", "unit", F.pmod(F.xxhash64("node"), F.lit(sets)).cast("int").alias("set"), F.explode(cells("unit")).alias("cell"))
              .join(parts, "cell").select("cell", upto(F.col("parts")).alias("part"), "set", "node", "unit"))
    by = ["cell", "part", "set"]
    found = visits.groupBy(*by).cogroup(vectors.groupBy(*by)).applyInArrow(compared, "node long, near array<long>, score array<float>")
    best = F.slice(F.sort_array(F.flatten(F.collect_list(F.arrays_zip("score", "near"))), asc=False), 1, most)
    return found.groupBy("node").agg(best.alias("b")).select("node", F.col("b.near").alias("near"))


def cosine(a: Column, b: Column) -> Column:
    """In double precision, from the original components."""
    wide = lambda v: F.transform(v, lambda x: x.cast("double"))
    dot = lambda x, y: F.aggregate(F.zip_with(wide(x), wide(y), lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)
    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def usable(vector: Column) -> Column:
    """Neither NULL nor all zeros, and every component is a finite number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) closest to each row for
    which ``queries`` holds: query_id, rank, vec_id and score, the cosine.

    All rows but the query itself are candidates; equal scores go by vec_id.
    Vectors that are NULL, zero or not finite take no part; nor do rows without
    an id. Repeated rows with one id count once. All vectors must have one length.
    """
    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(usable(F.col("embedding"))).dropDuplicates(["vec_id"])
    order = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    # Of equal vectors, no more than k + 1 can be among anyone's k closest.
    copies = rows.select("vec_id", "embedding").withColumn("r", order).where(F.col("r") <= k + 1)
    classes = copies.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    nodes = staged(classes.select("node", "ids", "embedding", packed(F.col("embedding")).alias("unit")), "nodes")
    asked = staged(rows.where("asks").select("vec_id", "embedding").join(nodes.select("embedding", "node"), "embedding").select("vec_id", "node"), "queries")
    starts = asked.groupBy("node").agg(F.count("*").alias("times"))
    # Single precision may swap close scores, so some more are scored exactly.
    found = _searched(nodes.select("node", "unit"), starts.select("node"), k, 4 * k + 1)
    near = found.select("node", F.explode(F.array_union(F.array("node"), "near")).alias("other"))
    mine, other = nodes.select("node", F.col("embedding").alias("a")), nodes.select(F.col("node").alias("other"), "ids", F.col("embedding").alias("b"))
    exact = near.join(mine, "node").join(other, "other").select("node", "ids", cosine(F.col("a"), F.col("b")).alias("score"))
    listed = exact.select("node", "score", F.explode("ids").alias("vec_id")).groupBy("node").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("away"), "vec_id", "score"))), 1, k + 1).alias("best"))
    answers = join_counted(asked, listed.join(starts, "node"), ["node"])
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("vec_id")), 1, k)
    return (answers.select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("rank", "b"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "b.vec_id", "b.score"))
