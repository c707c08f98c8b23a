"""Mix sources to target weights by repeating and leaving out documents.

The sizes of all documents are summed by source, and each source gets a share
of the total by weight. A source never repeats more than ``max_repeats`` times;
what it can't take goes to the others by weight. The share over the source's
size is its repetition rate: every document is taken floor(rate) times, and
once more if a number hashed from it lies below the fraction. Several seeds are
tried in one pass, and each source uses the one that comes nearest its target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.frames import spare

#: One row for each source comes to the driver and goes to every executor.
MAX_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def shares(sizes: dict[str | None, int], weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3) -> dict[str | None, float]:
    """The target of each source. Sources in code-point order, None last, take
    ``weights`` in turn and again from the first."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = {}, float(sum(sizes.values())), list(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > max_repeats * sizes[s]]
        if not full:
            return target | {s: unit * weight[s] for s in open_}
        target |= {s: float(max_repeats * sizes[s]) for s in full}
        left = max(0.0, left - sum(target[s] for s in full))
        open_ = [s for s in open_ if s not in target]
    return target


def _chance(doc_id: Column, text: Column, seed: Column) -> Column:
    """A number in [0, 1) fixed by the document and the seed."""
    return F.pmod(F.xxhash64(seed, doc_id, F.xxhash64(text)), F.lit(2**52)) / F.lit(float(2**52))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3, seeds: int = 16) -> DataFrame:
    """``docs`` with how often to take each document.

    Adds size (words), source_size, target (of the source) and copies; columns
    of these names in ``docs`` are replaced. NULL sources are one source, NULL
    texts have size 0, and an empty table gives an empty result. Equal rows get
    equal copies.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    sized = docs.withColumn("size", word_count(F.col("text")))
    by = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rows = by.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; mix coarser ones")
    sizes = {r["source"]: r["source_size"] for r in rows}
    target = shares(sizes, weights, max_repeats)
    rate = {s: min(target[s] / n, max_repeats) if n else 0.0 for s, n in sizes.items()}
    key, whole, part, seed = (spare(docs, x) for x in ("mix_source", "whole", "part", "seed"))

    def joined(chosen: dict[str | None, int]) -> DataFrame:
        table = docs.sparkSession.createDataFrame(
            [(s, n, target[s], math.floor(rate[s]), rate[s] % 1, chosen.get(s, 0)) for s, n in sizes.items()],
            f"{key} string, source_size long, target double, {whole} int, {part} double, {seed} int")
        return sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col(key)), "left")

    extra = lambda k: F.when(_chance(F.col("doc_id"), F.col("text"), k) < F.col(part), 1).otherwise(0)
    tries = (joined({}).groupBy(key, part, "source_size")
             .agg(*(F.sum(F.col("size") * extra(F.lit(k))).alias(f"s{k}") for k in range(seeds))).collect())
    chosen = {r[key]: min(range(seeds), key=lambda k: abs(r[f"s{k}"] - r[part] * r["source_size"])) for r in tries}
    return joined(chosen).withColumn("copies", (F.col(whole) + extra(F.col(seed))).cast("int")).drop(key, whole, part, seed)


def emit(mixed: DataFrame) -> DataFrame:
    """Each document as often as ``copies`` says."""
    n = spare(mixed, "copy")
    return mixed.where("copies > 0").withColumn(n, F.explode(F.sequence(F.lit(1), F.col("copies")))).drop(n)
