"""Repeatable resampling: bootstrap distributions and fixed-size draws.

Randomness is derived from hashes of a seed and stable keys, never from row
order or partitioning, so a seed gives the same result on any cluster layout.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType


def hash_uniform(*cols) -> Column:
    """A uniform number in [0, 1) from a 64-bit hash of the given columns."""
    h = F.xxhash64(*cols)
    return (F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53))


def bootstrap_mean(df: DataFrame, col: str, replicates: int = 1000, seed: int = 7) -> DataFrame:
    """Poisson bootstrap of the mean of ``col``.

    Every row would get an independent Poisson(1) weight per replicate; the
    total weight of the ``c`` rows sharing one value is then Poisson(c). So the
    rows collapse to (value, count) and one Poisson(count) draw per value and
    replicate gives exactly the same distribution, at a cost of distinct values
    times replicates instead of rows times replicates.

    Returns one row per replicate: ``replicate``, ``stat`` and ``tail``, the
    share of replicates whose stat is at least the sample mean.
    """
    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))

    @F.pandas_udf(ArrayType(LongType()))
    def poisson_weights(v: pd.Series, c: pd.Series) -> pd.Series:
        out = []
        for value, count in zip(v, c):
            key = int(np.float64(value).view(np.int64)) & 0x7FFFFFFFFFFFFFFF
            rng = np.random.default_rng([seed, key])
            out.append(rng.poisson(float(count), size=replicates).astype(np.int64))
        return pd.Series(out)

    weighted = counts.select("v", "c", F.posexplode(poisson_weights("v", "c")).alias("pos", "w"))
    per_rep = weighted.groupBy((F.col("pos") + 1).cast("int").alias("replicate")).agg(
        F.sum(F.col("w") * F.col("v")).alias("_sum"), F.sum("w").alias("_w"))
    per_rep = per_rep.select("replicate", F.try_divide("_sum", F.col("_w").cast("double")).alias("stat"))
    xbar = counts.agg((F.sum(F.col("v") * F.col("c")) / F.sum("c")).alias("_xbar"))
    everything = Window.partitionBy()
    with_mean = per_rep.crossJoin(F.broadcast(xbar))
    return with_mean.select("replicate", "stat", F.avg(
        F.when(F.col("stat") >= F.col("_xbar"), 1.0).otherwise(0.0)).over(everything).alias("tail"))


def draw_rows(df: DataFrame, n: int, seed: int = 11, bucket_rows: int = 1_000_000) -> DataFrame:
    """Exactly ``n`` rows drawn with replacement, each row equally likely per draw.

    Rows fall into buckets by a hash of the seed and their content, about
    ``bucket_rows`` to each. The sizes of earlier buckets say where each one
    starts, so a draw of position ``floor(u * rows)`` finds its bucket, and only
    buckets that some draw lands in are sorted. Equal rows are counted first and
    travel as one, however many there are. An empty table gives no rows.
    """
    cols, total = df.columns, df.count()
    if not total:
        return df.limit(0)
    keyed = df.withColumn("_b", F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(-(-total // bucket_rows))))
    # One row for each bucket, so that a single task can add up their sizes.
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_size")).withColumn(
        "_start", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))

    def cell(position: Column) -> Column:
        return F.floor(position / bucket_rows)

    end = F.col("_start") + F.col("_size")
    starts = starts.withColumn("_cell", F.explode(F.sequence(cell(F.col("_start")), cell(end - 1))))
    draws = df.sparkSession.range(n).select(
        F.floor(hash_uniform(F.lit(seed), F.lit("draw"), F.col("id")) * total).alias("_t"))
    located = draws.withColumn("_cell", cell(F.col("_t"))).join(starts, "_cell").where(
        (F.col("_t") >= F.col("_start")) & (F.col("_t") < end)).select("_b", (F.col("_t") - F.col("_start")).alias("_at"))
    hit = keyed.join(located.select("_b").distinct(), "_b", "left_semi").groupBy("_b", *cols).agg(
        F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_b").orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    rows = hit.select("_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_at"),
                      F.lit(False).alias("_drawn"), F.struct(*cols).alias("_row"))
    # In the order of positions, a draw takes the last row that starts at or before it.
    both = rows.unionByName(located.withColumn("_drawn", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("_b").orderBy("_at", "_drawn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("_row", F.last("_row", ignorenulls=True).over(so_far)).where("_drawn").select("_row.*")


def hash_split(df: DataFrame, key: str, test_share: float = 0.2, seed: int = 42,
               name: str = "split") -> DataFrame:
    """Assign each row to 'train' or 'test' from a hash of its key and the seed."""
    u = hash_uniform(F.lit(seed), F.col(key))
    return df.withColumn(name, F.when(u < test_share, "test").otherwise("train"))


def hash_folds(df: DataFrame, key: str, folds: int = 5, seed: int = 42,
               name: str = "fold") -> DataFrame:
    """Assign each row to one of ``folds`` folds from a hash of its key."""
    u = hash_uniform(F.lit(seed), F.lit("fold"), F.col(key))
    return df.withColumn(name, F.floor(u * folds).cast("int"))

