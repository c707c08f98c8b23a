"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import scratch_path

#: Whether Spark removes a query's shuffle files when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def spare(df: DataFrame, name: str) -> str:
    """``name``, or a variant of it that no column of ``df`` has (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new folder under the shared checkpoint root and
    read back, so later steps neither recompute it nor depend on one executor.

    Its shuffle files go as soon as it is written, as nothing reads them again.
    """
    spark = df.sparkSession
    path, before = scratch_path(spark, label), spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def join_counted(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Inner join with a table of one row per key, whose ``times`` says how many
    of ``rows`` have the key.

    A key with over a thousandth of these rows would burden one task. There are
    fewer than a thousand such keys, so they go to every executor and their rows
    stay where they are; only the others are shuffled.
    """
    keys = staged(keys, "keys")
    total = keys.agg(F.sum("times")).first()[0] or 0
    often = F.col("times") > total / 1000
    frequent = F.broadcast(keys.where(often).drop("times"))
    rare = rows.join(frequent.select(*on), on, "left_anti").join(keys.where(~often).drop("times"), on)
    return rows.join(frequent, on).unionByName(rare)


def numbered(rows: DataFrame, groups: list[str], order: list[str], place: str = "place", size: str = "group_size") -> DataFrame:
    """``rows`` with their place in their group, from 0, and the group's size.

    Rows are sorted by ranges, so a large group lies in many tasks: each counts
    its own rows, and only the counts by task and group are added up. Ties in
    ``order`` are numbered in any order; NULL comes first.
    """
    keys = [*groups, *order]
    ranged = rows.repartitionByRange(*keys) if keys else rows
    # The id holds the task's number above 33 bits that count its rows in order.
    rows = staged(ranged.sortWithinPartitions(*keys).withColumn("at_", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("at_", 33).alias("part_")
    parts = rows.groupBy(part, *groups).agg(F.min("at_").alias("first_"), F.count("*").alias("n_"))
    whole = Window.partitionBy(*groups)
    before = F.sum("n_").over(whole.orderBy("part_").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(F.col("part_").alias("in_"), *(F.col(g).alias(f"in_{g}") for g in groups),
                          (F.coalesce(before, F.lit(0)) - F.col("first_")).alias("shift_"), F.sum("n_").over(whole).alias(size))
    same = F.shiftright("at_", 33) == F.col("in_")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"in_{g}"))
    return rows.join(starts, same).withColumn(place, F.col("at_") + F.col("shift_")).drop("at_", "shift_", "in_", *(f"in_{g}" for g in groups))


def give_back() -> None:
    """Hand memory that large arrays have left free back to the system.

    Python workers serve one task after another. Without this each keeps the most
    that any of its tasks needed, and an executor runs out of memory in the end.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)
