"""Cohort filters, keyed totals and ratio reports.

Membership tests are semi joins, so a key listed many times on the cohort side
never multiplies fact rows; totals are aggregated before any join so only one
row per key crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_cohort(facts: DataFrame, cohort: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``facts`` whose key occurs in ``cohort`` (left semi join)."""
    keys = [key] if isinstance(key, str) else list(key)
    return facts.join(cohort.select(*keys), on=keys, how="left_semi")


def not_in_cohort(facts: DataFrame, cohort: DataFrame, key: str | Sequence[str]) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return facts.join(cohort.select(*keys), on=keys, how="left_anti")


def keyed_totals(df: DataFrame, key: str | Sequence[str], cols: Sequence[str],
                 zero_if_empty: bool = True, prefix: str = "") -> DataFrame:
    """Per-key sums of ``cols`` as longs; an all-NULL sum becomes 0 if asked."""
    keys = [key] if isinstance(key, str) else list(key)
    aggs = []
    for c in cols:
        total = F.sum(F.col(c).cast("long"))
        if zero_if_empty:
            total = F.coalesce(total, F.lit(0).cast("long"))
        aggs.append(total.alias(prefix + c))
    return df.groupBy(*keys).agg(*aggs)


def ratio(num: str | Column, *parts: str | Column) -> Column:
    """``num / (parts...)`` as a double, NULL when the denominator is 0."""
    n = F.col(num) if isinstance(num, str) else num
    den = None
    for p in parts:
        pc = F.col(p) if isinstance(p, str) else p
        den = pc if den is None else den + pc
    return F.try_divide(n.cast("double"), den.cast("double"))


def cohort_ratio_report(facts: DataFrame, cohort: DataFrame, key: str,
                        totals: Sequence[str], wins: str, losses: str,
                        name: str = "win_pct") -> DataFrame:
    """Per cohort member: summed ``totals`` and ``wins / (wins + losses)``,
    best first (NULL ratios last), ties broken by key."""
    report = keyed_totals(in_cohort(facts, cohort, key), key, totals, zero_if_empty=False)
    return (report.withColumn(name, ratio(wins, wins, losses))
            .orderBy(F.col(name).desc_nulls_last(), F.col(key).asc()))


def full_outer_profile(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join of two per-key summaries on one merged key column."""
    return left.join(right, on=key, how="full")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must break every tie), numbered.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one small
    merge, so only ``k`` rows per partition move.
    """
    from pyspark.sql import Window
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def row_index(df: DataFrame, order: Sequence[Column], bucket: Column, name: str = "row_index") -> DataFrame:
    """A global 0-based row number in ``order`` (which must break ties).

    ``bucket`` is a coarse, non-decreasing function of the order (a day, a
    key range): rows are numbered inside each bucket and shifted by the sizes
    of earlier buckets, so no single task sorts the whole table.
    """
    from . import series
    return series.positions(df, [], order, bucket, "_pos").withColumn(
        name, F.col("_pos") - 1).drop("_pos")


def slice_rows(df: DataFrame, order: Sequence[Column], bucket: Column, start: int = 0,
               stop: int | None = None, step: int = 1) -> DataFrame:
    """Rows at positions ``start, start + step, ...`` below ``stop`` in order."""
    idx = row_index(df, order, bucket, "_idx")
    keep = (F.col("_idx") >= start) & (((F.col("_idx") - start) % step) == 0)
    if stop is not None:
        keep = keep & (F.col("_idx") < stop)
    return idx.filter(keep).drop("_idx")


def head_tail(df: DataFrame, n: int, by: Sequence[str], ascending: bool = True,
              from_end: bool = False) -> DataFrame:
    """The first (or last) ``n`` rows ordered by ``by``, via a per-partition
    top-n; ``by`` should break ties."""
    asc = ascending != from_end
    order = [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_first() for c in by]
    return df.orderBy(*order).limit(n)
