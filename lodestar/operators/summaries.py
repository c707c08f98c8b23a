"""Descriptive statistics as distributed aggregates.

Every statistic is computed by one or two hash aggregates with map-side
partial aggregation, so a hot group never funnels raw rows into one task.
Results with one row (global moments, histogram limits) are attached to the
data by a broadcast of that single row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop repeated rows.

    Grouping on every column cannot be narrowed by column pruning, so select
    the key and the needed columns first. Branches of one plan that select the
    same columns then share the scan and its shuffle.
    """
    return df.dropDuplicates()


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row.

    ``one_row`` is a global aggregate, so it has exactly one row and the
    broadcast is bounded regardless of data size.
    """
    return df.crossJoin(F.broadcast(one_row))


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- moments

def moments_partial(df: DataFrame, keys: Sequence[str], target: str) -> DataFrame:
    """Mergeable summary per key set: count, sum and sum of squares."""
    t = F.col(target).cast("long")
    return df.groupBy(*keys).agg(F.count(target).alias("n"), F.sum(t).alias("total"),
                                 F.sum(t * t).alias("total_sq"))


def moments_merge(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine stored partials by summing; keys seen in one chunk only survive."""
    return partials.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("total").alias("total"),
                                       F.sum("total_sq").alias("total_sq"))


def moments_finalize(merged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean and sample standard deviation from exact integer sums.

    ``n * sum(x^2) - sum(x)^2`` is formed in 38-digit decimals, so nothing is
    rounded before the final division.
    """
    n = F.col("n").cast("decimal(38,0)")
    total = F.col("total").cast("decimal(38,0)")
    sq = F.col("total_sq").cast("decimal(38,0)")
    spread = (n * sq - total * total).cast("double")
    var = F.when(F.col("n") >= 2, spread / (F.col("n").cast("double") * (F.col("n") - 1)))
    return merged.select(*keys, "n",
                         F.try_divide(F.col("total").cast("double"), F.col("n")).alias("mean"),
                         F.sqrt(F.when(var < 0, F.lit(0.0)).otherwise(var)).alias("std"))


# ---------------------------------------------------------------- quantiles

def exact_quantiles(col: str, probs: Sequence[float]) -> Column:
    """Exact quantiles with linear interpolation at ``p * (n - 1)``.

    Spark keeps a value-to-count map per group, so memory follows the number
    of distinct values, not rows.
    """
    return F.percentile(F.col(col).cast("double"), F.array(*[F.lit(float(p)) for p in probs]))


def describe(df: DataFrame, keys: Sequence[str], variables: Sequence[str]) -> DataFrame:
    """Per key set and variable: count, mean, std, min, quartiles, max."""
    long = df.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"))
        for v in variables])))
    q = exact_quantiles("value", [0.25, 0.5, 0.75])
    out = long.groupBy(*keys, "variable").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        q.alias("_q"), F.max("value").alias("max"))
    return out.select(*keys, "variable", "count", "mean", "std", "min",
                      F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"), "max")


# ---------------------------------------------------------------- histogram / density / box

def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins between the observed minimum and maximum.

    Bin i covers ``[edge(i-1), edge(i))``; the last one also holds the maximum.
    Empty bins are reported with count 0.
    """
    values = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    limits = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = F.col("hi") - F.col("lo")
    raw = F.floor((F.col("x") - F.col("lo")) * bins / width) + 1
    binned = attach_scalars(values, limits).select(
        F.when(width == 0, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = limits.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    step = (F.col("hi") - F.col("lo")) / bins
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.col("lo") + (F.col("bin") - 1) * step).alias("lower"),
                    (F.col("lo") + F.col("bin") * step).alias("upper"),
                    F.coalesce("count", F.lit(0).cast("long")).alias("count")))


def kernel_density(df: DataFrame, col: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density on an even grid, bandwidth ``s * n^(-1/5)``.

    Rows are first collapsed to (distinct value, multiplicity), so the grid
    evaluation costs distinct values times grid points.
    """
    values = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    stats = values.agg(F.count("x").alias("n"), F.stddev_samp("x").alias("s"),
                       F.min("x").alias("lo"), F.max("x").alias("hi"))
    stats = stats.filter((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    counts = values.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    # Each distinct value meets every grid point through a generator, not a join.
    spread = attach_scalars(counts, stats).select(
        "x", "c", "n", "h", "lo", "hi",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
    point = F.col("lo") + F.col("j") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    spread = spread.withColumn("point", point)
    u = (F.col("point") - F.col("x")) / F.col("h")
    kernel = F.col("c") * F.exp(-u * u / 2) / math.sqrt(2 * math.pi)
    return (spread.groupBy("j", "point", "n", "h").agg(F.sum(kernel).alias("k"))
            .select(F.col("j").cast("int").alias("j"), "point",
                    (F.col("k") / (F.col("n") * F.col("h"))).alias("density")))


def box_stats(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Quartiles, whiskers at the last value within 1.5 IQR, and outliers."""
    values = df.select(*keys, F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    q = values.groupBy(*keys).agg(F.count("x").alias("n"),
                                  exact_quantiles("x", [0.25, 0.5, 0.75]).alias("_q"))
    q = q.select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    tails = values.join(q, list(keys)).groupBy(*keys).agg(
        F.min(F.when(F.col("x") >= lo, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= hi, F.col("x"))).alias("upper_whisker"),
        F.count_if((F.col("x") < lo) | (F.col("x") > hi)).alias("outliers"))
    return q.join(tails, list(keys)).select(*keys, "n", "q1", "median", "q3", "iqr",
                                            "lower_whisker", "upper_whisker", "outliers")


# ---------------------------------------------------------------- correlation / regression

def pearson_parts(x: str, y: str) -> list[Column]:
    """Pairwise-complete count and centred sums for one pair."""
    return [F.regr_count(y, x), F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)]


def _pearson(n: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows, long form.

    All pairs are aggregated in one pass; the diagonal is exactly 1 when defined.
    """
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            tag = f"{a}__{b}"
            xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [F.regr_count(xb, xa).alias(f"n_{tag}"), F.regr_sxx(xb, xa).alias(f"sxx_{tag}"),
                     F.regr_syy(xb, xa).alias(f"syy_{tag}"), F.regr_sxy(xb, xa).alias(f"sxy_{tag}")]
            pairs.append((a, b, tag))
    wide = df.agg(*aggs)
    structs = []
    for a, b, tag in pairs:
        n = F.col(f"n_{tag}")
        r = _pearson(n, F.col(f"sxx_{tag}"), F.col(f"syy_{tag}"), F.col(f"sxy_{tag}"))
        if a == b:
            r = F.when(r.isNotNull(), F.lit(1.0))
        structs.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), n.alias("n"), r.alias("r")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("x"), F.lit(a).alias("y"), n.alias("n"),
                                    r.alias("r")))
    return wide.select(F.inline(F.array(*structs)))


def trend_line(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per key set: slope, intercept, R^2."""
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    fit = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.regr_count(yc, xc).alias("_m"),
        F.regr_sxx(yc, xc).alias("_sxx"), F.regr_syy(yc, xc).alias("_syy"),
        F.regr_sxy(yc, xc).alias("_sxy"), F.regr_avgx(yc, xc).alias("_ax"),
        F.regr_avgy(yc, xc).alias("_ay"))
    ok = (F.col("_m") >= 2) & (F.col("_sxx") > 0)
    slope = F.when(ok, F.col("_sxy") / F.col("_sxx"))
    return fit.select(*keys, "n", slope.alias("slope"),
                      F.when(ok, F.col("_ay") - slope * F.col("_ax")).alias("intercept"),
                      F.when(ok & (F.col("_syy") > 0),
                             F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy"))).alias("r2"))


# ---------------------------------------------------------------- ranks

def average_ranks(df: DataFrame, col: str, rank_col: str, buckets: int | None = None) -> DataFrame:
    """Ascending rank from 1 with ties sharing the mean of the ranks they span.

    Rows collapse to (distinct value, count). Distinct values are cut into
    ranges, as many as the session has shuffle partitions (or ``buckets``); a
    running count inside each range plus the prefix of range totals gives each
    value's rank without funnelling all values through one task. Returns
    (value, rank) per distinct value.
    """
    counts = df.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_c")).filter(
        F.col("_v").isNotNull())
    ranges = counts.repartitionByRange(*([buckets] if buckets else []), "_v")
    # Both uses below need the same ranges, so these are written once.
    checkpoint_root(df.sparkSession)
    located = ranges.withColumn("_bucket", F.spark_partition_id()).checkpoint()
    totals = located.groupBy("_bucket").agg(F.sum("_c").alias("_bt"))
    offsets = totals.select("_bucket", (F.sum("_bt").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_bt")).alias("_off"))
    within = Window.partitionBy("_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = located.withColumn("_below", F.sum("_c").over(within) - F.col("_c")).join(
        offsets, "_bucket")
    return ranked.select(F.col("_v").alias(col),
                         (F.col("_off") + F.col("_below") + (F.col("_c") + 1) / 2.0).alias(rank_col))


def spearman(df: DataFrame, x: str, y: str) -> DataFrame:
    """Spearman's rho: Pearson correlation of average ranks over complete pairs."""
    pairs = df.select(x, y).filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    rx = average_ranks(pairs, x, "_rx")
    ry = average_ranks(pairs, y, "_ry")
    ranked = pairs.join(rx, x).join(ry, y)
    agg = ranked.agg(F.count(F.lit(1)).alias("n"), F.regr_sxx("_ry", "_rx").alias("sxx"),
                     F.regr_syy("_ry", "_rx").alias("syy"), F.regr_sxy("_ry", "_rx").alias("sxy"))
    return agg.select("n", _pearson(F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")).alias("rho"))


# ---------------------------------------------------------------- standardize

def standardize(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """z-scores from moments of the whole table; NULL where std is 0 or undefined."""
    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols],
                   *[F.stddev_samp(c).alias(f"_s_{c}") for c in cols])
    z = [F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).alias(f"z_{c}")
         for c in cols]
    return attach_scalars(df.select(key, *cols), stats).select(key, *z)


# ---------------------------------------------------------------- counts and cross tables

def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequencies of non-NULL values, most frequent first, ties by value."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col(col).asc()))


def level_grid(counts: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every combination of the observed levels of ``cols``.

    ``counts`` is already aggregated, so each level array holds distinct levels
    only; the grid's size is the product of level counts, the size of the table
    it frames.
    """
    levels = counts.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in cols])
    grid = levels
    for c in cols:
        grid = grid.withColumn(c, F.explode(c))
    return grid


def crosstab(df: DataFrame, rows: Sequence[str], col: str, zero_cells: bool = True) -> DataFrame:
    """Counts for every combination of observed levels, zeros included."""
    keys = list(rows) + [col]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    if not zero_cells:
        return counts
    return (level_grid(counts, keys).join(counts, keys, "left")
            .select(*keys, F.coalesce("count", F.lit(0).cast("long")).alias("count")))


def crosstab_margins(df: DataFrame, rows: Sequence[str], col: str, total: str = "All") -> DataFrame:
    """Cross table in long form with full-row, column and grand margins.

    Margins are taken for the full row key only (no partial row subtotals):
    each row level set gets a ``total`` column, each column level gets a row
    with every row key set to ``total``, and one grand total.
    """
    cells = crosstab(df, rows, col)
    rows = list(rows)
    row_margin = cells.groupBy(*rows).agg(F.sum("count").alias("count")).select(
        *rows, F.lit(total).alias(col), "count")
    col_margin = cells.groupBy(col).agg(F.sum("count").alias("count")).select(
        *[F.lit(total).alias(r) for r in rows], col, "count")
    grand = cells.agg(F.sum("count").alias("count")).select(
        *[F.lit(total).alias(r) for r in rows], F.lit(total).alias(col),
        F.coalesce("count", F.lit(0).cast("long")).alias("count"))
    return cells.unionByName(row_margin).unionByName(col_margin).unionByName(grand)


def binned_rate(df: DataFrame, x: str, outcome: str, start: int, width: int, end: int) -> DataFrame:
    """Mean of a 0/1 outcome per right-closed band ``(lower, lower + width]``,
    with empty bands kept."""
    band = F.ceil((F.col(x) - start) / F.lit(width)).cast("int")
    inside = df.filter((F.col(x) > start) & (F.col(x) <= end) & F.col(outcome).isNotNull())
    stats = inside.groupBy(band.alias("_band")).agg(F.count(F.lit(1)).alias("n"),
                                                      F.avg(outcome).alias("rate"))
    spark = df.sparkSession
    bands = spark.range(1, (end - start) // width + 1).select(F.col("id").cast("int").alias("_band"))
    return (bands.join(stats, "_band", "left")
            .select((F.lit(start) + (F.col("_band") - 1) * width).cast("int").alias("lower"),
                    (F.lit(start) + F.col("_band") * width).cast("int").alias("upper"),
                    F.coalesce("n", F.lit(0).cast("long")).alias("n"), F.col("rate")))


def stacked_offsets(df: DataFrame, group: str, category: str) -> DataFrame:
    """Counts per (group, category) and each category's cumulative offset
    within its group, categories in ascending order."""
    counts = df.groupBy(group, category).agg(F.count(F.lit(1)).alias("games"))
    w = Window.partitionBy(group).orderBy(category).rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("offset", F.sum("games").over(w) - F.col("games"))
