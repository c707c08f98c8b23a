"""Ordered per-key series: running and rolling statistics, run lengths and
sentinel-run alerts.

A per-key window over raw rows would put a hot key (one station holding a
third of the rows) into a single task. Instead each key's sequence is cut into
buckets that are contiguous in the sort order (for example the day of the
timestamp). Each (key, bucket) is scanned by its own window; a small per-bucket
summary gets a prefix over buckets; joining that prefix back turns local
running values into global ones. Running sums and maxima are associative, so
the result equals a single pass over the whole sequence.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNB = Window.unboundedPreceding


def scan(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
         sums: Mapping[str, Column] | None = None, maxes: Mapping[str, Column] | None = None,
         firsts: Mapping[str, Column] | None = None, history: tuple[str, int] | None = None) -> DataFrame:
    """Add global running values per key, in ``order``.

    ``sums``: name -> expression, running inclusive sum (NULL counts as 0).
    ``maxes``: name -> expression, running inclusive maximum (NULL skipped).
    ``firsts``: name -> expression, its first value that isn't NULL; rows before it may have it too.
    ``history``: (column, k) adds ``<column>_recent``, the array of the last
    ``k + 1`` values up to and including this row, oldest first.
    ``bucket`` must not decrease along ``order`` within a key.
    """
    sums, maxes, firsts = dict(sums or {}), dict(maxes or {}), dict(firsts or {})
    keys = list(keys)
    df = df.withColumn("_bucket", bucket)
    part = keys + ["_bucket"]
    w = Window.partitionBy(*part).orderBy(*order)
    upto = w.rowsBetween(UNB, 0)
    local = {}
    cols = [F.row_number().over(w).alias("_rn")]
    for name, expr in sums.items():
        local[name] = f"_ls_{name}"
        cols.append(F.coalesce(F.sum(expr).over(upto), F.lit(0)).alias(local[name]))
    for name, expr in maxes.items():
        local[name] = f"_lm_{name}"
        cols.append(F.max(expr).over(upto).alias(local[name]))
    for name, expr in firsts.items():
        local[name] = f"_lf_{name}"
        cols.append(F.first(expr, ignorenulls=True).over(upto).alias(local[name]))
    if history is not None:
        col, k = history
        cols.append(F.count(F.lit(1)).over(w.rowsBetween(UNB, Window.unboundedFollowing)).alias("_bn"))
        cols.append(F.collect_list(col).over(w.rowsBetween(-k, 0)).alias("_local_recent"))
    # All local running values come from one sort of each (key, bucket).
    df = df.select("*", *cols)
    # The per-bucket summary is read off the windowed rows (the running value
    # at the last row is the bucket total), so both branches share one shuffle
    # of the input and the summary needs no shuffle of its own.
    summary_aggs = [F.max_by(F.col(local[n]), F.col("_rn")).alias(f"_bt_{n}") for n in sums]
    summary_aggs += [F.max(F.col(local[n])).alias(f"_bm_{n}") for n in maxes]
    summary_aggs += [F.max(F.col(local[n])).alias(f"_bf_{n}") for n in firsts]
    if history is not None:
        col, k = history
        summary_aggs.append(F.array_sort(F.collect_list(F.when(
            F.col("_rn") > F.col("_bn") - k, F.struct(F.col("_rn"), F.col(col).alias("v"))))).alias("_tail"))
    if not summary_aggs:
        return df.drop("_bucket", "_rn")
    summary = df.groupBy(*part).agg(*summary_aggs)
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(UNB, -1)
    prefix_cols = [F.sum(f"_bt_{n}").over(before).alias(f"_pt_{n}") for n in sums]
    prefix_cols += [F.max(f"_bm_{n}").over(before).alias(f"_pm_{n}") for n in maxes]
    through = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(UNB, 0)
    prefix_cols += [F.first(f"_bf_{n}", ignorenulls=True).over(through).alias(n) for n in firsts]
    if history is not None:
        col, k = history
        recent = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(-k, -1)
        tails = F.flatten(F.collect_list(F.transform("_tail", lambda e: e["v"])).over(recent))
        prefix_cols.append(_last(tails, k).alias("_ctx"))
    prefix = summary.select(*[F.col(c).alias(f"_j{i}") for i, c in enumerate(part)], *prefix_cols)
    # A null-safe condition keeps rows with NULL keys and, unlike '=', adds no
    # inferred NOT NULL filter to one branch only; both branches then stay
    # identical below the window and share a single shuffle of the input.
    cond = None
    for i, c in enumerate(part):
        eq = F.col(c).eqNullSafe(F.col(f"_j{i}"))
        cond = eq if cond is None else cond & eq
    out = df.join(prefix, cond, "left").drop(*[f"_j{i}" for i in range(len(part))])
    for n in sums:
        out = out.withColumn(n, F.coalesce(F.col(f"_pt_{n}"), F.lit(0)) + F.col(local[n]))
    for n in maxes:
        out = out.withColumn(n, F.greatest(F.col(f"_pm_{n}"), F.col(local[n])))
    drop = [c for c in out.columns if c.startswith(("_ls_", "_lm_", "_lf_", "_pt_", "_pm_"))]
    if history is not None:
        col, k = history
        full = F.concat(F.coalesce(F.col("_ctx"), F.array().cast(f"array<{df.schema[col].dataType.simpleString()}>")),
                        F.col("_local_recent"))
        out = out.withColumn(f"{col}_recent", _last(full, k + 1))
        drop += ["_bn", "_local_recent", "_ctx"]
    return out.drop(*drop, "_bucket", "_rn")


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
              name: str = "pos") -> DataFrame:
    """1-based position of each row within its key (or the whole table when
    ``keys`` is empty), in ``order``, without sorting a key in one task."""
    return scan(df, keys, order, bucket, sums={name: F.lit(1).cast("long")})


def _last(arr: Column, k: int) -> Column:
    """The last ``k`` elements of an array (all of it when shorter)."""
    return F.slice(arr, F.greatest(F.size(arr) - k + 1, F.lit(1)), k)


def _array_mean(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr)


def rolling_mean_std(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
                     value: str, n: int = 3) -> DataFrame:
    """Mean and sample std of the last ``n`` rows per key (this one included);
    NULL until ``n`` rows have been seen."""
    out = scan(df, keys, order, bucket, history=(value, n - 1))
    arr = F.col(f"{value}_recent")
    full = F.size(arr) == n
    mean = _array_mean(arr)
    ss = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return (out.withColumn("rolling_mean", F.when(full, mean))
            .withColumn("rolling_std", F.when(full, F.sqrt(ss / (n - 1))))
            .drop(f"{value}_recent"))


def running_moments(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
                    value: str) -> DataFrame:
    """Count, mean, sample variance and std of all values so far per key; NULLs
    don't count, and before the first value there is no mean.

    Sums run over differences from the key's first value, so a large common
    offset costs no digits and equal values have a variance of exactly 0.
    """
    df = scan(df, keys, order, bucket, firsts={"_x0": F.col(value).cast("double")})
    d = F.col(value).cast("double") - F.col("_x0")
    out = scan(df, keys, order, bucket, sums={"n": d.isNotNull().cast("long"), "_sd": d, "_sdd": d * d})
    n = F.col("n")
    spread = F.greatest(F.col("_sdd") - F.try_divide(F.col("_sd") * F.col("_sd"), n), F.lit(0.0))
    return (out.withColumn("running_mean", F.when(n > 0, F.col("_x0") + F.try_divide("_sd", "n")))
            .withColumn("running_var", F.when(n >= 2, F.try_divide(spread, n - 1)))
            .withColumn("running_std", F.sqrt(F.col("running_var")))
            .drop("_x0", "_sd", "_sdd"))


def trend_runs(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
               value: str) -> DataFrame:
    """Direction of each change ('up', 'down', 'flat') and the length of the
    current run of equal directions; the first row has no direction and 0."""
    first = scan(df, keys, order, bucket, sums={"_pos": F.lit(1).cast("long")},
                 history=(value, 2))
    arr = F.col(f"{value}_recent")
    size = F.size(arr)
    cur, prev, prev2 = F.element_at(arr, -1), F.element_at(arr, -2), F.element_at(arr, -3)

    def direction(a: Column, b: Column) -> Column:
        return F.when(a > b, "up").when(a < b, "down").when(a == b, "flat")

    d_now = F.when(size >= 2, direction(cur, prev))
    d_before = F.when(size >= 3, direction(prev, prev2))
    first = first.withColumn("direction", d_now).withColumn(
        "_change", F.when((F.col("_pos") == 2) | (d_now != d_before), F.col("_pos")))
    # _pos follows ``order`` and leaves no ties to sort a second time.
    second = scan(first, keys, [F.col("_pos")], bucket, maxes={"_start": F.col("_change")})
    return (second.withColumn("run_length", F.when(F.col("_pos") == 1, F.lit(0).cast("long"))
                              .otherwise(F.col("_pos") - F.col("_start") + 1))
            .drop("_pos", "_change", "_start", f"{value}_recent"))


def sentinel_runs(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
                  value: str, at: str, sentinel: float = -200.0) -> DataFrame:
    """One row per run of sentinel readings: first and last ``at`` and length.

    A run is over at the next value that is NULL or not negative; other
    negatives neither end nor lengthen it. Sentinels that have seen equally many
    such values before them therefore belong to one run, so runs are plain
    groups and a long one is counted by many tasks.
    """
    v = F.col(value)
    over = F.when(v.isNull() | (v >= 0), 1).otherwise(0).cast("long")
    return (scan(df, keys, order, bucket, sums={"_run": over}).filter(v == sentinel)
            .groupBy(*keys, "_run").agg(F.min(at).alias("run_start"), F.max(at).alias("run_end"),
                                        F.count(F.lit(1)).alias("length"))
            .drop("_run"))


def sentinel_run_alerts(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
                        value: str, sentinel: float = -200.0, run: int = 6) -> DataFrame:
    """Rows where a run of sentinel readings reaches ``run``.

    A counter per key rises by one on the sentinel, resets to 0 on a value
    that is NULL or not negative, and stays on other negatives. A row alerts
    when it is negative and the counter after it equals ``run``. The counter is
    (sentinels so far) minus (sentinels so far at the last reset), both of
    which are running aggregates.
    """
    v = F.col(value)
    first = scan(df, keys, order, bucket,
                 sums={"_s": F.when(v == sentinel, 1).otherwise(0).cast("long")})
    reset = v.isNull() | (v >= 0)
    second = scan(first, keys, order, bucket, maxes={"_r": F.when(reset, F.col("_s"))})
    counter = F.col("_s") - F.coalesce(F.col("_r"), F.lit(0))
    return second.filter((v < 0) & (counter == run)).drop("_s", "_r")
