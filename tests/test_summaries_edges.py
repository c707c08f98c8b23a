"""Summary operators on small invented tables with constant, empty and NULL
columns."""

import math

import pytest
from pyspark.sql import functions as F

from lodestar.operators import summaries as st


def test_histogram_single_value_and_nulls(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (None,)], "v double")
    rows = st.histogram(df, "v", 4).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 0, 0, 0]
    assert sum(r["count"] for r in rows) == 2


def test_histogram_last_bin_closed(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 10]], "v double")
    rows = st.histogram(df, "v", 5).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 2, 1, 0, 1]
    assert rows[-1].upper == 10.0


def test_density_needs_spread(spark):
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert st.kernel_density(const, "v", 5).count() == 0
    one = spark.createDataFrame([(3.0,)], "v double")
    assert st.kernel_density(one, "v", 5).count() == 0


def test_density_integrates_to_one(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 7, 8]], "v double")
    rows = st.kernel_density(df, "v", 400).orderBy("j").collect()
    step = rows[1].point - rows[0].point
    # With a wide bandwidth part of the mass lies outside the observed range.
    assert 0.5 < sum(r.density for r in rows) * step < 1.0


def test_trend_line_degenerate(spark):
    df = spark.createDataFrame([(1, 2.0, 1.0), (1, 2.0, 3.0), (2, 1.0, 5.0), (2, 2.0, 5.0),
                                (3, 7.0, 1.0)], "g long, x double, y double")
    rows = {r.g: r for r in st.trend_line(df, ["g"], "x", "y").collect()}
    assert rows[1].slope is None and rows[1].r2 is None
    assert rows[2].slope == 0.0 and rows[2].r2 is None
    assert rows[3].n == 1 and rows[3].intercept is None


def test_corr_matrix_constant_and_nulls(spark):
    df = spark.createDataFrame([(1.0, 5.0, None), (2.0, 5.0, 1.0), (3.0, 5.0, 2.0), (4.0, 5.0, 4.0)],
                               "a double, b double, c double")
    rows = {(r.x, r.y): r for r in st.corr_matrix(df, ["a", "b", "c"]).collect()}
    assert len(rows) == 9
    assert rows[("a", "a")].r == 1.0 and rows[("b", "b")].r is None
    assert rows[("a", "b")].r is None and rows[("a", "c")].n == 3
    assert rows[("a", "c")].r == pytest.approx(rows[("c", "a")].r)


def test_average_ranks_golden(spark):
    df = spark.createDataFrame([(v,) for v in [10, 12, 15, 5, 9, 14]], "v long")
    ranks = {r.v: r.rank for r in st.average_ranks(df, "v", "rank", buckets=3).collect()}
    assert [ranks[v] for v in [10, 12, 15, 5, 9, 14]] == [3, 4, 6, 1, 2, 5]
    ties = spark.createDataFrame([(v,) for v in [1, 2, 2, 2, 3]], "v long")
    ranks = {r.v: r.rank for r in st.average_ranks(ties, "v", "rank", buckets=2).collect()}
    assert ranks == {1: 1.0, 2: 3.0, 3: 5.0}


def test_moments_golden_and_small_groups(spark):
    # Golden: sum 713, count 208, sum of squares 5825 -> mean 3.43, std 4.04.
    merged = spark.createDataFrame([("w", 208, 713, 5825), ("v", 1, 4, 16)],
                                   "week string, n long, total long, total_sq long")
    rows = {r.week: r for r in st.moments_finalize(merged, ["week"]).collect()}
    assert round(rows["w"].mean, 2) == 3.43 and round(rows["w"].std, 2) == 4.04
    assert rows["v"].std is None


def test_standardize_constant_column(spark):
    df = spark.createDataFrame([(1, 3.0, 1.0), (2, 3.0, 2.0), (3, None, 3.0)], "id long, a double, b double")
    rows = {r.id: r for r in st.standardize(df, "id", ["a", "b"]).collect()}
    assert all(r.z_a is None for r in rows.values())
    assert rows[2].z_b == 0.0 and rows[3].z_b == pytest.approx(1.0)


def test_crosstab_margins_laws(spark):
    df = spark.createDataFrame([("A", "Yes"), ("A", "No"), ("B", "Yes"), ("B", "Yes"), ("C", "No")],
                               "t string, p string")
    out = {(r.t, r.p): r["count"] for r in st.crosstab_margins(df, ["t"], "p").collect()}
    assert out[("C", "Yes")] == 0 and out[("All", "All")] == 5
    for t in "ABC":
        assert out[(t, "Yes")] + out[(t, "No")] == out[(t, "All")]
    assert out[("All", "Yes")] + out[("All", "No")] == 5


def test_box_stats_whiskers(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 8, 100]
    df = spark.createDataFrame([(1, float(v)) for v in vals], "g long, v double")
    r = st.box_stats(df, ["g"], "v").first()
    assert (r.q1, r.median, r.q3) == (3.0, 5.0, 7.0)
    assert r.upper_whisker == 8.0 and r.lower_whisker == 1.0 and r.outliers == 1
    assert math.isclose(r.iqr, 4.0)


def test_draws_from_empty_table(spark):
    from lodestar.operators.resample import draw_rows
    empty = spark.createDataFrame([], "a long, b string")
    assert draw_rows(empty, 5, seed=1).count() == 0


def test_draws_over_many_buckets_with_a_frequent_row(spark):
    """A third of all rows are equal; each row is as likely as any other, NULL or not."""
    from lodestar.operators.resample import draw_rows
    rows = [(1, "often")] * 100 + [(i, None if i % 2 else "x") for i in range(2, 202)]
    df = spark.createDataFrame(rows, "id long, name string").repartition(3)
    got = draw_rows(df, 30_000, seed=2, bucket_rows=20)
    assert got.schema.names == ["id", "name"]
    counts = {(r.id, r.name): r["count"] for r in got.groupBy("id", "name").count().collect()}
    assert set(counts) == set(rows) and sum(counts.values()) == 30_000
    assert abs(counts.pop((1, "often")) - 10_000) < 400 and all(50 < c < 160 for c in counts.values())


def test_profile_counts_each_column(spark):
    from lodestar.plans.air import profile_table
    df = spark.createDataFrame([(1, None), (1, "a"), (None, "a"), (2, "b")], "`a.b` int, c string")
    facts = lambda t: [(r.position, r.column_name, r.data_type, r.rows, r.non_null, r.distinct_values) for r in profile_table(t).collect()]
    assert sorted(facts(df)) == [(1, "a.b", "int", 4, 3, 2), (2, "c", "string", 4, 3, 2)]
    assert sorted(facts(df.limit(0))) == [(1, "a.b", "int", 0, 0, 0), (2, "c", "string", 0, 0, 0)]


def test_binned_rate_boundaries(spark):
    df = spark.createDataFrame([(40, 1.0), (41, 0.0), (50, 1.0), (100, 1.0), (101, 1.0), (None, 1.0)],
                               "age int, y double")
    rows = {r.lower: r for r in st.binned_rate(df, "age", "y", 40, 10, 100).collect()}
    assert rows[40].n == 2 and rows[40].rate == 0.5
    assert rows[90].n == 1 and rows[60].n == 0 and rows[60].rate is None


def test_spearman_small(spark):
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    r = st.spearman(one, "x", "y").first()
    assert r.n == 1 and r.rho is None
