import pytest

from lodestar.plans import football as fb
from oracle import assert_same

CASES = [
    (fb.season_partition_export, fb.SEASON_PARTITION_EXPORT_SQL),
    (fb.week_moment_partials, fb.WEEK_MOMENT_PARTIALS_SQL),
    (fb.week_moments, fb.WEEK_MOMENTS_SQL),
    (fb.home_team_summary, fb.HOME_TEAM_SUMMARY_SQL),
    (fb.quarter_points_long, fb.QUARTER_POINTS_LONG_SQL),
    (fb.total_yards_histogram, fb.TOTAL_YARDS_HISTOGRAM_SQL),
    (fb.total_yards_density, fb.TOTAL_YARDS_DENSITY_SQL),
    (fb.total_yards_box_stats, fb.TOTAL_YARDS_BOX_STATS_SQL),
    (fb.yards_points_trend, fb.YARDS_POINTS_TREND_SQL),
    (fb.game_corr_matrix, fb.GAME_CORR_MATRIX_SQL),
    (fb.team_season_grid, fb.TEAM_SEASON_GRID_SQL),
    (fb.team_season_home_wins, fb.TEAM_SEASON_HOME_WINS_SQL),
    (fb.weekday_stacked_counts, fb.WEEKDAY_STACKED_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sql, sf001)


def test_partials_merge_law(spark, sf001):
    """Summing per-season partials equals the per-week totals of the whole table."""
    from lodestar.operators import summaries as st
    parts = fb.week_moment_partials(spark, sf001)
    merged = st.moments_merge(parts, ["week"])
    direct = st.moments_partial(fb.games(spark, sf001), ["week"], "aq1")
    assert sorted(merged.collect()) == sorted(direct.collect())


def test_season_folder_pruning(spark, sf001, tmp_path):
    out = str(tmp_path / "by_season")
    fb.season_partition_export(spark, sf001, out).collect()
    one = spark.read.parquet(out).filter("season = 2005")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season" in plan
