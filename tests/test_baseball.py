import pytest

from lodestar.plans import baseball as bb
from oracle import assert_same

CASES = [
    (bb.hof_manager_win_pct, bb.HOF_MANAGER_WIN_PCT_SQL, True),
    (bb.hof_inductees, bb.HOF_INDUCTEES_SQL, False),
    (bb.team_managers_distinct, bb.TEAM_MANAGERS_DISTINCT_SQL, False),
    (bb.hof_player_manager_count, bb.HOF_PLAYER_MANAGER_COUNT_SQL, False),
    (bb.hof_pitcher_totals, bb.HOF_PITCHER_TOTALS_SQL, False),
    (bb.hof_pitcher_batting_totals, bb.HOF_PITCHER_BATTING_TOTALS_SQL, False),
    (bb.hof_vote_share_top, bb.HOF_VOTE_SHARE_TOP_SQL, True),
    (bb.player_career_profile, bb.PLAYER_CAREER_PROFILE_SQL, False),
    (bb.player_roster_union, bb.PLAYER_ROSTER_UNION_SQL, False),
    (bb.batting_team_decade_pivot, bb.BATTING_TEAM_DECADE_PIVOT_SQL, False),
    (bb.player_season_ledger, bb.PLAYER_SEASON_LEDGER_SQL, False),
    (bb.inductee_table_maintenance, bb.INDUCTEE_TABLE_MAINTENANCE_SQL, False),
    (bb.baseball_catalog_listing, bb.BASEBALL_CATALOG_LISTING_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql, ordered):
    assert_same(fn(spark, sf001), sql, sf001, ordered=ordered)


def test_flagship_rows(spark, sf0001):
    rows = bb.hof_manager_win_pct(spark, sf0001).collect()
    pct = [r.win_pct for r in rows if r.win_pct is not None]
    assert pct == sorted(pct, reverse=True)


def test_table_maintenance_law(spark, sf001):
    final = bb.inductee_table_maintenance(spark, sf001)
    inserted = bb.hof_inductees(spark, sf001)
    deleted = inserted.filter("year_id < 1960 AND lower(category) = 'umpire'")
    assert final.count() == inserted.count() - deleted.count()


def test_every_table_version_stays_readable(spark, sf001, tmp_path):
    from lodestar.operators import tables as tbl
    spark.sql("CREATE DATABASE IF NOT EXISTS versions")
    final = bb.inductee_table_maintenance(spark, sf001, "versions", str(tmp_path)).count()
    inserted = bb.hof_inductees(spark, sf001).count()
    counts = sorted(spark.read.parquet(str(p)).count() for p in tmp_path.glob("v-*"))
    assert counts == sorted([0, inserted, inserted, final])
    tbl.drop_table(spark, "versions.inductees")
    assert not tbl.table_exists(spark, "versions.inductees")
