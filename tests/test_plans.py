"""Physical-plan properties: pushed filters, pruned reads, no Python nodes in
built-in jobs, one shared input shuffle in the bucketed scans."""

import re

import pytest

from lodestar.plans import air, baseball, books, football, gems


def _executed(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf001):
    plan = baseball.hof_manager_win_pct(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(plyr_mgr,Y)" in plan and "EqualTo(inducted,Y)" in plan
    assert "votes" not in plan.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("job", [football.game_corr_matrix,
                                 books.book_word_counts, air.co_running_moments,
                                 gems.gem_carat_price_spearman])
def test_no_python_in_builtin_jobs(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("job", [air.co_running_moments, air.co_outage_alerts])
def test_scan_branches_share_one_shuffle(spark, sf001, job):
    assert "ReusedExchange" in _executed(job(spark, sf001))


def test_chapters_are_cut_without_a_shuffle(spark, sf001):
    assert "Exchange" not in _executed(books.book_chapters(spark, sf001))
