import math

import pytest
from pyspark.sql import functions as F

from lodestar.plans import trial as tr
from oracle import assert_same

CASES = [
    (tr.clinic_value_counts, tr.CLINIC_VALUE_COUNTS_SQL, True),
    (tr.trial_crosstab_margins, tr.TRIAL_CROSSTAB_MARGINS_SQL, False),
    (tr.trial_crosstab_multiway, tr.TRIAL_CROSSTAB_MULTIWAY_SQL, False),
    (tr.trial_conditional_crosstab, tr.TRIAL_CONDITIONAL_CROSSTAB_SQL, False),
    (tr.trial_pain_rate_by_age, tr.TRIAL_PAIN_RATE_BY_AGE_SQL, False),
    (tr.trial_describe, tr.TRIAL_DESCRIBE_SQL, False),
    (tr.trial_standardize, tr.TRIAL_STANDARDIZE_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql, ordered):
    assert_same(fn(spark, sf001), sql, sf001, ordered=ordered)


def _brute_binomial_tail(m, n, p):
    return sum(math.comb(n, k) * p ** k * (1 - p) ** (n - k) for k in range(m + 1))


def test_proportion_test_against_brute_force(spark, sf001):
    rows = tr.trial_proportion_test(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.p_exact == pytest.approx(_brute_binomial_tail(r.m, r.n, 0.5), rel=1e-9, abs=1e-300)
        mu, sd = r.n * 0.5, math.sqrt(r.n * 0.25)
        phi = 0.5 * math.erfc(-((r.m - mu) / sd) / math.sqrt(2))
        assert r.p_normal == pytest.approx(phi, rel=1e-12)


def test_bootstrap_bounds(spark, sf001):
    out = tr.trial_bootstrap_duration(spark, sf001).toPandas()
    base = tr.reports(spark, sf001).filter("duration IS NOT NULL").toPandas()["duration"]
    n, xbar, s = len(base), base.mean(), base.std()
    assert len(out) == 1000
    assert abs(out.stat.mean() - xbar) <= 4 * s / math.sqrt(n * 1000)
    assert abs(out.stat.std() - s / math.sqrt(n)) <= 0.15 * s / math.sqrt(n)
    assert out["tail"].nunique() == 1 and 0.4 <= out["tail"].iloc[0] <= 0.6
    again = tr.trial_bootstrap_duration(spark, sf001).toPandas()
    assert sorted(again.stat) == sorted(out.stat)


def test_resample_rows(spark, sf001):
    a = tr.trial_resample_rows(spark, sf001, n=25, seed=3)
    rows = a.collect()
    assert len(rows) == 25
    src = set(spark.read.parquet(f"{sf001}/trial_reports.parquet").collect())
    assert all(r in src for r in rows)
    assert sorted(rows) == sorted(tr.trial_resample_rows(spark, sf001, n=25, seed=3).collect())


def test_resample_covers_rows(spark):
    """Draws from a tiny table reach every row with similar frequency."""
    from lodestar.operators.resample import draw_rows
    df = spark.range(4).withColumn("v", F.col("id") * 10)
    got = draw_rows(df, 4000, seed=5).groupBy("id").count().collect()
    counts = {r.id: r["count"] for r in got}
    assert set(counts) == {0, 1, 2, 3}
    assert all(800 < c < 1200 for c in counts.values())
