"""Bucketed scans equal a plain loop over each key's sequence, whatever the
bucket size."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from lodestar.operators import series as sr


def _frame(spark, values, key=1):
    rows = [(key, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k long, t long, v double")


def _loop_alerts(values, run=6):
    counter, out = 0, []
    for i, v in enumerate(values):
        if v is None or v >= 0:
            counter = 0
        elif v == -200:
            counter += 1
        if v is not None and v < 0 and counter == run:
            out.append(i)
    return out


@pytest.mark.parametrize("width", [1, 2, 3, 100])
def test_outage_golden(spark, width):
    values = [-200.0] * 5 + [-1.0, -200.0, -1.0, -200.0, 3.0]
    got = sr.sentinel_run_alerts(_frame(spark, values), ["k"], [F.col("t")],
                                 F.floor(F.col("t") / width), "v").collect()
    assert sorted(r.t for r in got) == [6, 7]


@pytest.mark.parametrize("width", [1, 4, 1000])
def test_outage_random(spark, width):
    rnd = random.Random(width)
    values = [rnd.choice([-200.0, -200.0, -200.0, -1.0, 2.0, None]) for _ in range(400)]
    got = sr.sentinel_run_alerts(_frame(spark, values), ["k"], [F.col("t")],
                                 F.floor(F.col("t") / width), "v").collect()
    assert sorted(r.t for r in got) == _loop_alerts(values)


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_rolling_and_running(spark, width):
    rnd = random.Random(7)
    values = [float(rnd.randint(0, 9)) for _ in range(60)]
    df = _frame(spark, values)
    b = F.floor(F.col("t") / width)
    roll = {r.t: r for r in sr.rolling_mean_std(df, ["k"], [F.col("t")], b, "v", 3).collect()}
    run = {r.t: r for r in sr.running_moments(df, ["k"], [F.col("t")], b, "v").collect()}
    for i in range(len(values)):
        if i < 2:
            assert roll[i].rolling_mean is None
        else:
            w = values[i - 2:i + 1]
            m = sum(w) / 3
            assert roll[i].rolling_mean == pytest.approx(m)
            assert roll[i].rolling_std == pytest.approx(math.sqrt(sum((x - m) ** 2 for x in w) / 2))
        seen = values[: i + 1]
        assert run[i].n == i + 1
        assert run[i].running_mean == pytest.approx(sum(seen) / len(seen))
        if i == 0:
            assert run[i].running_var is None
        else:
            mu = sum(seen) / len(seen)
            assert run[i].running_var == pytest.approx(sum((x - mu) ** 2 for x in seen) / i)


@pytest.mark.parametrize("width", [1, 2, 1000])
def test_trend_runs(spark, width):
    values = [1.0, 2.0, 3.0, 3.0, 3.0, 1.0, 0.0, 5.0, 5.0, 6.0]
    got = {r.t: r for r in sr.trend_runs(_frame(spark, values), ["k"], [F.col("t")],
                                         F.floor(F.col("t") / width), "v").collect()}
    dirs = [None, "up", "up", "flat", "flat", "down", "down", "up", "flat", "up"]
    runs = [0, 1, 2, 1, 2, 1, 2, 1, 1, 1]
    assert [got[i].direction for i in range(10)] == dirs
    assert [got[i].run_length for i in range(10)] == runs


@pytest.mark.parametrize("width", [1, 2, 100])
def test_sentinel_runs(spark, width):
    values = [-200.0, -1.0, -200.0, 3.0, -200.0, None, -1.0, -200.0, -200.0]
    got = sr.sentinel_runs(_frame(spark, values), ["k"], [F.col("t")], F.floor(F.col("t") / width), "v", "t")
    assert sorted((r.run_start, r.run_end, r.length) for r in got.collect()) == [(0, 2, 2), (4, 4, 1), (7, 8, 2)]


@pytest.mark.parametrize("width", [1, 100])
def test_running_variance_keeps_its_digits(spark, width):
    values = [1e9 + d for d in (0, 1, 2, 1, 0.5)]
    got = {r.t: r for r in sr.running_moments(_frame(spark, values), ["k"], [F.col("t")],
                                              F.floor(F.col("t") / width), "v").collect()}
    for i in range(1, len(values)):
        assert got[i].running_var == pytest.approx(statistics.variance(values[:i + 1]), rel=1e-9)


def test_running_moments_skip_missing_values(spark):
    """Also a leading one, and one at the start of a later bucket."""
    import statistics
    values = [None, 5.0, None, 7.0, None, None, 12.0, 4.0, None]
    df = spark.createDataFrame([("a", t, v) for t, v in enumerate(values)] + [("b", 0, None)], "k string, t int, v double")
    got = {(r.k, r.t): r for r in sr.running_moments(df, ["k"], [F.col("t")], F.floor(F.col("t") / 4), "v").collect()}
    for t in range(len(values)):
        seen = [v for v in values[:t + 1] if v is not None]
        r = got["a", t]
        assert r.n == len(seen)
        assert r.running_mean == (pytest.approx(statistics.mean(seen)) if seen else None)
        assert r.running_var == (pytest.approx(statistics.variance(seen)) if len(seen) > 1 else None)
    assert (got["b", 0].n, got["b", 0].running_mean, got["b", 0].running_var) == (0, None, None)
