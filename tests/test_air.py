import pytest

from lodestar.plans import air
from oracle import assert_same

CASES = [
    (air.air_table_profile, air.AIR_TABLE_PROFILE_SQL),
    (air.co_alert_routing, air.CO_ALERT_ROUTING_SQL),
    (air.co_outage_alerts, air.CO_OUTAGE_ALERTS_SQL),
    (air.co_outage_durations, air.CO_OUTAGE_DURATIONS_SQL),
    (air.co_running_moments, air.CO_RUNNING_MOMENTS_SQL),
    (air.co_rolling_mean_std, air.CO_ROLLING_MEAN_STD_SQL),
    (air.co_trend_runs, air.CO_TREND_RUNS_SQL),
    (air.co_monthly_station_series, air.CO_MONTHLY_STATION_SERIES_SQL),
    (air.co_station_daily_profile, air.CO_STATION_DAILY_PROFILE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sql, sf001)


# Made up for the test: a repeated row, a missing reading and an impossible date.
EXPORT = """station_id;obs_date;obs_time;co_gt;nox_gt;temp_c;rel_humidity;ingest_ts
1;10/03/2004;18.00.00;2,6;166;13,6;48,9;2004-03-10 19:00:00
1;10/03/2004;18.00.00;2,6;166;13,6;48,9;2004-03-10 19:00:00
1;10/03/2004;19.00.00;-200;NaN;-1,5;;2004-03-10 20:00:00
2;31/02/2004;19.00.00;1,0;1;1;1;2004-03-10 20:00:00
"""


def test_delimited_export_becomes_a_typed_table(spark, tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT)
    for _ in range(2):  # a second load replaces the table
        table = air.load_export(spark, str(tmp_path / "export.csv"), "export_test", str(tmp_path / "table"))
        rows = sorted((r.station_id, r.obs_ts.hour, r.co, r.nox, r.temp_c, r.rel_humidity) for r in table.collect())
        assert rows == [(1, 18, 2.6, 166.0, 13.6, 48.9), (1, 19, None, None, -1.5, None)]
    bad = spark.read.parquet(str(tmp_path / "table" / "quarantine")).distinct().collect()
    assert [(r.obs_date, r.co_gt) for r in bad] == [("31/02/2004", "1,0")]


def test_alert_log_grows_with_each_run(spark, sf0001, tmp_path):
    log = str(tmp_path / "log")
    alerts = [air.co_alert_routing(spark, sf0001, log).count() for _ in range(2)]
    lines = spark.read.text(log)
    assert lines.count() == sum(alerts) > 0
    assert {r.status for r in lines.select("status").distinct().collect()} <= {"high", "invalid"}
