"""Air-quality sensor jobs over ``air_readings``: hourly gas readings exported
as text with ';' separators and decimal commas, where -200 means no reading."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import decimal_comma, day_first_timestamp
from ..operators import series as sr
from ..operators import sinks
from ..operators import summaries as st
from ..operators import tables as tbl
from ..session import checkpoint_root, scratch_path
from ..sources.delimited import read_csv
from ..sources.tables import read_table

SENTINEL = -200.0
HIGH = 8.0


def obs_ts() -> Column:
    """Observation time from the day-first date and ``HH.MM.SS`` clock text."""
    return day_first_timestamp("obs_date", "obs_time")


def co() -> Column:
    return decimal_comma("co_gt")


def distinct_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings with exact repeats removed."""
    return st.distinct_rows(read_table(spark, root, "air_readings"))


def parsed(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readings with ``obs_ts`` and ``co`` (sentinel not cleaned)."""
    return distinct_readings(spark, root).select(
        "station_id", obs_ts().alias("obs_ts"), co().alias("co"), "co_gt", "ingest_ts")


# Shared SQL pieces: decimal-comma text read as a plain number, else NULL.
def _num_sql(c: str) -> str:
    t = f"trim(replace({c}, ',', '.'))"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN CAST({t} AS DOUBLE) END")


OBS_TS_SQL = "try_strptime(obs_date || ' ' || obs_time, '%d/%m/%Y %H.%M.%S')"
PARSED_SQL = f"""(SELECT station_id, {OBS_TS_SQL} AS obs_ts, {_num_sql('co_gt')} AS co, co_gt, ingest_ts
FROM (SELECT DISTINCT * FROM air_readings))"""


def _order(value: str = "co") -> list[Column]:
    return [F.col("obs_ts").asc_nulls_first(), F.col("ingest_ts").asc_nulls_first(),
            F.col(value).asc_nulls_first()]


def _bucket(unit: str = "day", c: str = "obs_ts") -> Column:
    """Scan bucket: observation time truncated to ``unit`` ('hour', 'day',
    'week', 'month'); choose it so the busiest station's bucket stays small."""
    return F.date_trunc(unit, F.col(c))


EXPORT_SCHEMA = ("station_id long, obs_date string, obs_time string, co_gt string, nox_gt string, "
                 "temp_c string, rel_humidity string, ingest_ts timestamp")


def load_export(spark: SparkSession, path: str, table: str = "air_clean",
                location: str | None = None) -> DataFrame:
    """Load the raw export under ``path`` (';' between fields, decimal commas)
    into a named Parquet table of typed, de-duplicated readings.

    Rows whose date or time does not parse go to a quarantine folder with
    their raw text. Re-running replaces the table with a new version.
    """
    base = location or scratch_path(spark, "air-clean")
    raw = st.distinct_rows(read_csv(spark, path, EXPORT_SCHEMA, sep=";"))

    def clean(c: str) -> Column:
        v = decimal_comma(c)
        return F.when(v != SENTINEL, v)

    # The time filter moves below the de-duplication, so each row is shuffled once.
    good = raw.filter(obs_ts().isNotNull()).select(
        "station_id", obs_ts().alias("obs_ts"), clean("co_gt").alias("co"), clean("nox_gt").alias("nox"),
        clean("temp_c").alias("temp_c"), clean("rel_humidity").alias("rel_humidity"), "ingest_ts")
    raw.filter(obs_ts().isNull()).write.mode("append").parquet(f"{base}/quarantine")
    if not tbl.table_exists(spark, table):
        tbl.create_table(spark, table, good.schema, base)
    tbl.replace_rows(spark, table, good, base)
    return spark.table(table)


def air_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the raw table: type, rows, non-NULL and distinct values."""
    raw = read_table(spark, root, "air_readings")
    return profile_table(raw)


def profile_table(df: DataFrame) -> DataFrame:
    """Column profile, one output row per column.

    Each column is read by itself and its equal values are counted together
    before they are shuffled, so no row is copied for the sake of other columns.
    """
    def profile(position: int, name: str) -> DataFrame:
        values = df.select(F.col(f"`{name}`").alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        total = lambda n: F.coalesce(F.sum(n), F.lit(0))
        return values.agg(total(F.col("n")).alias("rows"), total(F.when(F.col("v").isNotNull(), F.col("n"))).alias("non_null"),
                          F.count("v").alias("distinct_values")).select(
            F.lit(position).alias("position"), F.lit(name).alias("column_name"),
            F.lit(df.schema[name].dataType.simpleString()).alias("data_type"), "rows", "non_null", "distinct_values")

    return reduce(DataFrame.unionAll, (profile(i, c) for i, c in enumerate(df.columns, 1)))


AIR_COLUMNS = [("station_id", "bigint"), ("obs_date", "string"), ("obs_time", "string"),
               ("co_gt", "string"), ("nox_gt", "string"), ("temp_c", "string"),
               ("rel_humidity", "string"), ("ingest_ts", "timestamp")]
AIR_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"COUNT(*) AS rows, COUNT({c}) AS non_null, COUNT(DISTINCT {c}) AS distinct_values FROM air_readings"
    for i, (c, t) in enumerate(AIR_COLUMNS))


def co_alert_routing(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """High (> 8) and invalid (< 0) CO readings; each class also appended to
    its own log as 'timestamp,value' lines, after those of earlier runs."""
    status = F.when(F.col("co") > HIGH, "high").when(F.col("co") < 0, "invalid")
    alerts = parsed(spark, root).select("station_id", "obs_ts", "co", status.alias("status")).filter(
        F.col("status").isNotNull())
    line = F.concat_ws(",", F.date_format("obs_ts", "yyyy-MM-dd HH:mm:ss"), F.col("co").cast("string"))
    sinks.append_lines(alerts, log_path or os.path.join(checkpoint_root(spark), "co-alert-logs"), "status", line)
    return alerts


CO_ALERT_ROUTING_SQL = f"""
SELECT station_id, obs_ts, co, CASE WHEN co > 8 THEN 'high' ELSE 'invalid' END AS status
FROM {PARSED_SQL} WHERE co > 8 OR co < 0
"""


def co_outage_alerts(spark: SparkSession, root: str, run: int = 6, bucket: str = "day") -> DataFrame:
    """An alert row where a station's run of -200 readings reaches ``run``."""
    rows = parsed(spark, root)
    order = [F.col("obs_ts").asc_nulls_first(), F.col("ingest_ts").asc_nulls_first(),
             F.col("co_gt").asc_nulls_first()]
    alerts = sr.sentinel_run_alerts(rows, ["station_id"], order, _bucket(bucket), "co", SENTINEL, run)
    return alerts.select("station_id", "obs_ts", "co")


CO_OUTAGE_ALERTS_SQL = f"""
WITH p AS (SELECT *, SUM(CASE WHEN co = -200 THEN 1 ELSE 0 END) OVER w AS s,
                  CASE WHEN co IS NULL OR co >= 0 THEN 1 ELSE 0 END AS reset
           FROM {PARSED_SQL}
           WINDOW w AS (PARTITION BY station_id ORDER BY obs_ts NULLS FIRST, ingest_ts NULLS FIRST,
                        co_gt NULLS FIRST ROWS UNBOUNDED PRECEDING)),
q AS (SELECT *, MAX(CASE WHEN reset = 1 THEN s END) OVER (PARTITION BY station_id
             ORDER BY obs_ts NULLS FIRST, ingest_ts NULLS FIRST, co_gt NULLS FIRST
             ROWS UNBOUNDED PRECEDING) AS r FROM p)
SELECT station_id, obs_ts, co FROM q WHERE co < 0 AND s - COALESCE(r, 0) = 6
"""


def co_outage_durations(spark: SparkSession, root: str, bucket: str = "day") -> DataFrame:
    """Per station, each outage (run of -200 readings) with its start, end and length."""
    order = [F.col("obs_ts"), F.col("ingest_ts").asc_nulls_first(), F.col("co_gt").asc_nulls_first()]
    rows = parsed(spark, root).filter(F.col("obs_ts").isNotNull())
    runs = sr.sentinel_runs(rows, ["station_id"], order, _bucket(bucket), "co", "obs_ts", SENTINEL)
    return runs.select("station_id", F.col("run_start").alias("outage_start"),
                       F.col("run_end").alias("outage_end"), "length")


CO_OUTAGE_DURATIONS_SQL = f"""
WITH p AS (SELECT *, SUM(CASE WHEN co IS NULL OR co >= 0 THEN 1 ELSE 0 END) OVER (
             PARTITION BY station_id ORDER BY obs_ts, ingest_ts NULLS FIRST, co_gt NULLS FIRST
             ROWS UNBOUNDED PRECEDING) AS r
           FROM {PARSED_SQL} WHERE obs_ts IS NOT NULL)
SELECT station_id, MIN(obs_ts) AS outage_start, MAX(obs_ts) AS outage_end, COUNT(*) AS length
FROM p WHERE co = -200 GROUP BY station_id, r
"""


def valid_co(spark: SparkSession, root: str) -> DataFrame:
    """Readings with a usable CO value: NULL, NaN, unparsable and -200 removed."""
    return parsed(spark, root).filter(F.col("co").isNotNull() & (F.col("co") != SENTINEL))


VALID_SQL = f"(SELECT * FROM {PARSED_SQL} WHERE co IS NOT NULL AND co <> -200)"
SERIES_WINDOW_SQL = "PARTITION BY station_id ORDER BY obs_ts NULLS FIRST, ingest_ts NULLS FIRST, co"


def co_running_moments(spark: SparkSession, root: str, bucket: str = "day") -> DataFrame:
    """Per station after each valid reading: count, mean, variance, std so far."""
    out = sr.running_moments(valid_co(spark, root), ["station_id"], _order(), _bucket(bucket), "co")
    return out.select("station_id", "obs_ts", "co", "n", "running_mean", "running_var", "running_std")


CO_RUNNING_MOMENTS_SQL = f"""
SELECT station_id, obs_ts, co, COUNT(*) OVER w AS n, AVG(co) OVER w AS running_mean,
       VAR_SAMP(co) OVER w AS running_var, STDDEV_SAMP(co) OVER w AS running_std
FROM {VALID_SQL} WINDOW w AS ({SERIES_WINDOW_SQL} ROWS UNBOUNDED PRECEDING)
"""


def co_rolling_mean_std(spark: SparkSession, root: str, n: int = 3, bucket: str = "day") -> DataFrame:
    """Per station, mean and std of the last ``n`` valid readings."""
    out = sr.rolling_mean_std(valid_co(spark, root), ["station_id"], _order(), _bucket(bucket), "co", n)
    return out.select("station_id", "obs_ts", "co", "rolling_mean", "rolling_std")


CO_ROLLING_MEAN_STD_SQL = f"""
SELECT station_id, obs_ts, co,
       CASE WHEN COUNT(*) OVER w = 3 THEN AVG(co) OVER w END AS rolling_mean,
       CASE WHEN COUNT(*) OVER w = 3 THEN STDDEV_SAMP(co) OVER w END AS rolling_std
FROM {VALID_SQL} WINDOW w AS ({SERIES_WINDOW_SQL} ROWS 2 PRECEDING)
"""


def co_trend_runs(spark: SparkSession, root: str, bucket: str = "day") -> DataFrame:
    """Per station, direction of each change and length of the current run."""
    out = sr.trend_runs(valid_co(spark, root), ["station_id"], _order(), _bucket(bucket), "co")
    return out.select("station_id", "obs_ts", "co", "direction", "run_length")


CO_TREND_RUNS_SQL = f"""
WITH d AS (SELECT *, ROW_NUMBER() OVER w AS pos,
       CASE WHEN co > LAG(co) OVER w THEN 'up' WHEN co < LAG(co) OVER w THEN 'down'
            WHEN co = LAG(co) OVER w THEN 'flat' END AS direction
       FROM {VALID_SQL} WINDOW w AS ({SERIES_WINDOW_SQL})),
c AS (SELECT *, CASE WHEN pos = 2 OR direction IS DISTINCT FROM LAG(direction) OVER w THEN pos END AS chg
      FROM d WINDOW w AS ({SERIES_WINDOW_SQL})),
s AS (SELECT *, MAX(chg) OVER (PARTITION BY station_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS st FROM c)
SELECT station_id, obs_ts, co, direction,
       CAST(CASE WHEN pos = 1 THEN 0 ELSE pos - st + 1 END AS BIGINT) AS run_length FROM s
"""


def co_monthly_station_series(spark: SparkSession, root: str) -> DataFrame:
    """Mean and maximum valid CO per station and calendar month."""
    rows = parsed(spark, root)
    valid = F.col("co") >= 0
    return rows.groupBy("station_id", F.trunc("obs_ts", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(valid).alias("valid"),
        F.avg(F.when(valid, F.col("co"))).alias("mean_co"),
        F.max(F.when(valid, F.col("co"))).alias("max_co"))


CO_MONTHLY_STATION_SERIES_SQL = f"""
SELECT station_id, CAST(date_trunc('month', obs_ts) AS DATE) AS month, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE co >= 0) AS valid, AVG(co) FILTER (WHERE co >= 0) AS mean_co,
       MAX(co) FILTER (WHERE co >= 0) AS max_co
FROM {PARSED_SQL} GROUP BY 1, 2
"""


def co_station_daily_profile(spark: SparkSession, root: str) -> DataFrame:
    """Daily data quality per station: readings, valid readings, missing
    (sentinel) readings and their share, and the highest valid CO."""
    rows = parsed(spark, root)
    valid = F.col("co") >= 0
    out = rows.groupBy("station_id", F.to_date("obs_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(valid).alias("valid"),
        F.count_if(F.col("co") == SENTINEL).alias("missing"),
        F.max(F.when(valid, F.col("co"))).alias("max_co"))
    return out.withColumn("missing_share", F.col("missing") / F.col("readings"))


CO_STATION_DAILY_PROFILE_SQL = f"""
SELECT station_id, CAST(obs_ts AS DATE) AS day, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE co >= 0) AS valid, COUNT(*) FILTER (WHERE co = -200) AS missing,
       MAX(co) FILTER (WHERE co >= 0) AS max_co,
       CAST(COUNT(*) FILTER (WHERE co = -200) AS DOUBLE) / COUNT(*) AS missing_share
FROM {PARSED_SQL} GROUP BY 1, 2
"""
