"""Loading delivered files: fixed-width batting records, station workbooks,
box scores as CSV and clicks as JSON lines. Each job takes the folder the files
were delivered to."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.delimited import read_csv, read_json
from ..sources.fixed_width import read_fixed_width
from ..sources.workbooks import read_workbooks

BATTING_SCHEMA = ("player_id string, year_id int, stint int, team_id string, g int, ab int, r int, "
                  "h int, hr int, rbi int, bb int, so int")
BOX_SCORE_SCHEMA = ("game_id long, season int, week string, day string, home_team string, away_team string, "
                    "hq1 int, hq2 int, hq3 int, hq4 int, hot int, aq1 int, aq2 int, aq3 int, aq4 int, aot int, "
                    "h_final int, a_final int, h_total_yds int, a_total_yds int, h_turnovers int, a_turnovers int")
CLICK_SCHEMA = "click_id long, ad_id long, click_ts timestamp, device string, received_ts timestamp"
STATION_COLUMNS = ["station_id", "obs_date", "obs_time", "co_gt", "nox_gt", "temp_c", "rel_humidity"]


def batting_fixed_width(spark: SparkSession, path: str, spans=None) -> DataFrame:
    """Batting records from fixed-width text, spans inferred when not given."""
    return read_fixed_width(spark, path, schema=BATTING_SCHEMA, spans=spans)


def station_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Station readings from every sheet of every workbook under ``path``."""
    rows = read_workbooks(spark, path, STATION_COLUMNS)
    return rows.select(F.col("station_id").try_cast("long").alias("station_id"), *STATION_COLUMNS[1:],
                       "file_name", "sheet_name")


def box_scores(spark: SparkSession, path: str) -> DataFrame:
    """Football box scores from CSV files with a header, each game once.

    A malformed line stops the load, so that no score silently turns NULL.
    """
    return read_csv(spark, path, schema=BOX_SCORE_SCHEMA, strict=True).dropDuplicates(["game_id"])


def click_log(spark: SparkSession, path: str) -> DataFrame:
    """Ad clicks from JSON lines: re-sent clicks once, device names in lower
    case, and NULL for an unknown device."""
    device = F.nullif(F.lower(F.trim("device")), F.lit("unknown"))
    return read_json(spark, path, schema=CLICK_SCHEMA).dropDuplicates(["click_id"]).withColumn("device", device)


WHOLE = r"^-?[0-9]+$"
DECIMAL = r"^([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Inf(inity)?)$"


def typed_delivery(spark: SparkSession, path: str, dest: str) -> list[tuple[str, int, str, int]]:
    """Turn CSV files with a header into a typed table at ``dest``.

    A column has the narrowest type that fits every value in all files: whole
    numbers, decimals or text. Returns name, position, type and number of filled
    values for each column.
    """
    # Text may hold line breaks, so a file is read as a whole; delivered files have a bounded size.
    raw = spark.read.options(header="true", multiLine="true", escape='"').csv(path)
    found = []
    for i, c in enumerate(raw.columns):
        value = F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`"))
        found += [F.count(value).alias(f"filled{i}"), F.count_if(value.rlike(WHOLE)).alias(f"whole{i}"),
                  F.count_if(value.rlike(DECIMAL)).alias(f"decimal{i}"), F.max(F.when(value.rlike(WHOLE), F.length(value))).alias(f"digits{i}")]
    seen = raw.agg(*found).first()
    columns, out = [], []
    for i, c in enumerate(raw.columns):
        filled = seen[f"filled{i}"]
        kind = "text" if not filled else "whole" if seen[f"whole{i}"] == filled else "decimal" if seen[f"decimal{i}"] == filled else "text"
        # Numbers that no long can hold stay text rather than turn NULL.
        to = {"whole": "bigint" if (seen[f"digits{i}"] or 0) <= 18 else "string", "decimal": "double", "text": "string"}[kind]
        value = F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")) if kind != "text" else F.col(f"`{c}`")
        columns.append(value.cast(to).alias(c))
        out.append((c, i + 1, kind, filled))
    raw.select(*columns).write.parquet(dest)
    return out


def delivered_types(spark: SparkSession, deliveries: Mapping[str, str], dest: str) -> DataFrame:
    """Load each delivery (name -> folder) into ``dest/<name>`` and list its columns with their types."""
    rows = [(name, c, at, kind, filled) for name, path in deliveries.items()
            for c, at, kind, filled in typed_delivery(spark, path, f"{dest}/{name}")]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string, filled long")
