"""Reports kept as SQL text, run over DataFrames under their table names."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_report(spark: SparkSession, text: str, tables: Mapping[str, DataFrame], **parameters: Any) -> DataFrame:
    """Run ``text`` over ``tables``, which it names like any other table.

    Values go in as ``:name`` markers and are never pasted into the text; a list
    becomes an array. The tables are visible to this text only, so reports with
    equal table names don't disturb each other or the session's own views.
    """
    named = ", ".join(f"`{name}` AS (SELECT * FROM {{{name}}})" for name in tables)
    body = text.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {named} (\n{body}\n)", args=parameters, **tables)
