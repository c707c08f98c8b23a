"""Loading named Parquet tables from a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import configure


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Columnar scan of ``<root>/<name>.parquet``.

    Filters and projections applied later are pushed into this scan by the
    optimizer, so callers select only the columns they need.
    """
    configure(spark)
    return spark.read.parquet(table_path(root, name))
