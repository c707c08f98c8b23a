"""Named catalog tables with create, insert, update, delete and drop.

Parquet tables cannot be updated in place, and a table cannot overwrite the
files it is being read from. Every change therefore writes a complete new
version to its own folder and repoints the table there; earlier versions stay
readable. This is a single-writer scheme without multi-statement transactions.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_table(spark: SparkSession, name: str, schema: StructType, root: str) -> str:
    """Create an empty Parquet table at a new version folder unless it exists."""
    if table_exists(spark, name):
        return name
    path = os.path.join(root, f"v-{uuid.uuid4().hex[:12]}")
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    _point(spark, name, path)
    return name


def _point(spark: SparkSession, name: str, path: str) -> None:
    """Make the table show the version at ``path``; readers always find a table."""
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(_quote(name))
        return
    spark.sql(f"CREATE TABLE {_quote(name)} USING parquet LOCATION '{path}'")


def replace_rows(spark: SparkSession, name: str, new_rows: DataFrame, root: str) -> None:
    """Write ``new_rows`` as the table's next version and repoint the table."""
    path = os.path.join(root, f"v-{uuid.uuid4().hex[:12]}")
    new_rows.write.mode("errorifexists").parquet(path)
    _point(spark, name, path)


def insert_rows(spark: SparkSession, name: str, rows: DataFrame, columns: Sequence[str], root: str) -> None:
    """Add ``rows`` as a new version, naming only ``columns``; the others are NULL."""
    current = spark.table(name)
    added = rows.select(*[F.col(c).cast(current.schema[c].dataType).alias(c) for c in columns])
    replace_rows(spark, name, current.unionByName(added, allowMissingColumns=True), root)


def update_rows(spark: SparkSession, name: str, assignments: Mapping[str, Column],
                where: Column, root: str) -> None:
    """Set several columns on rows where ``where`` is true, as one new version."""
    current = spark.table(name)
    hit = F.coalesce(where, F.lit(False))
    projected = [
        (F.when(hit, assignments[c]).otherwise(F.col(c)).cast(current.schema[c].dataType).alias(c)
         if c in assignments else F.col(c))
        for c in current.columns
    ]
    replace_rows(spark, name, current.select(*projected), root)


def delete_rows(spark: SparkSession, name: str, where: Column, root: str) -> None:
    """Remove rows where ``where`` is true; rows where it is NULL stay."""
    current = spark.table(name)
    replace_rows(spark, name, current.filter(~F.coalesce(where, F.lit(False))), root)


def drop_table(spark: SparkSession, name: str) -> None:
    """Forget the table; its version folders are left for the caller to expire."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def register_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Register DataFrames in the session catalog under their own names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def catalog_columns(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """One row per table and column: name, type name and 1-based position.

    Only catalog metadata (a few rows per table) is gathered on the driver.
    """
    rows = []
    for table in names:
        for pos, col in enumerate(spark.catalog.listColumns(table), start=1):
            rows.append((table.lower(), col.name, col.dataType, pos))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, position int")
