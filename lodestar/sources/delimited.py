"""Delimited text, JSON, plain text and JDBC readers with declared schemas.

Schemas are declared by default; inference is opt-in because it costs an
extra pass over the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import decimal_comma


def read_csv(spark: SparkSession, path: str, schema: str | None = None, header: bool = True,
             sep: str = ",", infer: bool = False, strict: bool = False) -> DataFrame:
    """CSV (or any single-character separator) with a header row or not.

    ``strict`` fails on malformed rows instead of turning bad fields to NULL.
    """
    reader = spark.read.option("header", str(header).lower()).option("sep", sep)
    reader = reader.option("mode", "FAILFAST" if strict else "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_delimited(spark: SparkSession, path: str, sep: str, names: Sequence[str] | None = None,
                   schema: str | None = None) -> DataFrame:
    """Headerless separated text (space, tab, ';', '&', '>'), named columns."""
    df = read_csv(spark, path, schema=schema, header=False, sep=sep)
    return df.toDF(*names) if names and schema is None else df


def read_decimal_comma(spark: SparkSession, path: str, columns: Sequence[str], numeric: Sequence[str],
                       sep: str = ";", header: bool = True) -> DataFrame:
    """Delimited text whose numbers use a decimal comma (``2,6``).

    Everything is read as text and the ``numeric`` columns are converted to
    doubles; unparsable text and 'NaN' become NULL.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = read_csv(spark, path, schema=schema, header=header, sep=sep)
    return df.select(*[decimal_comma(c).alias(c) if c in numeric else F.col(c) for c in columns])


def read_json(spark: SparkSession, path: str, schema: str | None = None, multiline: bool = False) -> DataFrame:
    """JSON lines (or whole-file JSON documents) to a table."""
    reader = spark.read.option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def json_pairs(df: DataFrame, col: str, keep: Sequence[str] = ()) -> DataFrame:
    """A JSON object column as one row per key and value (as text)."""
    parsed = F.from_json(F.col(col), "map<string,string>")
    return df.select(*keep, F.explode(parsed).alias("key", "value"))


def read_text(spark: SparkSession, path: str, whole_file: bool = False) -> DataFrame:
    """A row per line (or per file) with the file name it came from."""
    df = spark.read.text(path, wholetext=whole_file)
    return df.select(F.col("_metadata.file_name").alias("file_name"), "value")


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """A database table, or a query in parentheses with an alias, read in
    ``partitions`` parallel range slices of ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()
