"""Streaming sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def file_stream(spark: SparkSession, path: str, schema: str, fmt: str = "csv",
                max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Each new file under ``path`` is read once, oldest modification first.

    The schema is declared, never inferred, so every micro-batch has the same
    columns and types.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per line of each new text file (column ``value``)."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def rate_stream(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """Generated ``(timestamp, value)`` rows counting from 0."""
    return spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()


def kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Message values of a Kafka topic decoded as text (needs the Kafka connector)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).load())
    return raw.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value", "timestamp")
