"""Running streaming queries to sinks and reading their final results."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.summaries import attach_scalars


def to_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
             partition_by: Sequence[str] = (), available_now: bool = True,
             processing_time: str | None = None, **options: str) -> StreamingQuery:
    """Append a stream to a file sink with a checkpoint.

    The sink's log records which batch wrote which files, so a restart from
    the checkpoint neither loses nor repeats rows.
    """
    w = df.writeStream.format(fmt).outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint)
    for key, value in options.items():
        w = w.option(key, value)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "20 seconds")
    return w.start()


def changelog(df: DataFrame, path: str, checkpoint: str, mode: str = "update",
              available_now: bool = True) -> StreamingQuery:
    """Write every emitted version of an aggregate (update or complete mode)
    with its batch id, so the latest value per key can be read back."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(
            os.path.join(path, f"batch={batch_id}"))

    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return (w.trigger(availableNow=True) if available_now else w).start()


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The last emitted row per key from a changelog folder."""
    log = spark.read.option("basePath", path).parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return log.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "batch", "_batch")


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def with_dropped(windows: DataFrame, fed: DataFrame, readings: str = "readings") -> DataFrame:
    """Final windows with ``dropped_rows``: rows of ``fed`` that no window counts.

    Spark's own counter sees rows after partial aggregation and forgets old
    batches, so the number is taken from the data. Every window must be closed.
    """
    total = fed.agg(F.count(F.lit(1)).alias("_fed"))
    counted = windows.agg(F.coalesce(F.sum(readings), F.lit(0)).alias("_counted"))
    dropped = attach_scalars(total, counted).select((F.col("_fed") - F.col("_counted")).alias("dropped_rows"))
    return attach_scalars(windows, dropped)


def to_memory(df: DataFrame, name: str, mode: str = "append") -> StreamingQuery:
    """Run a stream into an in-memory table queryable as ``name`` (small
    results and tests only: the table lives on the driver)."""
    return df.writeStream.format("memory").queryName(name).outputMode(mode).start()
