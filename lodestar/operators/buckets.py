"""Tables stored in buckets by key, so that joins on the key need no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame


def store_bucketed(df: DataFrame, name: str, key: str, path: str, buckets: int | None = None) -> DataFrame:
    """Write ``df`` as the catalog table ``name`` under ``path``, with one file
    for each of ``buckets`` ranges of the key's hash, and read it back.

    Two tables with equally many buckets join on their keys bucket by bucket.
    The number defaults to the session's shuffle partitions, which should fit
    the largest of the tables. A name that is taken is an error.
    """
    spark = df.sparkSession
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(count, key).write.format("parquet").option("path", path)
       .bucketBy(count, key).sortBy(key).saveAsTable(name))
    return spark.table(name)
