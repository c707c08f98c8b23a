"""Reports over the vectors of ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.matrices import dimension_products, principal_components
from ..session import scratch_path
from ..sources.tables import read_table

DIMENSIONS = 64


def embedding_principal_components(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The directions in which embeddings vary most, with each one's share.

    The products of all pairs of dimensions are kept as a table at ``path``.
    """
    out = path or scratch_path(spark, "dimension-products")
    dimension_products(read_table(spark, root, "embeddings"), "embedding", DIMENSIONS).write.parquet(out)
    return principal_components(spark.read.parquet(out))
