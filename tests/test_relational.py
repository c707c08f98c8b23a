"""Row numbering, slices and chunked files on invented rows."""

import os

from pyspark.sql import functions as F

from lodestar.operators import relational as rel


def test_row_index_and_slices(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v"))
    idx = rel.row_index(df, [F.col("v")], F.floor(F.col("v") / 64), "i")
    assert sorted((r.v, r.i) for r in idx.collect()) == [(v, v) for v in range(1000)]
    sl = rel.slice_rows(df, [F.col("v")], F.floor(F.col("v") / 100), 10, 50, 7)
    assert sorted(r.v for r in sl.collect()) == list(range(10, 50, 7))
    assert [r.v for r in rel.head_tail(df, 3, ["v"], from_end=True).collect()] == [999, 998, 997]
    assert [r.v for r in rel.head_tail(df, 2, ["v"]).collect()] == [0, 1]
