"""Types of delivered columns and mergeable quantiles. Files and readings are made up."""

import bisect
import random

import pytest
from lodestar.plans import loaders


def in_bounds(values, found, q):
    values = sorted(values)
    return found in values and bisect.bisect_left(values, found) <= (q + 0.01) * len(values) and bisect.bisect_right(values, found) >= (q - 0.01) * len(values)


def test_one_late_value_decides_the_type(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "1.csv").write_text('id,size,week,note,none,long\n1,1.5,1,"a, ""b""\nc",,12345678901234567890\n-2,,2,,,1\n')
    (folder / "2.csv").write_text("id,size,week,note,none,long\n3,2,Final,x,,2\n,1e3,4,\"\",,3\n")
    found = loaders.delivered_types(spark, {"parts": str(folder)}, str(tmp_path / "typed"))
    assert {(r.column_name, r.position, r.data_type, r.filled) for r in found.collect()} == {
        ("id", 1, "whole", 3), ("size", 2, "decimal", 3), ("week", 3, "text", 4), ("note", 4, "text", 2), ("none", 5, "text", 0), ("long", 6, "whole", 4)}
    typed = spark.read.parquet(str(tmp_path / "typed" / "parts"))
    assert dict(typed.dtypes) == {"id": "bigint", "size": "double", "week": "string", "note": "string", "none": "string", "long": "string"}
    assert typed.count() == 4 and {r.note for r in typed.collect()} >= {'a, "b"\nc', "x"}
