"""Window semantics on invented one-row-per-second streams."""

import datetime as dt

from lodestar.streaming import jobs
from lodestar.streaming import sinks as ss


def _rows(spark, n, first_second):
    start = dt.datetime(2031, 1, 1, 0, 0, first_second)
    rows = [(start + dt.timedelta(seconds=i), i) for i in range(n)]
    return spark.createDataFrame(rows, "timestamp timestamp, value long")


def test_tumbling_thirty_seconds(spark):
    out = jobs.windowed_sum(_rows(spark, 185, 55), "timestamp", "value", "30 seconds")
    totals = [r.total for r in out.orderBy("window_start").collect()]
    assert totals == [10, 585, 1485, 2385, 3285, 4185, 5085]


def test_sliding_thirty_by_fifteen(spark):
    out = jobs.windowed_sum(_rows(spark, 164, 15), "timestamp", "value", "30 seconds", "15 seconds")
    totals = [r.total for r in out.orderBy("window_start").collect()]
    assert totals == [105, 435, 885, 1335, 1785, 2235, 2685, 3135, 3585, 4035, 4321, 2191]


def test_stream_equals_batch_with_restart(spark, tmp_path):
    """The same job as a file stream, run in two sittings, equals batch."""
    src, out, ckpt = tmp_path / "src", str(tmp_path / "out"), str(tmp_path / "ckpt")
    rows = _rows(spark, 185, 55)
    rows.filter("value < 90").write.parquet(str(src / "a"))
    stream = spark.readStream.schema("timestamp timestamp, value long").parquet(str(src / "*"))
    job = jobs.windowed_sum(stream, "timestamp", "value", "30 seconds", delay="5 seconds")
    ss.run_to_end(ss.changelog(job, out, ckpt, "update"))
    rows.filter("value >= 90").write.parquet(str(src / "b"))
    stream = spark.readStream.schema("timestamp timestamp, value long").parquet(str(src / "*"))
    job = jobs.windowed_sum(stream, "timestamp", "value", "30 seconds", delay="5 seconds")
    ss.run_to_end(ss.changelog(job, out, ckpt, "update"))
    final = ss.latest_per_key(spark, out, ["window_start"])
    assert [r.total for r in final.orderBy("window_start").collect()] == [10, 585, 1485, 2385, 3285, 4185, 5085]
