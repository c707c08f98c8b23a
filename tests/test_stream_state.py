"""Keyed-state stream jobs on an invented air-quality feed, run in two
sittings from one checkpoint, against a plain sequential loop."""

import datetime as dt
import math

from lodestar.streaming import jobs
from lodestar.streaming import sinks as ss
from lodestar.streaming.sources import file_stream

SCHEMA = ("station_id long, obs_date string, obs_time string, co_gt string, nox_gt string, "
          "temp_c string, rel_humidity string, ingest_ts timestamp")


def _feed_rows():
    """Invented readings: a sentinel run, a repeat, a back-filled hour."""
    base = dt.datetime(2031, 3, 10, 0, 0)
    values = ["-200"] * 5 + ["-1", "-200", "-1", "-200", "3,0", "2,5", "2,5", "4,1"]
    rows = []
    for i, v in enumerate(values):
        t = base + dt.timedelta(hours=i)
        rows.append((1, t.strftime("%d/%m/%Y"), t.strftime("%H.%M.%S"), v, "1", "1", "1",
                     t + dt.timedelta(minutes=5)))
    late = base + dt.timedelta(hours=2)
    rows.append((1, late.strftime("%d/%m/%Y"), late.strftime("%H.%M.%S"), "7,0", "1", "1", "1",
                 base + dt.timedelta(hours=20)))
    rows.append(rows[10][:7] + (base + dt.timedelta(hours=21),))
    return rows


def _run_two_sittings(spark, tmp_path, build):
    rows = sorted(_feed_rows(), key=lambda r: r[-1])
    feed, out, ckpt = tmp_path / "feed", str(tmp_path / "out"), str(tmp_path / "ckpt")
    for part, chunk in enumerate((rows[:7], rows[7:])):
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(str(feed / f"part{part}"))
        stream = file_stream(spark, str(feed / "*"), SCHEMA, "parquet", 1)
        ss.run_to_end(ss.to_files(build(stream), out, ckpt))
    return spark.read.parquet(out)


def _co(text):
    try:
        return float(text.replace(",", "."))
    except ValueError:
        return None


def test_outage_state_matches_loop(spark, tmp_path):
    got = _run_two_sittings(spark, tmp_path, jobs.outage_alerts_state)
    rows = sorted(_feed_rows(), key=lambda r: r[-1])
    last, counter, expected = None, 0, []
    for r in rows:
        ts = dt.datetime.strptime(r[1] + r[2], "%d/%m/%Y%H.%M.%S")
        co = _co(r[3])
        if last is not None and ts <= last:
            expected.append((ts, co, "late"))
            continue
        last = ts
        if co is None or co >= 0:
            counter = 0
        elif co == -200:
            counter += 1
        if co is not None and co < 0 and counter == 6:
            expected.append((ts, co, "alert"))
    assert sorted((r.obs_ts, r.co, r.kind) for r in got.collect()) == sorted(expected)
    assert sum(1 for e in expected if e[2] == "alert") == 2


def test_running_moments_state_matches_loop(spark, tmp_path):
    got = _run_two_sittings(spark, tmp_path, jobs.running_moments_state)
    rows = [r for r in sorted(_feed_rows(), key=lambda r: r[-1]) if _co(r[3]) not in (None, -200.0)]
    last, seen = None, []
    by_key = {}
    for r in got.collect():
        by_key.setdefault((r.obs_ts, r.co), []).append(r)
    for r in rows:
        ts = dt.datetime.strptime(r[1] + r[2], "%d/%m/%Y%H.%M.%S")
        out = by_key[(ts, _co(r[3]))].pop(0)
        if last is not None and ts <= last:
            assert out.late and out.n is None
            continue
        last = ts
        seen.append(_co(r[3]))
        mean = sum(seen) / len(seen)
        assert not out.late and out.n == len(seen)
        assert math.isclose(out.running_mean, mean)
        if len(seen) > 1:
            var = sum((x - mean) ** 2 for x in seen) / (len(seen) - 1)
            assert math.isclose(out.running_var, var, abs_tol=1e-12)
        else:
            assert out.running_var is None
