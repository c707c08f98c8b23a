"""Streaming transformations. Each takes streaming DataFrames and returns the
streaming result; starting it against a sink is left to the caller."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.parse import date_and_clock, day_first_timestamp, decimal_comma, epoch_millis_text
from ..functions.vector import text_vector_magnitude

SENTINEL = -200.0


# ---------------------------------------------------------------- accelerometer

def magnitudes(feed: DataFrame) -> DataFrame:
    """Stateless projection shared with batch: time, pid and magnitude."""
    return feed.select("time", "pid", text_vector_magnitude("x", "y", "z").alias("mag"))


def minute_windows(feed: DataFrame, delay: str = "3 days", size: str = "1 minute") -> DataFrame:
    """Per-device tumbling windows of event time: readings, valid, mean magnitude."""
    rows = feed.select("pid", epoch_millis_text("time").alias("event_ts"),
                       text_vector_magnitude("x", "y", "z").alias("mag"))
    agg = rows.withWatermark("event_ts", delay).groupBy("pid", F.window("event_ts", size)).agg(
        F.count(F.lit(1)).alias("readings"), F.count("mag").alias("valid"), F.avg("mag").alias("mean_mag"))
    return agg.select("pid", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "readings", "valid", "mean_mag")


def activity_windows(feed: DataFrame, delay: str = "3 days", size: str = "30 seconds",
                     slide: str = "15 seconds") -> DataFrame:
    """Per-device overlapping windows of event time: readings, valid, mean and
    spread of the magnitude."""
    rows = feed.select("pid", epoch_millis_text("time").alias("event_ts"),
                       text_vector_magnitude("x", "y", "z").alias("mag"))
    agg = rows.withWatermark("event_ts", delay).groupBy("pid", F.window("event_ts", size, slide)).agg(
        F.count(F.lit(1)).alias("readings"), F.count("mag").alias("valid"), F.avg("mag").alias("mean_mag"),
        F.stddev_samp("mag").alias("std_mag"))
    return agg.select("pid", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "readings", "valid", "mean_mag", "std_mag")


def windowed_magnitude_sums(feed: DataFrame, delay: str = "10 seconds", size: str = "1 minute") -> DataFrame:
    """Per-device magnitude sums in tumbling windows with a short watermark:
    readings older than the watermark are dropped and closed windows final."""
    rows = feed.select("pid", epoch_millis_text("time").alias("event_ts"),
                       text_vector_magnitude("x", "y", "z").alias("mag"))
    agg = rows.withWatermark("event_ts", delay).groupBy("pid", F.window("event_ts", size)).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("mag").alias("sum_mag"))
    return agg.select("pid", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "readings", "sum_mag")


# ---------------------------------------------------------------- air quality

def parse_air(feed: DataFrame) -> DataFrame:
    """Typed view of the raw air-quality feed (sentinel kept)."""
    return feed.select("station_id", day_first_timestamp("obs_date", "obs_time").alias("obs_ts"),
                       decimal_comma("co_gt").alias("co"), "co_gt", "ingest_ts")


def co_alerts(feed: DataFrame, high: float = 8.0) -> DataFrame:
    """High (> ``high``) and invalid (< 0) readings with their alert class."""
    typed = parse_air(feed)
    status = F.when(F.col("co") > high, "high").when(F.col("co") < 0, "invalid")
    return typed.select("station_id", "obs_ts", "co", status.alias("status")).filter(
        F.col("status").isNotNull())


def _micros(s: pd.Series) -> np.ndarray:
    """Timestamps as int64 microseconds; missing values become the minimum."""
    out = s.astype("datetime64[ns]").astype("int64").to_numpy() // 1000
    out[s.isna().to_numpy()] = np.iinfo(np.int64).min
    return out


def _applied(ts: np.ndarray, last: int) -> np.ndarray:
    """True where a reading is later than every earlier one (and the state)."""
    before = np.maximum.accumulate(np.concatenate(([last], ts)))[:-1]
    return ts > before


OUTAGE_OUT = "station_id long, obs_ts timestamp, co double, kind string"
OUTAGE_STATE = "last_ts long, counter long"


def outage_alerts_state(feed: DataFrame, run: int = 6, idle_timeout: str = "30 days",
                        delay: str = "7 days") -> DataFrame:
    """Sentinel-run alerts per station, kept across micro-batches.

    Readings are handled in order of ingest time, then observation time, then
    text. One at or before the station's last applied observation is emitted
    as 'late' and not applied; applied readings drive the counter.
    """
    timeout_ms = _duration_ms(idle_timeout)

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(batches), ignore_index=True)
        pdf = pdf.sort_values(["ingest_ts", "obs_ts", "co_gt"], na_position="first", kind="stable")
        last, counter = state.get if state.exists else (np.iinfo(np.int64).min, 0)
        ts = _micros(pdf["obs_ts"])
        applied = _applied(ts, last) & pdf["obs_ts"].notna().to_numpy()
        co = pdf["co"].to_numpy(dtype="float64", na_value=np.nan)
        a_co = co[applied]
        sentinel = np.where(a_co == SENTINEL, 1, 0)
        s = counter + np.cumsum(sentinel)
        reset = np.isnan(a_co) | (a_co >= 0)
        r = np.maximum.accumulate(np.where(reset, s, 0)) if len(s) else s
        count = s - r
        alert = np.zeros(len(pdf), dtype=bool)
        alert[np.flatnonzero(applied)] = (a_co < 0) & (count == run)
        kind = np.where(~applied, "late", np.where(alert, "alert", ""))
        out = pdf.assign(kind=kind)[kind != ""][["station_id", "obs_ts", "co", "kind"]]
        new_last = int(max(last, ts[applied].max())) if applied.any() else int(last)
        new_counter = int(count[-1]) if len(count) else int(counter)
        state.update((new_last, new_counter))
        _expire_after(state, pdf, timeout_ms)
        yield out

    typed = parse_air(feed).withWatermark("ingest_ts", delay)
    return typed.groupBy("station_id").applyInPandasWithState(
        step, OUTAGE_OUT, OUTAGE_STATE, "append", GroupStateTimeout.EventTimeTimeout)


MOMENTS_OUT = ("station_id long, obs_ts timestamp, co double, late boolean, n long, "
               "running_mean double, running_var double, running_std double")
MOMENTS_STATE = "last_ts long, n long, mean double, m2 double"


def running_moments_state(feed: DataFrame, idle_timeout: str = "30 days",
                          delay: str = "7 days") -> DataFrame:
    """Per-station count, mean and sample variance after every valid reading,
    from a state of (count, mean, sum of squared deviations)."""
    timeout_ms = _duration_ms(idle_timeout)

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(batches), ignore_index=True)
        pdf = pdf.sort_values(["ingest_ts", "obs_ts", "co"], na_position="first", kind="stable")
        last, n0, mean0, m2_0 = state.get if state.exists else (np.iinfo(np.int64).min, 0, 0.0, 0.0)
        ts = _micros(pdf["obs_ts"])
        applied = _applied(ts, last) & pdf["obs_ts"].notna().to_numpy()
        x = pdf["co"].to_numpy(dtype="float64")[applied]
        k = len(x)
        n = np.full(len(pdf), np.nan)
        mean = np.full(len(pdf), np.nan)
        var = np.full(len(pdf), np.nan)
        if k:
            ref = mean0 if n0 > 0 else x[0]
            d = x - ref
            s1, s2 = np.cumsum(d), np.cumsum(d * d)
            nn = n0 + np.arange(1, k + 1)
            shift = (n0 * (mean0 - ref) + s1) / nn
            m2 = m2_0 + n0 * (mean0 - ref) ** 2 + s2 - nn * shift * shift
            m2 = np.where(np.abs(m2) < 1e-12 * np.maximum(1.0, s2 + n0 * (mean0 - ref) ** 2), 0.0, m2)
            idx = np.flatnonzero(applied)
            n[idx], mean[idx] = nn, ref + shift
            var[idx] = np.where(nn > 1, np.maximum(m2, 0.0) / np.maximum(nn - 1, 1), np.nan)
            state.update((int(max(last, ts[applied].max())), int(nn[-1]), float(ref + shift[-1]),
                          float(max(m2[-1], 0.0))))
        elif not state.exists:
            state.update((int(last), 0, 0.0, 0.0))
        _expire_after(state, pdf, timeout_ms)
        yield pd.DataFrame({
            "station_id": pdf["station_id"], "obs_ts": pdf["obs_ts"], "co": pdf["co"],
            "late": ~applied, "n": pd.array(np.where(np.isnan(n), None, n), dtype="Int64"),
            "running_mean": mean, "running_var": var, "running_std": np.sqrt(var)})

    valid = parse_air(feed).filter(F.col("co").isNotNull() & (F.col("co") != SENTINEL)).withWatermark(
        "ingest_ts", delay)
    return valid.groupBy("station_id").applyInPandasWithState(
        step, MOMENTS_OUT, MOMENTS_STATE, "append", GroupStateTimeout.EventTimeTimeout)


ROLLING_OUT = ("station_id long, obs_ts timestamp, co double, late boolean, "
               "rolling_mean double, rolling_std double")
ROLLING_STATE = "last_ts long, recent array<double>"


def rolling_state(feed: DataFrame, n: int = 3, idle_timeout: str = "30 days",
                  delay: str = "7 days") -> DataFrame:
    """Per-station mean and sample std of the last ``n`` applied valid
    readings; the state keeps only the last ``n - 1`` values."""
    timeout_ms = _duration_ms(idle_timeout)

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(batches), ignore_index=True)
        pdf = pdf.sort_values(["ingest_ts", "obs_ts", "co"], na_position="first", kind="stable")
        last, recent = state.get if state.exists else (np.iinfo(np.int64).min, [])
        recent = list(recent or [])
        ts = _micros(pdf["obs_ts"])
        applied = _applied(ts, last) & pdf["obs_ts"].notna().to_numpy()
        x = pdf["co"].to_numpy(dtype="float64")[applied]
        seq = np.concatenate((np.asarray(recent, dtype="float64"), x))
        mean = np.full(len(pdf), np.nan)
        std = np.full(len(pdf), np.nan)
        if len(x) and len(seq) >= n:
            win = np.lib.stride_tricks.sliding_window_view(seq, n)
            m = win.mean(axis=1)
            sd = np.sqrt(((win - m[:, None]) ** 2).sum(axis=1) / (n - 1))
            first = len(recent)
            full = np.arange(first, first + len(x)) >= n - 1
            idx = np.flatnonzero(applied)
            take = np.arange(first, first + len(x))[full] - (n - 1)
            mean[idx[full]] = m[take]
            std[idx[full]] = sd[take]
        new_last = int(max(last, ts[applied].max())) if applied.any() else int(last)
        state.update((new_last, [float(v) for v in seq[-(n - 1):]] if n > 1 else []))
        _expire_after(state, pdf, timeout_ms)
        yield pd.DataFrame({"station_id": pdf["station_id"], "obs_ts": pdf["obs_ts"], "co": pdf["co"],
                            "late": ~applied, "rolling_mean": mean, "rolling_std": std})

    valid = parse_air(feed).filter(F.col("co").isNotNull() & (F.col("co") != SENTINEL)).withWatermark(
        "ingest_ts", delay)
    return valid.groupBy("station_id").applyInPandasWithState(
        step, ROLLING_OUT, ROLLING_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def _expire_after(state: GroupState, pdf: pd.DataFrame, idle_ms: int) -> None:
    """Let a station's state expire once event time (the ingest watermark)
    passes its latest reading by ``idle_ms``; this must exceed the time by which
    readings are back-filled, or late ones meet an empty state."""
    latest = pd.to_datetime(pdf["ingest_ts"]).max()
    if pd.notna(latest):
        state.setTimeoutTimestamp(int(latest.value // 1_000_000) + idle_ms)


def _duration_ms(text: str) -> int:
    value, unit = text.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600,
             "day": 86400, "days": 86400}[unit]
    return int(float(value) * scale * 1000)


# ---------------------------------------------------------------- ads

def static_join(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """Each streamed click joined to its impression in a static table."""
    imp = impressions.select("ad_id", "impression_ts", "campaign")
    return clicks.filter(F.col("ad_id").isNotNull()).join(imp, "ad_id").select(
        "ad_id", "impression_ts", "campaign", "click_id", "click_ts")


def _watermarked(impressions: DataFrame, clicks: DataFrame, imp_delay: str, click_delay: str):
    imp = impressions.select("ad_id", "impression_ts", "campaign").withWatermark("impression_ts", imp_delay)
    clk = clicks.select(F.col("ad_id").alias("click_ad_id"), "click_id", "click_ts").withWatermark(
        "click_ts", click_delay)
    cond = ((F.col("ad_id") == F.col("click_ad_id")) & (F.col("click_ts") >= F.col("impression_ts"))
            & (F.col("click_ts") <= F.col("impression_ts") + F.expr("INTERVAL 1 HOUR")))
    return imp, clk, cond


def click_attribution(impressions: DataFrame, clicks: DataFrame, imp_delay: str = "10 seconds",
                      click_delay: str = "20 seconds") -> DataFrame:
    """Left outer stream-stream join: impressions with clicks in the next hour.

    Both watermarks plus the time bound let Spark drop join state once no
    later click can match.
    """
    imp, clk, cond = _watermarked(impressions, clicks, imp_delay, click_delay)
    return imp.join(clk, cond, "leftOuter").select("ad_id", "impression_ts", "click_id", "click_ts")


def clicked_impressions(impressions: DataFrame, clicks: DataFrame, imp_delay: str = "10 seconds",
                        click_delay: str = "20 seconds") -> DataFrame:
    """Left semi stream-stream join: impressions with at least one click."""
    imp, clk, cond = _watermarked(impressions, clicks, imp_delay, click_delay)
    return imp.join(clk, cond, "leftSemi").select("ad_id", "impression_ts", "campaign")


def campaign_click_delays(impressions: DataFrame, clicks: DataFrame, imp_delay: str = "10 seconds",
                          click_delay: str = "20 seconds", size: str = "1 hour") -> DataFrame:
    """Per campaign and window of click time: clicks that followed their
    impression within the hour, and their mean delay in seconds."""
    imp, clk, cond = _watermarked(impressions, clicks, imp_delay, click_delay)
    delay_s = (F.unix_micros("click_ts") - F.unix_micros("impression_ts")) / 1e6
    agg = imp.join(clk, cond).groupBy("campaign", F.window("click_ts", size)).agg(
        F.count(F.lit(1)).alias("clicks"), F.avg(delay_s).alias("mean_delay_s"))
    return agg.select("campaign", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "clicks", "mean_delay_s")


def click_full_join(impressions: DataFrame, clicks: DataFrame, imp_delay: str = "10 seconds",
                    click_delay: str = "20 seconds") -> DataFrame:
    """Full outer stream-stream join: matched pairs, lone impressions, lone clicks."""
    imp, clk, cond = _watermarked(impressions, clicks, imp_delay, click_delay)
    return imp.join(clk, cond, "fullOuter").select("ad_id", "impression_ts", "click_id", "click_ad_id",
                                                  "click_ts")


def click_sessions(clicks: DataFrame, gap: str = "30 seconds", delay: str = "1 day") -> DataFrame:
    """Per ad, sessions of clicks separated by more than ``gap``."""
    rows = clicks.filter(F.col("ad_id").isNotNull()).withWatermark("click_ts", delay)
    agg = rows.groupBy("ad_id", F.session_window("click_ts", gap)).agg(F.count(F.lit(1)).alias("clicks"))
    return agg.select("ad_id", F.col("session_window.start").alias("session_start"),
                      F.col("session_window.end").alias("session_end"), "clicks")


def campaign_hourly(impressions: DataFrame, delay: str = "1 day") -> DataFrame:
    """Impressions per campaign in hourly event-time windows."""
    agg = impressions.withWatermark("impression_ts", delay).groupBy(
        "campaign", F.window("impression_ts", "1 hour")).agg(F.count(F.lit(1)).alias("impressions"))
    return agg.select("campaign", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "impressions")


# ---------------------------------------------------------------- clinical feed and text

def duration_by_sex(reports: DataFrame) -> DataFrame:
    """All-time reports and mean duration per sex (complete output mode)."""
    return reports.groupBy("sex").agg(F.count(F.lit(1)).alias("reports"),
                                      F.avg("duration").alias("mean_duration"))


def report_minute_windows(reports: DataFrame, delay: str = "1 day") -> DataFrame:
    """Reports and mean duration by sex in one-minute windows of report time."""
    rows = reports.select(date_and_clock("report_date", "clock_text").alias("event_ts"), "sex", "duration")
    rows = rows.filter(F.col("event_ts").isNotNull()).withWatermark("event_ts", delay)
    agg = rows.groupBy(F.window("event_ts", "1 minute"), "sex").agg(
        F.count(F.lit(1)).alias("reports"), F.avg("duration").alias("mean_duration"))
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "sex", "reports", "mean_duration")


def line_word_counts(lines: DataFrame) -> DataFrame:
    """Running token counts over text lines (split on single spaces)."""
    words = lines.select(F.explode(F.split("value", " ", -1)).alias("word")).filter(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


# ---------------------------------------------------------------- generic windows

def windowed_sum(rows: DataFrame, ts: str, value: str, size: str, slide: str | None = None,
                 delay: str | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum of ``value`` in epoch-aligned ``[start, end)`` windows of ``ts``,
    tumbling or sliding by ``slide``; with ``delay`` a watermark closes
    windows and drops rows that arrive later than that."""
    src = rows.withWatermark(ts, delay) if delay else rows
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    agg = src.groupBy(win, *keys).agg(F.sum(value).alias("total"))
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      *keys, "total")
