"""Ad impression and click jobs over ``ad_impressions`` and ``ad_clicks``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import summaries as st
from ..sources.tables import read_table

WITHIN = "INTERVAL 1 HOUR"


def attribution(impressions: DataFrame, clicks: DataFrame) -> Column:
    """Same ad, click no earlier than the impression and at most an hour later."""
    return ((impressions["ad_id"] == clicks["click_ad_id"])
            & (clicks["click_ts"] >= impressions["impression_ts"])
            & (clicks["click_ts"] <= impressions["impression_ts"] + F.expr(WITHIN)))


def interval_join(impressions: DataFrame, clicks: DataFrame, how: str = "left") -> DataFrame:
    """Equi-join on the ad plus the one-hour window; the key equality lets
    Spark hash-partition both sides on ``ad_id``."""
    c = clicks.withColumnRenamed("ad_id", "click_ad_id")
    return impressions.join(c, attribution(impressions, c), how)


def ad_click_interval_join(spark: SparkSession, root: str) -> DataFrame:
    """Each impression with every click on it within the next hour, or once
    with no click."""
    imp = read_table(spark, root, "ad_impressions").select("ad_id", "impression_ts")
    clk = read_table(spark, root, "ad_clicks").select("click_id", "ad_id", "click_ts")
    return interval_join(imp, clk).select("ad_id", "impression_ts", "click_id", "click_ts")


AD_CLICK_INTERVAL_JOIN_SQL = """
SELECT i.ad_id, i.impression_ts AT TIME ZONE 'UTC' AS impression_ts, c.click_id,
       c.click_ts AT TIME ZONE 'UTC' AS click_ts
FROM ad_impressions i LEFT JOIN ad_clicks c
  ON c.ad_id = i.ad_id AND c.click_ts >= i.impression_ts
 AND c.click_ts <= i.impression_ts + INTERVAL 1 HOUR
"""


def ad_campaign_ctr(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign: impressions, impressions clicked within an hour, distinct
    attributed clicks and click-through rate, best first."""
    imp = read_table(spark, root, "ad_impressions").select("ad_id", "impression_ts", "campaign")
    clk = st.distinct_rows(read_table(spark, root, "ad_clicks").select("click_id", "ad_id", "click_ts"))
    per_impression = interval_join(imp, clk).groupBy("ad_id", "campaign").agg(
        F.count("click_id").alias("_clicks"))
    out = per_impression.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("_clicks") > 0).alias("clicked"),
        F.sum("_clicks").alias("clicks"))
    return (out.withColumn("ctr", F.col("clicked") / F.col("impressions"))
            .orderBy(F.col("ctr").desc(), F.col("campaign")))


AD_CAMPAIGN_CTR_SQL = """
WITH c AS (SELECT DISTINCT ON (click_id) click_id, ad_id, click_ts FROM ad_clicks),
p AS (SELECT i.ad_id, i.campaign, COUNT(c.click_id) AS n FROM ad_impressions i LEFT JOIN c
        ON c.ad_id = i.ad_id AND c.click_ts >= i.impression_ts
       AND c.click_ts <= i.impression_ts + INTERVAL 1 HOUR GROUP BY 1, 2)
SELECT campaign, COUNT(*) AS impressions, COUNT(*) FILTER (WHERE n > 0) AS clicked,
       CAST(SUM(n) AS BIGINT) AS clicks,
       CAST(COUNT(*) FILTER (WHERE n > 0) AS DOUBLE) / COUNT(*) AS ctr
FROM p GROUP BY campaign ORDER BY ctr DESC, campaign
"""


def ad_click_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per device, clicks credited to an impression within the hour, and the
    reasons why the others are not."""
    clk = st.distinct_rows(read_table(spark, root, "ad_clicks").select("click_id", "ad_id", "click_ts", "device"))
    imp = read_table(spark, root, "ad_impressions").select("ad_id", "impression_ts")
    shown, clicked = F.col("impression_ts"), F.col("click_ts")
    deadline = shown + F.expr(WITHIN)
    return clk.join(imp, "ad_id", "left").groupBy(F.lower(F.trim("device")).alias("device")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if((clicked >= shown) & (clicked <= deadline)).alias("credited"),
        F.count_if(clicked < shown).alias("early"),
        F.count_if(clicked > deadline).alias("late"),
        F.count_if(F.col("ad_id").isNotNull() & shown.isNull()).alias("unknown_ad"),
        F.count_if(F.col("ad_id").isNull()).alias("no_ad"))


AD_CLICK_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT click_id, ad_id, click_ts, device FROM ad_clicks)
SELECT lower(trim(device)) AS device, COUNT(*) AS clicks,
       COUNT(*) FILTER (WHERE click_ts BETWEEN impression_ts AND impression_ts + INTERVAL 1 HOUR) AS credited,
       COUNT(*) FILTER (WHERE click_ts < impression_ts) AS early,
       COUNT(*) FILTER (WHERE click_ts > impression_ts + INTERVAL 1 HOUR) AS late,
       COUNT(*) FILTER (WHERE c.ad_id IS NOT NULL AND i.ad_id IS NULL) AS unknown_ad,
       COUNT(*) FILTER (WHERE c.ad_id IS NULL) AS no_ad
FROM c LEFT JOIN ad_impressions i ON i.ad_id = c.ad_id GROUP BY 1
"""
