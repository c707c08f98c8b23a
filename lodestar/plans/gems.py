"""Gem listing reports and model-ready features over ``gem_listings``
(rows equal in ``listing_id`` are copies of one listing)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import resample as rs
from ..operators import summaries as st
from ..sources.tables import read_table

# Category levels in ascending text order, as used for indicator columns.
CUT_LEVELS = ["Fair", "Good", "Ideal", "Premium", "Very Good"]
COLOR_LEVELS = ["D", "E", "F", "G", "H", "I", "J"]
CLARITY_LEVELS = ["I1", "IF", "SI1", "SI2", "VS1", "VS2", "VVS1", "VVS2"]
NUMERIC = ["carat", "depth", "table_pct", "x", "y", "z"]


def listings(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """``columns`` (all when none are named) of the distinct listings, with
    ``cut`` matched case-insensitively to its level."""
    table = read_table(spark, root, "gem_listings")
    df = st.distinct_rows(table.select("listing_id", *columns) if columns else table)
    return df.withColumn("cut", canonical_cut(F.col("cut"))) if "cut" in df.columns else df


def canonical_cut(c: Column) -> Column:
    """Cut text in its canonical spelling, NULL when it matches no level."""
    lowered = F.lower(F.trim(c))
    out = F.lit(None).cast("string")
    for level in reversed(CUT_LEVELS):
        out = F.when(lowered == level.lower(), F.lit(level)).otherwise(out)
    return out


LISTINGS_SQL = "(SELECT * REPLACE (" + "CASE lower(trim(cut)) " + " ".join(
    f"WHEN '{lv.lower()}' THEN '{lv}'" for lv in CUT_LEVELS) + " END AS cut) FROM (SELECT DISTINCT * FROM gem_listings))"


def gem_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact price quantiles and interquartile range per cut."""
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    q = listings(spark, root, "cut", "price").filter(F.col("cut").isNotNull()).groupBy("cut").agg(
        F.count(F.lit(1)).alias("n"), st.exact_quantiles("price", probs).alias("_q"))
    names = ["p10", "p25", "p50", "p75", "p90"]
    return q.select("cut", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)],
                    (F.col("_q")[3] - F.col("_q")[1]).alias("iqr"))


GEM_PRICE_QUANTILES_SQL = f"""
SELECT cut, COUNT(*) AS n, quantile_cont(price, 0.1) AS p10, quantile_cont(price, 0.25) AS p25,
       quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75,
       quantile_cont(price, 0.9) AS p90,
       quantile_cont(price, 0.75) - quantile_cont(price, 0.25) AS iqr
FROM {LISTINGS_SQL} WHERE cut IS NOT NULL GROUP BY cut
"""


def gem_price_by_cut_color(spark: SparkSession, root: str) -> DataFrame:
    """Mean price and count for every observed cut and color pair, empty
    pairs included with NULL mean."""
    g = listings(spark, root, "cut", "color", "price")
    cells = g.groupBy("cut", "color").agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean_price"))
    observed = cells.filter(F.col("cut").isNotNull() & F.col("color").isNotNull())
    grid = st.level_grid(observed, ["cut", "color"])
    return grid.join(observed, ["cut", "color"], "left").select(
        "cut", "color", F.coalesce("n", F.lit(0).cast("long")).alias("n"), "mean_price")


GEM_PRICE_BY_CUT_COLOR_SQL = f"""
WITH g AS (SELECT * FROM {LISTINGS_SQL} WHERE cut IS NOT NULL AND color IS NOT NULL),
c AS (SELECT cut, color, COUNT(*) AS n, AVG(price) AS m FROM g GROUP BY 1, 2)
SELECT a.cut, b.color, COALESCE(c.n, 0) AS n, c.m AS mean_price
FROM (SELECT DISTINCT cut FROM g) a CROSS JOIN (SELECT DISTINCT color FROM g) b
LEFT JOIN c ON c.cut = a.cut AND c.color = b.color
"""


def gem_carat_price_spearman(spark: SparkSession, root: str) -> DataFrame:
    """Spearman rank correlation of carat and price, average ranks for ties."""
    return st.spearman(listings(spark, root, "carat", "price"), "carat", "price")


GEM_CARAT_PRICE_SPEARMAN_SQL = f"""
WITH g AS (SELECT carat, price FROM {LISTINGS_SQL} WHERE carat IS NOT NULL AND price IS NOT NULL),
r AS (SELECT RANK() OVER (ORDER BY carat) + (COUNT(*) OVER (PARTITION BY carat) - 1) / 2.0 AS rx,
             RANK() OVER (ORDER BY price) + (COUNT(*) OVER (PARTITION BY price) - 1) / 2.0 AS ry FROM g)
SELECT COUNT(*) AS n,
       CASE WHEN COUNT(*) >= 2 AND regr_sxx(ry, rx) > 0 AND regr_syy(ry, rx) > 0
            THEN regr_sxy(ry, rx) / sqrt(regr_sxx(ry, rx) * regr_syy(ry, rx)) END AS rho
FROM r
"""


def with_expensive(df: DataFrame) -> DataFrame:
    """Add ``expensive``: 1 when the price is above the exact median price."""
    median = df.agg(F.median(F.col("price").cast("double")).alias("_median"))
    return st.attach_scalars(df, median).withColumn(
        "expensive", (F.col("price") > F.col("_median")).cast("int")).drop("_median")


def gem_price_label(spark: SparkSession, root: str) -> DataFrame:
    """Each listing labelled expensive when priced above the median."""
    return with_expensive(listings(spark, root, "price")).select("listing_id", "price", "expensive")


GEM_PRICE_LABEL_SQL = f"""
WITH g AS {LISTINGS_SQL}
SELECT listing_id, price, CAST(price > (SELECT quantile_cont(price, 0.5) FROM g) AS INTEGER) AS expensive
FROM g
"""


def indicator_columns(prefix: str, col: str, levels: list[str]) -> list[Column]:
    """0/1 indicator per level; NULL or unknown values give 0 everywhere."""
    return [F.when(F.col(col) == lv, 1.0).otherwise(0.0).alias(f"{prefix}={lv}") for lv in levels]


def feature_columns(drop_first: bool = False) -> list[Column]:
    """Numeric measures (NULL kept as NaN) then category indicators."""
    numeric = [F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(c) for c in NUMERIC]
    cats = []
    for name, levels in (("cut", CUT_LEVELS), ("color", COLOR_LEVELS), ("clarity", CLARITY_LEVELS)):
        cats += indicator_columns(name, name, levels[1:] if drop_first else levels)
    return numeric + cats


def feature_names(drop_first: bool = False) -> list[str]:
    names = list(NUMERIC)
    for name, levels in (("cut", CUT_LEVELS), ("color", COLOR_LEVELS), ("clarity", CLARITY_LEVELS)):
        names += [f"{name}={lv}" for lv in (levels[1:] if drop_first else levels)]
    return names


def gem_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Feature array, log-price label and expensive flag per listing."""
    g = with_expensive(listings(spark, root))
    return g.select("listing_id", F.array(*feature_columns()).alias("features"),
                    F.ln(F.col("price").cast("double")).alias("label"), "expensive")


GEM_FEATURE_TABLE_SQL = f"""
WITH g AS {LISTINGS_SQL}, m AS (SELECT quantile_cont(price, 0.5) AS med FROM g)
SELECT listing_id, [""" + ", ".join(
    [f"COALESCE(CAST({c} AS DOUBLE), 'NaN'::DOUBLE)" for c in NUMERIC]
    + [f"CASE WHEN {n} = '{lv}' THEN 1.0 ELSE 0.0 END" for n, lvs in
       (("cut", CUT_LEVELS), ("color", COLOR_LEVELS), ("clarity", CLARITY_LEVELS)) for lv in lvs]) + """]
       AS features, ln(price) AS label, CAST(price > med AS INTEGER) AS expensive
FROM g, m
"""


def gem_train_test_split(spark: SparkSession, root: str, test_share: float = 0.2,
                         seed: int = 42) -> DataFrame:
    """Repeatable train/test assignment from a hash of listing id and seed."""
    return rs.hash_split(read_table(spark, root, "gem_listings").select("listing_id").distinct(), "listing_id", test_share, seed)


def gem_price_by_clarity_box(spark: SparkSession, root: str) -> DataFrame:
    """Per clarity level, box-plot statistics of price (quartiles, whiskers
    at the last price within 1.5 IQR, outlier count)."""
    g = listings(spark, root, "clarity", "price").filter(F.col("clarity").isNotNull())
    return st.box_stats(g, ["clarity"], "price")


GEM_PRICE_BY_CLARITY_BOX_SQL = f"""
WITH v AS (SELECT clarity, CAST(price AS DOUBLE) AS x FROM {LISTINGS_SQL} WHERE clarity IS NOT NULL),
q AS (SELECT clarity, COUNT(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY clarity)
SELECT q.clarity, n, q1, median, q3, q3 - q1 AS iqr,
       MIN(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       MAX(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       COUNT(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v ON v.clarity = q.clarity GROUP BY q.clarity, n, q1, median, q3
"""
