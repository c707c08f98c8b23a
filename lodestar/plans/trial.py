"""Clinical pain-trial reports over ``trial_reports`` (rows equal in
``report_id`` are copies of one report)."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.distributions import binomial_cdf, normal_cdf
from ..operators import models as md
from ..operators import resample as rs
from ..operators import summaries as st
from ..sources.tables import read_table


def reports(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """``columns`` (all when none are named) of the distinct reports."""
    table = read_table(spark, root, "trial_reports")
    return st.distinct_rows(table.select("report_id", *columns) if columns else table)


REPORTS_SQL = "(SELECT DISTINCT * FROM trial_reports)"


def clean_treatment(c: str = "treatment") -> Column:
    """Treatment code trimmed of blanks and upper-cased."""
    return F.upper(F.trim(F.col(c)))


def clean_pain(c: str = "pain") -> Column:
    """'Yes' or 'No' matched case-insensitively after trimming, else NULL."""
    t = F.lower(F.trim(F.col(c)))
    return F.when(t == "yes", "Yes").when(t == "no", "No")


TREATMENT_SQL = "upper(trim(treatment))"
PAIN_SQL = "CASE lower(trim(pain)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END"


def clinic_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reports per clinic, most frequent first."""
    return st.value_counts(reports(spark, root, "clinic"), "clinic")


CLINIC_VALUE_COUNTS_SQL = f"""
SELECT clinic, COUNT(*) AS count FROM {REPORTS_SQL} WHERE clinic IS NOT NULL
GROUP BY clinic ORDER BY count DESC, clinic
"""


def _coded(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """``columns`` of the distinct reports, treatment and pain in their clean spelling."""
    clean = {"treatment": clean_treatment(), "pain": clean_pain()}
    return reports(spark, root, *columns).select(*[clean.get(c, F.col(c)).alias(c) for c in columns])


def trial_crosstab_margins(spark: SparkSession, root: str) -> DataFrame:
    """Treatment by pain counts with 'All' margins, zero cells included."""
    coded = _coded(spark, root, "treatment", "pain").dropna()
    return st.crosstab_margins(coded, ["treatment"], "pain")


TRIAL_CROSSTAB_MARGINS_SQL = f"""
WITH c AS (SELECT {TREATMENT_SQL} AS treatment, {PAIN_SQL} AS pain FROM {REPORTS_SQL}),
v AS (SELECT * FROM c WHERE treatment IS NOT NULL AND pain IS NOT NULL),
grid AS (SELECT t.treatment, p.pain FROM (SELECT DISTINCT treatment FROM v) t,
         (SELECT DISTINCT pain FROM v) p),
cells AS (SELECT g.treatment, g.pain, COUNT(v.treatment) AS count FROM grid g
          LEFT JOIN v ON v.treatment = g.treatment AND v.pain = g.pain GROUP BY 1, 2)
SELECT * FROM cells
UNION ALL SELECT treatment, 'All', CAST(SUM(count) AS BIGINT) FROM cells GROUP BY treatment
UNION ALL SELECT 'All', pain, CAST(SUM(count) AS BIGINT) FROM cells GROUP BY pain
UNION ALL SELECT 'All', 'All', CAST(COALESCE(SUM(count), 0) AS BIGINT) FROM cells
"""


def trial_crosstab_multiway(spark: SparkSession, root: str) -> DataFrame:
    """Treatment and sex by pain, with full-row, column and grand margins."""
    coded = _coded(spark, root, "treatment", "sex", "pain").dropna()
    return st.crosstab_margins(coded, ["treatment", "sex"], "pain")


TRIAL_CROSSTAB_MULTIWAY_SQL = f"""
WITH c AS (SELECT {TREATMENT_SQL} AS treatment, sex, {PAIN_SQL} AS pain FROM {REPORTS_SQL}),
v AS (SELECT * FROM c WHERE treatment IS NOT NULL AND sex IS NOT NULL AND pain IS NOT NULL),
grid AS (SELECT t.treatment, s.sex, p.pain FROM (SELECT DISTINCT treatment FROM v) t,
         (SELECT DISTINCT sex FROM v) s, (SELECT DISTINCT pain FROM v) p),
cells AS (SELECT g.treatment, g.sex, g.pain, COUNT(v.treatment) AS count FROM grid g
          LEFT JOIN v ON v.treatment = g.treatment AND v.sex = g.sex AND v.pain = g.pain
          GROUP BY 1, 2, 3)
SELECT * FROM cells
UNION ALL SELECT treatment, sex, 'All', CAST(SUM(count) AS BIGINT) FROM cells GROUP BY treatment, sex
UNION ALL SELECT 'All', 'All', pain, CAST(SUM(count) AS BIGINT) FROM cells GROUP BY pain
UNION ALL SELECT 'All', 'All', 'All', CAST(COALESCE(SUM(count), 0) AS BIGINT) FROM cells
"""


def trial_conditional_crosstab(spark: SparkSession, root: str, sex: str = "F") -> DataFrame:
    """Treatment by pain counts within one sex, zero cells included."""
    coded = _coded(spark, root, "treatment", "sex", "pain").dropna().filter(F.col("sex") == sex)
    return st.crosstab(coded, ["treatment"], "pain")


TRIAL_CONDITIONAL_CROSSTAB_SQL = f"""
WITH v AS (SELECT {TREATMENT_SQL} AS treatment, {PAIN_SQL} AS pain FROM {REPORTS_SQL}
           WHERE sex = 'F'),
f AS (SELECT * FROM v WHERE treatment IS NOT NULL AND pain IS NOT NULL),
grid AS (SELECT t.treatment, p.pain FROM (SELECT DISTINCT treatment FROM f) t,
         (SELECT DISTINCT pain FROM f) p)
SELECT g.treatment, g.pain, COUNT(f.treatment) AS count FROM grid g
LEFT JOIN f ON f.treatment = g.treatment AND f.pain = g.pain GROUP BY 1, 2
"""


def trial_pain_rate_by_age(spark: SparkSession, root: str, start: int = 40, width: int = 10,
                           end: int = 100) -> DataFrame:
    """Share of reports with pain per right-closed ten-year age band."""
    coded = _coded(spark, root, "age", "pain").select(
        "age", F.when(F.col("pain") == "Yes", 1.0).when(F.col("pain") == "No", 0.0).alias("y"))
    return st.binned_rate(coded, "age", "y", start, width, end).withColumnRenamed(
        "rate", "pain_rate")


TRIAL_PAIN_RATE_BY_AGE_SQL = f"""
WITH v AS (SELECT age, CASE {PAIN_SQL} WHEN 'Yes' THEN 1.0 WHEN 'No' THEN 0.0 END AS y
           FROM {REPORTS_SQL}),
b AS (SELECT CAST(ceil((age - 40) / 10.0) AS INTEGER) AS band, y FROM v
      WHERE age > 40 AND age <= 100 AND y IS NOT NULL),
s AS (SELECT band, COUNT(*) AS n, AVG(y) AS rate FROM b GROUP BY band)
SELECT CAST(40 + (g.band - 1) * 10 AS INTEGER) AS lower, CAST(40 + g.band * 10 AS INTEGER) AS upper,
       COALESCE(s.n, 0) AS n, s.rate AS pain_rate
FROM (SELECT range AS band FROM range(1, 7)) g LEFT JOIN s ON s.band = g.band
"""


def trial_proportion_test(spark: SparkSession, root: str, p0: float = 0.5) -> DataFrame:
    """Per treatment: exact binomial lower tail of the pain count and its
    normal approximations with and without continuity correction."""
    coded = _coded(spark, root, "treatment", "pain").dropna()
    counts = coded.groupBy("treatment").agg(F.count(F.lit(1)).alias("n"),
                                            F.count_if(F.col("pain") == "Yes").alias("m"))
    mu = F.col("n") * p0
    sd = F.sqrt(F.col("n") * p0 * (1 - p0))
    return counts.select(
        "treatment", "n", "m", (F.col("m") / F.col("n")).alias("p_hat"),
        binomial_cdf(F.col("m"), F.col("n"), F.lit(p0)).alias("p_exact"),
        normal_cdf((F.col("m") - mu) / sd).alias("p_normal"),
        normal_cdf((F.col("m") + 0.5 - mu) / sd).alias("p_normal_cc"))


def trial_pain_odds(spark: SparkSession, root: str) -> DataFrame:
    """Odds ratios of pain per year of age, month of duration, treatment and sex
    from an unpenalized logistic regression over all reports."""
    known = _coded(spark, root, "treatment", "sex", "pain", "age", "duration").dropna(
        subset=["pain", "sex", "age", "duration"])
    # Equal reports enter the fit as one weighted row, so its size does not
    # grow with the number of reports.
    rows = known.groupBy("treatment", "sex", "age", "duration", "pain").agg(F.count(F.lit(1)).alias("reports"))
    rows = rows.withColumn("label", (F.col("pain") == "Yes").cast("double")).persist()
    prepared = md.FeaturePreparation(["age", "duration"], ["treatment", "sex"]).fit(rows)
    model = LogisticRegression(weightCol="reports", regParam=0.0, maxIter=1000, tol=1e-12).fit(
        prepared.transform(rows))
    rows.unpersist()
    return spark.createDataFrame([(name, math.exp(c)) for name, c in zip(prepared.names, model.coefficients)],
                                 "term string, odds_ratio double")


def trial_describe(spark: SparkSession, root: str) -> DataFrame:
    """Per treatment, count, mean, std, min, quartiles and max of age and duration."""
    coded = _coded(spark, root, "treatment", "age", "duration").filter(F.col("treatment").isNotNull())
    return st.describe(coded, ["treatment"], ["age", "duration"])


TRIAL_DESCRIBE_SQL = f"""
WITH v AS (SELECT {TREATMENT_SQL} AS treatment, age, duration FROM {REPORTS_SQL}),
l AS (SELECT treatment, 'age' AS variable, CAST(age AS DOUBLE) AS x FROM v
      UNION ALL SELECT treatment, 'duration', CAST(duration AS DOUBLE) FROM v)
SELECT treatment, variable, COUNT(x) AS count, AVG(x) AS mean, STDDEV_SAMP(x) AS std,
       MIN(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, MAX(x) AS max
FROM l WHERE treatment IS NOT NULL GROUP BY treatment, variable
"""


def trial_bootstrap_duration(spark: SparkSession, root: str, replicates: int = 1000,
                             seed: int = 7) -> DataFrame:
    """Bootstrap distribution of the mean pain duration, with its tail share."""
    return rs.bootstrap_mean(reports(spark, root, "duration"), "duration", replicates, seed)


def trial_resample_rows(spark: SparkSession, root: str, n: int = 5, seed: int = 11) -> DataFrame:
    """Exactly ``n`` report rows drawn with replacement, repeatable by seed."""
    return rs.draw_rows(read_table(spark, root, "trial_reports"), n, seed)


def trial_standardize(spark: SparkSession, root: str) -> DataFrame:
    """z-scores of age and duration from whole-table moments."""
    df = reports(spark, root, "age", "duration")
    return st.standardize(df, "report_id", ["age", "duration"])


TRIAL_STANDARDIZE_SQL = f"""
WITH r AS {REPORTS_SQL},
m AS (SELECT AVG(age) AS ma, STDDEV_SAMP(age) AS sa, AVG(duration) AS md,
             STDDEV_SAMP(duration) AS sd FROM r)
SELECT report_id, CASE WHEN sa > 0 THEN (age - ma) / sa END AS z_age,
       CASE WHEN sd > 0 THEN (duration - md) / sd END AS z_duration
FROM r, m
"""
