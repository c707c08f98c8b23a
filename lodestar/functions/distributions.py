"""Distribution functions for per-group test statistics.

They run as vectorized pandas UDFs on already aggregated rows (one row per
group), so the Python work is bounded by the number of groups.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction for the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 100000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        h *= step
        if abs(step - 1.0) < 1e-15:
            return h
    raise ArithmeticError(f"the incomplete beta function did not converge for a={a}, b={b}")


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularized incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(b, a, 1.0 - x) / b


def binomial_cdf_value(m: int, n: int, p: float) -> float:
    """P(X <= m) for X ~ Binomial(n, p)."""
    if m < 0:
        return 0.0
    if m >= n:
        return 1.0
    return regularized_beta(n - m, m + 1, 1.0 - p)


def normal_cdf_value(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


@F.pandas_udf(DoubleType())
def binomial_cdf(m: pd.Series, n: pd.Series, p: pd.Series) -> pd.Series:
    """Exact lower tail of the binomial distribution, one value per row."""
    out = [binomial_cdf_value(int(a), int(b), float(c)) if pd.notna(a) and pd.notna(b) else np.nan
           for a, b, c in zip(m, n, p)]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(DoubleType())
def normal_cdf(z: pd.Series) -> pd.Series:
    """Standard normal distribution function."""
    return pd.Series([normal_cdf_value(float(v)) if pd.notna(v) else np.nan for v in z],
                     dtype="float64")
