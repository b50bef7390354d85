"""Chi-square upper tail probability, applied to small result tables.

Spark SQL has no chi-square distribution function, so the p-value of a test is
computed by a vectorised pandas UDF over the one-row-per-test result. The
regularised upper incomplete gamma function Q(a, x) is evaluated with its power
series when x < a + 1 and with its continued fraction otherwise (the classic
method, accurate to about 1e-14).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_EPS = 1e-16
_TINY = 1e-300
_MAX_TERMS = 100_000


def upper_regularized_gamma(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a) for a > 0, x >= 0."""
    if x <= 0.0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        n = a
        for _ in range(_MAX_TERMS):
            n += 1.0
            term *= x / n
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return min(1.0, max(0.0, 1.0 - total * math.exp(log_front)))
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_TERMS):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return min(1.0, max(0.0, math.exp(log_front) * h))


def chi2_sf(statistic: float, dof: int) -> float:
    """Upper tail probability of the chi-square distribution; 1 with 0 degrees of freedom."""
    if dof is None or statistic is None or math.isnan(statistic):
        return float("nan")
    if dof <= 0:
        return 1.0
    return upper_regularized_gamma(dof / 2.0, max(statistic, 0.0) / 2.0)


def _chi2_sf_batch(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(
        [chi2_sf(float(s), int(d)) if pd.notna(s) and pd.notna(d) else float("nan")
         for s, d in zip(statistic, dof)],
        dtype="float64",
    )


def chi2_p_value(statistic: Column, dof: Column) -> Column:
    """p-value column for (statistic, degrees_of_freedom) columns of a small result."""
    udf = F.pandas_udf(_chi2_sf_batch, "double")
    return udf(statistic.cast("double"), dof.cast("int"))
