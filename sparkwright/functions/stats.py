"""Distribution functions Spark SQL lacks, as Arrow-batched helpers.

Only test statistics (one value per test, never per data row) pass through
these, so the Python cost is negligible.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_EPS = 1e-15
_TINY = 1e-300


def regularized_upper_gamma(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a): a series below ``a + 1``, a
    continued fraction (modified Lentz) above it."""
    if x < 0 or a <= 0:
        raise ValueError("need a > 0 and x >= 0")
    if x == 0:
        return 1.0
    log_prefix = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1:
        term = 1.0 / a
        total = term
        n = a
        for _ in range(10000):
            n += 1
            term *= x / n
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return max(0.0, 1.0 - total * math.exp(log_prefix))
    b = x + 1 - a
    c = 1 / _TINY
    d = 1 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < _EPS:
            break
    return math.exp(log_prefix) * h


def chi2_survival(statistic: float, dof: int) -> float:
    """P(X >= statistic) for X chi-square with ``dof`` degrees of freedom;
    1.0 for zero degrees of freedom."""
    if statistic is None or dof is None:
        return None
    if dof <= 0:
        return 1.0
    return regularized_upper_gamma(dof / 2.0, max(statistic, 0.0) / 2.0)


@pandas_udf(DoubleType())
def _chi2_sf(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(
        [
            None if pd.isna(s) or pd.isna(k) else chi2_survival(float(s), int(k))
            for s, k in zip(statistic, dof)
        ],
        dtype="float64",
    )


def chi2_sf(statistic: Column, dof: Column) -> Column:
    """Column form of ``chi2_survival``."""
    return _chi2_sf(statistic, dof)
