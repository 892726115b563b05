"""Moment statistics matching the textbook definitions used in the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def corrected_skewness(c: str | Column) -> Column:
    """Bias-corrected sample skewness: sqrt(n (n-1)) / (n-2) * m3 / m2^1.5.

    NULL for fewer than three values; 0 when all values are equal.  Spark's
    ``skewness`` is the uncorrected m3 / m2^1.5 and is NULL when constant.
    """
    c = F.col(c) if isinstance(c, str) else c
    n = F.count(c).cast("double")
    g1 = F.coalesce(F.nanvl(F.skewness(c), F.lit(0.0)), F.lit(0.0))
    return F.when(n >= 3, g1 * F.sqrt(n * (n - 1)) / (n - 2))
