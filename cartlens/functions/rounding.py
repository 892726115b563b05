"""Rounding rules of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2_even(c: Column) -> Column:
    """Two places, half to even on the double value: rint(100 x) / 100."""
    return F.rint(c.cast("double") * 100) / 100


def money(c: Column) -> Column:
    """Decimal amount rounded half up to two places, as decimal(38,2)."""
    return F.round(c, 2).cast("decimal(38,2)")


def ratio_half_up(part: Column, whole: Column) -> Column:
    """part / whole of exact amounts with up to two places, rounded half up once, as decimal(38,2).

    Decimal division rounds its own result first, so the quotient is taken in
    whole hundredths.  NULL when the divisor is zero or NULL.
    """
    hundredths = lambda c: (F.abs(c) * 100).cast("decimal(34,0)")
    a, b = hundredths(part) * 100, hundredths(whole)
    quotient = F.when(b != 0, F.call_function("div", 2 * a + b, 2 * b))
    sign = F.when((part < 0) != (whole < 0), -1).otherwise(1)
    return (sign * quotient * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(38,2)")
