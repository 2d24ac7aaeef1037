"""Exact decimal helpers: percentages and ratios that never throw on a zero divisor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ratio(num: Column, den: Column) -> Column:
    """``num / den``; NULL when the divisor is 0 or NULL."""
    return F.try_divide(num, den)


def round_to(c: Column, precision: int, scale: int = 2) -> Column:
    """Round half away from zero and type as ``decimal(precision, scale)`` (NULL on overflow)."""
    return F.round(c, scale).try_cast(T.DecimalType(precision, scale))


def pct_of(num: Column, den: Column, precision: int = 10) -> Column:
    """``100 * num / den`` rounded once, half away from zero, to 2 places; NULL when ``den`` is 0.

    Both are decimals.  The quotient is taken in whole hundredths, as a decimal division would be
    rounded before.
    """
    size = F.abs(den) * 2
    hundredths = F.call_function("div", F.abs(num) * 20000 + F.abs(den), F.when(size != 0, size))
    return (F.signum(num * F.signum(den)).cast("int") * hundredths * F.lit(0.01).cast("decimal(3,2)")).try_cast(T.DecimalType(precision, 2))
