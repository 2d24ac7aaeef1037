"""Measures defined once: revenue, profit, margin, orders, order value.

Every grouped report aggregates with partial + final aggregation; exact distinct order
counts use Spark's distinct-aggregate rewrite (an extra aggregation level keyed by the
order id, so a hot group is still spread over tasks).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.numeric import pct_of, round_to

SUM_TYPE = "decimal(22,2)"


def revenue(sales: str = "Sales") -> Column:
    """Sum of Sales; 0 when every value is NULL."""
    return F.coalesce(F.sum(sales), F.lit(0)).cast(SUM_TYPE)


def profit(col: str = "Profit") -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(SUM_TYPE)


def sql_sum(col: str) -> Column:
    """Sum as SQL defines it: NULL when every value is NULL."""
    return F.sum(col).cast(SUM_TYPE)


def distinct_orders(col: str = "Order_ID") -> Column:
    """Distinct non-NULL order ids, compared exactly."""
    return F.count_distinct(col).cast("bigint")


def order_lines(col: str = "Order_ID") -> Column:
    """Lines with a non-NULL order id (lines, not distinct orders)."""
    return F.count(col).cast("bigint")


def margin_pct(profit_total: Column, revenue_total: Column) -> Column:
    """100 * profit / revenue, 2 places, halves away from zero; NULL for zero revenue."""
    return pct_of(profit_total, revenue_total)


def per(num: Column, den: Column, precision: int = 22) -> Column:
    """num / den rounded to 2 places; NULL for a zero divisor."""
    return round_to(F.try_divide(num, den), precision)


def line_average(col: str) -> Column:
    """Mean over lines, rounded to 2 places, halves away from zero."""
    return round_to(F.avg(col), 22)
