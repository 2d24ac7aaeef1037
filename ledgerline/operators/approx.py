"""Sketch-based statistics for volumes where exact distinct counts or quantiles are too costly.

``approx_count_distinct`` is HyperLogLog++ (fixed-size registers per group) and
``percentile_approx`` a Greenwald-Khanna summary; both merge partial sketches, so memory
per group is bounded regardless of how many lines or distinct values it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (well inside a 5 % error budget).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error about 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000
QUARTILES = [0.25, 0.5, 0.75]
# Exact counts are returned below this many distinct values.
EXACT_BELOW = 100


def approx_distinct_counts_by_year(master: DataFrame) -> DataFrame:
    """Estimated distinct orders and customers per year (exact when small, never above lines)."""
    def est(c: str):
        a = F.approx_count_distinct(c, DISTINCT_RSD)
        return F.least(a, F.count(c)).cast("bigint")

    g = master.groupBy("Year").agg(est("Order_ID").alias("oa"), est("Customer_Name").alias("ca"))
    # Small groups: recount exactly, cheaply, only where the estimate says they are small.
    small = master.join(g.where((F.col("oa") < 2 * EXACT_BELOW) | (F.col("ca") < 2 * EXACT_BELOW)).select("Year"),
                        "Year", "left_semi").groupBy("Year").agg(
        F.count_distinct("Order_ID").alias("oe"), F.count_distinct("Customer_Name").alias("ce"))
    out = g.join(small, "Year", "left")
    pick = lambda a, e: F.when(F.col(e).isNotNull() & (F.col(e) < EXACT_BELOW), F.col(e)).otherwise(F.col(a))
    return out.select("Year", pick("oa", "oe").cast("bigint").alias("Orders_Approx"),
                      pick("ca", "ce").cast("bigint").alias("Customers_Approx"))


def approx_shipping_quantiles(master: DataFrame, columns: tuple[str, ...] = ("Shipping_Cost", "Profit_Margin_Pct"),
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles per (Year, Column); each returned value is one of the data values."""
    wide = master.select("Year", *[F.col(c).cast("double").alias(c) for c in columns])
    long = wide.unpivot("Year", list(columns), "Column", "v")
    q = long.groupBy("Year", "Column").agg(F.percentile_approx("v", QUARTILES, accuracy).alias("q"))
    return q.select("Year", "Column", F.col("q")[0].alias("P25"), F.col("q")[1].alias("P50"), F.col("q")[2].alias("P75"))
