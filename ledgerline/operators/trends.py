"""Year-over-year analysis of the master table.

Every year-level window runs over an aggregate with one row per year, never over fact
lines, so its single window partition stays a handful of rows at any data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import pct_of
from ledgerline.operators.metrics import distinct_orders, margin_pct, per, profit, revenue

def year_order():
    """Window over a one-row-per-year aggregate, in year order."""
    return Window.orderBy("Year")


def kpis_from_totals(totals: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Add margin and revenue per order to (Year, Total_Revenue, Total_Profit, Total_Orders)."""
    return totals.select(
        "Year", "Total_Revenue", "Total_Profit", "Total_Orders",
        margin_pct(F.col("Total_Profit"), F.col("Total_Revenue")).alias("Profit_Margin_Pct"),
        per(F.col("Total_Revenue"), F.col("Total_Orders")).alias("Avg_Order_Value"),
        *(extra or []),
    )


def yearly_kpis(master: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Per year: revenue, profit, distinct orders, margin and revenue per order.

    ``extra`` adds caller-supplied aggregate columns (for example a mean discount).
    """
    extra = extra or {}
    agg = master.groupBy("Year").agg(
        revenue().alias("Total_Revenue"),
        profit().alias("Total_Profit"),
        distinct_orders().alias("Total_Orders"),
        *[c.alias(n) for n, c in extra.items()],
    )
    return kpis_from_totals(agg, list(extra))


def growth_pct(current: Column, previous: Column, absolute_base: bool = False) -> Column:
    """100 * (current - previous) / previous (or / |previous|), 2 places; NULL for 0 or none."""
    base = F.abs(previous) if absolute_base else previous
    return pct_of(current - previous, base)


def with_revenue_growth(yearly: DataFrame, revenue_col: str = "Total_Revenue",
                        out: str = "YoY_Revenue_Growth_Pct") -> DataFrame:
    """Growth against the nearest earlier year present (a gap is skipped, not filled)."""
    return yearly.withColumn(out, growth_pct(F.col(revenue_col), F.lag(revenue_col).over(year_order())))


def with_profit_growth(yearly: DataFrame, profit_col: str = "Total_Profit",
                       out: str = "YoY_Profit_Growth_Pct") -> DataFrame:
    """Profit growth against |previous profit|, so a shrinking loss counts as growth."""
    return yearly.withColumn(out, growth_pct(F.col(profit_col), F.lag(profit_col).over(year_order()), True))


def yearly_totals(master: DataFrame) -> DataFrame:
    """Year, Total_Revenue, Total_Profit."""
    return master.groupBy("Year").agg(revenue().alias("Total_Revenue"), profit().alias("Total_Profit"))


def yoy_revenue_growth(master: DataFrame) -> DataFrame:
    return with_revenue_growth(yearly_totals(master)).select("Year", "Total_Revenue", "YoY_Revenue_Growth_Pct")


def yoy_profit_growth(master: DataFrame) -> DataFrame:
    return with_profit_growth(yearly_totals(master)).select("Year", "Total_Profit", "YoY_Profit_Growth_Pct")


def best_from_sums(sums: DataFrame, key: str, out: str) -> DataFrame:
    """From (Year, key, rev): the key with the largest revenue per year, ties to the smallest."""
    return sums.groupBy("Year").agg(F.min_by(key, F.struct(-F.col("rev"), F.col(key))).alias(out))


def best_per_year(master: DataFrame, key: str, out: str) -> DataFrame:
    """The ``key`` value with the largest revenue per year, ties to the smallest value."""
    sums = master.where(F.col(key).isNotNull()).groupBy("Year", key).agg(revenue().alias("rev"))
    return best_from_sums(sums, key, out)


def best_category_per_year(master: DataFrame) -> DataFrame:
    return best_per_year(master, "Category", "Best_Category")


def best_region_per_year(master: DataFrame) -> DataFrame:
    return best_per_year(master, "Region", "Best_Region")


def trend_table(kpis: DataFrame, best_category: DataFrame, best_region: DataFrame) -> DataFrame:
    """Assemble the trend table from yearly KPIs and the per-year winners."""
    k = with_profit_growth(with_revenue_growth(kpis))
    best = best_category.join(best_region, "Year", "full")
    # One row per year on both sides: broadcasting them is bounded by the calendar.
    return k.join(F.broadcast(best), "Year", "left").orderBy("Year")


def yoy_trend(master: DataFrame) -> DataFrame:
    """The yearly trend table: KPIs, both growth rates, best category and region."""
    return trend_table(yearly_kpis(master), best_category_per_year(master), best_region_per_year(master))


def calendar_year_change(master: DataFrame) -> DataFrame:
    """Revenue change against calendar year - 1; NULL when that year is absent."""
    y = master.groupBy("Year").agg(revenue().alias("Revenue"))
    prev = y.select((F.col("Year") + 1).alias("Year"), F.col("Revenue").alias("prev"))
    return y.join(F.broadcast(prev), "Year", "left").select(
        "Year", "Revenue", (F.col("Revenue") - F.col("prev")).cast("decimal(22,2)").alias("Change")
    )


def revenue_cagr(master: DataFrame) -> DataFrame:
    """Compound annual growth between the first and last year present."""
    y = master.groupBy("Year").agg(F.sum("Sales").alias("rev"))
    ends = y.agg(
        F.min("Year").alias("First_Year"), F.max("Year").alias("Last_Year"),
        F.min_by("rev", "Year").alias("first_rev"), F.max_by("rev", "Year").alias("last_rev"),
    ).where(F.col("First_Year").isNotNull())
    span = F.col("Last_Year") - F.col("First_Year")
    r = F.try_divide(F.col("last_rev").cast("double"), F.col("first_rev").cast("double"))
    cagr = F.when((span > 0) & (F.col("first_rev") != 0) & (r >= 0),
                  F.round(F.lit(100.0) * (F.pow(r, F.lit(1.0) / span) - F.lit(1.0)), 2))
    return ends.select("First_Year", "Last_Year", cagr.cast("double").alias("CAGR_Pct"))


def year_total_per_row(master: DataFrame) -> DataFrame:
    """Each line with its year's revenue; the yearly totals are joined back, not windowed."""
    totals = master.groupBy("Year").agg(revenue().alias("Year_Total"))
    return master.select("Year", "Order_ID", "Sales").join(F.broadcast(totals), "Year", "left")
