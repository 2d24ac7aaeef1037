"""Analyses over the warehouse table, with SQL semantics.

Text compares exactly, NULL grouping values form their own group, a sum over only NULLs
is NULL and a zero divisor gives NULL.  Year-level windows run on one row per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import pct_of, round_to
from ledgerline.operators.metrics import distinct_orders, per, sql_sum
from ledgerline.operators.ranking import ranks_within
from ledgerline.operators.trends import growth_pct, year_order

# Monthly report month names (English, full).
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]


def _totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        sql_sum("Sales").alias("Total_Revenue"), sql_sum("Profit").alias("Total_Profit"),
        distinct_orders().alias("Total_Orders"), F.count(F.lit(1)).alias("__lines"))


def overall_summary(wh: DataFrame) -> DataFrame:
    g = wh.agg(sql_sum("Sales").alias("Total_Revenue"), sql_sum("Profit").alias("Total_Profit"),
               distinct_orders().alias("Total_Orders"),
               F.count_distinct("Customer_Name").cast("bigint").alias("Unique_Customers"))
    return g.select("Total_Revenue", "Total_Profit",
                    pct_of(F.col("Total_Profit"), F.col("Total_Revenue")).alias("Overall_Profit_Margin_Pct"),
                    "Total_Orders", "Unique_Customers")


def _with_margin(g: DataFrame) -> DataFrame:
    return g.withColumn("Profit_Margin_Pct", pct_of(F.col("Total_Profit"), F.col("Total_Revenue")))


def revenue_by_year(wh: DataFrame) -> DataFrame:
    return _with_margin(_totals(wh, "Year")).select(
        "Year", "Total_Revenue", "Total_Profit", "Profit_Margin_Pct", "Total_Orders").orderBy("Year")


def revenue_by_category(wh: DataFrame) -> DataFrame:
    return _with_margin(_totals(wh, "Category")).select(
        "Category", "Total_Revenue", "Total_Profit", "Profit_Margin_Pct", "Total_Orders"
    ).orderBy(F.desc_nulls_last("Total_Revenue"), F.asc_nulls_first("Category"))


def region_revenue_share(wh: DataFrame) -> DataFrame:
    g = wh.groupBy("Region").agg(sql_sum("Sales").alias("Total_Revenue"), sql_sum("Profit").alias("Total_Profit"))
    # The grand total as a window over the per-region aggregate (a few rows), not over lines.
    total = F.sum("Total_Revenue").over(Window.partitionBy())
    return g.select("Region", "Total_Revenue", "Total_Profit",
                    pct_of(F.col("Total_Revenue"), total).alias("Revenue_Share_Pct")).orderBy(
        F.desc_nulls_last("Total_Revenue"), F.asc_nulls_first("Region"))


def segment_summary(wh: DataFrame) -> DataFrame:
    g = wh.groupBy("Customer_Segment").agg(
        sql_sum("Sales").alias("Total_Revenue"), sql_sum("Profit").alias("Total_Profit"),
        distinct_orders().alias("Total_Orders"), F.sum("Sales").alias("__s"), F.count("Sales").alias("__c"))
    return g.select("Customer_Segment", "Total_Revenue", "Total_Profit", "Total_Orders",
                    per(F.col("__s"), F.col("__c")).alias("Avg_Order_Value")).orderBy(
        F.desc_nulls_last("Total_Revenue"), F.asc_nulls_first("Customer_Segment"))


def top_customers(wh: DataFrame, n: int = 10) -> DataFrame:
    keys = ["Customer_Name", "Customer_Segment", "Region"]
    g = _totals(wh, *keys).drop("__lines")
    return g.orderBy(F.desc_nulls_last("Total_Revenue"), *[F.asc_nulls_first(k) for k in keys]).limit(n)


def monthly_revenue(wh: DataFrame) -> DataFrame:
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    g = wh.groupBy("Year", F.month("Order_Date").cast("int").alias("Month_Num")).agg(
        sql_sum("Sales").alias("Monthly_Revenue"), distinct_orders().alias("Monthly_Orders"))
    return g.select("Year", "Month_Num", F.get(names, F.col("Month_Num") - 1).alias("Month_Name"),
                    "Monthly_Revenue", "Monthly_Orders").orderBy("Year", "Month_Num")


def loss_making_products(wh: DataFrame) -> DataFrame:
    keys = ["Product_Name", "Category", "Sub_Category"]
    g = _with_margin(_totals(wh, *keys))
    return g.where(F.col("Profit_Margin_Pct") < 0).select(
        *keys, "Total_Revenue", "Total_Profit", "Profit_Margin_Pct", F.col("__lines").cast("bigint").alias("Times_Sold")
    ).orderBy("Profit_Margin_Pct", *[F.asc_nulls_first(k) for k in keys])


def ship_mode_summary(wh: DataFrame) -> DataFrame:
    g = wh.groupBy("Ship_Mode").agg(
        distinct_orders().alias("Total_Orders"), F.sum("Sales").alias("__s"), F.count("Sales").alias("__c"),
        F.sum("Shipping_Cost").alias("__sc"), F.count("Shipping_Cost").alias("__cc"),
        sql_sum("Sales").alias("Total_Revenue"))
    return g.select("Ship_Mode", "Total_Orders", per(F.col("__s"), F.col("__c")).alias("Avg_Order_Value"),
                    per(F.col("__sc"), F.col("__cc")).alias("Avg_Shipping_Cost"), "Total_Revenue").orderBy(
        F.desc_nulls_last("Avg_Order_Value"), F.asc_nulls_first("Ship_Mode"))


def year_region_summary(wh: DataFrame) -> DataFrame:
    g = wh.groupBy("Year", "Region").agg(
        distinct_orders().alias("Total_Orders"), sql_sum("Sales").alias("Total_Revenue"),
        F.sum("Sales").alias("__s"), F.count("Sales").alias("__c"))
    return g.select("Year", "Region", "Total_Orders", "Total_Revenue",
                    per(F.col("__s"), F.col("__c")).alias("Avg_Order_Value")).orderBy(
        "Year", F.desc_nulls_last("Total_Revenue"), F.asc_nulls_first("Region"))


def _yearly_revenue(wh: DataFrame) -> DataFrame:
    return wh.groupBy("Year").agg(F.sum("Sales").alias("rev"), F.sum("Profit").alias("prof"))


def revenue_growth_lag(wh: DataFrame) -> DataFrame:
    y = _yearly_revenue(wh)
    prev = F.lag("rev").over(year_order())
    return y.select(
        "Year", round_to(F.col("rev"), 22).alias("Total_Revenue"),
        round_to(prev, 22).alias("Prev_Year_Revenue"),
        growth_pct(F.col("rev"), prev).alias("YoY_Revenue_Growth_Pct")).orderBy("Year")


def cumulative_revenue(wh: DataFrame) -> DataFrame:
    y = _yearly_revenue(wh)
    running = F.sum("rev").over(year_order().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return y.select("Year", F.col("rev").cast("decimal(22,2)").alias("Annual_Revenue"),
                    running.cast("decimal(22,2)").alias("Cumulative_Revenue")).orderBy("Year")


def product_revenue(wh: DataFrame) -> DataFrame:
    return wh.groupBy("Category", "Product_Name").agg(sql_sum("Sales").alias("Total_Revenue"))


def product_rank_in_category(wh: DataFrame) -> DataFrame:
    ranked = ranks_within(product_revenue(wh), "Category", "Total_Revenue", "Product_Name")
    return ranked.select("Category", "Product_Name", "Total_Revenue", F.col("rank").alias("Revenue_Rank_In_Category")).orderBy(
        F.asc_nulls_first("Category"), "Revenue_Rank_In_Category", F.asc_nulls_first("Product_Name"))


def product_rank_variants(wh: DataFrame) -> DataFrame:
    ranked = ranks_within(product_revenue(wh), "Category", "Total_Revenue", "Product_Name")
    return ranked.select(
        "Category", "Product_Name", "Total_Revenue", F.col("rank").alias("Revenue_Rank_In_Category"),
        F.col("dense_rank").alias("Dense_Rank"), F.col("row_number").alias("Row_Num"),
    ).orderBy(F.asc_nulls_first("Category"), "Row_Num")


def best_worst_year(wh: DataFrame) -> DataFrame:
    y = _yearly_revenue(wh).select("Year", round_to(F.col("rev"), 22).alias("r"))
    best = F.struct(-F.col("r"), F.col("Year"))
    worst = F.struct(F.col("r"), -F.col("Year"))
    g = y.agg(F.count(F.lit(1)).alias("__n"),
              F.min_by(F.struct("Year", "r"), best).alias("b"), F.min_by(F.struct("Year", "r"), worst).alias("w"))
    return g.where(F.col("__n") > 0).select(
        F.col("b.Year").alias("Best_Year"), F.col("b.r").alias("Best_Revenue"),
        F.col("w.Year").alias("Worst_Year"), F.col("w.r").alias("Worst_Revenue"))


def year_classification(wh: DataFrame, threshold: int = 5) -> DataFrame:
    y = _yearly_revenue(wh)
    prev = F.lag("rev").over(year_order())
    g = y.select("Year", "rev", prev.alias("prev"))
    growth = growth_pct(F.col("rev"), F.col("prev"))
    cls = (F.when(F.col("Growth_Pct").isNull(), "Baseline").when(F.col("Growth_Pct") >= threshold, "Growth")
           .when(F.col("Growth_Pct") <= -threshold, "Decline").otherwise("Stable"))
    return g.select(
        "Year", round_to(F.col("rev"), 22).alias("Total_Revenue"),
        round_to(F.col("rev") - F.col("prev"), 22).alias("Revenue_Change_vs_Prior"),
        growth.alias("Growth_Pct"),
    ).withColumn("Year_Classification", cls).orderBy("Year")


def cumulative_margin(wh: DataFrame) -> DataFrame:
    y = _yearly_revenue(wh)
    upto = year_order().rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return y.select(
        "Year", round_to(F.col("rev"), 22).alias("Annual_Revenue"), round_to(F.col("prof"), 22).alias("Annual_Profit"),
        pct_of(F.col("prof"), F.col("rev")).alias("Annual_Margin_Pct"),
        pct_of(F.sum("prof").over(upto), F.sum("rev").over(upto)).alias("Cumulative_Margin_Pct"),
    ).orderBy("Year")


def region_margin(wh: DataFrame) -> DataFrame:
    g = wh.groupBy("Region").agg(F.sum("Sales").alias("s"), F.sum("Profit").alias("p"))
    return g.select("Region", pct_of(F.col("p"), F.col("s")).alias("Profit_Margin_Pct")).orderBy(
        F.desc_nulls_last("Profit_Margin_Pct"), F.asc_nulls_first("Region"))


def filter_orders(wh: DataFrame, year: int = 2020, category: str = "Technology", min_sales: int = 500) -> DataFrame:
    """Lines of one year and category above a sales amount (Year prunes partitions)."""
    return wh.where((F.col("Year") == year) & (F.col("Category") == category) & (F.col("Sales") > min_sales)).select(
        "Order_ID", "Year", "Category", "Sales")
