"""Cleaning steps applied to ingested workbook lines, in job order.

Order matters: statistics used for imputation (median shipping cost, most frequent
region) are taken per workbook over all ingested lines, *before* deduplication and the
sales filter, and deduplication runs after imputation so lines that differed only by
case, blanks or a filled gap merge.

A workbook is a ``(folder, Year)`` pair.  Per-workbook statistics are computed with a
partial + final aggregate (map-side combine, so a huge workbook never lands whole in
one task) and joined back on the workbook key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_date_text
from ledgerline.functions.text import title_case_text
from ledgerline.schema import CATEGORICAL_COLUMNS, IMPUTED_SHIPPING_TYPE, MASTER_MARGIN_TYPE, WORKBOOK_KEY

# Revenue band edges: right-closed, so exactly 500 is Low and exactly 2000 is Medium.
LOW_BAND_MAX = 500
MEDIUM_BAND_MAX = 2000
# A line's sales disagree with its formula when off by more than this share.
MISMATCH_TOLERANCE = "0.01"


def _replace(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Replace columns in place, keeping column order."""
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def normalize_text(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Strip Unicode blanks and title-case the categorical columns, value by value."""
    return _replace(df, {c: title_case_text(F.col(c)) for c in columns})


def restore_nulls(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """``Nan`` (what title-casing makes of ``nan``) back to NULL."""
    return _replace(df, {c: F.nullif(F.col(c), F.lit("Nan")) for c in columns})


def parse_order_dates(df: DataFrame, column: str = "Order_Date", patterns: list[str] | None = None) -> DataFrame:
    """Order date text to a date; unparseable text becomes NULL and the line stays."""
    return _replace(df, {column: parse_date_text(F.col(column), patterns)})


def impute_discount(df: DataFrame, value: str = "0.00") -> DataFrame:
    """A missing discount becomes 0."""
    return _replace(df, {"Discount": F.coalesce(F.col("Discount"), F.lit(value).cast("decimal(5,2)"))})


def workbook_statistics(df: DataFrame, key: list[str] = WORKBOOK_KEY) -> DataFrame:
    """Per-workbook imputation statistics and missing-value counters, one aggregate.

    ``ship_median`` is the exact median (mean of the two middle values for an even
    count) of non-NULL Shipping_Cost; ``region_mode`` the most frequent Region, ties to
    the smallest value.  Both aggregates keep a value->count map, so memory follows the
    number of distinct values per workbook, not its number of lines.
    """
    return df.groupBy(*key).agg(
        F.median("Shipping_Cost").cast(IMPUTED_SHIPPING_TYPE).alias("ship_median"),
        F.mode("Region", deterministic=True).alias("region_mode"),
        F.count(F.lit(1)).alias("Raw_Rows"),
        F.count_if(F.col("Discount").isNull()).alias("Missing_Discount"),
        F.count_if(F.col("Shipping_Cost").isNull()).alias("Missing_ShipCost"),
        F.count_if(F.col("Region").isNull()).alias("Missing_Region"),
    )


def apply_imputation(df: DataFrame, stats: DataFrame, shipping: bool = True, region: bool = True,
                     key: list[str] = WORKBOOK_KEY, broadcast_stats: bool = False) -> DataFrame:
    """Fill NULL Shipping_Cost / Region from the workbook statistics.

    ``broadcast_stats`` is for callers that have checked the number of workbooks (one
    statistics row each); otherwise Spark's size-checked join selection decides.
    """
    s = stats.select(*key, "ship_median", "region_mode")
    joined = df.join(F.broadcast(s) if broadcast_stats else s, key, "left")
    exprs: dict[str, Column] = {}
    if shipping:
        exprs["Shipping_Cost"] = F.coalesce(F.col("Shipping_Cost").cast(IMPUTED_SHIPPING_TYPE), F.col("ship_median"))
    if region:
        exprs["Region"] = F.coalesce(F.col("Region"), F.col("region_mode"))
    return _replace(joined, exprs).select(*df.columns)


def impute_shipping_median(df: DataFrame, key: list[str] = WORKBOOK_KEY) -> DataFrame:
    """A missing shipping cost becomes its workbook's exact median (decimal(11,3))."""
    return apply_imputation(df, workbook_statistics(df, key), shipping=True, region=False, key=key)


def impute_region_mode(df: DataFrame, key: list[str] = WORKBOOK_KEY) -> DataFrame:
    """A missing region becomes its workbook's most frequent region."""
    return apply_imputation(df, workbook_statistics(df, key), shipping=False, region=True, key=key)


def count_duplicates(df: DataFrame, spread_lines: bool = False) -> DataFrame:
    """Distinct lines of each workbook with ``copies``, how often each occurred.

    Grouping on every column (NULL equal to NULL) spreads work by the whole line's hash,
    so a hot workbook or customer still splits across tasks.  ``spread_lines`` forces that
    hash partitioning when an earlier join left the lines clustered by workbook only.
    """
    if spread_lines:
        df = df.repartition(*df.columns)
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def drop_duplicate_lines(df: DataFrame) -> DataFrame:
    """Keep each line once per workbook (the workbook key is part of every line)."""
    return count_duplicates(df).drop("copies")


def valid_sales(sales: Column) -> Column:
    return sales.isNotNull() & (sales != 0)


def filter_valid_sales(df: DataFrame) -> DataFrame:
    """Drop lines with NULL or zero Sales; negative sales (returns) stay."""
    return df.where(valid_sales(F.col("Sales")))


def sales_mismatch(qty: Column, price: Column, discount: Column, sales: Column) -> Column:
    """True when round(qty * price * (1 - discount), 2) is off Sales by more than 1 %."""
    calc = F.round(qty * price * (F.lit(1) - discount), 2)
    off = F.abs(calc - sales) > F.lit(MISMATCH_TOLERANCE).cast("decimal(3,2)") * F.abs(sales)
    return F.coalesce(off, F.lit(False))


def flag_sales_mismatch(df: DataFrame) -> DataFrame:
    """Add ``Sales_Mismatch``; lines are counted, never removed."""
    return df.withColumn(
        "Sales_Mismatch", sales_mismatch(F.col("Quantity"), F.col("Unit_Price"), F.col("Discount"), F.col("Sales"))
    )


def profit_margin(profit: Column, sales: Column) -> Column:
    """100 * Profit / Sales rounded half away from zero to 2 places; 0 when Sales is 0."""
    pct = F.round(F.try_divide(profit * F.lit(100), sales), 2)
    return F.when(sales == 0, F.lit(0)).otherwise(pct).cast(MASTER_MARGIN_TYPE)


def derive_profit_margin(df: DataFrame) -> DataFrame:
    return df.withColumn("Profit_Margin_Pct", profit_margin(F.col("Profit"), F.col("Sales")))


def revenue_band(sales: Column) -> Column:
    return (
        F.when(sales <= LOW_BAND_MAX, F.lit("Low"))
        .when(sales <= MEDIUM_BAND_MAX, F.lit("Medium"))
        .when(sales > MEDIUM_BAND_MAX, F.lit("High"))
    )


def derive_revenue_band(df: DataFrame) -> DataFrame:
    return df.withColumn("Revenue_Band", revenue_band(F.col("Sales")))
