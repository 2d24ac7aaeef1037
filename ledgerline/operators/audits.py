"""Audits of deliveries: what a restated workbook changed, and which workbooks have unusually many defects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.quantiles import exact_quantiles
from ledgerline.sources.deliveries import yearly_deliveries

DEFECTS = ["Missing_Discount", "Missing_ShipCost", "Missing_Region", "Duplicates_Removed", "Zero_Null_Sales", "Sales_Mismatches"]


def restatement_changes(deliveries: DataFrame, extract_rows: DataFrame) -> DataFrame:
    """For each delivery that restates an earlier one: lines kept, removed and added, and both revenues.

    Lines are compared as typed, in all their columns, and as often as they occur.
    """
    arrivals = Window.partitionBy("folder", "file_name").orderBy("landed_at", "delivery_id")
    pairs = yearly_deliveries(deliveries).select(
        "delivery_id", F.lag("delivery_id").over(arrivals).alias("replaced_id"), "folder", "Year").where(F.col("replaced_id").isNotNull())
    sides = pairs.select(F.col("delivery_id").alias("pair"), F.explode(F.array(
        F.struct(F.col("delivery_id"), F.lit(1).alias("later")), F.struct(F.col("replaced_id").alias("delivery_id"), F.lit(0).alias("later")))).alias("side"))
    cells = [c for c in extract_rows.columns if c != "delivery_id"]
    lines = extract_rows.join(sides.select("pair", "side.*"), "delivery_id").groupBy("pair", *cells).agg(
        F.sum("later").alias("_after"), F.sum(1 - F.col("later")).alias("_before"))
    sales = F.when(~F.isnan("Sales"), F.col("Sales")).try_cast("decimal(18,2)")
    revenue = lambda times: F.coalesce(F.sum(sales * F.col(times)), F.lit(0)).cast("decimal(22,2)")
    kept = F.least("_after", "_before")
    changes = lines.groupBy("pair").agg(
        F.sum(kept).alias("Kept_Lines"), F.sum(F.col("_before") - kept).alias("Removed_Lines"), F.sum(F.col("_after") - kept).alias("Added_Lines"),
        revenue("_before").alias("Revenue_Before"), revenue("_after").alias("Revenue_After"))
    return pairs.join(changes, pairs.delivery_id == changes.pair, "left").select(
        "delivery_id", "replaced_id", "folder", "Year", *[F.coalesce(c, F.lit(0)).cast(changes.schema[c].dataType).alias(c) for c in changes.columns[1:]])


def quality_log_anomalies(log: DataFrame) -> DataFrame:
    """Workbooks whose share of lines with a defect lies over 1.5 interquartile ranges above the upper quartile of all workbooks."""
    shares = log.where("Raw_Rows > 0").unpivot(["folder", "Year", "Raw_Rows"], DEFECTS, "Measure", "Count").select(
        "folder", "Year", "Measure", "Count", (F.col("Count") / F.col("Raw_Rows")).alias("Share"))
    limit = F.col("q")[1] + 1.5 * (F.col("q")[1] - F.col("q")[0])
    limits = exact_quantiles(shares, "Measure", "Share", [0.25, 0.75]).select("Measure", limit.alias("Upper_Limit"))
    return shares.join(F.broadcast(limits), "Measure").where("Share > Upper_Limit").select(
        "folder", "Year", "Measure", "Count", "Share", "Upper_Limit")
