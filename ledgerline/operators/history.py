"""The yearly trend as it stood on any past day.

A delivery adds its sums on the day it lands and takes them back on the day a later delivery of
the same file lands.  Running totals of these signed changes give the figures of every day, so
each delivery is cleaned once, however many days follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.metrics import SUM_TYPE
from ledgerline.operators.trends import growth_pct, kpis_from_totals
from ledgerline.plans.master import clean_lines
from ledgerline.sources.deliveries import bind_headers, yearly_deliveries


def utc_day(moment: str) -> Column:
    return F.to_date(F.to_utc_timestamp(moment, F.current_timezone()))


def delivery_periods(deliveries: DataFrame) -> DataFrame:
    """Yearly deliveries with the days between which each is the latest of its folder and file name: ``since``, and ``until``, NULL if it still is.

    One that is replaced on the day it lands was never the latest at the end of a day and is left out.
    """
    landed = bind_headers(yearly_deliveries(deliveries)).withColumn("since", utc_day("landed_at"))
    last = Window.partitionBy("folder", "file_name", "since").orderBy(F.desc("landed_at"), F.desc("delivery_id"))
    order = Window.partitionBy("folder", "file_name").orderBy("since")
    return landed.withColumn("nth", F.row_number().over(last)).where("nth = 1").drop("nth").withColumn("until", F.lead("since").over(order))


def signed(rows: DataFrame, amounts: list[str]) -> DataFrame:
    """Each row as a change on the day ``since``, and its opposite on the day ``until``, as ``day``."""
    sign = F.explode(F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign")))).alias("change")
    others = [c for c in rows.columns if c not in (*amounts, "since", "until")]
    return rows.select("*", sign).where("change.day is not null").select(
        *others, F.col("change.day").alias("day"), *[(F.col(a) * F.col("change.sign")).alias(a) for a in amounts])


def states(changes: DataFrame, keys: list[str], amounts: list[str], days: DataFrame) -> DataFrame:
    """Running totals of ``amounts`` per ``keys`` at the end of each of the ``days`` from the first change on.

    ``days`` holds every day that has changes.  All windows run over at most one row per day.
    """
    daily = changes.groupBy(*keys, "day").agg(*[F.sum(a).alias(a) for a in amounts])
    last = days.agg(F.max("day")).first()[0]
    first = daily.groupBy(*keys).agg(F.min("day").alias("first"))
    idle = first.select(*keys, F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("day")).join(F.broadcast(days), "day", "left_semi")
    filled = daily.unionByName(idle.select(*keys, "day", *[F.lit(0).cast(daily.schema[a].dataType).alias(a) for a in amounts]))
    so_far = Window.partitionBy(*keys).orderBy("day")
    return filled.groupBy(*keys, "day").agg(*[F.sum(a).alias(a) for a in amounts]).select(*keys, "day", *[F.sum(a).over(so_far).alias(a) for a in amounts])


def order_changes(orders: DataFrame) -> DataFrame:
    """Changes of ``orders``, the number of distinct orders per Year, from (Year, Order_ID, since, until) of each delivery that has the order.

    An order counts from the day on which a first delivery has it until the day on which none has it any more.
    """
    held = signed(orders.withColumn("held", F.lit(1)), ["held"]).groupBy("Year", "Order_ID", "day").agg(F.sum("held").alias("held"))
    so_far = Window.partitionBy("Year", "Order_ID").orderBy("day")  # at most one row per day
    now = held.withColumn("now", F.sum("held").over(so_far))
    change = (F.col("now") > 0).cast("int") - (F.col("now") > F.col("held")).cast("int")
    return now.select("Year", "day", change.cast("long").alias("orders")).where("orders != 0")


def trend_history(deliveries: DataFrame, extract_rows: DataFrame, written) -> DataFrame:
    """The rows of the yearly trend at the end of every day on which a yearly extract landed, from ``Known_On`` on.

    ``written(rows)`` returns a stored copy of the cleaned lines, which are read several times.
    """
    periods = delivery_periods(deliveries)
    days = periods.select(F.col("since").alias("day")).distinct()  # bounded by the calendar
    # Each delivery is cleaned as a workbook of its own, also if another has the same folder and year.
    books = periods.where(F.size("missing") == 0).withColumn("folder", F.col("delivery_id").cast("string"))
    flagged = clean_lines(books, extract_rows).flagged
    known = books.select("folder", "Year", "since", "until")
    lines = written(flagged.select("folder", "Year", "Order_ID", "Category", "Region", "Sales", "Profit")).join(known, ["folder", "Year"])

    def changes(*keys: str) -> DataFrame:
        zero: Column = F.lit(0).cast(SUM_TYPE)
        total = lambda c: F.coalesce(F.sum(c).cast(SUM_TYPE), zero)
        sums = lines.groupBy("Year", *keys, "since", "until").agg(F.count(F.lit(1)).alias("lines"), total("Sales").alias("revenue"), total("Profit").alias("profit"))
        return signed(sums, ["lines", "revenue", "profit"])

    orders = order_changes(lines.where(F.col("Order_ID").isNotNull()).select("Year", "Order_ID", "since", "until").distinct())
    amounts = ["lines", "revenue", "profit", "orders"]
    together = changes().withColumn("orders", F.lit(0).cast("long")).unionByName(orders, allowMissingColumns=True)
    yearly = states(together.fillna(0, ["lines", "orders"]).withColumns({c: F.coalesce(c, F.lit(0).cast(SUM_TYPE)) for c in ("revenue", "profit")}), ["Year"], amounts, days).where("lines > 0")
    kpis = kpis_from_totals(yearly.select(F.col("day").alias("Known_On"), "Year", F.col("revenue").cast(SUM_TYPE).alias("Total_Revenue"),
                                          F.col("profit").cast(SUM_TYPE).alias("Total_Profit"), F.col("orders").cast("long").alias("Total_Orders")), ["Known_On"])
    years = Window.partitionBy("Known_On").orderBy("Year")
    trend = (kpis.withColumn("YoY_Revenue_Growth_Pct", growth_pct(F.col("Total_Revenue"), F.lag("Total_Revenue").over(years)))
             .withColumn("YoY_Profit_Growth_Pct", growth_pct(F.col("Total_Profit"), F.lag("Total_Profit").over(years), True)))

    def best(key: str) -> DataFrame:
        sums = states(changes(key).where(F.col(key).isNotNull()), ["Year", key], ["lines", "revenue"], days).where("lines > 0")
        return sums.groupBy(F.col("day").alias("Known_On"), "Year").agg(F.min_by(key, F.struct(-F.col("revenue"), key)).alias(f"Best_{key}"))

    found = trend.join(best("Category"), ["Known_On", "Year"], "left").join(best("Region"), ["Known_On", "Year"], "left")
    return found.select("Known_On", "Year", "Total_Revenue", "Total_Profit", "Total_Orders", "Profit_Margin_Pct", "Avg_Order_Value",
                        "YoY_Revenue_Growth_Pct", "YoY_Profit_Growth_Pct", "Best_Category", "Best_Region")
