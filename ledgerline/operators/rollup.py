"""A stored rollup from which every grouping of the warehouse can be answered exactly.

Revenue and profit add up over finer groups; distinct orders don't.  So each order gets a number
once, and a group holds its orders as bitmaps of these numbers: the orders of two groups together
are the bits that either has.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.metrics import SUM_TYPE

DIMENSIONS = ["Year", "Region", "Category", "Customer_Segment", "Ship_Mode"]


def numbered_orders(warehouse: DataFrame) -> DataFrame:
    """``Order_ID`` and a ``number`` of its own; orders with similar ids get neighbouring numbers, which keeps bitmaps dense.

    The result has to be stored before use, as numbers change with each computation.
    """
    orders = warehouse.where(F.col("Order_ID").isNotNull()).select("Order_ID").distinct()
    return orders.repartitionByRange("Order_ID").sortWithinPartitions("Order_ID").withColumn("number", F.monotonically_increasing_id())


def order_rollup(warehouse: DataFrame, numbers: DataFrame) -> DataFrame:
    """One row per combination of dimension values and block of order numbers: lines, sums, and the orders as a bitmap."""
    # Sums per order first, so that an order with very many lines is one row before the join.
    orders = warehouse.groupBy(*DIMENSIONS, "Order_ID").agg(F.count(F.lit(1)).alias("lines"), F.sum("Sales").alias("revenue"), F.sum("Profit").alias("profit"))
    blocks = orders.join(numbers, "Order_ID", "left").withColumn("block", F.bitmap_bucket_number("number"))
    return blocks.groupBy(*DIMENSIONS, "block").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").cast(SUM_TYPE).alias("revenue"), F.sum("profit").cast(SUM_TYPE).alias("profit"),
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("orders"))


def all_groupings(rollup: DataFrame) -> DataFrame:
    """Lines, revenue, profit and distinct orders for every selection of the dimensions and every combination of their values.

    ``Grouped_By`` names the selected dimensions; the others are NULL.
    """
    chosen = [set(c) for n in range(len(DIMENSIONS) + 1) for c in combinations(DIMENSIONS, n)]
    sets = [[F.col(c) for c in DIMENSIONS if c in own] + [F.col("block")] for own in chosen]
    grouped_by = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS])
    blocks = rollup.groupingSets(sets, *DIMENSIONS, "block").agg(
        grouped_by.alias("Grouped_By"), F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"),
        F.bitmap_count(F.bitmap_or_agg("orders")).alias("orders"))
    return blocks.groupBy("Grouped_By", *DIMENSIONS).agg(
        F.sum("lines").alias("Lines"), F.sum("revenue").cast(SUM_TYPE).alias("Total_Revenue"), F.sum("profit").cast(SUM_TYPE).alias("Total_Profit"),
        F.sum("orders").alias("Total_Orders"))
