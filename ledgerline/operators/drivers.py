"""What moves revenue: volume, prices and range of products, and products that sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def growth_drivers(master: DataFrame) -> DataFrame:
    """Each category's revenue change against the previous year present, split into volume, price and range effects.

    A product sold in both years contributes its change in units at the old revenue per unit to
    volume and the rest to price; one without units in either year contributes to range.
    """
    years = master.select("Year").distinct()
    years = years.withColumn("before", F.lag("Year").over(Window.orderBy("Year")))  # one row per year
    follows = years.where("before is not null").select("Year", "before")
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind)
    products = master.groupBy("Year", "Category", "Product_Name").agg(total("Sales", "decimal(22,2)").alias("r"), total("Quantity", "long").alias("u"))
    # Each product's figures appear as the new ones of their year and as the old ones of the year after.
    now = products.join(F.broadcast(follows.select("Year")), "Year").select("Year", "Category", "Product_Name", F.col("r").alias("r1"), F.col("u").alias("u1"))
    old = products.withColumnRenamed("Year", "before").join(F.broadcast(follows), "before").select("Year", "Category", "Product_Name", F.col("r").alias("r0"), F.col("u").alias("u0"))
    both = now.unionByName(old, allowMissingColumns=True).groupBy("Year", "Category", "Product_Name").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("r0", "r1", "u0", "u1")])
    change, kept = F.col("r1") - F.col("r0"), (F.col("u0") > 0) & (F.col("u1") > 0)
    volume = F.when(kept, ((F.col("u1") - F.col("u0")).cast("decimal(18,0)") * F.col("r0").cast("decimal(20,2)")) / F.col("u0").cast("decimal(18,0)")).otherwise(0).cast("decimal(38,10)")
    effects = both.select("Year", "Category", change.alias("change"), volume.alias("volume"), F.when(kept, change).otherwise(0).alias("same"))
    amount = lambda c: F.round(c, 2).cast("decimal(22,2)")
    return effects.groupBy("Year", "Category").agg(
        amount(F.sum("change")).alias("Revenue_Change"), amount(F.sum("volume")).alias("Volume_Effect"),
        amount(F.sum("same") - F.sum("volume")).alias("Price_Effect"), amount(F.sum("change") - F.sum("same")).alias("Range_Effect"))


def products_bought_together(master: DataFrame) -> DataFrame:
    """All pairs of products that an order holds together, with how much more often than by chance (``Lift``)."""
    items = master.where(F.col("Order_ID").isNotNull() & F.col("Product_Name").isNotNull()).select("Order_ID", "Product_Name").distinct()
    products = items.groupBy("Product_Name").agg(F.count(F.lit(1)).alias("orders"))
    n_orders = items.agg(F.count_distinct("Order_ID")).first()[0]
    a, b = (items.select("Order_ID", F.col("Product_Name").alias(name)) for name in ("Product_A", "Product_B"))
    pairs = a.join(b, "Order_ID").where("Product_A < Product_B").groupBy("Product_A", "Product_B").agg(F.count(F.lit(1)).alias("Orders_Together"))
    for side in "AB":
        pairs = pairs.join(products.select(F.col("Product_Name").alias(f"Product_{side}"), F.col("orders").alias(f"Orders_{side}")), f"Product_{side}")
    lift = F.col("Orders_Together").cast("double") * n_orders / (F.col("Orders_A").cast("double") * F.col("Orders_B"))
    return pairs.select("Product_A", "Product_B", "Orders_Together", "Orders_A", "Orders_B", lift.alias("Lift"))
