"""The warehouse lines as a star schema for dashboards: a fact table with customer, product and date tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.customers import customer_directory

PRODUCT = ["Product_Name", "Category", "Sub_Category"]
KEYS = {"dim_customer": "customer_id", "dim_product": "product_id", "dim_date": "date_id"}


def publish_star_schema(warehouse: DataFrame, out_dir: str) -> DataFrame:
    """Write the four tables below ``out_dir``, replacing earlier ones, and return ``table_name`` and ``rows``.

    ``warehouse`` should be a written table: it is read several times.  Lines without a name or
    date keep a NULL key.  Fails if a key of the fact table finds no row, or more than one.
    """
    spark = warehouse.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out_dir}/{name}")

    number = F.monotonically_increasing_id()
    days = warehouse.agg(F.min("Order_Date").alias("first"), F.max("Order_Date").alias("last")).select(F.explode(F.sequence("first", "last")).alias("date"))
    day_id = lambda c: F.date_format(c, "yyyyMMdd").cast("int")
    tables = {
        "dim_customer": written(customer_directory(warehouse).withColumn("customer_id", number), "dim_customer"),
        "dim_product": written(warehouse.select(*PRODUCT).distinct().withColumn("product_id", number), "dim_product"),
        "dim_date": written(days.select(day_id("date").alias("date_id"), "date", F.year("date").alias("year"), F.quarter("date").alias("quarter"),
                                        F.month("date").alias("month"), F.weekday("date").alias("weekday")), "dim_date"),
    }
    spellings = tables["dim_customer"].select("customer_id", F.explode("Spellings").alias("Customer_Name"))
    products = tables["dim_product"].select("product_id", *[F.col(c).alias(f"_{c}") for c in PRODUCT])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PRODUCT]
    facts = (warehouse.withColumn("date_id", day_id("Order_Date")).join(spellings, "Customer_Name", "left").join(products, same, "left")
             .drop("Customer_Name", "Order_Date", *PRODUCT, *[f"_{c}" for c in PRODUCT]))
    tables["fact_sales"] = written(facts, "fact_sales")
    for name, key in KEYS.items():
        used = tables["fact_sales"].where(F.col(key).isNotNull()).select(key).distinct()
        found = tables[name].groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        if not used.join(found, key, "left").where("n is null or n > 1").isEmpty():
            raise ValueError(f"keys of fact_sales don't find exactly one row in {name}")
    return spark.createDataFrame([(name, table.count()) for name, table in tables.items()], "table_name string, rows bigint")
