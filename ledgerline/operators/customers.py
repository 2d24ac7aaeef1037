"""Customers behind the spellings of their names, and how many of them stay.

Two names are one customer if they differ only in surrounding blanks, accents or case.  Spark has
no Unicode decomposition, so that rule runs in an Arrow-batched function, over names that are
aggregated first: it sees a customer's spellings, not its lines.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.functions.numeric import pct_of


def plain_name(name: str | None) -> str | None:
    """What all spellings of a customer's name have in common; None for blank names."""
    if not name or not (name := name.strip()):
        return None
    return "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M")).lower()


@F.pandas_udf(StringType())
def customer_of(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def _with_customer(rows: DataFrame) -> DataFrame:
    return rows.withColumn("customer", customer_of("Customer_Name")).where(F.col("customer").isNotNull())


def customer_directory(lines: DataFrame) -> DataFrame:
    """One row per customer: its most frequent spelling, all spellings, order dates, revenue, profit and orders.

    ``lines`` is the master or the warehouse table; lines without a name are left out.
    """
    named = lines.where(F.col("Customer_Name").isNotNull())
    spellings = _with_customer(named.groupBy("Customer_Name").agg(
        F.count(F.lit(1)).alias("lines"), F.min("Order_Date").alias("first"), F.max("Order_Date").alias("last"),
        F.sum("Sales").alias("sales"), F.sum("Profit").alias("profit")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(22,2)")
    customers = spellings.groupBy("customer").agg(
        F.min_by("Customer_Name", F.struct(-F.col("lines"), "Customer_Name")).alias("Customer_Name"),
        F.sort_array(F.collect_list("Customer_Name")).alias("Spellings"),
        F.min("first").alias("First_Order"), F.max("last").alias("Last_Order"),
        total("sales").alias("Total_Revenue"), total("profit").alias("Total_Profit"))
    orders = _with_customer(named.where(F.col("Order_ID").isNotNull()).select("Customer_Name", "Order_ID").distinct())
    orders = orders.select("customer", "Order_ID").distinct().groupBy("customer").agg(F.count(F.lit(1)).alias("orders"))
    return customers.join(orders, "customer", "left").select(
        "Customer_Name", "Spellings", "First_Order", "Last_Order", "Total_Revenue", "Total_Profit",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("Total_Orders"))


def customer_retention(master: DataFrame) -> DataFrame:
    """Customers per segment and year: active, new in the segment, and still active in it the year after.

    Retention is NULL for years after which the master ends or has a gap.
    """
    seen = master.where(F.col("Customer_Segment").isNotNull() & F.col("Customer_Name").isNotNull())
    seen = _with_customer(seen.select("Customer_Segment", "Customer_Name", "Year").distinct())
    # A customer's years are bounded by the calendar.
    years = seen.groupBy("Customer_Segment", "customer").agg(F.collect_set("Year").alias("years"))
    each = years.select("Customer_Segment", "years", F.explode("years").alias("Year"))
    counts = each.groupBy("Customer_Segment", "Year").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("Year") == F.array_min("years")).alias("new"),
        F.count_if(F.array_contains("years", F.col("Year") + 1)).alias("stayed"))
    followed = master.select((F.col("Year") - 1).alias("Year"), F.lit(True).alias("followed")).distinct()
    retained = F.when(F.col("followed"), F.col("stayed"))
    return counts.join(F.broadcast(followed), "Year", "left").select(
        "Customer_Segment", "Year", F.col("active").alias("Active_Customers"), F.col("new").alias("New_Customers"),
        retained.alias("Retained_Customers"), pct_of(retained, F.col("active")).cast("decimal(5,2)").alias("Retention_Pct"))


def _neighbours(names: DataFrame, variant: str) -> DataFrame:
    """One row per place ``i`` of each ``name`` and the 64-bit ``key`` of the ``variant`` of the name there."""
    return names.select("name", F.expr("explode(sequence(1, char_length(name))) as i")).select(
        "name", "i", F.expr(f"xxhash64({variant})").alias("key"))


def similar_names(names: DataFrame) -> DataFrame:
    """All pairs (``a``, ``b``), a < b, of distinct values of ``name`` that one typing error parts.

    An error inserts, deletes or replaces a character, or swaps two neighbouring ones.  Names
    are joined on what they have in common then: a name without one character is the other
    name, or both are equal but for the character at one place.  So a join finds only pairs
    that belong together, however many names are alike, and nothing else is compared.
    """
    names = names.where(F.col("name").isNotNull()).select("name").distinct()
    whole = names.select(F.col("name").alias("other"), F.expr("xxhash64(name)").alias("key"))
    without = "concat(substring(name, 1, i - 1), substring(name, i + 1))"
    swapped = "concat(substring(name, 1, i - 1), substring(name, i + 1, 1), substring(name, i, 1), substring(name, i + 2))"
    found = [_neighbours(names, variant).join(whole, "key").where(f"{variant} = other").select("name", "other") for variant in (without, swapped)]
    gaps = _neighbours(names, f"i, {without}")
    replaced = gaps.join(gaps.select("key", F.col("i").alias("j"), F.col("name").alias("other")), "key").where(
        f"i = j and name < other and {without} = {without.replace('name', 'other')}")
    pairs = found[0].unionByName(found[1]).unionByName(replaced.select("name", "other")).where("name != other")
    return pairs.select(F.least("name", "other").alias("a"), F.greatest("name", "other").alias("b")).distinct()


def similar_customers(directory: DataFrame) -> DataFrame:
    """Pairs of customers of ``directory`` (see ``customer_directory``) whose unified names one typing error parts."""
    known = directory.select(customer_of("Customer_Name").alias("name"), F.struct("Customer_Name", "Total_Orders").alias("c"))
    pairs = similar_names(known).join(known.select(F.col("name").alias("a"), F.col("c").alias("x")), "a").join(known.select(F.col("name").alias("b"), F.col("c").alias("y")), "b")
    first, second = F.least("x", "y"), F.greatest("x", "y")  # by name, as no two customers share one
    return pairs.select(first["Customer_Name"].alias("Customer_A"), second["Customer_Name"].alias("Customer_B"),
                        first["Total_Orders"].alias("Orders_A"), second["Total_Orders"].alias("Orders_B"))
