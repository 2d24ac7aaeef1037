"""The typed warehouse table: constraint checks, surrogate ids, load, refresh, verification.

The table is a folder partitioned by Year that changes in one step (see ``sinks.versions``): years
that are not supplied are never rewritten, and a run that stops anywhere leaves it as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.schema import WAREHOUSE_COLUMNS, WAREHOUSE_LENGTH_LIMITS, WAREHOUSE_SCHEMA
from ledgerline.sinks.versions import read_version, replace_partitions

# Rows per numbering task when assigning surrogate ids.
BUCKET_ROWS = 1_000_000
# Columns that the warehouse keeps in a narrower type than the master.
NARROWED = ("Shipping_Cost", "Profit_Margin_Pct")


def _loaded_value(name: str) -> Column:
    """A master column in its warehouse type; NULL if it doesn't fit."""
    dtype = WAREHOUSE_SCHEMA[name].dataType
    return F.round(F.col(name), 2).try_cast(dtype) if name in NARROWED else F.col(name).cast(dtype)


def broken_limits() -> Column:
    """Why a master line cannot be loaded: an entry for each broken limit, in column order."""
    found = []
    for name in WAREHOUSE_COLUMNS:
        if name == "Order_ID":
            found.append(F.when(F.col(name).isNull(), F.lit(f"{name} missing")))
        if name in WAREHOUSE_LENGTH_LIMITS:
            found.append(F.when(F.char_length(F.col(name)) > WAREHOUSE_LENGTH_LIMITS[name], F.lit(f"{name} too long")))
        if name in NARROWED:
            found.append(F.when(F.col(name).isNotNull() & _loaded_value(name).isNull(), F.lit(f"{name} out of range")))
    return F.array_compact(F.array(*found))


def warehouse_rows(master: DataFrame) -> DataFrame:
    """Master lines that fit the warehouse table, in its column types (without ``id``)."""
    fitting = master.where(F.size(broken_limits()) == 0)
    return fitting.select(*[_loaded_value(c).alias(c) for c in WAREHOUSE_COLUMNS if c != "id"])


def rejected_lines(master: DataFrame) -> DataFrame:
    """Master lines the warehouse table refuses, with every reason in ``Reasons``."""
    return master.withColumn("Reasons", broken_limits()).where(F.size("Reasons") > 0)


def assign_surrogate_ids(rows: DataFrame, start: Column | int = 1, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Number rows 1..N (shifted by ``start - 1``) increasing with Year, then Order_Date NULL last.

    Rows of one (Year, Order_Date) are split into buckets of about ``bucket_rows`` by a row
    hash, so even a date holding a third of all rows is numbered by many tasks.  Offsets
    come from small count tables (one row per date, one per bucket); the only shuffle of
    the rows is the window that numbers each bucket.  Equal rows are interchangeable, so
    ties may be numbered in any order.
    """
    # A NULL date is a key of its own and sorts last: key it by a day number above any date.
    day = F.coalesce(F.unix_date(F.col("Order_Date")).cast("long"), F.lit(1 << 40))
    h = rows.withColumn("__h", F.xxhash64(*[F.col(c) for c in rows.columns])).withColumn("__d", day)
    key = ["Year", "__d"]
    per_date = h.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
    per_date = per_date.select(*key, F.greatest(F.lit(1), F.ceil(F.col("__n") / F.lit(bucket_rows))).cast("long").alias("__b"))
    # One row per (year, date): bounded by the calendar.
    hb = h.join(F.broadcast(per_date), key).withColumn("__k", F.pmod(F.col("__h"), F.col("__b")))
    # One row per bucket; the running offsets over them run in a single small task.
    buckets = hb.groupBy(*key, "__k").agg(F.count(F.lit(1)).alias("__c"))
    order = Window.orderBy(F.col("Year"), F.col("__d"), F.col("__k"))
    offsets = buckets.select(*key, "__k", (F.sum("__c").over(order) - F.col("__c")).alias("__o"))
    first = start if isinstance(start, Column) else F.lit(start)
    numbered = hb.join(F.broadcast(offsets), [*key, "__k"])
    pos = F.row_number().over(Window.partitionBy(*key, "__k").orderBy("__h"))
    return numbered.withColumn("id", (first + F.col("__o") + pos - 1).cast("long")).select(*WAREHOUSE_COLUMNS)


def load_warehouse_rows(master: DataFrame) -> DataFrame:
    """The rows the warehouse holds after a full load of ``master``."""
    return assign_surrogate_ids(warehouse_rows(master))


def write_warehouse(rows: DataFrame, path: str) -> None:
    """Write warehouse rows to ``path`` as Parquet partitioned by Year, replacing its content."""
    _typed(rows).write.mode("overwrite").partitionBy("Year").parquet(path)


def warehouse_table(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """The typed warehouse table in ``folder``, empty if nothing was loaded yet; earlier versions stay readable."""
    return read_version(spark, folder, WAREHOUSE_SCHEMA, version)


def _typed(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in WAREHOUSE_SCHEMA])


def load_table(rows: DataFrame, folder: str) -> DataFrame:
    """Make ``rows`` the whole content of the table in ``folder``, created if absent."""
    replace_partitions(_typed(rows), folder, "Year")
    return warehouse_table(rows.sparkSession, folder)


def refresh_table(loaded: DataFrame, supplied_years: DataFrame, folder: str) -> DataFrame:
    """Replace the supplied years of the table in ``folder`` by ``loaded`` (see ``warehouse_rows``); other years stay, ids and files.

    A supplied year without rows disappears.  New rows get ids above every id in the table.
    """
    spark = loaded.sparkSession
    years = [r.Year for r in supplied_years.select("Year").distinct().collect()]  # bounded by the calendar
    top = warehouse_table(spark, folder).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    fresh = assign_surrogate_ids(loaded.where(F.col("Year").isin(years)), start=top + 1)
    replace_partitions(_typed(fresh), folder, "Year", years)
    return warehouse_table(spark, folder)


def verify_load(table: DataFrame) -> DataFrame:
    """Post-load reconciliation: rows, year range, order-date range."""
    return table.agg(
        F.count(F.lit(1)).alias("Total_Rows_Loaded"),
        F.min("Year").alias("First_Year"), F.max("Year").alias("Last_Year"),
        F.min("Order_Date").alias("Earliest_Order"), F.max("Order_Date").alias("Latest_Order"),
    )
