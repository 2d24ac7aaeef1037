"""Ranks within groups of any size.

A window over a whole group sorts it in one task.  Here the rows are sorted into ranges first, so
that a huge group spreads over many tasks, each ranks its own range, and a table with one row per
group and range tells how many rows and values come before it and where a tie that goes on from
the range before began.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import shared_path


def ranks_within(rows: DataFrame, group: str, value: str, tie: str, ranges: int | None = None) -> DataFrame:
    """Add ``rank``, ``dense_rank`` and ``row_number`` by ``value``, largest first and NULL last, within ``group``.

    ``row_number`` goes by ``tie``, ascending with NULL first, among equal values.  ``ranges`` is the
    number of sorted ranges, by default that of shuffle partitions.
    """
    spark = rows.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.struct(F.col(value).isNull().alias("missing"), (-F.col(value)).alias("back"))
    ranged = (rows.withColumn("_place", place)
              .repartitionByRange(ranges, F.asc_nulls_first(group), "_place", F.asc_nulls_first(tie))
              .withColumn("_range", F.spark_partition_id()))
    own = Window.partitionBy(group, "_range")
    local = ranged.select("*", F.rank().over(own.orderBy("_place")).alias("_rank"), F.dense_rank().over(own.orderBy("_place")).alias("_dense"),
                          F.row_number().over(own.orderBy("_place", F.asc_nulls_first(tie))).alias("_row"))
    shared_path(spark)
    local = local.checkpoint(eager=True)  # the ranges must stay as they are
    parts = local.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("n"), F.max("_dense").alias("values"), F.max("_rank").alias("last_rank"),
                                               F.min("_place").alias("first"), F.max("_place").alias("last"))
    order = Window.partitionBy(group).orderBy("_range")  # one row per range
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    parts = (parts.withColumn("goes_on", F.coalesce(F.lag("last").over(order) == F.col("first"), F.lit(False)))
             .withColumn("rows_before", before("n")))
    parts = (parts.withColumn("values_before", before(F.col("values") - F.col("goes_on").cast("int")) - F.col("goes_on").cast("int"))
             # Where the last value of the range began, unless that was in an earlier range.
             .withColumn("began", F.when(~F.col("goes_on") | (F.col("values") > 1), F.col("rows_before") + F.col("last_rank"))))
    parts = parts.select(F.col(group).alias("_group"), F.col("_range").alias("_of"), "rows_before", "values_before",
                         F.when(F.col("goes_on"), F.max("began").over(earlier)).alias("tie_began"))
    joined = local.join(F.broadcast(parts) if ranges <= 10_000 else parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of")))
    rank = F.when((F.col("_dense") == 1) & F.col("tie_began").isNotNull(), F.col("tie_began")).otherwise(F.col("rows_before") + F.col("_rank"))
    return joined.select(*rows.columns, rank.cast("int").alias("rank"), (F.col("values_before") + F.col("_dense")).cast("int").alias("dense_rank"),
                         (F.col("rows_before") + F.col("_row")).cast("int").alias("row_number"))
