"""Exact quantiles of columns with any number of different values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import shared_path

QUARTILES = [0.25, 0.5, 0.75]


def exact_quantiles(values: DataFrame, group: str, value: str, shares: list[float] = QUARTILES) -> DataFrame:
    """``group`` and ``q``, the linearly interpolated quantiles of ``value`` (double) per group, NULLs skipped.

    Values are counted, the counts sorted over many tasks, and the two values around each
    quantile found by running totals, so no task holds all values of a group.
    """
    shared_path(values.sparkSession)  # checkpoints lie there
    counts = values.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    runs = counts.repartitionByRange(group, value).withColumn("_run", F.spark_partition_id()).checkpoint()
    sizes = runs.groupBy(group, "_run").agg(F.sum("_n").alias("_size"))  # one row for each task of the sort and group
    starts = sizes.select(group, "_run", (F.sum("_size").over(Window.partitionBy(group).orderBy("_run")) - F.col("_size")).alias("_start"),
                          F.sum("_size").over(Window.partitionBy(group)).alias("_all"))
    upto = F.sum("_n").over(Window.partitionBy(group, "_run").orderBy(value))
    placed = runs.withColumn("_upto", upto).join(F.broadcast(starts), [group, "_run"]).withColumn("_last", F.col("_start") + F.col("_upto") - 1)

    def at(place):
        return F.max(F.when((place <= F.col("_last")) & (place > F.col("_last") - F.col("_n")), F.col(value)))

    found = []
    for i, share in enumerate(shares):
        place = F.lit(share) * (F.col("_all") - 1)
        found += [at(F.floor(place)).alias(f"_low{i}"), at(F.ceil(place)).alias(f"_high{i}"), F.max(place - F.floor(place)).alias(f"_part{i}")]
    between = [F.when(F.col(f"_part{i}") == 0, F.col(f"_low{i}")).otherwise(
        (1 - F.col(f"_part{i}")) * F.col(f"_low{i}") + F.col(f"_part{i}") * F.col(f"_high{i}")) for i in range(len(shares))]
    return placed.groupBy(group).agg(*found).select(group, F.array(*between).alias("q"))
