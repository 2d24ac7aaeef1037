"""A copy of the warehouse table for lookups by single values.

The distinct values of each lookup column are cut into a few ranges, and lines with the same
range in every column share a partition.  A lookup then names the range that holds its value, and
Spark opens only the partitions of that range: half of them if a column has two ranges, fewer
with more.  The larger the table, the more ranges there are.
"""

from __future__ import annotations

import uuid
from functools import reduce
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schema import WAREHOUSE_COLUMNS, WAREHOUSE_SCHEMA
from ledgerline.sinks.csv_export import number_in_order
from ledgerline.sinks.versions import newest_version, publish_version, version_parts

LOOKUP_COLUMNS = ["Year", "Category", "Region", "Customer_Segment", "Order_Date", "Product_Name"]
#: Lines per file aimed at, and the least number of partitions.
FILE_ROWS, LEAST_PARTITIONS = 1_000_000, 64
SCHEMA = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in WAREHOUSE_SCHEMA), *(f"`{c}_range` int" for c in LOOKUP_COLUMNS), "part int"])


def ranges_of(values: dict[str, int], partitions: int) -> dict[str, int]:
    """How many ranges each column gets, so that their product reaches ``partitions`` if the numbers of ``values`` allow it."""
    ranges = dict.fromkeys(values, 1)
    while prod(ranges.values()) < partitions:
        open_ = [c for c in ranges if 2 * ranges[c] <= values[c]]
        if not open_:
            break
        ranges[min(open_, key=ranges.get)] *= 2
    return ranges


def range_ends(rows: DataFrame, partitions: int) -> dict[str, list[str]]:
    """The last value, as text, of every range but the last of each lookup column."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in LOOKUP_COLUMNS])).alias("cell")
    values = number_in_order(rows.select(cells).select("cell.*").where("value is not null").distinct(), [F.col("name"), F.col("value")])
    found = {r.name: r for r in values.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.min("__seq").alias("first")).collect()}
    ranges = ranges_of({c: found[c].n if c in found else 0 for c in LOOKUP_COLUMNS}, partitions)
    ends = [int(found[c].first + found[c].n * k // n - 1) for c, n in ranges.items() for k in range(1, n)]  # a few for each column
    told = values.where(F.col("__seq").isin(ends)).orderBy("__seq").collect() if ends else []
    return {c: [r.value for r in told if r.name == c] for c in LOOKUP_COLUMNS}


def range_number(value: Column, ends: list[str]) -> Column:
    """The range that holds a value; 0 for NULL."""
    return reduce(lambda n, end: n + F.coalesce(value.cast("string") > end, F.lit(False)).cast("int"), ends, F.lit(0))


def publish_lookup_table(rows: DataFrame, folder: str, file_rows: int = FILE_ROWS) -> DataFrame:
    """Make ``rows`` of the warehouse the whole content of the lookup table in ``folder``; return what lookups by each column read.

    ``rows`` should be a written table, as it is read several times.
    """
    spark, before = rows.sparkSession, newest_version(rows.sparkSession, folder)
    ends = range_ends(rows, max(LEAST_PARTITIONS, rows.count() // file_rows))
    keys = [f"{c}_range" for c in LOOKUP_COLUMNS]
    dealt = rows.select(*WAREHOUSE_COLUMNS, *[range_number(F.col(c), ends[c]).alias(f"{c}_range") for c in LOOKUP_COLUMNS])
    # A partition with very many lines is written by several tasks, a file each.
    sizes = dealt.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / file_rows).alias("parts"))
    dealt = dealt.join(sizes, keys).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).drop("parts")
    load = f"load={uuid.uuid4().hex}"
    (dealt.repartition(*keys, "part").sortWithinPartitions(*keys, "part", "Product_Name", "Order_Date")
     .write.partitionBy(*keys, "part").parquet(f"{folder}/data/{load}/lines"))
    layout = spark.createDataFrame(list(ends.items()), "name string, ends array<string>")
    layout.coalesce(1).write.parquet(f"{folder}/data/{load}/layout")
    publish_version(spark, folder, [load], before)
    return lookup_costs(spark, folder)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(f"{path}/lines")


def _newest(spark: SparkSession, folder: str) -> tuple[str, dict[str, list[str]]]:
    path = f"{folder}/data/{version_parts(spark, folder)[0]}"
    return path, {r.name: r.ends for r in spark.read.parquet(f"{path}/layout").collect()}


def look_up(spark: SparkSession, folder: str, column: str, value) -> DataFrame:
    """All lines with ``value`` in the lookup column ``column``."""
    path, ends = _newest(spark, folder)
    held = sum(str(value) > end for end in ends[column])
    return _lines(spark, path).where((F.col(f"{column}_range") == held) & (F.col(column) == F.lit(value))).select(*WAREHOUSE_COLUMNS)


def lookup_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Per lookup column: its distinct values, the files of the table, and how many of them a lookup opens on average."""
    path, _ = _newest(spark, folder)
    lines = _lines(spark, path)
    keys = [f"{c}_range" for c in LOOKUP_COLUMNS]
    files = lines.select(*keys, F.col("_metadata.file_path").alias("file")).distinct()
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(f"{c}_range").alias("range")) for c in LOOKUP_COLUMNS])).alias("r")
    opened = files.select(each, "file").groupBy("r").agg(F.count(F.lit(1)).alias("files"))
    cells = F.explode(F.array(*[F.struct(F.struct(F.lit(c).alias("name"), F.col(f"{c}_range").alias("range")).alias("r"), F.col(c).cast("string").alias("value"))
                                for c in LOOKUP_COLUMNS])).alias("cell")
    values = lines.select(cells).select("cell.*").where("value is not null").distinct()
    costs = values.join(opened, "r").groupBy(F.col("r.name").alias("Column_Name")).agg(F.count(F.lit(1)).alias("values"), F.avg("files").alias("Avg_Files_Read"))
    names = spark.createDataFrame([(c,) for c in LOOKUP_COLUMNS], "Column_Name string")
    return names.join(costs, "Column_Name", "left").select(
        "Column_Name", F.coalesce("values", F.lit(0)).alias("Lookup_Values"), F.lit(files.count()).cast("bigint").alias("Files"), "Avg_Files_Read")
