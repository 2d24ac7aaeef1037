"""Proposals for reading workbooks that were rejected for their headers.

A header cell that binds to nothing is matched with the columns that the workbook lacks, if it reads
like an abbreviation or other spelling of just one of them.  Nothing that is read today changes:
the proposals say what a workbook would add if its header were repaired so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.metrics import revenue
from ledgerline.plans.master import clean_lines
from ledgerline.schema import EXTRACT_COLUMNS, OPTIONAL_HEADER_COLUMNS
from ledgerline.sources.deliveries import bind_headers, missing_required, select_workbooks


def _bare(name: Column) -> Column:
    """Only the letters and digits of a name, in lower case."""
    return F.lower(F.regexp_replace(name, r"[^\p{L}\p{N}]", ""))


def fits(cell: Column, column: Column) -> Column:
    """Whether a cell abbreviates a column's name: both start alike, and the name has the cell's characters in their order."""
    in_order = F.concat(F.lit("^"), F.regexp_replace(_bare(cell), r"(?<=.)(?=.)", ".*"))
    return (F.length(_bare(cell)) > 0) & F.rlike(_bare(column), in_order)


def proposed_names(workbooks: DataFrame) -> DataFrame:
    """Add ``repairs``, (cell, column) of each header cell that one missing column alone fits, and ``repaired``, the names with them.

    ``workbooks`` has ``header`` and its normalised ``names``.  Cells and columns are matched on
    arrays of a header's length, so a workbook stays one row.
    """
    columns = F.array(*[F.lit(c) for c in EXTRACT_COLUMNS])
    known = F.array(*[F.lit(c) for c in (*EXTRACT_COLUMNS, *OPTIONAL_HEADER_COLUMNS)])
    cells = F.filter(F.arrays_zip(F.col("header").alias("cell"), F.col("names").alias("name")), lambda c: c["cell"].isNotNull() & ~F.array_contains(known, c["name"]))
    with_both = workbooks.withColumn("_cells", cells).withColumn("_lacks", F.array_except(columns, "names"))
    fitting = lambda cell: F.filter("_lacks", lambda column: fits(cell, column))
    rivals = lambda column: F.size(F.filter("_cells", lambda other: fits(other["cell"], column)))
    proposals = F.transform("_cells", lambda c: F.struct(c["cell"].alias("cell"), c["name"].alias("name"), fitting(c["cell"]).alias("columns")))
    repairs = F.transform(F.filter(proposals, lambda p: (F.size(p["columns"]) == 1) & (rivals(F.get(p["columns"], F.lit(0))) == 1)),
                          lambda p: F.struct(p["cell"].alias("cell"), F.get(p["columns"], F.lit(0)).alias("column")))
    return (with_both.withColumn("repairs", repairs)
            .withColumn("repaired", F.concat("names", F.transform("repairs", lambda r: r["column"]))).drop("_cells", "_lacks"))


def header_repairs(deliveries: DataFrame, extract_rows: DataFrame) -> DataFrame:
    """One row per workbook rejected for its header: its ``Repairs``, what is ``Still_Missing``, and the lines and revenue it would add."""
    rejected = bind_headers(select_workbooks(deliveries, fail_when_empty=False)).where(F.size("missing") > 0)
    proposed = proposed_names(rejected).withColumn("Still_Missing", missing_required(F.col("repaired")))
    readable = proposed.where(F.size("Still_Missing") == 0).select("delivery_id", "folder", "file_name", "Year", "landed_at", F.col("repaired").alias("names"))
    added = clean_lines(readable, extract_rows).flagged.groupBy("folder", "Year").agg(F.count(F.lit(1)).alias("Clean_Lines"), revenue().alias("Revenue"))
    told = F.transform("repairs", lambda r: F.concat(r["cell"], F.lit(" -> "), r["column"]))
    return proposed.join(added, ["folder", "Year"], "left").select(
        "delivery_id", "folder", "Year", told.alias("Repairs"), "Still_Missing",
        F.coalesce("Clean_Lines", F.lit(0)).cast("bigint").alias("Clean_Lines"), F.coalesce("Revenue", F.lit(0)).cast("decimal(22,2)").alias("Revenue"))
