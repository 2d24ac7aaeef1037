"""The cleaning chain from workbook lines to the consolidated master table.

Stages per workbook ``(folder, Year)``: ingest -> normalise text -> restore NULLs ->
parse dates -> impute discount -> impute shipping median and region mode -> drop
duplicate lines -> keep valid sales -> flag mismatches -> margin and revenue band.

Spark plan shape: one scan of the lines, one partial+final aggregate for the workbook
statistics (joined back on the workbook key, broadcast when small), one shuffle on the
whole line for deduplication, and a narrow tail.  Nothing is collected.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import cleaning as C
from ledgerline.schema import MASTER_COLUMNS, WORKBOOK_KEY
from ledgerline.sources.deliveries import accepted_workbooks
from ledgerline.sources.extracts import ingest_lines


def prepared_lines(ingested: DataFrame) -> DataFrame:
    """Ingested lines after text normalisation, NULL restoration, date parsing and discount fill."""
    return C.impute_discount(C.parse_order_dates(C.restore_nulls(C.normalize_text(ingested))))


@dataclass
class CleaningRun:
    """The intermediate frames of one cleaning run, sharing their aggregates."""

    workbooks: DataFrame   # accepted workbooks (delivery_id, folder, file_name, Year, landed_at, names)
    ingested: DataFrame    # typed lines as ingested
    restored: DataFrame    # after normalize_text + restore_nulls
    stats: DataFrame       # per-workbook statistics and missing counters
    imputed: DataFrame     # after all imputation, before deduplication
    distinct: DataFrame    # distinct lines with their number of copies
    flagged: DataFrame     # valid lines with Sales_Mismatch, margin and band

    @property
    def master(self) -> DataFrame:
        return self.flagged.select(*MASTER_COLUMNS)

    def write_lines(self, path: str) -> None:
        """Write the deduplicated lines and the statistics below ``path``, replacing earlier ones."""
        for name in ("distinct", "stats"):
            getattr(self, name).write.mode("overwrite").parquet(f"{path}/{name}")

    def reading(self, path: str) -> CleaningRun:
        """The same run with what ``write_lines`` wrote below ``path``, so that later uses don't clean again."""
        kept = {}
        for name in ("distinct", "stats"):
            frame = getattr(self, name)
            kept[name] = frame.sparkSession.read.schema(frame.schema).parquet(f"{path}/{name}")
        return replace(self, **kept, flagged=enriched(kept["distinct"]))

    def written(self, path: str) -> CleaningRun:
        """Write the lines and go on from what was written."""
        self.write_lines(path)
        return self.reading(path)

    def quality_log(self) -> DataFrame:
        """Per-workbook audit counters, every accepted workbook included."""
        valid = C.valid_sales(F.col("Sales"))
        mismatch = C.sales_mismatch(F.col("Quantity"), F.col("Unit_Price"), F.col("Discount"), F.col("Sales"))
        after = self.distinct.groupBy(*WORKBOOK_KEY).agg(
            F.sum(F.col("copies") - 1).alias("Duplicates_Removed"),
            F.count_if(~valid).alias("Zero_Null_Sales"),
            F.count_if(valid & mismatch).alias("Sales_Mismatches"),
            F.count_if(valid).alias("Clean_Rows"),
        )
        counters = ["Raw_Rows", "Missing_Discount", "Missing_ShipCost", "Missing_Region",
                    "Duplicates_Removed", "Zero_Null_Sales", "Sales_Mismatches", "Clean_Rows"]
        books = self.workbooks.select(*WORKBOOK_KEY).distinct()
        out = books.join(self.stats, WORKBOOK_KEY, "left").join(after, WORKBOOK_KEY, "left")
        return out.select(*WORKBOOK_KEY, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counters])


def enriched(distinct: DataFrame) -> DataFrame:
    """The valid ones of deduplicated lines, with mismatch flag, margin and revenue band."""
    valid = C.filter_valid_sales(distinct.drop("copies"))
    return C.derive_revenue_band(C.derive_profit_margin(C.flag_sales_mismatch(valid)))


# Workbook statistics (one row per workbook, about 100 bytes) are broadcast up to this many workbooks.
MAX_BROADCAST_WORKBOOKS = 500_000
# The workbook list carries each header's names (about 500 bytes a row): a tighter bound.
MAX_BROADCAST_HEADERS = 100_000


def clean_lines(workbooks: DataFrame, lines: DataFrame) -> CleaningRun:
    """Clean the lines of the given accepted workbooks.

    The statistics join is a broadcast when the number of workbooks -- counted on the
    small manifest, not the lines -- is within ``MAX_BROADCAST_WORKBOOKS``; the lines are
    then shuffled once, by their whole value, for deduplication.  Beyond it the join is
    sort-merge on the workbook key and the lines are re-spread by value before
    deduplication, so a huge workbook never lands in one task.
    """
    n_books = workbooks.count()
    small = n_books <= MAX_BROADCAST_WORKBOOKS
    ingested = ingest_lines(lines, workbooks, broadcast_books=n_books <= MAX_BROADCAST_HEADERS)
    restored = C.restore_nulls(C.normalize_text(ingested))
    # Statistics and missing counters are taken before any value is filled in.
    stats = C.workbook_statistics(restored)
    prepared = C.impute_discount(C.parse_order_dates(restored))
    imputed = C.apply_imputation(prepared, stats, broadcast_stats=small)
    distinct = C.count_duplicates(imputed, spread_lines=not small)
    return CleaningRun(workbooks, ingested, restored, stats, imputed, distinct, enriched(distinct))


def cleaning_run(deliveries: DataFrame, extract_rows: DataFrame) -> CleaningRun:
    """Clean every accepted workbook of the delivery manifest."""
    return clean_lines(accepted_workbooks(deliveries), extract_rows)


def clean_sales(deliveries: DataFrame, extract_rows: DataFrame) -> DataFrame:
    """The consolidated master table (19 columns)."""
    return cleaning_run(deliveries, extract_rows).master
