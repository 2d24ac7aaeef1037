"""Workbook lines: bind each line's cells to extract columns by its workbook's header.

The line table carries every cell under the extract column it was delivered for; a
workbook only *has* a column when one of its header cells normalises to that column's
name.  Binding is therefore a join of the lines with the per-workbook header names
(one row per workbook, far smaller than the lines) followed by a ``when`` per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import missing_token_to_null
from ledgerline.schema import EXTRACT_COLUMNS, INGEST_DECIMALS, TEXT_COLUMNS
from ledgerline.sources.deliveries import accepted_workbooks, bind_headers, select_workbooks


def _bound(lines: DataFrame, workbooks: DataFrame, broadcast_books: bool = False) -> DataFrame:
    """Lines of the given workbooks with ``folder``, ``Year`` and, for each column, whether the header binds it.

    The header is searched once per workbook; its lines only look at the flags ``has_<column>``.

    ``broadcast_books`` is for callers that counted the workbooks; otherwise Spark's
    size-checked join selection decides (sort-merge with skew splitting beyond it).
    """
    keep = ["delivery_id"] + EXTRACT_COLUMNS
    flags = [F.array_contains("names", c).alias(f"has_{c}") for c in EXTRACT_COLUMNS]
    books = workbooks.select("delivery_id", "folder", "Year", *flags)
    return lines.select(*keep).join(F.broadcast(books) if broadcast_books else books, "delivery_id")


def union_extracts(deliveries: DataFrame, extract_rows: DataFrame) -> DataFrame:
    """Lines of every selected workbook aligned by column name, raw values untouched.

    A column the workbook's header does not bind is NULL on all its lines.
    """
    workbooks = bind_headers(select_workbooks(deliveries))
    b = _bound(extract_rows, workbooks)
    cols = [F.when(F.col(f"has_{c}"), F.col(c)).alias(c) for c in EXTRACT_COLUMNS]
    return b.select("folder", "Year", *cols)


def typed_cell(c: str):
    """One bound cell as its ingest type, with missing-value spellings mapped to NULL."""
    col = F.col(c)
    if c in TEXT_COLUMNS:
        return missing_token_to_null(col)
    if c in INGEST_DECIMALS:
        # NaN is missing; money is rounded half away from zero to its decimal type.
        return F.when(~F.isnan(col), col).try_cast(INGEST_DECIMALS[c])
    return col.cast("int")


def ingest_lines(lines: DataFrame, workbooks: DataFrame, broadcast_books: bool = False) -> DataFrame:
    """Typed lines of the given accepted workbooks (``delivery_id, folder, Year, names``)."""
    b = _bound(lines, workbooks, broadcast_books)
    cols = [F.when(F.col(f"has_{c}"), typed_cell(c)).alias(c) for c in EXTRACT_COLUMNS]
    return b.select("folder", "Year", *cols)


def ingest_extracts(deliveries: DataFrame, extract_rows: DataFrame) -> DataFrame:
    """Typed lines of every accepted workbook, tagged with folder and Year.

    Workbooks whose normalised header lacks a required column are left out with all
    their lines (see ``quarantine_workbooks`` for the reasons).
    """
    return ingest_lines(extract_rows, accepted_workbooks(deliveries))
