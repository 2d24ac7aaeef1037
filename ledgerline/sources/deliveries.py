"""The delivery manifest: which workbooks are read, how their headers bind, what is quarantined.

Every function here works on the manifest (one row per delivered file), which is tiny
next to the line table; joins against the lines are left to Spark's size-checked join
selection (broadcast below ``spark.sql.autoBroadcastJoinThreshold``, else sort-merge).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import python_title, strip_unicode
from ledgerline.schema import EXTRACT_COLUMNS, OPTIONAL_HEADER_COLUMNS, REQUIRED_COLUMNS

# A yearly extract is named exactly sales_YYYY.xlsx (ASCII digits, case-sensitive).
YEARLY_NAME_PATTERN = r"^sales_[0-9]{4}\.xlsx\z"


class NoWorkbookError(RuntimeError):
    """Raised when no delivered file qualifies as a yearly extract."""


def is_yearly_name(file_name: Column) -> Column:
    return F.coalesce(file_name.rlike(YEARLY_NAME_PATTERN), F.lit(False))


def year_from_name(file_name: Column) -> Column:
    return F.substring(file_name, 7, 4).cast("int")


def header_name(raw: Column) -> Column:
    """Normalise one header cell to the column name it binds to.

    Strip Unicode blanks, title-case like Python, spaces to underscores, then repair
    ``Order_Id`` to ``Order_ID``; nothing else is repaired (``OrderID`` -> ``Orderid``).
    Most cells are column names already and stay as they are.
    """
    name = F.regexp_replace(python_title(strip_unicode(raw)), " ", "_")
    repaired = F.when(name == "Order_Id", F.lit("Order_ID")).otherwise(name)
    return F.when(raw.isin(EXTRACT_COLUMNS + OPTIONAL_HEADER_COLUMNS), raw).otherwise(repaired)


def header_names(header: Column) -> Column:
    """The normalised names of a whole header array, in file order."""
    return F.transform(header, header_name)


def missing_required(names: Column) -> Column:
    """Required columns absent from normalised header names, in required-column order."""
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return F.filter(required, lambda c: ~F.array_contains(names, c))


def normalize_headers(deliveries: DataFrame) -> DataFrame:
    """One row per header cell: delivery_id, position (1-based), raw cell, name, canonical."""
    canonical = EXTRACT_COLUMNS + OPTIONAL_HEADER_COLUMNS
    cells = deliveries.select("delivery_id", F.posexplode("header").alias("pos", "raw"))
    name = header_name(F.col("raw"))
    return cells.select(
        "delivery_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw",
        name.alias("name"),
        F.coalesce(name.isin(canonical), F.lit(False)).alias("canonical"),
    )


def yearly_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries whose file name is a yearly extract name, with Year from the name."""
    return deliveries.where(is_yearly_name(F.col("file_name"))).withColumn(
        "Year", year_from_name(F.col("file_name"))
    )


def select_workbooks(deliveries: DataFrame, fail_when_empty: bool = True) -> DataFrame:
    """The workbooks the job reads: the latest arrival per (folder, file_name).

    Latest means largest ``landed_at``, ties to the larger ``delivery_id``.  Raises
    :class:`NoWorkbookError` when no delivery has a yearly extract name.
    """
    yearly = yearly_deliveries(deliveries)
    if fail_when_empty and yearly.isEmpty():
        raise NoWorkbookError("no delivered file is named like a yearly extract (sales_YYYY.xlsx)")
    latest = yearly.groupBy("folder", "file_name").agg(
        F.max_by(
            F.struct("delivery_id", "Year", "landed_at", "header"),
            F.struct("landed_at", "delivery_id"),
        ).alias("w")
    )
    return latest.select(
        F.col("w.delivery_id").alias("delivery_id"),
        "folder",
        "file_name",
        F.col("w.Year").alias("Year"),
        F.col("w.landed_at").alias("landed_at"),
        F.col("w.header").alias("header"),
    )


def bound_header(header: Column) -> Column:
    """A header array as a struct of its normalised ``names`` and the ``missing`` required columns.

    The names are bound to a variable first.  Otherwise Spark would put their expression in place of
    each use of them when it moves a filter, and normalise the whole header once per required column.
    """
    bound = F.transform(F.array(header_names(header)),
                        lambda names: F.struct(names.alias("names"), missing_required(names).alias("missing")))
    return F.get(bound, 0)


def bind_headers(workbooks: DataFrame) -> DataFrame:
    """Add the normalised header names and the list of missing required columns."""
    bound = bound_header(F.col("header"))
    return workbooks.withColumns({"names": bound["names"], "missing": bound["missing"]})


def accepted_workbooks(deliveries: DataFrame, fail_when_empty: bool = True) -> DataFrame:
    """Selected workbooks whose header binds every required column."""
    bound = bind_headers(select_workbooks(deliveries, fail_when_empty))
    return bound.where(F.size("missing") == 0).select("delivery_id", "folder", "file_name", "Year", "landed_at", "names")


def quarantine_workbooks(deliveries: DataFrame, extract_rows: DataFrame) -> DataFrame:
    """Every delivery the job does not read, with one reason and its line count.

    reason is ``name`` (not a yearly extract name), ``superseded`` (a later arrival of
    the same folder and file name is read) or ``header`` (required columns missing,
    listed in ``missing``).
    """
    selected = bind_headers(select_workbooks(deliveries, fail_when_empty=False)).select(
        "delivery_id", F.lit(True).alias("selected"), "missing"
    )
    lines = extract_rows.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("lines"))
    d = deliveries.select("delivery_id", "folder", "file_name").join(selected, "delivery_id", "left")
    reason = (
        F.when(~is_yearly_name(F.col("file_name")), F.lit("name"))
        .when(F.col("selected").isNull(), F.lit("superseded"))
        .when(F.size("missing") > 0, F.lit("header"))
    )
    empty = F.array().cast("array<string>")
    out = d.withColumn("reason", reason).where(F.col("reason").isNotNull())
    out = out.withColumn("missing", F.when(F.col("reason") == "header", F.col("missing")).otherwise(empty))
    return out.join(lines, "delivery_id", "left").select(
        "delivery_id", "folder", "file_name", "reason", "missing",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


# DuckDB SQL over the ``deliveries`` and ``extract_rows`` tables stating what
# ``select_workbooks`` and ``quarantine_workbooks`` return (used as a test oracle).
SELECTED_WORKBOOKS_SQL = r"""
WITH yearly AS (
  SELECT *, CAST(substr(file_name, 7, 4) AS INTEGER) AS Year,
         row_number() OVER (PARTITION BY folder, file_name ORDER BY landed_at DESC, delivery_id DESC) AS rn
  FROM deliveries WHERE regexp_full_match(file_name, 'sales_[0-9]{4}\.xlsx'))
SELECT delivery_id, folder, file_name, Year, landed_at FROM yearly WHERE rn = 1
"""

QUARANTINED_DELIVERIES_SQL = r"""
WITH yearly AS (
  SELECT delivery_id,
         row_number() OVER (PARTITION BY folder, file_name ORDER BY landed_at DESC, delivery_id DESC) AS rn
  FROM deliveries WHERE regexp_full_match(file_name, 'sales_[0-9]{4}\.xlsx')),
cells AS (
  SELECT d.delivery_id, unnest(d.header) AS raw FROM deliveries d),
named AS (
  SELECT delivery_id,
         replace(list_aggregate(list_transform(range(1, length(trim(raw, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) + 1),
           lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(trim(raw, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), i - 1, 1), '\p{L}')
                     THEN upper(substr(trim(raw, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), i, 1))
                     ELSE lower(substr(trim(raw, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), i, 1)) END),
           'string_agg', ''), ' ', '_') AS name
  FROM cells),
fixed AS (SELECT delivery_id, CASE WHEN name = 'Order_Id' THEN 'Order_ID' ELSE name END AS name FROM named),
required AS (
  SELECT * FROM (VALUES (1, 'Order_ID'), (2, 'Order_Date'), (3, 'Region'), (4, 'Quantity'), (5, 'Unit_Price'),
                        (6, 'Discount'), (7, 'Sales'), (8, 'Profit'), (9, 'Shipping_Cost')) AS t(pos, col)),
missing AS (
  SELECT d.delivery_id, list(r.col ORDER BY r.pos) FILTER (WHERE f.name IS NULL) AS missing
  FROM deliveries d CROSS JOIN required r
  LEFT JOIN (SELECT DISTINCT delivery_id, name FROM fixed) f ON f.delivery_id = d.delivery_id AND f.name = r.col
  GROUP BY d.delivery_id),
lines AS (SELECT delivery_id, count(*) AS n FROM extract_rows GROUP BY delivery_id),
reasons AS (
  SELECT d.delivery_id, d.folder, d.file_name,
         CASE WHEN NOT regexp_full_match(d.file_name, 'sales_[0-9]{4}\.xlsx') THEN 'name'
              WHEN y.rn > 1 THEN 'superseded'
              WHEN coalesce(len(m.missing), 0) > 0 THEN 'header' END AS reason,
         m.missing
  FROM deliveries d LEFT JOIN yearly y USING (delivery_id) LEFT JOIN missing m USING (delivery_id))
SELECT delivery_id, folder, file_name, reason,
       CASE WHEN reason = 'header' THEN missing ELSE []::VARCHAR[] END AS missing,
       CAST(coalesce(l.n, 0) AS BIGINT) AS lines
FROM reasons LEFT JOIN lines l USING (delivery_id)
WHERE reason IS NOT NULL
"""
