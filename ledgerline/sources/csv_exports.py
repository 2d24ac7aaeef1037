"""Consolidated CSV exports held as raw text lines (export_name, line_no, line).

A line is well formed when, outside complete quoted fields, it holds no stray quote and
exactly 18 separators (19 fields).  Well-formed lines are parsed by Spark's CSV parser
(``from_csv``, doubled quotes inside quotes), all on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schema import MASTER_COLUMNS, MASTER_SCHEMA, WAREHOUSE_SCHEMA
from ledgerline.sinks.csv_export import number_in_order

FIELD_COUNT = len(MASTER_COLUMNS)
# A field is wholly quoted or free of quotes.  Possessive, so that a long field needs no stack.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_OPTIONS = {"quote": '"', "escape": '"', "sep": ","}
_RAW_SCHEMA = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(FIELD_COUNT)])
# Header spelling of the margin column in exports.
CSV_NAME_ALIASES = {"Profit_Margin_%": "Profit_Margin_Pct"}


def well_formed(line: Column, fields: int = FIELD_COUNT) -> Column:
    """True when the line splits into exactly ``fields`` fields under CSV quoting."""
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{fields - 1}}}\z")


def parse_fields(line: Column) -> Column:
    """The 19 fields of a well-formed line as an array of strings (empty field -> NULL)."""
    s = F.from_csv(line, _RAW_SCHEMA.simpleString(), _CSV_OPTIONS)
    return F.array(*[s[f"f{i}"] for i in range(FIELD_COUNT)])


def _typed(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.try_to_date(value, "yyyy-MM-dd")
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, T.DecimalType) and dtype.scale == 2:
        # Round half away from zero to 2 places (three-decimal shipping costs).
        return F.round(value.try_cast("decimal(20,6)"), 2).try_cast(dtype)
    return value.try_cast(dtype)


def header_lines(exports: DataFrame) -> DataFrame:
    """(export_name, names): the header of each export, names normalised to master names."""
    h = exports.where(F.col("line_no") == 1).select("export_name", F.split("line", ",").alias("raw"))
    names = F.transform("raw", lambda n: F.coalesce(
        *[F.when(n == k, F.lit(v)) for k, v in CSV_NAME_ALIASES.items()], n))
    return h.select("export_name", names.alias("names"))


def data_lines(exports: DataFrame) -> DataFrame:
    return exports.where(F.col("line_no") > 1)


def read_master_csv(exports: DataFrame) -> DataFrame:
    """Typed master rows of every well-formed data line, columns bound by each export's header."""
    lines = data_lines(exports).where(well_formed(F.col("line")))
    parsed = lines.select("export_name", "line_no", parse_fields(F.col("line")).alias("fields"))
    bound = parsed.join(header_lines(exports), "export_name", "left")
    cols = []
    for f in MASTER_SCHEMA.fields:
        pos = F.array_position(F.col("names"), f.name)
        cols.append(_typed(F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int"))), f.dataType).alias(f.name))
    return bound.select("export_name", "line_no", *cols)


def csv_read_report(exports: DataFrame) -> DataFrame:
    """Per export: data lines read, and malformed and empty lines skipped; an export may have only a header."""
    data, ok, empty = F.col("line_no") != 1, well_formed(F.col("line")), F.length("line") == 0
    return exports.groupBy("export_name").agg(
        F.count_if(data & ok).alias("read_lines"),
        F.count_if(data & ~ok & ~empty).alias("malformed_lines"),
        F.count_if(data & empty).alias("empty_lines"),
    )


def bulk_load_csv(exports: DataFrame) -> DataFrame:
    """Warehouse rows of every well-formed data line, fields bound by position, ids 1..N."""
    lines = data_lines(exports).where(well_formed(F.col("line")))
    parsed = lines.select("export_name", "line_no", parse_fields(F.col("line")).alias("fields"))
    targets = [f for f in WAREHOUSE_SCHEMA.fields if f.name != "id"]
    typed = parsed.select("export_name", "line_no", *[
        _typed(F.col("fields")[i], f.dataType).alias(f.name) for i, f in enumerate(targets)])
    numbered = number_in_order(typed, [F.col("export_name"), F.col("line_no")])
    return numbered.select(F.col("__seq").cast("long").alias("id"), *[f.name for f in targets])
