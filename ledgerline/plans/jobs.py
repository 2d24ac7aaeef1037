"""Runnable jobs, one per report or step: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds the input tables as ``<name>.parquet``: ``deliveries`` (the landing
manifest), ``extract_rows`` (workbook lines), ``consolidated_sales`` (the warehouse table
of earlier runs) and ``csv_exports`` (CSV export text lines).  Steps of the cleaning chain
return the lines after that step; reports run over the cleaned master; warehouse
analyses run over the rows a warehouse load would hold.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import analyses, approx, audits, cleaning, customers, defects, drivers, forecast, history, profiling, reports, rollup, trends
from ledgerline.plans import master as M
from ledgerline.plans.job import run_job
from ledgerline.plans.store import inputs_key, materialized
from ledgerline.schema import MASTER_SCHEMA
from ledgerline.session import fresh_shared_path, shared_path
from ledgerline.sinks import warehouse as W
from ledgerline.sinks.csv_export import master_csv_lines, written_lines, write_csv_lines
from ledgerline.sinks.lookup import publish_lookup_table as write_lookup_table
from ledgerline.sinks.publish import publish_reports, publish_table
from ledgerline.sinks.star_schema import publish_star_schema as write_star_schema
from ledgerline.sinks.versions import read_version, replace_partitions
from ledgerline.sources import csv_exports as CSV
from ledgerline.sources import deliveries as D
from ledgerline.sources import extracts as X
from ledgerline.sources import header_repairs as H
from ledgerline.sources.tables import read_table, spread


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The manifest and the line table; the line scan is spread if it arrives in too few splits."""
    return read_table(spark, tables_dir, "deliveries"), spread(read_table(spark, tables_dir, "extract_rows"))


def _input_files(tables_dir: str) -> list[str]:
    return [f"{tables_dir.rstrip('/')}/{t}.parquet" for t in ("deliveries", "extract_rows")]


def _run(spark: SparkSession, tables_dir: str) -> M.CleaningRun:
    return M.cleaning_run(*_inputs(spark, tables_dir))


def master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned master, materialised once per input snapshot (see ``plans.store``)."""
    return materialized(spark, "master", _input_files(tables_dir), lambda: _run(spark, tables_dir).master, MASTER_SCHEMA)


def warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a warehouse load of the master holds (without the surrogate id)."""
    return W.warehouse_rows(master(spark, tables_dir))


def own_name(name: str, tables_dir: str) -> str:
    """The name of an output table that belongs to one folder of input tables."""
    return f"{name}_{zlib.crc32(tables_dir.encode()):08x}"


# --- sources and manifest -------------------------------------------------------------

def select_workbooks(spark, tables_dir):
    return D.select_workbooks(read_table(spark, tables_dir, "deliveries")).select(
        "delivery_id", "folder", "file_name", "Year", "landed_at")


def normalize_headers(spark, tables_dir):
    return D.normalize_headers(read_table(spark, tables_dir, "deliveries"))


def ingest_extracts(spark, tables_dir):
    return X.ingest_extracts(*_inputs(spark, tables_dir))


def union_extracts(spark, tables_dir):
    return X.union_extracts(*_inputs(spark, tables_dir))


def quarantine_workbooks(spark, tables_dir):
    """Write the list of deliveries that are not read, with reasons, under the shared folder, and return it."""
    listed, path = D.quarantine_workbooks(*_inputs(spark, tables_dir)), shared_path(spark, own_name("quarantine", tables_dir))
    publish_table(listed, path)
    return spark.read.schema(listed.schema).parquet(path)


def restatement_changes(spark, tables_dir):
    return audits.restatement_changes(*_inputs(spark, tables_dir))


# --- cleaning chain, step by step ----------------------------------------------------------

def normalize_text(spark, tables_dir):
    return cleaning.normalize_text(ingest_extracts(spark, tables_dir))


def restore_nulls(spark, tables_dir):
    return cleaning.restore_nulls(normalize_text(spark, tables_dir))


def parse_order_dates(spark, tables_dir):
    return cleaning.parse_order_dates(restore_nulls(spark, tables_dir))


def impute_discount(spark, tables_dir):
    return cleaning.impute_discount(parse_order_dates(spark, tables_dir))


def _imputed(spark, tables_dir, shipping: bool, region: bool) -> DataFrame:
    run = _run(spark, tables_dir)
    prepared = M.prepared_lines(run.ingested)
    return cleaning.apply_imputation(prepared, run.stats, shipping=shipping, region=region)


def impute_shipping_median(spark, tables_dir):
    return _imputed(spark, tables_dir, shipping=True, region=False)


def impute_region_mode(spark, tables_dir):
    return _imputed(spark, tables_dir, shipping=True, region=True)


def drop_duplicate_lines(spark, tables_dir):
    return _run(spark, tables_dir).distinct.drop("copies")


def filter_valid_sales(spark, tables_dir):
    return cleaning.filter_valid_sales(drop_duplicate_lines(spark, tables_dir))


def flag_sales_mismatch(spark, tables_dir):
    return cleaning.flag_sales_mismatch(filter_valid_sales(spark, tables_dir))


def derive_profit_margin(spark, tables_dir):
    return cleaning.derive_profit_margin(filter_valid_sales(spark, tables_dir))


def derive_revenue_band(spark, tables_dir):
    return cleaning.derive_revenue_band(derive_profit_margin(spark, tables_dir))


def clean_sales(spark, tables_dir):
    return _run(spark, tables_dir).master


def quality_log(spark, tables_dir):
    return _run(spark, tables_dir).quality_log()


def quality_log_anomalies(spark, tables_dir):
    return audits.quality_log_anomalies(quality_log(spark, tables_dir))


def dataset_overview(spark, tables_dir):
    m = master(spark, tables_dir)
    return m.agg(
        F.count(F.lit(1)).alias("Row_Count"), F.lit(len(m.columns)).cast("int").alias("Column_Count"),
        F.min("Order_Date").alias("First_Date"), F.max("Order_Date").alias("Last_Date"),
        F.sort_array(F.collect_set("Year")).alias("Years"),
    )


# --- defects ---------------------------------------------------------------------------

def inject_nulls(spark, tables_dir):
    return defects.inject_nulls(master(spark, tables_dir))


def inject_case_noise(spark, tables_dir):
    return defects.inject_case_noise(master(spark, tables_dir))


def inject_date_formats(spark, tables_dir):
    return defects.inject_date_formats(master(spark, tables_dir))


def inject_duplicates(spark, tables_dir):
    return defects.inject_duplicates(master(spark, tables_dir))


# --- yearly trend ----------------------------------------------------------------------

def yearly_kpis(spark, tables_dir):
    return trends.yearly_kpis(master(spark, tables_dir))


def yoy_revenue_growth(spark, tables_dir):
    return trends.yoy_revenue_growth(master(spark, tables_dir))


def yoy_profit_growth(spark, tables_dir):
    return trends.yoy_profit_growth(master(spark, tables_dir))


def best_category_per_year(spark, tables_dir):
    return trends.best_category_per_year(master(spark, tables_dir))


def best_region_per_year(spark, tables_dir):
    return trends.best_region_per_year(master(spark, tables_dir))


def yoy_trend(spark, tables_dir):
    return trends.yoy_trend(master(spark, tables_dir))


def calendar_year_change(spark, tables_dir):
    return trends.calendar_year_change(master(spark, tables_dir))


def yearly_avg_discount(spark, tables_dir):
    return trends.yearly_kpis(master(spark, tables_dir), {"Avg_Discount": F.avg(F.col("Discount").cast("double"))})


def revenue_cagr(spark, tables_dir):
    return trends.revenue_cagr(master(spark, tables_dir))


def year_total_per_row(spark, tables_dir):
    return trends.year_total_per_row(master(spark, tables_dir))


# --- reports and chart data ----------------------------------------------------------------

def report_by_category(spark, tables_dir):
    return reports.report_by_category(master(spark, tables_dir))


def report_by_region(spark, tables_dir):
    return reports.report_by_region(master(spark, tables_dir))


def report_by_segment(spark, tables_dir):
    return reports.report_by_segment(master(spark, tables_dir))


def report_top_products(spark, tables_dir):
    return reports.report_top_products(master(spark, tables_dir))


def report_by_ship_mode(spark, tables_dir):
    return reports.report_by_ship_mode(master(spark, tables_dir))


def revenue_trend_series(spark, tables_dir):
    return reports.revenue_trend_series(master(spark, tables_dir))


def growth_series(spark, tables_dir):
    return reports.growth_series_from_master(master(spark, tables_dir))


def category_stack_series(spark, tables_dir):
    return reports.category_stack_series(master(spark, tables_dir))


def region_year_pivot(spark, tables_dir):
    return reports.region_year_pivot(master(spark, tables_dir))


def category_year_pivot(spark, tables_dir):
    return reports.category_year_pivot(master(spark, tables_dir))


# --- customers -------------------------------------------------------------------------

def customer_directory(spark, tables_dir):
    """Write the customer table under the shared folder and return its rows."""
    found = customers.customer_directory(master(spark, tables_dir))
    publish_table(found, path := shared_path(spark, own_name("customers", tables_dir)))
    return spark.read.schema(found.schema).parquet(path)


def customer_retention(spark, tables_dir):
    return customers.customer_retention(master(spark, tables_dir))


# --- profiling -------------------------------------------------------------------------

def preview_rows(spark, tables_dir):
    return profiling.preview_rows(master(spark, tables_dir))


def missing_value_summary(spark, tables_dir):
    return profiling.missing_value_summary(master(spark, tables_dir))


def describe_numeric(spark, tables_dir):
    return profiling.describe_numeric(master(spark, tables_dir))


def value_counts(spark, tables_dir):
    return profiling.value_counts(master(spark, tables_dir))


def category_margin(spark, tables_dir):
    return profiling.category_margin(master(spark, tables_dir))


def clipped_margin_stats(spark, tables_dir):
    return profiling.clipped_margin_stats(master(spark, tables_dir))


def margin_histogram(spark, tables_dir):
    return profiling.margin_histogram(master(spark, tables_dir))


def margin_box_stats(spark, tables_dir):
    return profiling.margin_box_stats(master(spark, tables_dir))


def correlation_matrix(spark, tables_dir):
    return profiling.correlation_matrix(master(spark, tables_dir))


def correlations_with_sales(spark, tables_dir):
    return profiling.correlations_with_sales(master(spark, tables_dir))


def discount_margin_sample(spark, tables_dir):
    return profiling.discount_margin_sample(master(spark, tables_dir))


def top_performers(spark, tables_dir):
    return profiling.top_performers(master(spark, tables_dir))


def loss_order_share(spark, tables_dir):
    return profiling.loss_order_share(master(spark, tables_dir))


def high_discount_margin(spark, tables_dir):
    return profiling.high_discount_margin(master(spark, tables_dir))


def business_insights(spark, tables_dir):
    return profiling.business_insights(master(spark, tables_dir))


def loss_share_by_region(spark, tables_dir):
    return profiling.loss_share_by_region(master(spark, tables_dir))


def approx_distinct_counts_by_year(spark, tables_dir):
    return approx.approx_distinct_counts_by_year(master(spark, tables_dir))


def approx_shipping_quantiles(spark, tables_dir):
    return approx.approx_shipping_quantiles(master(spark, tables_dir))


def revenue_forecast(spark, tables_dir):
    return forecast.revenue_forecast(master(spark, tables_dir))


def sales_anomaly_detection(spark, tables_dir):
    return forecast.sales_anomaly_detection(master(spark, tables_dir))


def year_anomalies(spark, tables_dir):
    return forecast.year_anomalies(master(spark, tables_dir))


# --- warehouse analyses ----------------------------------------------------------------------

def overall_summary(spark, tables_dir):
    return analyses.overall_summary(warehouse(spark, tables_dir))


def revenue_by_year(spark, tables_dir):
    return analyses.revenue_by_year(warehouse(spark, tables_dir))


def revenue_by_category(spark, tables_dir):
    return analyses.revenue_by_category(warehouse(spark, tables_dir))


def region_revenue_share(spark, tables_dir):
    return analyses.region_revenue_share(warehouse(spark, tables_dir))


def segment_summary(spark, tables_dir):
    return analyses.segment_summary(warehouse(spark, tables_dir))


def top_customers(spark, tables_dir):
    return analyses.top_customers(warehouse(spark, tables_dir))


def monthly_revenue(spark, tables_dir):
    return analyses.monthly_revenue(warehouse(spark, tables_dir))


def loss_making_products(spark, tables_dir):
    return analyses.loss_making_products(warehouse(spark, tables_dir))


def ship_mode_summary(spark, tables_dir):
    return analyses.ship_mode_summary(warehouse(spark, tables_dir))


def year_region_summary(spark, tables_dir):
    return analyses.year_region_summary(warehouse(spark, tables_dir))


def revenue_growth_lag(spark, tables_dir):
    return analyses.revenue_growth_lag(warehouse(spark, tables_dir))


def cumulative_revenue(spark, tables_dir):
    return analyses.cumulative_revenue(warehouse(spark, tables_dir))


def product_rank_in_category(spark, tables_dir):
    return analyses.product_rank_in_category(warehouse(spark, tables_dir))


def product_rank_variants(spark, tables_dir):
    return analyses.product_rank_variants(warehouse(spark, tables_dir))


def best_worst_year(spark, tables_dir):
    return analyses.best_worst_year(warehouse(spark, tables_dir))


def year_classification(spark, tables_dir):
    return analyses.year_classification(warehouse(spark, tables_dir))


def cumulative_margin(spark, tables_dir):
    return analyses.cumulative_margin(warehouse(spark, tables_dir))


def region_margin(spark, tables_dir):
    return analyses.region_margin(warehouse(spark, tables_dir))


def filter_orders(spark, tables_dir):
    return analyses.filter_orders(warehouse(spark, tables_dir))


# --- warehouse table, CSV, publishing, whole job --------------------------------------------

def load_warehouse(spark, tables_dir):
    """Load the warehouse table, write the lines it refuses beside it, and return its rows."""
    m, name = master(spark, tables_dir), own_name("warehouse", tables_dir)
    publish_table(W.rejected_lines(m), shared_path(spark, f"{name}_rejects"))
    return W.load_table(W.load_warehouse_rows(m), shared_path(spark, name))


def warehouse_rejects(spark, tables_dir):
    return W.rejected_lines(master(spark, tables_dir))


def refresh_years(spark, tables_dir):
    """Refresh a table holding ``consolidated_sales`` with the years delivered now, and return its rows."""
    table = shared_path(spark, own_name("refreshed_warehouse", tables_dir))
    W.load_table(read_table(spark, tables_dir, "consolidated_sales"), table)
    supplied = D.accepted_workbooks(read_table(spark, tables_dir, "deliveries")).select("Year")
    return W.refresh_table(warehouse(spark, tables_dir), supplied, table)


def publish_star_schema(spark, tables_dir):
    """Publish the warehouse's lines as fact and dimension tables under the shared folder."""
    return write_star_schema(load_warehouse(spark, tables_dir), shared_path(spark, own_name("star_schema", tables_dir)))


def verify_load(spark, tables_dir):
    return W.verify_load(load_warehouse(spark, tables_dir))


def write_master_csv(spark, tables_dir):
    """Write the master as a CSV with a header, in ordered part files that are one file when joined, and return its lines."""
    lines = written_lines(master_csv_lines(master(spark, tables_dir)))
    write_csv_lines(lines, shared_path(spark, own_name("master_csv", tables_dir)))
    return lines


def read_master_csv(spark, tables_dir):
    return CSV.read_master_csv(spread(read_table(spark, tables_dir, "csv_exports")))


def csv_read_report(spark, tables_dir):
    return CSV.csv_read_report(spread(read_table(spark, tables_dir, "csv_exports")))


def bulk_load_csv(spark, tables_dir):
    """Load the CSV exports as the whole content of a warehouse table, write how many lines were loaded and skipped beside it, and return its rows."""
    exports, name = spread(read_table(spark, tables_dir, "csv_exports")), own_name("bulk_loaded_warehouse", tables_dir)
    publish_table(CSV.csv_read_report(exports), shared_path(spark, f"{name}_report"))
    return W.load_table(CSV.bulk_load_csv(exports), shared_path(spark, name))


def publish_report_tables(spark, tables_dir):
    """Publish the trend table and the six-part report under the shared folder."""
    m = master(spark, tables_dir)
    parts = {
        "By Category": reports.report_by_category(m),
        "By Region": reports.report_by_region(m),
        "By Segment": reports.report_by_segment(m),
        "Top Products": reports.report_top_products(m),
        "Data Quality Log": quality_log(spark, tables_dir),
    }
    return publish_reports(spark, trends.yoy_trend(m), parts, shared_path(spark, own_name("published_reports", tables_dir)))


def consolidate_sales_extracts(spark, tables_dir):
    """Run the whole job into the shared folder, or the rest of a stopped run over the same files, and report what was written."""
    return run_job(spark, *_inputs(spark, tables_dir), shared_path(spark, own_name("sales_job", tables_dir)), inputs_key(spark, _input_files(tables_dir)))


# --- history, repairs, rollup and drivers ---------------------------------------------------

def _written(rows: DataFrame, name: str) -> DataFrame:
    """A copy of ``rows`` in a new folder, for results that are read several times or have to stay as computed."""
    rows.write.parquet(path := fresh_shared_path(rows.sparkSession, name))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def yoy_trend_history(spark, tables_dir):
    """The yearly trend as it stood at the end of every day on which a yearly extract landed."""
    return history.trend_history(*_inputs(spark, tables_dir), lambda rows: _written(rows, "history_lines"))


def header_repairs(spark, tables_dir):
    """How the headers of rejected workbooks may be meant, and what those would add."""
    return H.header_repairs(*_inputs(spark, tables_dir))


def kpi_rollup(spark, tables_dir):
    """Store the rollup of the warehouse, and answer every grouping of its dimensions from it."""
    rows, path = warehouse(spark, tables_dir), shared_path(spark, own_name("kpi_rollup", tables_dir))
    stored = rollup.order_rollup(rows, _written(rollup.numbered_orders(rows), "order_numbers"))
    replace_partitions(stored, path, "Year")
    return rollup.all_groupings(read_version(spark, path, stored.schema))


def publish_lookup_table(spark, tables_dir):
    """Publish the warehouse for lookups by single values, and report how many files those open."""
    return write_lookup_table(load_warehouse(spark, tables_dir), shared_path(spark, own_name("lookup_table", tables_dir)))


def similar_customers(spark, tables_dir):
    """Customers whose names one typing error parts."""
    return customers.similar_customers(_written(customer_directory(spark, tables_dir), "customers"))


def growth_drivers(spark, tables_dir):
    """What came from units, prices and the range of products in each category's yearly change."""
    return drivers.growth_drivers(master(spark, tables_dir))


def products_bought_together(spark, tables_dir):
    """Pairs of products that are ordered together."""
    return drivers.products_bought_together(master(spark, tables_dir))
