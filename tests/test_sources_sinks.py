"""Manifest selection, quarantine, CSV round trips, warehouse loads and defect injection."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import master_frame
from ledgerline.operators import approx
from ledgerline.plans import jobs
from ledgerline.plans.master import clean_sales
from ledgerline.sinks import warehouse as W
from ledgerline.sources import csv_exports as CSV
from ledgerline.sources import deliveries as D

MANIFEST = "delivery_id long, folder string, file_name string, landed_at timestamp, header array<string>, file_bytes long"
FULL = ["Order_ID", "Order_Date", "Customer_Name", "Customer_Segment", "Region", "Country", "Category",
        "Sub_Category", "Product_Name", "Quantity", "Unit_Price", "Discount", "Sales", "Profit", "Shipping_Cost",
        "Ship_Mode"]


def _manifest(spark, rows):
    return spark.createDataFrame(
        [(i, f, n, dt.datetime(2020, 1, 1) + dt.timedelta(days=d), h, 1) for i, f, n, d, h in rows], MANIFEST)


def test_headers_are_normalised_once_per_workbook(spark):
    accepted = D.accepted_workbooks(_manifest(spark, [(1, "b1", "sales_2020.xlsx", 1, FULL), (2, "b2", "sales_2020.xlsx", 1, FULL[1:])]))
    assert [r.names for r in accepted.collect()] == [FULL]
    plan = accepted._jdf.queryExecution().optimizedPlan().toString()
    # The search for a required column looks at finished names; it doesn't make them for each column again.
    assert "array_contains(" in plan and "array_contains(transform(" not in plan


def test_selection_and_quarantine(spark):
    bad_header = ["OrderID"] + FULL[1:]
    m = _manifest(spark, [
        (1, "b1", "sales_2020.xlsx", 1, FULL), (2, "b1", "sales_2020.xlsx", 5, FULL), (3, "b1", "sales_2020.xlsx", 5, FULL),
        (4, "b1", "sales_q1.xlsx", 1, FULL), (5, "b1", "revenue_2020.xlsx", 1, FULL), (6, "b1", "Sales_2021.xlsx", 1, FULL),
        (7, "b1", "sales_2019_1.xlsx", 1, FULL), (8, "b2", "sales_2021.xlsx", 1, bad_header),
        (9, "b2", "sales_2020.xlsx.bak", 1, FULL)])
    sel = {r.delivery_id: r.Year for r in D.select_workbooks(m).collect()}
    assert sel == {3: 2020, 8: 2021}
    lines = spark.createDataFrame([(2,), (2,), (8,)], "delivery_id long")
    q = {r.delivery_id: (r.reason, r.missing, r.lines) for r in D.quarantine_workbooks(m, lines).collect()}
    assert q[1] == ("superseded", [], 0) and q[2] == ("superseded", [], 2)
    assert {q[i][0] for i in (4, 5, 6, 7, 9)} == {"name"}
    assert q[8] == ("header", ["Order_ID"], 1)
    assert 3 not in q


def test_no_yearly_workbook_fails(spark):
    m = _manifest(spark, [(1, "b1", "sales_draft.xlsx", 1, FULL)])
    with pytest.raises(D.NoWorkbookError):
        D.select_workbooks(m)


def test_every_delivery_read_or_quarantined(spark, small):
    read = jobs.select_workbooks(spark, small).join(
        jobs.ingest_extracts(spark, small).select("folder", "Year").distinct(), ["folder", "Year"], "left_semi")
    quarantined = jobs.quarantine_workbooks(spark, small)
    deliveries = spark.read.parquet(os.path.join(small, "deliveries.parquet"))
    accepted = D.accepted_workbooks(deliveries).select("delivery_id")
    assert accepted.join(quarantined, "delivery_id", "inner").count() == 0
    assert accepted.count() + quarantined.count() == deliveries.count()
    assert read.count() <= accepted.count()


def test_union_binds_by_header_name(spark):
    m = _manifest(spark, [(1, "b1", "sales_2020.xlsx", 1, list(reversed(FULL))),
                          (2, "b2", "sales_2020.xlsx", 1, ["QTY" if c == "Quantity" else c for c in FULL])])
    schema = "delivery_id long, " + ", ".join(
        f"{c} {'int' if c == 'Quantity' else 'double' if c in ('Unit_Price', 'Discount', 'Sales', 'Profit', 'Shipping_Cost') else 'string'}"
        for c in FULL)
    row = lambda i: (i, "o", "2020-01-01", "n", "s", "East", "US", "c", "sc", "p", 3, 1.0, 0.0, 3.0, 1.0, 2.0, "m")
    lines = spark.createDataFrame([row(1), row(2)], schema)
    from ledgerline.sources.extracts import union_extracts
    got = {r.folder: r for r in union_extracts(m, lines).collect()}
    assert got["b1"].Quantity == 3 and got["b1"].Region == "East"
    assert got["b2"].Quantity is None and got["b2"].Order_ID == "o"


def test_malformed_csv_lines_skipped(spark):
    # Made-up export lines, one deliberately cut short and one empty.
    header = ",".join(FULL + ["Year", "Profit_Margin_%", "Revenue_Band"])
    good = "O1,2020-01-02,Ann,Consumer,East,US,Technology,Phones,P,2,10.00,0.00,20.00,1.00,3.125,Same Day,2020,5.00,Low"
    quoted = 'O2,2020-01-02,"Doe, ""J""",Consumer,East,US,Technology,Phones,P,2,10.00,0.00,20.00,1.00,3.00,Same Day,2020,5.00,Low'
    exports = spark.createDataFrame(
        [("b.csv", 1, header), ("b.csv", 2, good), ("b.csv", 3, good[:40]), ("b.csv", 4, ""), ("b.csv", 5, quoted),
         ("a.csv", 1, header), ("a.csv", 2, good), ("a.csv", 3, good.replace("Ann", 'A"n"n')), ("c.csv", 1, header)], "export_name string, line_no long, line string")
    rows = {(r.export_name, r.line_no): r for r in CSV.read_master_csv(exports).collect()}
    assert set(rows) == {("b.csv", 2), ("b.csv", 5), ("a.csv", 2)}
    assert rows[("b.csv", 5)].Customer_Name == 'Doe, "J"' and rows[("b.csv", 2)].Shipping_Cost == Decimal("3.125")
    loaded = CSV.bulk_load_csv(exports).orderBy("id").collect()
    assert [r.id for r in loaded] == [1, 2, 3] and loaded[0].Order_ID == "O1"
    assert loaded[1].Shipping_Cost == Decimal("3.13")
    report = {r.export_name: (r.read_lines, r.malformed_lines, r.empty_lines) for r in CSV.csv_read_report(exports).collect()}
    assert report == {"b.csv": (2, 1, 1), "a.csv": (1, 1, 0), "c.csv": (0, 0, 0)}


def test_warehouse_ids_and_constraints(spark):
    m = master_frame(spark, [
        {"Year": 2021, "Order_Date": dt.date(2021, 1, 2)}, {"Year": 2020, "Order_Date": None},
        {"Year": 2020, "Order_Date": dt.date(2020, 5, 1)}, {"Year": 2020, "Order_Date": dt.date(2020, 5, 1)},
        {"Order_ID": None, "Customer_Name": "x" * 101}, {"Sales": "0.01", "Profit": "-150", "Profit_Margin_Pct": "-1500000"}, {"Shipping_Cost": "2.345", "Year": 2022}])
    rows = W.load_warehouse_rows(m).orderBy("id").collect()
    assert [r.id for r in rows] == [1, 2, 3, 4, 5]
    assert [(r.Year, r.Order_Date) for r in rows] == [
        (2020, dt.date(2020, 5, 1)), (2020, dt.date(2020, 5, 1)), (2020, None), (2021, dt.date(2021, 1, 2)), (2022, dt.date(2020, 1, 1))]
    assert rows[-1].Shipping_Cost == Decimal("2.35")
    assert sorted(r.Reasons for r in W.rejected_lines(m).collect()) == [["Order_ID missing", "Customer_Name too long"], ["Profit_Margin_Pct out of range"]]


def test_surrogate_ids_split_hot_dates(spark):
    m = master_frame(spark, [{"Order_ID": f"o{i}", "Sales": str(i + 1)} for i in range(50)])
    ids = [r.id for r in W.assign_surrogate_ids(W.warehouse_rows(m), bucket_rows=7).collect()]
    assert sorted(ids) == list(range(1, 51))


def test_approx_counts_within_bounds(spark, small):
    m = jobs.clean_sales(spark, small)
    exact = {r.Year: (r.o, r.c, r.n) for r in m.groupBy("Year").agg(
        F.count_distinct("Order_ID").alias("o"), F.count_distinct("Customer_Name").alias("c"), F.count("*").alias("n")).collect()}
    for r in approx.approx_distinct_counts_by_year(m).collect():
        o, c, n = exact[r.Year]
        for est, ex in ((r.Orders_Approx, o), (r.Customers_Approx, c)):
            assert est <= n
            assert est == ex if ex < 100 else abs(est - ex) <= 0.05 * ex


def test_clean_sales_equals_stacked_workbooks(spark, small):
    d = spark.read.parquet(os.path.join(small, "deliveries.parquet"))
    lines = spark.read.parquet(os.path.join(small, "extract_rows.parquet"))
    whole = clean_sales(d, lines)
    first = D.select_workbooks(d).limit(1).select("folder", "file_name")
    one = d.join(first, ["folder", "file_name"], "left_semi")
    rest = d.join(first, ["folder", "file_name"], "left_anti")
    stacked = clean_sales(one, lines).unionByName(clean_sales(rest, lines))
    assert whole.exceptAll(stacked).count() == 0 and stacked.exceptAll(whole).count() == 0
