"""Customers, retention, restatements, defect outliers and the star schema on hand-built frames with made-up names."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import master_frame
from ledgerline.operators import audits, customers
from ledgerline.operators.quantiles import exact_quantiles
from ledgerline.sinks.star_schema import publish_star_schema
from ledgerline.sinks.warehouse import load_warehouse_rows

LINES = [
    {"Customer_Name": "José Ruiz", "Order_ID": "a", "Year": 2019, "Order_Date": None},
    {"Customer_Name": "JOSE RUIZ ", "Order_ID": "a", "Year": 2020, "Order_Date": dt.date(2020, 3, 1)},
    {"Customer_Name": "José Ruiz", "Order_ID": "b", "Year": 2020, "Order_Date": dt.date(2020, 1, 30)},
    {"Customer_Name": "José Ruiz", "Order_ID": None, "Year": 2022, "Sales": None, "Profit": None},
    {"Customer_Name": "Ann", "Year": 2020, "Product_Name": None}, {"Customer_Name": "  ", "Year": 2020}, {"Customer_Name": None, "Year": 2019},
]


def test_spellings_are_one_customer(spark):
    got = {r.Customer_Name: r for r in customers.customer_directory(master_frame(spark, LINES)).collect()}
    assert set(got) == {"José Ruiz", "Ann"}
    r = got["José Ruiz"]
    assert r.Spellings == sorted(["José Ruiz", "JOSE RUIZ ", "José Ruiz"])
    assert (r.First_Order, r.Last_Order, r.Total_Orders) == (dt.date(2020, 1, 1), dt.date(2020, 3, 1), 2)
    assert (r.Total_Revenue, r.Total_Profit) == (Decimal("300.00"), Decimal("30.00"))


def test_retention(spark):
    got = {r.Year: tuple(r)[2:] for r in customers.customer_retention(master_frame(spark, LINES)).collect()}
    assert got == {2019: (1, 1, 1, Decimal("100.00")), 2020: (2, 1, None, None), 2022: (1, 0, None, None)}


def test_restatement_compares_lines_as_often_as_they_occur(spark):
    day = lambda d: dt.datetime(2020, 1, d)
    books = spark.createDataFrame([(1, "f", "sales_2020.xlsx", day(2)), (2, "f", "sales_2020.xlsx", day(1)), (3, "f", "sales_2020.xlsx", day(2)),
                                   (4, "f", "other.xlsx", day(1)), (5, "f", "other.xlsx", day(2))], "delivery_id long, folder string, file_name string, landed_at timestamp")
    nan = float("nan")
    lines = spark.createDataFrame([(2, "x", 1.005), (2, "x", 1.005), (2, "y", nan), (2, None, 2.0),
                                   (1, "x", 1.005), (1, "y", nan), (1, None, 2.0), (1, "X", 5.0), (4, "x", 1.0), (5, "x", 1.0)], "delivery_id long, Order_ID string, Sales double")
    got = sorted(tuple(r) for r in audits.restatement_changes(books, lines).collect())
    assert got == [(1, 2, "f", 2020, 3, 1, 1, Decimal("4.02"), Decimal("8.01")), (3, 1, "f", 2020, 0, 4, 0, Decimal("8.01"), Decimal("0.00"))]


def test_unusual_workbooks(spark):
    rows = [(f"b{i}", 2020, 100, i % 3, 0, 0, 0, 0, 0) for i in range(20)] + [("bad", 2020, 100, 60, 0, 0, 0, 0, 0), ("none", 2020, 0, 0, 0, 0, 0, 0, 0)]
    log = spark.createDataFrame(rows, ", ".join(["folder string", "Year int", "Raw_Rows long", *(f"{d} long" for d in audits.DEFECTS)]))
    got = audits.quality_log_anomalies(log).collect()
    assert [(r.folder, r.Measure, r.Count, r.Share) for r in got] == [("bad", "Missing_Discount", 60, 0.6)]


def test_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(3)
    values = {"a": np.round(rng.normal(size=501), 1), "b": rng.normal(size=50), "c": np.ones(1)}
    df = spark.createDataFrame([(k, float(x)) for k, v in values.items() for x in v] + [("a", None)], "k string, v double")
    got = {r.k: r.q for r in exact_quantiles(df, "k", "v", [0.1, 0.5, 1.0]).collect()}
    for k, v in values.items():
        assert got[k] == pytest.approx(list(np.quantile(v, [0.1, 0.5, 1.0])))


def test_star_schema_joins_back(spark, tmp_path):
    lines = load_warehouse_rows(master_frame(spark, [r | {"Sales": r.get("Sales") or "1", "Order_ID": "o"} for r in LINES] + [LINES[4]])).checkpoint()
    for _ in range(2):
        counts = {r.table_name: r.rows for r in publish_star_schema(lines, str(tmp_path)).collect()}
        assert counts == {"fact_sales": 8, "dim_customer": 2, "dim_product": 2, "dim_date": 61}
    table = lambda name: spark.read.parquet(str(tmp_path / name))
    back = table("fact_sales").join(table("dim_customer"), "customer_id", "left").join(table("dim_product"), "product_id").join(table("dim_date"), "date_id", "left")
    got = sorted((r.id, r.Customer_Name, r.Product_Name, r.date) for r in back.collect())
    name = lambda n: LINES[0]["Customer_Name"] if n and "R" in n else n if n and n.strip() else None
    assert got == sorted((r.id, name(r.Customer_Name), r.Product_Name, r.Order_Date) for r in lines.collect())
