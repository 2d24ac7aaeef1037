"""Values at the edge: long fields, exact rounding, odd names, groups without spread or category."""

from decimal import Decimal

import pytest
from helpers import master_frame
from pyspark.sql import functions as F

from ledgerline.functions.numeric import pct_of
from ledgerline.operators import profiling
from ledgerline.operators.forecast import line_anomalies, year_anomalies
from ledgerline.sources.csv_exports import well_formed
from ledgerline.sources.deliveries import is_yearly_name


def test_percentages_are_rounded_once(spark):
    rows = [("12344999.70", "100000000.00", "12.34"), ("-1.00", "3.00", "-33.33"), ("1.00", "-8.00", "-12.50"), ("0.00", "5.00", "0.00"), ("1.00", "0.00", None), ("0.00005", "1.00", "0.01")]
    df = spark.createDataFrame([tuple(Decimal(x) if x else None for x in r) for r in rows], "n decimal(20,5), d decimal(20,2), want decimal(10,2)")
    assert [r[0] for r in df.select(pct_of(F.col("n"), F.col("d"))).collect()] == [Decimal(w) if w else None for _, _, w in rows]


def test_very_long_quoted_field_matches(spark):
    field = '"' + 'a""b,' * 20_000 + '"'
    lines = spark.createDataFrame([(field + "," * 18,), (field + "," * 17,), (field[:-1] + "," * 18,)], "x string")
    assert [r[0] for r in lines.select(well_formed(F.col("x"))).collect()] == [True, False, False]


def test_name_with_line_break_is_no_workbook(spark):
    names = spark.createDataFrame([("sales_2019.xlsx",), ("sales_2019.xlsx\n",)], "n string")
    assert [r[0] for r in names.select(is_yearly_name(F.col("n"))).collect()] == [True, False]


@pytest.mark.parametrize("category", ["Technology", None])
def test_outlier_among_equal_sales_is_found(spark, category):
    rows = [{"Order_ID": f"o{i}", "Category": category, "Sales": "100.00"} for i in range(60)] + [{"Order_ID": "far", "Category": category, "Sales": "500000.00"}]
    assert [r.Order_ID for r in line_anomalies(master_frame(spark, rows)).collect()] == ["far"]


def test_losses_and_discounts(spark):
    m = master_frame(spark, [{"Sales": "1", "Profit": "-1", "Discount": "0.30", "Profit_Margin_Pct": "-100"}, {"Sales": "2", "Profit": "1", "Discount": "0.29"},
                             {"Sales": "3", "Profit": None, "Discount": "0.40", "Profit_Margin_Pct": "20"}, {"Sales": "4", "Profit": "5"}])
    assert profiling.loss_order_share(m).first()[0] == 25.0
    assert profiling.high_discount_margin(m).first()[0] == -40.0
    found = profiling.correlations_with_sales(m).collect()
    assert [tuple(r) for r in found[:2]] == [("Profit", 1.0), ("Sales", 1.0)] and found[-1].Corr is None
