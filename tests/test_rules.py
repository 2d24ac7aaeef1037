"""Edge cases of the cleaning and reporting rules on hand-built frames."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import master_frame
from ledgerline.functions.dates import parse_date_text
from ledgerline.functions.text import missing_token_to_null, title_case_text
from ledgerline.operators import analyses, cleaning, profiling, trends
from ledgerline.sources.deliveries import header_name


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case_matches_python(spark):
    values = ["1-URGENT", "o'neil", "\teast", "NAN", " office supplies ", "West\xa0", "ABC def-GHI",
              "x1y", "second  class", "　home office ", "", None]
    got = _one_col(spark, values, title_case_text)
    assert got == [None if v is None else v.strip().title() for v in values]


def test_missing_tokens(spark):
    values = ["", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "none", " NA", "x", None]
    got = _one_col(spark, values, missing_token_to_null)
    assert got == [None] * 9 + ["none", " NA", "x", None]


def test_header_names(spark):
    raw = [" order id ", "SUB_CATEGORY", "OrderID", "QTY", "Customer Name", " Order_Id", "ship mode"]
    got = _one_col(spark, raw, header_name)
    assert got == ["Order_ID", "Sub_Category", "Orderid", "Qty", "Customer_Name", "Order_ID", "Ship_Mode"]


def test_date_forms(spark):
    values = ["2020-03-15", "03/15/2020", "March 15, 2020", "2020-3-5", " 2013-07-06 00:00:00",
              "2020-02-30", "junk", "43539", "13/05/2020", "", "20190-01-01", "TBD", None]
    got = _one_col(spark, values, parse_date_text)
    d = dt.date(2020, 3, 15)
    assert got == [d, d, d, dt.date(2020, 3, 5), dt.date(2013, 7, 6)] + [None] * 8


def _lines(spark, rows):
    schema = ("folder string, Year int, Order_ID string, Region string, Shipping_Cost decimal(10,2), "
              "Sales decimal(12,2)")
    return spark.createDataFrame(rows, schema).withColumn("Discount", F.lit(None).cast("decimal(5,2)"))


def test_full_dates_are_read_like_all_others(spark):
    full = ["2020-02-29", "2021-02-29", "2020-13-01", "1582-10-10", "1000-01-01", "2020-02-29 23:59:59", "2020-04-31 00:00:00"]
    loose = [re.sub("^", " ", text) for text in full]  # a blank in front leads past the short way
    assert _one_col(spark, full, parse_date_text) == _one_col(spark, loose, parse_date_text)
    assert _one_col(spark, ["2020-02-29 24:00:00", "2020-02-29\n"], parse_date_text) == [None, dt.date(2020, 2, 29)]


def test_values_in_title_case_lose_only_blanks(spark):
    values = ["Office Supplies", "Office Supplies\n", "A B", "Office  Supplies", "East "]
    assert _one_col(spark, values, title_case_text) == [v.strip().title() for v in values]


def test_median_and_mode_per_workbook(spark):
    rows = [("a", 2020, f"o{i}", r, Decimal(c) if c else None, Decimal("1")) for i, (r, c) in enumerate([
        ("West", "5"), ("East", "8"), ("West", "10"), ("East", "12"), (None, "15"), (None, "400"), (None, None)])]
    rows += [("b", 2020, "x", None, Decimal("1.01"), Decimal("1")), ("b", 2020, "y", None, Decimal("1.02"), Decimal("1")),
             ("b", 2020, "z", None, None, Decimal("1"))]
    df = _lines(spark, rows)
    out = cleaning.apply_imputation(df, cleaning.workbook_statistics(df))
    got = {(r.folder, r.Order_ID): (r.Region, r.Shipping_Cost) for r in out.collect()}
    assert got[("a", "o6")] == ("East", Decimal("11.000"))
    assert got[("b", "z")] == (None, Decimal("1.015"))


def test_duplicates_then_valid_sales(spark):
    rows = [("a", 2020, "o1", "East", Decimal("1"), Decimal("5"))] * 3 + [
        ("a", 2020, "o2", "East", Decimal("1"), Decimal("0")), ("a", 2020, "o3", "East", Decimal("1"), None),
        ("a", 2020, "o4", "East", Decimal("1"), Decimal("-5")), ("b", 2020, "o1", "East", Decimal("1"), Decimal("5"))]
    out = cleaning.filter_valid_sales(cleaning.drop_duplicate_lines(_lines(spark, rows)))
    assert sorted((r.folder, r.Order_ID) for r in out.collect()) == [("a", "o1"), ("a", "o4"), ("b", "o1")]


def test_mismatch_band_margin(spark):
    df = spark.createDataFrame(
        [(1, Decimal("101.00"), Decimal("0.00"), Decimal("100.00"), Decimal("1.00")),
         (1, Decimal("101.01"), Decimal("0.00"), Decimal("100.00"), Decimal("1.00")),
         (None, Decimal("1.00"), Decimal("0.00"), Decimal("100.00"), None)],
        "Quantity int, Unit_Price decimal(10,2), Discount decimal(5,2), Sales decimal(12,2), Profit decimal(12,2)")
    got = cleaning.derive_profit_margin(cleaning.flag_sales_mismatch(df)).collect()
    assert [r.Sales_Mismatch for r in got] == [False, True, False]
    assert [r.Profit_Margin_Pct for r in got] == [Decimal("1.00"), Decimal("1.00"), None]
    bands = _one_col(spark, [Decimal(v) for v in ["-5", "500", "500.01", "2000", "2000.01"]] + [None],
                     cleaning.revenue_band, "decimal(12,2)")
    assert bands == ["Low", "Low", "Medium", "Medium", "High", None]


def test_order_value_differs_between_kpis_and_sql(spark):
    m = master_frame(spark, [{"Sales": "100"}, {"Sales": "300"}])
    assert trends.yearly_kpis(m).first().Avg_Order_Value == Decimal("400.00")
    assert analyses.segment_summary(m).first().Avg_Order_Value == Decimal("200.00")


def test_growth_gaps_and_profit_base(spark):
    m = master_frame(spark, [{"Year": 2018, "Sales": "100", "Profit": "-100"},
                             {"Year": 2020, "Sales": "150", "Profit": "-50"}])
    rev = {r.Year: r.YoY_Revenue_Growth_Pct for r in trends.yoy_revenue_growth(m).collect()}
    assert rev == {2018: None, 2020: Decimal("50.00")}
    prof = {r.Year: r.YoY_Profit_Growth_Pct for r in trends.yoy_profit_growth(m).collect()}
    assert prof == {2018: None, 2020: Decimal("50.00")}
    change = {r.Year: r.Change for r in trends.calendar_year_change(m).collect()}
    assert change == {2018: None, 2020: None}
    zero = master_frame(spark, [{"Year": 2018, "Profit": "0"}, {"Year": 2019, "Profit": "10"}])
    assert [r.YoY_Profit_Growth_Pct for r in trends.yoy_profit_growth(zero).orderBy("Year").collect()] == [None, None]


def test_year_classification_rounding(spark):
    # Growth of 4.994 %, 4.995 % (rounds to 5.00) and -5 % between consecutive years.
    m = master_frame(spark, [{"Year": 2016, "Sales": "100000"}, {"Year": 2017, "Sales": "104994"},
                             {"Year": 2018, "Sales": "110238.46"}, {"Year": 2019, "Sales": "104726.54"}])
    got = [(r.Growth_Pct, r.Year_Classification) for r in analyses.year_classification(m).collect()]
    assert got == [(None, "Baseline"), (Decimal("4.99"), "Stable"), (Decimal("5.00"), "Growth"),
                   (Decimal("-5.00"), "Decline")]


def test_rank_tie_policies(spark):
    m = master_frame(spark, [{"Product_Name": "a", "Sales": "100"}, {"Product_Name": "b", "Sales": "100"},
                             {"Product_Name": "c", "Sales": "80"}])
    got = [(r.Product_Name, r.Revenue_Rank_In_Category, r.Dense_Rank, r.Row_Num)
           for r in analyses.product_rank_variants(m).collect()]
    assert got == [("a", 1, 1, 1), ("b", 1, 1, 2), ("c", 3, 2, 3)]


def test_loss_making_products_uses_rounded_margin(spark):
    m = master_frame(spark, [{"Product_Name": "p", "Sales": "1000", "Profit": "-0.04"},
                             {"Product_Name": "q", "Sales": "1000", "Profit": "-0.05"}])
    assert [r.Product_Name for r in analyses.loss_making_products(m).collect()] == ["q"]


def test_clamp_versus_filter(spark):
    m = master_frame(spark, [{"Profit_Margin_Pct": "-250"}, {"Profit_Margin_Pct": "10"},
                             {"Profit_Margin_Pct": None}])
    s = profiling.clipped_margin_stats(m).first()
    assert s.Mean == pytest.approx(-45.0) and s.Median == pytest.approx(-45.0)
    box = profiling.margin_box_stats(m).first()
    assert (box.Q1, box.Median, box.Q3, box.Outliers) == (10.0, 10.0, 10.0, 0)


def test_histogram_keeps_max_and_empty_bins(spark):
    m = master_frame(spark, [{"Profit_Margin_Pct": v} for v in ["0", "1", "50", "50"]])
    h = profiling.margin_histogram(m).orderBy("Bin").collect()
    assert len(h) == 50 and sum(r.Count for r in h) == 4
    assert h[-1].Count == 2 and h[0].Count == 1 and h[1].Count == 1 and h[-1].Hi == pytest.approx(50.0)
    single = profiling.margin_histogram(master_frame(spark, [{"Profit_Margin_Pct": "7"}])).collect()
    assert sum(r.Count for r in single) == 1 and min(r.Lo for r in single) == pytest.approx(6.5)


def test_correlation_constant_and_pairwise_nulls(spark):
    m = master_frame(spark, [{"Sales": "1", "Profit": "2", "Discount": "0.1", "Quantity": 1},
                             {"Sales": "2", "Profit": "4", "Discount": "0.1", "Quantity": 2},
                             {"Sales": "3", "Profit": None, "Discount": "0.1", "Quantity": 3}])
    got = {(r.Col_A, r.Col_B): r.Corr for r in profiling.correlation_matrix(m).collect()}
    assert len(got) == 21
    assert got[("Profit", "Sales")] == pytest.approx(1.0)
    assert got[("Discount", "Sales")] is None
    assert got[("Quantity", "Sales")] == pytest.approx(1.0)


def test_best_worst_year_ties(spark):
    m = master_frame(spark, [{"Year": y, "Sales": s} for y, s in [(2018, "5"), (2019, "9"), (2020, "9"), (2021, "5")]])
    r = analyses.best_worst_year(m).first()
    assert (r.Best_Year, r.Worst_Year) == (2019, 2021)
    empty = master_frame(spark, []).where("false")
    assert analyses.best_worst_year(empty).count() == 0


def test_business_insights_one_row(spark):
    m = master_frame(spark, [{"Year": 2020, "Sales": "100", "Profit": "-1", "Discount": "0.30",
                              "Profit_Margin_Pct": "-1"},
                             {"Year": 2021, "Sales": "300", "Profit": "30", "Region": "West", "Profit_Margin_Pct": "10"}])
    r = profiling.business_insights(m).first()
    assert (r.Best_Year, r.Worst_Year, r.Top_Region) == (2021, 2020, "West")
    assert r.Loss_Pct == pytest.approx(50.0) and r.High_Discount_Margin_Pct == pytest.approx(-1.0)
    assert r.Overall_Margin_Pct == pytest.approx(100 * 29 / 400)
