"""Trend history, rollup, ranks, header repairs and name similarity, each against a plainer way to the same answer."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import HEADER, lines_of, manifest, master_frame
from ledgerline.operators import customers, drivers, history, rollup, trends
from ledgerline.operators.ranking import ranks_within
from ledgerline.plans import jobs
from ledgerline.plans.master import clean_sales
from ledgerline.sources.deliveries import accepted_workbooks
from ledgerline.sources.header_repairs import header_repairs

def test_history_equals_trends_of_what_had_landed(spark, small):
    d = manifest(spark, [
        (1, "a", "sales_2018.xlsx", 0, 1, HEADER), (2, "b", "sales_2018.xlsx", 0, 23, HEADER), (3, "a", "sales_2019.xlsx", 5, 1, HEADER),
        (4, "a", "sales_2018.xlsx", 9, 1, HEADER), (5, "a", "sales_2018.xlsx", 9, 2, HEADER),  # replaced on the day it landed
        (6, "b", "sales_2018.xlsx", 12, 1, HEADER[1:]),  # takes the place of an accepted one and is rejected itself
        (7, "a", "sales_2017.xlsx", 20, 1, HEADER), (8, "c", "notes.xlsx", 25, 1, HEADER)])
    lines = lines_of(spark, small, [1, 2, 3, 4, 5, 6, 7])
    got = history.trend_history(d, lines, lambda rows: rows.checkpoint()).collect()
    days = sorted({r.Known_On for r in got})
    assert days == [dt.date(2020, 1, 1) + dt.timedelta(days=n) for n in (0, 5, 9, 12, 20)]
    for day in days:
        known = d.where(F.col("landed_at") < F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)))
        want = [tuple(r) for r in trends.yoy_trend(clean_sales(known, lines)).collect()]
        assert sorted(tuple(r)[1:] for r in got if r.Known_On == day) == want


def test_latest_history_equals_trend(spark, small):
    rows = jobs.yoy_trend_history(spark, small).collect()
    last = max(r.Known_On for r in rows)
    assert sorted(tuple(r)[1:] for r in rows if r.Known_On == last) == [tuple(r) for r in jobs.yoy_trend(spark, small).collect()]


def test_rollup_answers_every_grouping_exactly(spark, small):
    rows = jobs.warehouse(spark, small).withColumn("Region", F.when(F.col("Year") > 2016, F.col("Region")))
    table = rows.select(*rollup.DIMENSIONS, "Order_ID", "Sales", "Profit").toPandas()
    table["Year"] = table["Year"].astype("int64")
    answered = {(r.Grouped_By, *(r[c] for c in rollup.DIMENSIONS)): (r.Lines, r.Total_Revenue, r.Total_Profit, r.Total_Orders)
                for r in rollup.all_groupings(rollup.order_rollup(rows, rollup.numbered_orders(rows).checkpoint())).collect()}
    n = 0
    for size in range(6):
        for own in combinations(rollup.DIMENSIONS, size):
            keys = ", ".join(own)
            sql = f"SELECT {keys}{',' * bool(own)} count(*), sum(Sales::DECIMAL(22, 2)), sum(Profit::DECIMAL(22, 2)), count(DISTINCT Order_ID) FROM table {'GROUP BY ' + keys if own else ''}"
            for row in duckdb.query_df(table, "table", sql.replace("FROM table", 'FROM "table"')).fetchall():
                place = dict(zip(own, row))
                assert answered[(",".join(own), *(place.get(c) for c in rollup.DIMENSIONS))] == row[size:]
                n += 1
    assert n == len(answered) > 1000
    empty = rows.limit(0)
    assert rollup.all_groupings(rollup.order_rollup(empty, rollup.numbered_orders(empty))).count() == 0


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_ranks_equal_windows(spark, ranges):
    rng = random.Random(4)
    rows = [(rng.choice(["one", "one", "one", "two", None]), rng.choice([None, 5, 5, 5, 5, *range(30)]), f"p{i}" if i else None) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v int, t string").withColumn("v", F.col("v").cast("decimal(10,2)"))
    w = Window.partitionBy("g").orderBy(F.desc_nulls_last("v"))
    want = df.select("*", F.rank().over(w).alias("rank"), F.dense_rank().over(w).alias("dense_rank"),
                     F.row_number().over(w.orderBy(F.desc_nulls_last("v"), F.asc_nulls_first("t"))).alias("row_number"))
    assert sorted(map(tuple, ranks_within(df, "g", "v", "t", ranges).collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert ranks_within(df.limit(0), "g", "v", "t", ranges).count() == 0


def test_header_repairs_propose_only_what_is_clear(spark, small):
    drifted = ["OrderID", "QTY", *[c for c in HEADER if c not in ("Order_ID", "Quantity")]]
    unclear = ["Order", *[c for c in HEADER if c not in ("Order_ID", "Order_Date")]]  # may stand for either
    doubled = ["QTY", "Qnty", *[c for c in HEADER if c != "Quantity"]]
    d = manifest(spark, [(1, "a", "sales_2018.xlsx", 0, 1, drifted), (2, "b", "sales_2018.xlsx", 0, 2, unclear), (3, "c", "sales_2018.xlsx", 0, 3, doubled),
                         (4, "d", "sales_2018.xlsx", 0, 4, HEADER), (5, "e", "sales_2018.xlsx", 0, 5, [*HEADER[1:], "%", "orderid"])])
    lines = lines_of(spark, small, [1, 2, 3, 4, 5])
    found = {r.delivery_id: r for r in header_repairs(d, lines).collect()}
    assert found.keys() == {1, 2, 3, 5}
    assert found[1].Repairs == ["OrderID -> Order_ID", "QTY -> Quantity"] and found[5].Repairs == ["orderid -> Order_ID"]
    assert found[2].Repairs == found[3].Repairs == [] and found[2].Clean_Lines == 0
    assert found[2].Still_Missing == ["Order_ID", "Order_Date"] and found[3].Still_Missing == ["Quantity"]
    fixed = clean_sales(manifest(spark, [(1, "a", "sales_2018.xlsx", 0, 1, HEADER)]), lines).agg(F.count("*"), F.sum("Sales")).first()
    assert (found[1].Clean_Lines, found[1].Revenue) == tuple(fixed) and found[1].Clean_Lines > 0
    assert accepted_workbooks(d).count() == 1


def one_error_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) == 1:
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    differ = [i for i in range(len(a)) if a[i] != b[i]] if len(a) == len(b) else []
    return len(differ) == 1 or len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]


def test_similar_names_equal_comparison_of_all(spark):
    rng = random.Random(9)
    names = {"".join(rng.choices("abé😀", k=rng.randint(1, 5))) for _ in range(250)} | {"x" * 300, "x" * 301, "x" * 299 + "y"}
    want = {(a, b) for a, b in combinations(sorted(names), 2) if one_error_apart(a, b)}
    got = [tuple(sorted(r)) for r in customers.similar_names(spark.createDataFrame([(n,) for n in [*names, *names, None]], "name string")).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 300


def test_similar_customers_names_and_orders(spark):
    m = master_frame(spark, [{"Customer_Name": n, "Order_ID": f"o{i}"} for i, n in enumerate(["Ana Lopez", "ANA LÓPEZ", "Anna Lopez", "Bo", "Ana Lpoez", None])])
    pairs = {tuple(r) for r in customers.similar_customers(customers.customer_directory(m)).collect()}
    assert pairs == {("ANA LÓPEZ", "Anna Lopez", 2, 1), ("ANA LÓPEZ", "Ana Lpoez", 2, 1)}


def test_growth_drivers(spark):
    sale = lambda year, product, units, sales: {"Year": year, "Product_Name": product, "Quantity": units, "Sales": sales}
    m = master_frame(spark, [sale(2018, "p", 10, "100"), sale(2020, "p", 12, "150"), sale(2018, "gone", 1, "7"), sale(2020, "new", 1, "9"),
                             sale(2018, "back", 3, "30"), sale(2020, "back", -1, "-5"), {"Year": 2018, "Category": None, "Sales": "4"}])
    rows = {(r.Year, r.Category): tuple(map(float, r[2:])) for r in drivers.growth_drivers(m).collect()}
    assert rows == {(2020, "Technology"): (17, 20, 30, -33), (2020, None): (-4, 0, 0, -4)}


def test_products_bought_together(spark, small):
    baskets = {}
    for r in jobs.master(spark, small).select("Order_ID", "Product_Name").dropna().collect():
        baskets.setdefault(r.Order_ID, set()).add(r.Product_Name)
    each = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    rows = drivers.products_bought_together(jobs.master(spark, small)).collect()
    assert {(r.Product_A, r.Product_B): (r.Orders_Together, r.Orders_A, r.Orders_B) for r in rows} == {(a, b): (n, each[a], each[b]) for (a, b), n in pairs.items()}
    assert all(r.Lift == pytest.approx(r.Orders_Together * len(baskets) / (r.Orders_A * r.Orders_B)) for r in rows)


def test_yearly_avg_discount(spark, small):
    discounts = {}
    for r in jobs.master(spark, small).select("Year", "Discount").collect():
        discounts.setdefault(r.Year, []).append(r.Discount)
    rows = jobs.yearly_avg_discount(spark, small).collect()
    column = next(c for c in rows[0].asDict() if "Discount" in c)
    assert {r.Year: float(r[column]) for r in rows} == pytest.approx({y: float(sum(v) / len(v)) for y, v in discounts.items()}, abs=0.0051)
