"""Profiling, sampling, sketches and forecasts against plain-Python computations on the small master."""

import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import approx, cleaning, forecast, profiling
from ledgerline.plans import jobs
from ledgerline.schema import MASTER_COLUMNS, NUMERIC_PROFILE_COLUMNS


@pytest.fixture(scope="module")
def master(spark, small):
    m = jobs.clean_sales(spark, small)
    return m, [r.asDict() for r in m.collect()]


def _interp(vals, q):
    v = sorted(vals)
    pos = q * (len(v) - 1)
    lo = math.floor(pos)
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def test_describe_numeric(master):
    m, rows = master
    got = {r.Column: r for r in profiling.describe_numeric(m).collect()}
    for c in NUMERIC_PROFILE_COLUMNS:
        vals = [float(r[c]) for r in rows if r[c] is not None]
        g = got[c]
        assert g["count"] == len(vals)
        assert g.mean == pytest.approx(statistics.fmean(vals))
        assert g["std"] == pytest.approx(statistics.stdev(vals))
        assert (g["min"], g["max"]) == (min(vals), max(vals))
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert g[name] == pytest.approx(_interp(vals, q))


def test_missing_value_summary(spark):
    m = spark.createDataFrame([(1, None, "a"), (2, None, None), (3, 5, None), (4, 6, None)], "a int, b int, c string")
    got = [(r.Column, r.Missing_Count, float(r.Missing_Pct)) for r in profiling.missing_value_summary(m).collect()]
    assert got == [("c", 3, 75.0), ("b", 2, 50.0)]


def test_preview_rows(master):
    m, rows = master
    key = lambda r: tuple((r[c] is None, r[c]) for c in ["Year", "Order_Date"] + [c for c in MASTER_COLUMNS if c not in ("Year", "Order_Date")])
    ordered = sorted(rows, key=key)
    got = profiling.preview_rows(m).collect()
    head = [tuple(r[c] for c in MASTER_COLUMNS) for r in sorted((r for r in got if r.Part == "head"), key=lambda r: r.Position)]
    tail = [tuple(r[c] for c in MASTER_COLUMNS) for r in sorted((r for r in got if r.Part == "tail"), key=lambda r: r.Position)]
    assert head == [tuple(r[c] for c in MASTER_COLUMNS) for r in ordered[:10]]
    assert tail == [tuple(r[c] for c in MASTER_COLUMNS) for r in ordered[-5:]]


def test_sample_is_exact_size_and_stable(master):
    m, rows = master
    a = profiling.discount_margin_sample(m, n=100)
    b = profiling.discount_margin_sample(m.repartition(7), n=100)
    assert a.count() == 100 and a.exceptAll(b).count() == 0
    assert profiling.discount_margin_sample(m, n=10 ** 6).count() == len(rows)
    clamped = m.select("Category", "Discount", profiling.clamped(F.col("Profit_Margin_Pct")).cast("decimal(18,2)").alias("Margin"))
    assert a.exceptAll(clamped).count() == 0


def test_approx_quantiles_rank_error(master):
    m, rows = master
    for r in approx.approx_shipping_quantiles(m).collect():
        vals = sorted(float(x[r.Column]) for x in rows if x["Year"] == r.Year and x[r.Column] is not None)
        n = len(vals)
        assert r.P25 <= r.P50 <= r.P75
        for q, v in [(0.25, r.P25), (0.5, r.P50), (0.75, r.P75)]:
            assert v in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - q * n) <= max(1, 0.01 * n) for k in ranks)


def test_value_counts_sum_to_non_null(master):
    m, rows = master
    got = profiling.value_counts(m).groupBy("Column").agg(F.sum("Count").alias("n")).collect()
    for r in got:
        assert r.n == sum(1 for x in rows if x[r.Column] is not None)


def test_forecast_is_least_squares_trend(master):
    m, rows = master
    years = sorted({r["Year"] for r in rows})
    rev = [float(sum(r["Sales"] for r in rows if r["Year"] == y)) for y in years]
    slope, icpt = np.polyfit(years, rev, 1)
    out = forecast.revenue_forecast(m).collect()
    assert [r.Year for r in out] == years + [years[-1] + i for i in (1, 2, 3)]
    assert out[-1].Forecast == pytest.approx(icpt + slope * out[-1].Year, rel=1e-6)
    assert all(r.Is_Forecast == (r.Year > years[-1]) for r in out)


def test_line_anomalies_far_from_group_median(spark):
    from helpers import master_frame
    m = master_frame(spark, [{"Order_ID": f"o{i}", "Sales": str(100 + i % 5)} for i in range(40)] +
                     [{"Order_ID": "big", "Sales": "5000"}])
    got = [r.Order_ID for r in forecast.sales_anomaly_detection(m).collect()]
    assert got == ["big"]
