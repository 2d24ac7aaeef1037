"""The cleaning chain against a plain-Python statement of its rules, on the small tables."""

import collections
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from brute_force import clean
from ledgerline.plans import jobs
from ledgerline.schema import MASTER_COLUMNS


def _rows(path):
    return pq.read_table(path).to_pylist()


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(r[c]) for c in MASTER_COLUMNS) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    d = os.path.join(data_dir, request.param)
    if not os.path.isdir(d):
        d = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    deliveries = _rows(os.path.join(d, "deliveries.parquet"))
    lines = _rows(os.path.join(d, "extract_rows.parquet"))
    return d, clean(deliveries, lines)


def test_master_matches_rules(spark, tables):
    d, (expected, _) = tables
    got = [r.asDict() for r in jobs.clean_sales(spark, d).collect()]
    assert len(got) == len(expected)
    assert _bag(got) == _bag(expected)


def test_quality_log_matches_rules(spark, tables):
    d, (_, log) = tables
    got = {(r.folder, r.Year): r.asDict() for r in jobs.quality_log(spark, d).collect()}
    assert set(got) == set(log)
    for k, counters in log.items():
        for name in ["Raw_Rows", "Missing_Discount", "Missing_ShipCost", "Missing_Region",
                     "Duplicates_Removed", "Zero_Null_Sales", "Sales_Mismatches", "Clean_Rows"]:
            assert got[k][name] == counters[name], (k, name)
        g = got[k]
        assert g["Raw_Rows"] == g["Duplicates_Removed"] + g["Zero_Null_Sales"] + g["Clean_Rows"]


def test_master_survives_repartitioning(spark, small):
    a = jobs.clean_sales(spark, small)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.clean_sales(spark, small)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
