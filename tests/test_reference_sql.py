"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from ledgerline.plans import jobs
from ledgerline.plans import reference_sql as R
from ledgerline.sources.deliveries import QUARANTINED_DELIVERIES_SQL, SELECTED_WORKBOOKS_SQL

CASES = [(jobs.select_workbooks, SELECTED_WORKBOOKS_SQL), (jobs.quarantine_workbooks, QUARANTINED_DELIVERIES_SQL)] + [
    (getattr(jobs, n[:-4].lower()), getattr(R, n)) for n in sorted(dir(R)) if n.endswith("_SQL") and n != "CLEANING_STAGES_SQL"]


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted((tuple(_plain(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    for t in ["deliveries", "extract_rows", "consolidated_sales", "csv_exports"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small, t)}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, duck, job, sql):
    assert _rows(job(spark, small).collect()) == _rows(duck.execute(sql).fetchall())
