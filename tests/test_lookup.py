"""The lookup table: complete answers from part of the files."""

from pyspark.sql import functions as F

from ledgerline.plans import jobs
from ledgerline.sinks import lookup


def test_lookups_are_complete_and_skip_files(spark, small, tmp_path):
    rows = jobs.load_warehouse(spark, small).withColumn("Region", F.when(F.col("id") % 7 > 0, F.col("Region")))
    folder = str(tmp_path / "lookup")
    lookup.publish_lookup_table(rows.limit(3), folder)
    costs = {r.Column_Name: r for r in lookup.publish_lookup_table(rows, folder, file_rows=60).collect()}
    assert costs.keys() == set(lookup.LOOKUP_COLUMNS)
    for c, r in costs.items():
        assert r.Lookup_Values == rows.select(c).where(F.col(c).isNotNull()).distinct().count() > 1
        assert r.Files >= 64 and 1 <= r.Avg_Files_Read <= 0.6 * r.Files
    path, _ = lookup._newest(spark, folder)
    assert sorted(map(tuple, lookup._lines(spark, path).select(*rows.columns).collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
    for c in lookup.LOOKUP_COLUMNS:
        for value in (r[0] for r in rows.where(F.col(c).isNotNull()).select(F.min(c)).union(rows.select(F.max(c))).collect()):
            found = lookup.look_up(spark, folder, c, value)
            assert sorted(r.id for r in found.collect()) == sorted(r.id for r in rows.where(F.col(c) == F.lit(value)).select("id").collect())


def test_empty_table(spark, small, tmp_path):
    costs = lookup.publish_lookup_table(jobs.load_warehouse(spark, small).limit(0), str(tmp_path / "lookup")).collect()
    assert [(r.Lookup_Values, r.Files, r.Avg_Files_Read) for r in costs] == [(0, 0, None)] * 6


def test_ranges_follow_the_table(spark):
    assert lookup.ranges_of({"a": 1, "b": 2, "c": 100}, 64) == {"a": 1, "b": 2, "c": 32}
    assert lookup.ranges_of({"a": 1, "b": 3}, 64) == {"a": 1, "b": 2}
