"""The stored master is built once for each state of the input files."""

import os

from pyspark.sql import types as T

from ledgerline.plans.store import materialized, snapshot_digest


def test_replaced_file_of_equal_size_and_older_time_is_noticed(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_bytes(b"12345")
    before = snapshot_digest(spark, [str(tmp_path)])
    assert snapshot_digest(spark, [str(tmp_path)]) == before
    (tmp_path / "a").write_bytes(b"54321")
    os.utime(tmp_path / "a", (500, 500))
    assert snapshot_digest(spark, [str(tmp_path)]) != before


def test_table_is_built_once(spark, tmp_path):
    (tmp_path / "input").write_bytes(b"1")
    schema = T.StructType([T.StructField("Sales", T.LongType()), T.StructField("Year", T.IntegerType())])
    built = []

    def build():
        built.append(True)
        return spark.createDataFrame([(5, 2020)], schema)

    for _ in range(2):
        assert materialized(spark, "numbers", [str(tmp_path)], build, schema).collect() == [(5, 2020)]
    assert len(built) == 1
