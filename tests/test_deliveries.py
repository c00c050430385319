"""CSV trees whose files differ: column order, missing columns, types, damaged files."""

from __future__ import annotations

import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerowx.plans.deliveries import load_csv_tree, load_station_archive


def _write(path: str, data: str | bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data.encode() if isinstance(data, str) else data)


VALUES = {
    "whole": (["0", "-7", "9223372036854775807", None, ""], "bigint", 3),
    "mixed": (["1", "2.5", "-1.0E-5", "NaN", "-Infinity"], "double", 5),
    "code": (["007", "12", None, None, None], "string", 2),
    "too_long": (["9223372036854775808", None, None, None, None], "string", 1),
    "day": (["2019-02-28", "2020-02-29", None, None, None], "date", 2),
    "no_day": (["2019-02-29", "2020-02-29", None, None, None], "string", 2),
    "day_or_number": (["2019-02-28", "5", None, None, None], "string", 2),
    "spaced": (["1 ", "2", None, None, None], "string", 2),
    "broken": (["1\n", "2", None, None, None], "string", 2),
    "unfilled": ([None, "", None, None, None], "string", 0),
    "minus_zero": (["-0", "1", None, None, None], "double", 2),
}


def test_a_tree_is_stored_with_the_types_of_all_its_files(spark, tmp_dir):
    _write(f"{tmp_dir}/in/1.csv", "id,day,x\n01,2019-01-01,1\n")
    _write(f"{tmp_dir}/in/deep/2.csv", 'x,id,day\n2.5,2,\n"",3,2019-01-03\n')
    types = load_csv_tree(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    assert sorted(map(tuple, types.collect())) == [("day", "date", 2), ("id", "string", 3), ("x", "double", 2)]
    stored = spark.read.parquet(f"{tmp_dir}/out")
    assert dict(stored.dtypes) == {"id": "string", "day": "date", "x": "double"}
    assert sorted((r["id"], r["x"]) for r in stored.fillna(-1.0).collect()) == [("01", 1.0), ("2", 2.5), ("3", -1.0)]


def test_damaged_files_are_reported_and_left_out(spark, tmp_dir):
    archive, table = f"{tmp_dir}/gsod", "STATION,v\n01,1.5\n01,2.5\n"
    packed = gzip.compress((table + "01,3.5\n" * 5000).encode(), mtime=0)
    _write(f"{archive}/2017/01.csv", table)
    _write(f"{archive}/2017/02.csv.gz", gzip.compress(table.encode()))
    _write(f"{archive}/2018/01.csv.gz", packed[:len(packed) // 2])
    _write(f"{archive}/2018/02.csv", "02,1.5\n")
    _write(f"{archive}/2018/02", table)
    _write(f"{archive}/2018/03.csv.gz", b"of a station that nobody asked for")
    keys = spark.createDataFrame([("01",), ("02",), ("04",), ("01",)], "stem string")
    schema = T.StructType([T.StructField("STATION", T.StringType()), T.StructField("v", T.DoubleType())])
    report = load_station_archive(spark, archive, keys, schema, f"{tmp_dir}/out")
    assert set(map(tuple, report.collect())) == {
        ("2017/01.csv", "01", "read", 2), ("2017/02.csv.gz", "02", "read", 2), ("2018/01.csv.gz", "01", "damaged", 0),
        ("2018/02.csv", "02", "damaged", 0), (None, "04", "missing", 0)}
    stored = spark.read.parquet(f"{tmp_dir}/out")
    assert stored.agg(F.sum("v"), F.count("*")).first() == (8.0, 4)
    nothing = load_station_archive(spark, archive, keys.where("stem = '04'"), schema, f"{tmp_dir}/out")
    assert [tuple(r) for r in nothing.collect()] == [(None, "04", "missing", 0)]
    assert spark.read.parquet(f"{tmp_dir}/out").count() == 0
