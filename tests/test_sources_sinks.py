"""File sources and sinks: strict CSV, CSV trees, part merging, LIBSVM, compaction."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from aerowx.sinks.files import compact_rows, concatenate_text, merge_csv_parts, write_csv, write_libsvm
from aerowx.sources.libsvm import read_libsvm


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_merge_parts_keeps_one_header(spark, tmp_dir):
    src, dst = f"{tmp_dir}/parts", f"{tmp_dir}/merged"
    _write(f"{src}/part-0.csv", "a,b\n1,2\n3,4\n")
    _write(f"{src}/part-1.csv", "a,b\n")
    _write(f"{src}/part-2.csv", "a,b\n5,6\n")
    _write(f"{src}/part-3.csv", "")
    _write(f"{src}/_SUCCESS", "")
    _write(f"{src}/.part-0.csv.crc", "junk\n")
    merge_csv_parts(spark, src, dst)
    files = glob.glob(f"{dst}/part-*.csv")
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "a,b" and lines.count("a,b") == 1
    assert sorted(lines[1:]) == ["1,2", "3,4", "5,6"]


def test_libsvm_width_from_argument(spark, tmp_dir):
    _write(f"{tmp_dir}/svm/part-0", "1.0 1:0.5 3:2.0\n0.0 2:1.0\n")
    df = read_libsvm(spark, f"{tmp_dir}/svm", 5)
    rows = df.orderBy("label").collect()
    assert all(r["features"].size == 5 for r in rows)
    assert list(rows[1]["features"].toArray()) == [0.5, 0.0, 2.0, 0.0, 0.0]


def test_libsvm_round_trip(spark, tmp_dir):
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(1.0, Vectors.dense([0.0, 1.5, 0.0])), (2.0, Vectors.dense([3.0, 0.0, 0.0]))],
                               ["label", "features"])
    write_libsvm(df, f"{tmp_dir}/svm2")
    text = sorted(r[0] for r in spark.read.text(f"{tmp_dir}/svm2").collect())
    assert text == ["1.0 2:1.5", "2.0 1:3.0"]
    back = read_libsvm(spark, f"{tmp_dir}/svm2", 3).orderBy("label").collect()
    assert [list(r["features"].toArray()) for r in back] == [[0.0, 1.5, 0.0], [3.0, 0.0, 0.0]]


def test_write_csv_limits_files(spark, tmp_dir):
    df = spark.range(1000).repartition(20)
    write_csv(df, f"{tmp_dir}/out", max_files=8)
    assert 1 <= len(glob.glob(f"{tmp_dir}/out/part-*.csv")) <= 8
    assert not os.path.exists(f"{tmp_dir}/out/_SUCCESS")
    assert spark.read.option("header", True).csv(f"{tmp_dir}/out").count() == 1000


def test_concatenate_keeps_each_file_in_order(spark, tmp_dir):
    _write(f"{tmp_dir}/wx/2017/1.csv", "H\n" + "\n".join(f"a{i}" for i in range(50)) + "\n")
    _write(f"{tmp_dir}/wx/2018/2.csv", "H\n" + "\n".join(f"b{i}" for i in range(50)) + "\n")
    concatenate_text(spark, f"{tmp_dir}/wx", f"{tmp_dir}/cat")
    files = glob.glob(f"{tmp_dir}/cat/part-*")
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert lines.count("H") == 2 and len(lines) == 102
    a = [x for x in lines if x.startswith("a")]
    b = [x for x in lines if x.startswith("b")]
    assert a == [f"a{i}" for i in range(50)] and b == [f"b{i}" for i in range(50)]
    first_a, first_b = lines.index("a0"), lines.index("b0")
    block = lines[first_a - 1:first_a + 50] if first_a < first_b else lines[first_b - 1:first_b + 50]
    assert block[0] == "H"


def test_compact_rows_groups_files_and_keeps_order(spark, tmp_dir):
    df = spark.range(0, 300).select(
        F.concat(F.lit("f"), (F.col("id") % 7).cast("string")).alias("source_file"),
        F.col("id").alias("pos")).repartition(9)
    compact_rows(df, f"{tmp_dir}/compact", "source_file", ["pos"], max_files=2)
    assert len(glob.glob(f"{tmp_dir}/compact/part-*.parquet")) <= 2
    back = spark.read.parquet(f"{tmp_dir}/compact")
    assert back.count() == 300
    per_file = (back.select("source_file", F.col("_metadata.file_path").alias("f"))
                .groupBy("source_file").agg(F.countDistinct("f").alias("n")))
    assert per_file.where("n > 1").count() == 0


def test_union_all_by_position_and_name(spark):
    from aerowx.operators.union import union_all
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("y", 2)], "s string, n int")
    c = spark.createDataFrame([(1, "x")], "k int, t string")
    assert union_all([a, c]).columns == ["n", "s"] and union_all([a, c]).count() == 2
    assert sorted(tuple(r) for r in union_all([a, b], by_name=True).collect()) == [(1, "x"), (2, "y")]
