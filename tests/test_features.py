"""Feature rows, the repeatable hash split and categorical indexing."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerowx.models import features as feats


def _rows(spark, n, copies_of_first=0):
    data = [(float(i % 17), [float(i), float(i % 3), 0.5 * i]) for i in range(n)]
    data += [(1.0, [7.0, 7.0, 7.0])] * copies_of_first
    return spark.createDataFrame(data, "label double, features array<double>")


def _multiset(df):
    return Counter((r["label"], tuple(r["features"])) for r in df.collect())


def test_split_keeps_every_row_once(spark):
    rows = _rows(spark, 2000, copies_of_first=300)
    split = feats.holdout_split(rows, seed=12345)
    assert _multiset(split.drop("test")) == _multiset(rows)
    n = split.count()
    share = split.where("test").count() / n
    assert abs(share - 0.1) <= 3 * math.sqrt(0.09 / n)


def test_split_repeats_are_split_in_proportion(spark):
    rows = _rows(spark, 10, copies_of_first=5000)
    split = feats.holdout_split(rows, seed=7)
    copies = split.where(F.col("features") == F.array(*[F.lit(7.0)] * 3))
    test_copies = copies.where("test").count()
    assert copies.count() == 5000
    assert 490 <= test_copies <= 510


def test_split_is_independent_of_partitioning(spark):
    rows = _rows(spark, 3000, copies_of_first=50)
    a = feats.holdout_split(rows.repartition(1), seed=99)
    b = feats.holdout_split(rows.repartition(13), seed=99)
    key = lambda df: Counter((r["label"], tuple(r["features"]), r["test"]) for r in df.collect())
    assert key(a) == key(b)
    c = feats.holdout_split(rows, seed=100)
    assert key(c) != key(a)


def test_complete_rows_drop_null_and_nan(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (1.0, None, 3.0), (1.0, float("nan"), 3.0)], "y double, a double, b double")
    out = feats.feature_arrays(df, ["a", "b"], label="y").collect()
    assert [list(r["features"]) for r in out] == [[2.0, 3.0]]


def test_indexer_codes(spark):
    rows = spark.createDataFrame([(0.0, [-1.0, float(i)]) for i in range(5)] + [(0.0, [0.0, 1.0]), (0.0, [5.0, 2.0])],
                                 "label double, features array<double>")
    indexer = feats.fit_indexer(feats.to_vectors(rows))
    codes = {(r["slot"], r["value"]): r["code"] for r in feats.category_codes(spark, indexer, ["a", "b"]).collect()}
    assert codes == {(0, -1.0): 1, (0, 0.0): 0, (0, 5.0): 2}


def test_rmse_example(spark):
    from aerowx.models.forest import rmse_frame
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "prediction double, label double")
    r = rmse_frame(df).first()
    assert r["n"] == 3 and r["rmse"] == pytest.approx(math.sqrt(4 / 3), abs=1e-6)
    empty = rmse_frame(df.where("false")).first()
    assert empty["n"] == 0 and empty["rmse"] is None


def test_split_of_rows_heavier_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(feats, "_COPIES_PER_BLOCK", 100)
    rows = _rows(spark, 300, copies_of_first=2500)
    split = feats.holdout_split(rows, seed=3)
    assert _multiset(split.drop("test")) == _multiset(rows)
    copies = split.where(F.col("features") == F.array(*[F.lit(7.0)] * 3))
    assert 240 <= copies.where("test").count() <= 260
    split.collect()
    final_plan = split._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final_plan
