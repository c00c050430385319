"""Duplicate detection against a brute-force count, with nulls and NaN."""

from __future__ import annotations

import math
from collections import Counter

from aerowx.plans.quality import repeated_rows


def _key(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def test_repeated_rows_match_brute_force(spark):
    nan = float("nan")
    data = [("a", 1.0, None), ("a", 1.0, None), ("a", 1.0, 2.0), ("b", nan, 3.0), ("b", nan, 3.0),
            ("b", nan, 3.0), (None, None, None), (None, None, None), ("c", 0.0, 1.0)]
    df = spark.createDataFrame(data, "k string, x double, y double")
    got = {tuple(_key(v) for v in (r["k"], r["x"], r["y"])): r["copies"] for r in repeated_rows(df).collect()}
    counts = Counter(tuple(_key(v) for v in row) for row in data)
    assert got == {k: c for k, c in counts.items() if c > 1}


def test_repeated_rows_outputs(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "a int, b string")
    rows = repeated_rows(df, "b").collect()
    assert [(r["b"], r["copies"]) for r in rows] == [("x", 2)]
