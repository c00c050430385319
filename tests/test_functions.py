"""Column expressions: distance, quote-aware splitting and line parsing."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from aerowx.functions import (
    csv_fields, file_name, file_stem, haversine_km, signed_decimals, station_id, to_finite_double, unquote,
)


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize("a,b,expected", [
    ((10.0, 20.0), (10.0, 20.0), 0.0),
    ((0.0, 0.0), (0.0, 1.0), 111.194927),
    ((0.0, 179.5), (0.0, -179.5), 111.194927),
    ((0.0, 0.0), (0.0, 180.0), 20015.086796),
    ((45.0, 10.0), (-45.0, -170.0), 20015.086796),
])
def test_haversine_known_distances(spark, a, b, expected):
    got = _one(spark, [(*a, *b)], "la1 double, lo1 double, la2 double, lo2 double",
               haversine_km(F.col("la1"), F.col("lo1"), F.col("la2"), F.col("lo2")))[0]
    assert not math.isnan(got)
    assert got == pytest.approx(expected, abs=1e-3)


def test_haversine_is_symmetric_and_null_safe(spark):
    rows = [(12.5, -70.25, -33.1, 151.2), (None, 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "la1 double, lo1 double, la2 double, lo2 double")
    out = df.select(haversine_km(F.col("la1"), F.col("lo1"), F.col("la2"), F.col("lo2")).alias("ab"),
                    haversine_km(F.col("la2"), F.col("lo2"), F.col("la1"), F.col("lo1")).alias("ba")).collect()
    assert out[0]["ab"] == pytest.approx(out[0]["ba"], rel=1e-12)
    assert out[1]["ab"] is None


def test_csv_fields_honour_quotes(spark):
    lines = ['a,"b, c",d', '"x""y",,', ',lead', '', 'one']
    got = _one(spark, [(x,) for x in lines], "line string", csv_fields(F.col("line")))
    assert got[0] == ["a", '"b, c"', "d"]
    assert got[1] == ['"x""y"', "", ""]
    assert got[2] == ["", "lead"]
    assert got[3] == [""]
    assert got[4] == ["one"]


def test_csv_fields_on_very_long_field(spark):
    long_keywords = ";".join(["kw"] * 5000)
    line = "1,KAAA,x,\"Name, Town\",1.5,2.5," + long_keywords
    got = _one(spark, [(line,)], "line string", F.size(csv_fields(F.col("line"))))[0]
    assert got == 7


def test_unquote(spark):
    got = _one(spark, [('"a""b"',), ('plain',), ('"',), ('""',)], "f string", unquote(F.col("f")))
    assert got == ['a"b', "plain", '"', ""]


def test_to_finite_double(spark):
    texts = [" 39.86 ", "+039.833", "-1e2", "NaN", "n/a", "", "  ", "39.86.1", "Infinity", "1.5d", None]
    got = _one(spark, [(t,) for t in texts], "t string", to_finite_double(F.col("t")))
    assert got == [39.86, 39.833, -100.0, None, None, None, None, None, None, None, None]


def test_station_id_and_decimals(spark):
    lines = ["725650 03017 SOME FIELD   US CO KXXX  +39.833 -104.658 +1650.2 19940718 20191130",
             "A12345 99999 NO POSITION                 19500101 19991231",
             "nospace", "one space"]
    ids = _one(spark, [(x,) for x in lines], "line string", station_id(F.col("line")))
    assert ids == ["72565003017", "A1234599999", None, None]
    dec = _one(spark, [(x,) for x in lines], "line string", signed_decimals(F.col("line")))
    assert dec[0] == ["+39.833", "-104.658", "+1650.2"]
    assert dec[1] == []


def test_file_stem(spark):
    paths = ["gsod/2017/123.csv", "gsod/2017/123.csv.gz", "gsod/2017/123", "a/1234.csv"]
    got = _one(spark, [(p,) for p in paths], "p string", file_stem(file_name(F.col("p"))))
    assert got == ["123", "123", None, "1234"]
