"""Enrichment semantics on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import math

from aerowx.operators import enrich as ops
from aerowx.schemas import ENRICHED_COLUMNS, MEASURES

D1, D2 = dt.date(2018, 1, 1), dt.date(2018, 1, 2)
FLIGHT_DDL = ("FL_DATE date, ORIGIN string, DEST string, DEP_DELAY double, ARR_DELAY double, "
              "CANCELLED double, CARRIER_DELAY double, WEATHER_DELAY double, NAS_DELAY double, "
              "SECURITY_DELAY double, LATE_AIRCRAFT_DELAY double")
WEATHER_DDL = "STATION string, DATE date, " + ", ".join(f"{m} double" for m in MEASURES)


def _weather(station, day, value=1.0, **overrides):
    vals = {m: value for m in MEASURES}
    vals.update(overrides)
    return (station, day, *[vals[m] for m in MEASURES])


def _tables(spark):
    flights = spark.createDataFrame([
        (D1, "AAA", "BBB", 5.0, None, 0.0, None, float("nan"), 3.0, None, 1.0),   # kept
        (D1, "AAA", "BBB", 5.0, None, 0.0, None, float("nan"), 3.0, None, 1.0),   # repeated flight
        (D1, "AAA", "BBB", 1.0, 2.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0),               # cancelled
        (D1, "AAA", "BBB", 1.0, 2.0, None, 0.0, 0.0, 0.0, 0.0, 0.0),              # unknown status
        (D1, "AAA", "ZZZ", 1.0, 2.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),               # unknown airport
        (D2, "BBB", "AAA", 1.0, 2.0, 0.0, 0.0, 7.0, 0.0, 0.0, 0.0),               # weather at one end only
        (D1, "CCC", "AAA", 1.0, 2.0, 0.0, 0.0, 9.0, 0.0, 0.0, 0.0),               # duplicated station-day
    ], FLIGHT_DDL)
    lookup = spark.createDataFrame([
        ("AAA", "01001099999", 1.5), ("BBB", "A0000253928", 2.5), ("CCC", "72565003017", 3.5),
    ], "airport string, station string, station_dist double")
    weather = spark.createDataFrame([
        _weather("01001099999", D1, TEMP=999.9, GUST=999.9, SLP=9999.9, PRCP=99.99),
        _weather("A0000253928", D1, 2.0),
        _weather("A0000253928", D2, 2.0),
        _weather("72565003017", D1, 3.0),
        _weather("72565003017", D1, 4.0),
    ], WEATHER_DDL)
    return flights, lookup, weather


def test_enrich_rows_and_cleaning(spark):
    flights, lookup, weather = _tables(spark)
    out = ops.enrich(flights, lookup, weather)
    assert out.columns == ENRICHED_COLUMNS
    rows = out.collect()
    aaa = [r for r in rows if r["ORIGIN"] == "AAA"]
    ccc = [r for r in rows if r["ORIGIN"] == "CCC"]
    assert len(aaa) == 2 and len(ccc) == 2 and len(rows) == 4
    r = aaa[0]
    assert (r["ORIGIN_STATION"], r["DEST_STATION"]) == ("01001099999", "A0000253928")
    assert r["WEATHER_DELAY"] == 0.0 and r["CARRIER_DELAY"] == 0.0 and r["SECURITY_DELAY"] == 0.0
    assert r["ARR_DELAY"] is None
    assert r["ORIGIN_TEMP"] == 999.9 and r["ORIGIN_GUST"] == 0.0
    assert r["ORIGIN_SLP"] == 9999.9 and r["ORIGIN_PRCP"] == 99.99
    assert r["DATE"] == D1
    assert sorted(x["ORIGIN_TEMP"] for x in ccc) == [3.0, 4.0]


def test_steps(spark):
    flights, lookup, weather = _tables(spark)
    assert ops.uncancelled(flights).count() == 5
    assert ops.flights_with_stations(flights, lookup).count() == 4
    assert ops.flights_with_origin_weather(flights, lookup, weather).count() == 5


def test_clean_causes_and_sentinels(spark):
    df = spark.createDataFrame([(None, float("nan"), 4.0, None)], "a double, b double, c double, d double")
    r = ops.clean_causes(df, ["a", "b", "c"]).first()
    assert (r["a"], r["b"], r["c"], r["d"]) == (0.0, 0.0, 4.0, None)
    s = spark.createDataFrame([(999.9, 999.9, float("nan"))], "x double, y double, z double")
    r = ops.replace_sentinels(s, ["x", "z"]).first()
    assert r["x"] == 0.0 and r["y"] == 999.9 and math.isnan(r["z"])


def test_enrich_plan_broadcasts_dimensions(spark):
    flights, lookup, weather = _tables(spark)
    plan = ops.enrich(flights, lookup, weather)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_enrich_can_keep_coordinates(spark):
    flights, lookup, weather = _tables(spark)
    lookup = lookup.selectExpr("*", "1.0 AS a_lat", "2.0 AS a_lon", "3.0 AS s_lat", "4.0 AS s_lon")
    out = ops.enrich(flights, lookup, weather, keep_coordinates=True)
    assert out.columns[:38] == ENRICHED_COLUMNS
    assert out.columns[38:] == ["ORIGIN_AIRPORT_LAT", "ORIGIN_AIRPORT_LONG", "ORIGIN_STATION_LAT",
                                "ORIGIN_STATION_LONG", "DEST_AIRPORT_LAT", "DEST_AIRPORT_LONG",
                                "DEST_STATION_LAT", "DEST_STATION_LONG"]
    assert out.count() == ops.enrich(flights, lookup, weather).count()


def test_flights_are_dealt_out_before_they_get_their_weather(spark):
    tables = _tables(spark)
    out = ops.enrich(*tables, parts=3)
    above, _ = out._jdf.queryExecution().optimizedPlan().toString().split("Repartition 3")
    assert above.count("Join Inner") == 4
    assert out.rdd.getNumPartitions() == 3
    assert sorted(map(str, out.collect())) == sorted(map(str, ops.enrich(*tables).collect()))
