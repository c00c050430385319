"""Parsing the raw catalogs and keeping rejected lines apart."""

from __future__ import annotations

from aerowx.sources import catalogs

HEADER = ("id,ident,type,name,latitude_deg,longitude_deg,elevation_ft,continent,iso_country,iso_region,"
          "municipality,scheduled_service,gps_code,iata_code,local_code,home_link,wikipedia_link,keywords")

# Catalog lines made up for the test, one per case.
AIRPORT_LINES = [
    HEADER,
    ",,,,deg,deg,ft,,,,,,,,,,,",
    "1,KAAA,large,Alpha Field,39.86,-104.67,5431,NA,US,US-CO,Alpha,yes,KAAA,AAA,,,,",
    "",
    "   ",
    "2,X2,small,No Code,10.0,20.0,1,NA,US,US-CO,B,no,X2,,,,,",
    "3,KBBB,small,Bad Lat,n/a,20.0,1,NA,US,US-CO,B,no,KBBB,BBB,,,,",
    "4,KCCC,small,Short,1.0,2.0,1,NA,US",
    '5,KDDD,small,"Delta, Town ""Big""",-12.5,130.25,1,NA,US,US-CO,D,yes,KDDD,DDD,,,,',
    '"6","KEEE","small","Quoted","40.5","-73.25","1","NA","US","US-NY","E","yes","KEEE","EEE","","","",""',
    "7,KFFF,small,NaN Lat,NaN,1.0,1,NA,US,US-CO,F,no,KFFF,FFF,,,,",
    "8,KAAA2,small,Reused code,41.0,-105.0,1,NA,US,US-CO,G,no,KAAA,AAA,,,,",
    "9,KGGG,small,Spaced, 12.5 ,  -3.0 ,1,NA,US,US-CO,H,no,KGGG,GGG,,,,",
]

STATION_LINES = [f"preamble {i}" for i in range(1, 22)] + [
    "USAF   WBAN  STATION NAME",
    "725650 03017 SOME FIELD                    US CO KXXX  +39.833 -104.658 +1650.2 19940718 20191130",
    "",
    "010010 99999 NO POSITION                   NO                                   19500101 19991231",
    "A00001 99999 ONLY LAT                      XX          -57.723                  19300101 20141231",
    "EOF-MARKER",
    "725650 03017 SOME FIELD OLD                US CO KXXX  +39.800 -104.600 +1650.2 19800101 19931231",
]


def _catalog(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_no long, line string")


def test_parse_airports(spark):
    rows = {r["line_no"]: r for r in catalogs.parse_airports(_catalog(spark, AIRPORT_LINES)).collect()}
    assert sorted(rows) == [3, 9, 10, 12, 13]
    assert (rows[3]["airport"], rows[3]["a_lat"], rows[3]["a_lon"]) == ("AAA", 39.86, -104.67)
    assert (rows[9]["airport"], rows[9]["a_lat"], rows[9]["a_lon"]) == ("DDD", -12.5, 130.25)
    assert (rows[10]["airport"], rows[10]["a_lat"]) == ("EEE", 40.5)
    assert rows[12]["airport"] == "AAA"
    assert (rows[13]["a_lat"], rows[13]["a_lon"]) == (12.5, -3.0)


def test_airport_rejections_and_counts(spark):
    cat = _catalog(spark, AIRPORT_LINES)
    reasons = {r["line_no"]: r["reason"] for r in catalogs.airport_lines(cat).collect() if r["reason"]}
    assert reasons == {6: "no_code", 7: "bad_coordinates", 8: "short", 11: "bad_coordinates"}
    assert catalogs.coded_airport_count(cat).first()["n"] == 7


def test_parse_stations(spark):
    rows = catalogs.parse_stations(_catalog(spark, STATION_LINES)).orderBy("station_ord").collect()
    assert [(r["station_ord"], r["station"], r["s_lat"], r["s_lon"]) for r in rows] == [
        (23, "72565003017", 39.833, -104.658), (28, "72565003017", 39.8, -104.6)]


def test_rejected_lines(spark):
    out = catalogs.rejected_lines(_catalog(spark, AIRPORT_LINES), _catalog(spark, STATION_LINES)).collect()
    got = {(r["catalog"], r["line_no"]): r["reason"] for r in out}
    assert got[("station", 25)] == "no_coordinates"
    assert got[("station", 26)] == "no_coordinates"
    assert got[("station", 27)] == "short"
    assert ("station", 24) not in got and ("airport", 4) not in got and ("airport", 5) not in got
    assert all(r["line"] for r in out)
