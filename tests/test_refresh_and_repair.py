"""Adding deliveries to the stored enriched table, and repairing flights without station weather."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from aerowx.plans import catalog, enrichment, refresh, repair
from aerowx.schemas import ENRICHED_COLUMNS
from aerowx.sources import tables


def _bag(df):
    return Counter(map(repr, df.select(*ENRICHED_COLUMNS).collect()))


def test_deliveries_add_up_to_the_full_table(spark, small_dir, tmp_dir):
    # Weather of three days arrives a year late, so it completes earlier flights.
    late = F.col("DATE").between("2017-06-01", "2017-06-03")
    flights = tables.flights(spark, small_dir).withColumn("delivery", refresh.delivery_year("FL_DATE"))
    weather = tables.weather_daily(spark, small_dir).withColumn(
        "delivery", F.when(late, 2018).otherwise(refresh.delivery_year("DATE")))
    lookup, table = catalog.matches(spark, small_dir), os.path.join(tmp_dir, "enriched")
    for year in (2017, 2018, 2018, 2019):
        refresh.add_delivery(table, year, lookup, flights, weather)
    stored = refresh.read_enriched(spark, table)
    assert _bag(stored) == _bag(enrichment.enriched_frame(spark, small_dir))
    completed = stored.where(F.col("flights") == refresh.EARLIER)
    assert completed.where(F.col("DATE").between("2017-06-01", "2017-06-03")).count() > 0


def test_delivery_year_comes_from_the_first_four_digit_folder(spark):
    rows = [("in/2018/2019/a.csv", "2017-01-01", 2018), ("2016/a.csv", "2017-01-01", 2016),
            ("20180/2018.csv", "2017-01-01", 2017), (None, "2017-01-01", 2017), (None, None, None)]
    df = spark.createDataFrame(rows, "source_file string, day string, want int")
    got = df.withColumn("date", F.to_date("day")).select("want", refresh.delivery_year("date")).collect()
    assert all(r["want"] == r["delivery"] for r in got)


def test_repair_takes_the_nearest_station_that_reported(spark):
    airports = spark.createDataFrame([(3, "AAA", 0.0, 0.0), (4, "AAA", 0.0, 50.0), (5, "BBB", 10.0, 0.0)],
                                     "line_no long, airport string, a_lat double, a_lon double")
    stations = spark.createDataFrame([(23, "near", 0.0, 0.1), (24, "far", 0.0, 49.0), (25, "twin", 0.0, 49.0)],
                                     "station_ord long, station string, s_lat double, s_lon double")
    weather = spark.sql("""select * from values ('near', date'2018-01-01'), ('far', date'2018-01-02'),
                           ('twin', date'2018-01-02'), ('unlisted', date'2018-01-03') as w(STATION, DATE)""")
    flights = spark.sql("""select 'AAA' ORIGIN, 'BBB' DEST, date_add(date'2018-01-01', cast(id as int)) FL_DATE
                           from range(3)""")
    got = {r["FL_DATE"].day: r for r in repair.repair(flights, airports, stations, weather).collect()}
    assert [got[d]["ORIGIN_STATION"] for d in (1, 2, 3)] == ["near", "far", None]
    assert [got[d]["DEST_STATION"] for d in (1, 2, 3)] == ["near", "far", None]
    assert round(got[2]["ORIGIN_STATION_DIST"]) == 111 and got[3]["DEST_STATION_DIST"] is None


def test_repaired_flights_are_stored_like_enriched_ones(spark, small_dir, tmp_dir):
    repaired = repair.repair_job(
        tables.flights(spark, small_dir), catalog.matches(spark, small_dir), catalog.airports(spark, small_dir),
        catalog.stations(spark, small_dir), tables.weather_daily(spark, small_dir), tmp_dir)
    stored = spark.read.parquet(os.path.join(tmp_dir, "enriched"))
    assert stored.columns == ENRICHED_COLUMNS
    assert stored.count() >= repaired.where("ORIGIN_STATION is not null").count() > 0
