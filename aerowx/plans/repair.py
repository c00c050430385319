"""Weather for flights whose matched stations did not report on the day.

The enrichment sets such flights aside. Here each end gets the nearest station
that did report that day, and the flights are stored like enriched ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.operators import enrich as ops
from aerowx.operators.joins import broadcast_if_small
from aerowx.operators.nearest import nearest_station
from aerowx.plans import catalog
from aerowx.plans.enrichment import quarantine
from aerowx.schemas import CAUSES
from aerowx.session import job_folder
from aerowx.sources import tables

REPAIRABLE = ("no_origin_weather", "no_dest_weather")
_DELAYS = ("DEP_DELAY", "ARR_DELAY", *CAUSES)


def reporting_stations(airport_days: DataFrame, airports: DataFrame, stations: DataFrame,
                       weather: DataFrame) -> DataFrame:
    """The nearest station with a weather row that day, for each ``airport`` and ``FL_DATE``.

    Returns ``airport, FL_DATE, station, station_dist``. A code with several
    catalog rows takes the least distance over them, and equal distances go to
    the least ``station_ord``. Days on which no catalogued station reported
    have no row.
    """
    wanted = airport_days.join(broadcast_if_small(airports), "airport")
    reported = weather.select(F.col("STATION").alias("station"), F.col("DATE").alias("FL_DATE")).distinct()
    matched = nearest_station(wanted, reported.join(broadcast_if_small(stations), "station"), by=("FL_DATE",))
    best = F.min(F.struct("station_dist", "station_ord", "station")).alias("m")
    return (matched.groupBy("airport", "FL_DATE").agg(best)
            .select("airport", "FL_DATE", "m.station", "m.station_dist"))


def repair(set_aside: DataFrame, airports: DataFrame, stations: DataFrame, weather: DataFrame) -> DataFrame:
    """``set_aside`` with the nearest reporting station of both ends; null where no station reported."""
    ends = F.explode(F.array("ORIGIN", "DEST")).alias("airport")
    found = broadcast_if_small(
        reporting_stations(set_aside.select(ends, "FL_DATE").distinct(), airports, stations, weather))
    for end in ops.ENDS:
        set_aside = set_aside.join(
            found.select(F.col("airport").alias(end), "FL_DATE", F.col("station").alias(f"{end}_STATION"),
                         F.col("station_dist").alias(f"{end}_STATION_DIST")), [end, "FL_DATE"], "left")
    return set_aside


def repair_job(flights: DataFrame, lookup: DataFrame, airports: DataFrame, stations: DataFrame,
               weather: DataFrame, output: str) -> DataFrame:
    """Repair the flights that lack station weather and store them below ``output``.

    ``output/enriched`` gets them with both stations' weather, in the columns of
    the enriched table; a repeated station-day multiplies rows there.
    ``output/stations`` gets one row per flight with its stations, which is returned.
    """
    spark = flights.sparkSession
    # Stored first: the set is read for its airport-days and again for the repair.
    quarantine(flights, lookup, weather, keep=_DELAYS).where(F.col("reason").isin(*REPAIRABLE)).write.mode(
        "overwrite").parquet(f"{output}/set-aside")
    repair(spark.read.parquet(f"{output}/set-aside"), airports, stations, weather).write.mode(
        "overwrite").parquet(f"{output}/stations")
    repaired = spark.read.parquet(f"{output}/stations")
    used = broadcast_if_small(ops.prune_weather(weather))
    ops.with_both_weathers(repaired, used, used).write.mode("overwrite").parquet(f"{output}/enriched")
    return repaired


def repair_flights_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give flights without station weather that of the nearest station that reported on the day."""
    repaired = repair_job(tables.flights(spark, data_dir), catalog.matches(spark, data_dir),
                          catalog.airports(spark, data_dir), catalog.stations(spark, data_dir),
                          tables.weather_daily(spark, data_dir), job_folder(spark, "repaired"))
    return repaired.select("FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "source_file",
                           "ORIGIN_STATION", "ORIGIN_STATION_DIST", "DEST_STATION", "DEST_STATION_DIST")
