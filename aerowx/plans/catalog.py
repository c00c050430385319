"""Catalog jobs: parsing, airport-station matching and the stored lookup.

Each public function taking ``(spark, data_dir)`` reads the raw tables of a
data folder and returns a DataFrame; the ``build_*`` jobs take DataFrames and
output locations so they can run on any storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerowx.functions.geo import haversine_km
from aerowx.operators import nearest as nn
from aerowx.operators.joins import broadcast_if_small
from aerowx.schemas import LOOKUP_COLUMNS, LOOKUP_SCHEMA
from aerowx.session import job_folder
from aerowx.sinks.files import write_lookup
from aerowx.sources import catalogs, tables
from aerowx.sources.csv import read_typed_csv


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogs.parse_airports(tables.airport_catalog(spark, data_dir))


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogs.parse_stations(tables.station_catalog(spark, data_dir))


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed airport row with its exact nearest station (see ``operators.nearest``)."""
    return nn.nearest_station(airports(spark, data_dir), stations(spark, data_dir))


def parse_airport_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports with a code and usable coordinates, from the raw comma-separated catalog."""
    return airports(spark, data_dir)


def parse_station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station IDs with coordinates and catalog position, from the raw fixed-width catalog."""
    return stations(spark, data_dir)


def nearest_station_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed airport row matched to its nearest station by great-circle distance."""
    return matches(spark, data_dir)


def build_lookup(station_lines: DataFrame, airport_lines: DataFrame, output: str) -> tuple[DataFrame, dict]:
    """The matching job: parse both raw catalogs, match, store the lookup, report counts.

    The lookup is written as one CSV file with a header (replacing earlier
    output) and read back with its fixed schema. The counts are those of
    stations, airports kept before their coordinates are checked, and matches.
    """
    spark = station_lines.sparkSession
    st = catalogs.parse_stations(station_lines)
    matched = nn.nearest_station(catalogs.parse_airports(airport_lines), st)
    write_lookup(matched, output)
    stored = read_lookup(spark, output)
    counts = {"stations": st.count(),
              "airports": catalogs.coded_airport_count(airport_lines).first()["n"],
              "matches": stored.count()}
    print(f"stations: {counts['stations']}  airports: {counts['airports']}  "
          f"matches: {counts['matches']}")
    return stored, counts


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The stored lookup with its fixed schema; malformed lines and headers dropped."""
    return read_typed_csv(spark, path, LOOKUP_SCHEMA)


def build_airport_station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the matching job into a fresh work location and return the stored lookup rows."""
    stored, _ = build_lookup(tables.station_catalog(spark, data_dir),
                             tables.airport_catalog(spark, data_dir),
                             job_folder(spark, "airport-stations"))
    return stored.select(*LOOKUP_COLUMNS)


def catalog_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of stations, airports (before the coordinate check) and matches."""
    ap_lines = tables.airport_catalog(spark, data_dir)
    st = stations(spark, data_dir)
    m = nn.nearest_station(catalogs.parse_airports(ap_lines), st)
    n_st = st.agg(F.count(F.lit(1)).alias("n")).select(F.lit("stations").alias("what"), "n")
    n_ap = catalogs.coded_airport_count(ap_lines).select(F.lit("airports").alias("what"), "n")
    n_m = m.agg(F.count(F.lit(1)).alias("n")).select(F.lit("matches").alias("what"), "n")
    return n_st.unionByName(n_ap).unionByName(n_m)


def used_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct stations that some airport is matched to."""
    return matches(spark, data_dir).select("station").distinct()


def airports_far_from_station(spark: SparkSession, data_dir: str, max_km: float = 25.0) -> DataFrame:
    """Matches whose nearest station lies farther than ``max_km``, for review."""
    return (matches(spark, data_dir).where(F.col("station_dist") > max_km)
            .select("line_no", "airport", "station", "station_dist"))


def approx_nearest_station(spark: SparkSession, data_dir: str, eps: float = 0.01,
                           floor_km: float = 1.0) -> DataFrame:
    """Approximate matching: a station within ``(1 + eps) * d_min + floor_km``."""
    m = nn.approx_nearest_station(airports(spark, data_dir), stations(spark, data_dir),
                                  eps=eps, floor_km=floor_km)
    return m.select("line_no", "airport", "station", "station_ord", "station_dist")


def catalog_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lines the parsers drop, with the reason, kept apart from the parsed rows."""
    return catalogs.rejected_lines(tables.airport_catalog(spark, data_dir),
                                   tables.station_catalog(spark, data_dir))


def first_airport_rows(parsed_airports: DataFrame) -> DataFrame:
    """One position per airport code: the catalog row with the least ``line_no``."""
    first = F.min(F.struct("line_no", "a_lat", "a_lon")).alias("f")
    return parsed_airports.groupBy("airport").agg(first).select("airport", "f.a_lat", "f.a_lon")


def airport_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle km of every flown airport pair beside the largest reported distance.

    Flights are reduced per pair first (map-side combined), so the join with
    the bounded airport positions works on pairs, not on flights.
    """
    pairs = (tables.flights(spark, data_dir).groupBy("ORIGIN", "DEST")
             .agg(F.max("DISTANCE").alias("reported_miles"), F.count(F.lit(1)).alias("flights")))
    pos = broadcast_if_small(first_airport_rows(airports(spark, data_dir)))
    o = pos.select(F.col("airport").alias("ORIGIN"), F.col("a_lat").alias("o_lat"),
                   F.col("a_lon").alias("o_lon"))
    d = pos.select(F.col("airport").alias("DEST"), F.col("a_lat").alias("d_lat"),
                   F.col("a_lon").alias("d_lon"))
    joined = pairs.join(o, "ORIGIN").join(d, "DEST")
    km = haversine_km(F.col("o_lat"), F.col("o_lon"), F.col("d_lat"), F.col("d_lon"))
    return joined.select("ORIGIN", "DEST", km.alias("km"), "reported_miles",
                         F.col("flights").cast(T.LongType()))
