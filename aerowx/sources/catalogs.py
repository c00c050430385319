"""Parsing the raw airport and weather-station catalogs.

Each catalog arrives as numbered raw lines (``line_no``, ``line``). Parsing is
one narrow projection over the lines (no shuffle), so it scales with the
number of catalog lines and keeps every line's position for tie-breaking.
Lines a parser drops are kept apart with a reason by ``rejected_lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.functions.text import (
    csv_fields, is_blank, signed_decimals, station_id, to_finite_double, unquote,
)

AIRPORT_PREAMBLE_LINES = 2
STATION_PREAMBLE_LINES = 22
# 0-based fields of an airport line: IATA code, latitude and longitude.
AIRPORT_CODE_FIELD, AIRPORT_LAT_FIELD, AIRPORT_LON_FIELD = 13, 4, 5
AIRPORT_MIN_FIELDS = 14


def _field(fields: Column, i: int) -> Column:
    return unquote(F.get(fields, i))


def airport_lines(catalog: DataFrame, skip_lines: int = AIRPORT_PREAMBLE_LINES) -> DataFrame:
    """Every data line of the airport catalog with its parsed fields and a reject reason.

    ``reason`` is null for a kept line, else the first that applies: 'short'
    (under 14 fields), 'no_code' (empty IATA code) or 'bad_coordinates'.
    """
    data = catalog.where((F.col("line_no") > skip_lines) & ~is_blank(F.col("line")))
    fields = csv_fields(F.col("line"))
    parsed = data.select(
        "line_no", "line",
        F.size(fields).alias("n_fields"),
        _field(fields, AIRPORT_CODE_FIELD).alias("airport"),
        to_finite_double(_field(fields, AIRPORT_LAT_FIELD)).alias("a_lat"),
        to_finite_double(_field(fields, AIRPORT_LON_FIELD)).alias("a_lon"),
    )
    reason = (F.when(F.col("n_fields") < AIRPORT_MIN_FIELDS, "short")
              .when(F.coalesce(F.col("airport"), F.lit("")) == "", "no_code")
              .when(F.col("a_lat").isNull() | F.col("a_lon").isNull(), "bad_coordinates"))
    return parsed.withColumn("reason", reason)


def parse_airports(catalog: DataFrame, skip_lines: int = AIRPORT_PREAMBLE_LINES) -> DataFrame:
    """Airports with a code and usable coordinates: ``line_no, airport, a_lat, a_lon``.

    Quotes are honoured; a repeated code on several lines gives several rows.
    """
    return (airport_lines(catalog, skip_lines)
            .where(F.col("reason").isNull())
            .select("line_no", "airport", "a_lat", "a_lon"))


def station_lines(catalog: DataFrame, skip_lines: int = STATION_PREAMBLE_LINES) -> DataFrame:
    """Every data line of the station catalog with its parsed fields and a reject reason.

    ``reason`` is null for a kept line, else 'short' (under two spaces) or
    'no_coordinates' (fewer than two signed decimals).
    """
    data = catalog.where((F.col("line_no") > skip_lines) & ~is_blank(F.col("line")))
    decimals = signed_decimals(F.col("line"))
    parsed = data.select(
        "line_no", "line",
        station_id(F.col("line")).alias("station"),
        F.size(decimals).alias("n_decimals"),
        F.get(decimals, 0).try_cast("double").alias("s_lat"),
        F.get(decimals, 1).try_cast("double").alias("s_lon"),
    )
    reason = (F.when(F.col("station").isNull(), "short")
              .when((F.col("n_decimals") < 2) | F.col("s_lat").isNull() | F.col("s_lon").isNull(),
                    "no_coordinates"))
    return parsed.withColumn("reason", reason)


def parse_stations(catalog: DataFrame, skip_lines: int = STATION_PREAMBLE_LINES) -> DataFrame:
    """Stations with coordinates: ``station_ord, station, s_lat, s_lon``.

    ``station_ord`` is the catalog line number, the tie-breaker of matching.
    """
    return (station_lines(catalog, skip_lines)
            .where(F.col("reason").isNull())
            .select(F.col("line_no").alias("station_ord"), "station", "s_lat", "s_lon"))


def rejected_lines(airport_catalog: DataFrame, station_catalog: DataFrame) -> DataFrame:
    """Catalog data lines the parsers drop, with the first reason that applies."""
    airports = (airport_lines(airport_catalog).where(F.col("reason").isNotNull())
                .select(F.lit("airport").alias("catalog"), "line_no", "reason", "line"))
    stations = (station_lines(station_catalog).where(F.col("reason").isNotNull())
                .select(F.lit("station").alias("catalog"), "line_no", "reason", "line"))
    return airports.unionByName(stations)


def coded_airport_count(catalog: DataFrame) -> DataFrame:
    """Airport lines kept before coordinates are checked (enough fields and a code), as ``n``."""
    lines = airport_lines(catalog)
    kept = lines.where((F.col("n_fields") >= AIRPORT_MIN_FIELDS)
                       & (F.coalesce(F.col("airport"), F.lit("")) != ""))
    return kept.agg(F.count(F.lit(1)).alias("n"))
