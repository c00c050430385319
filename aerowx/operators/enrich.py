"""Attaching the nearest stations and their daily weather to flights, and cleaning.

The flight table is the one that grows with the data. Both dimensions it is
joined with are bounded (one lookup row per catalogued airport, one weather
row per station-day), so after a size check they are broadcast and the whole
enrichment runs as one map-only stage: the flights are never shuffled, and
the hub airport that carries a tenth of all flights causes no skewed task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.operators.joins import broadcast_if_small, fits_broadcast
from aerowx.schemas import CAUSES, ENRICHED_COLUMNS, FLIGHT_KEEP, MEASURES, SENTINEL, SENTINEL_EXEMPT

ENDS = ("ORIGIN", "DEST")


def uncancelled(flights: DataFrame) -> DataFrame:
    """Flights with ``CANCELLED = 0``; null and 1 are dropped, diverted flights stay."""
    return flights.where(F.col("CANCELLED") == 0.0)


def prune_flights(flights: DataFrame) -> DataFrame:
    """Date, airports, departure and arrival delay and the five causes."""
    return flights.select(*FLIGHT_KEEP)


def prune_weather(weather: DataFrame) -> DataFrame:
    """Station, day and the twelve measures."""
    return weather.select("STATION", "DATE", *MEASURES)


def zero_if_missing(c: Column) -> Column:
    """Null and NaN become 0.0; other values pass through."""
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def clean_causes(df: DataFrame, cols: list[str] = CAUSES) -> DataFrame:
    """Null and NaN delay causes become 0.0 (departure and arrival delays are untouched)."""
    return df.withColumns({c: zero_if_missing(F.col(c)) for c in cols})


def replace_sentinels(df: DataFrame, cols: list[str], code: float = SENTINEL,
                      value: float = 0.0) -> DataFrame:
    """A value exactly equal to ``code`` becomes ``value`` in ``cols``."""
    return df.withColumns({c: F.when(F.col(c) == code, F.lit(value)).otherwise(F.col(c))
                           for c in cols})


def measures_with_sentinel() -> list[str]:
    """The measures cleared of the missing code: all but mean temperature."""
    return [m for m in MEASURES if m not in SENTINEL_EXEMPT]


def sentinel_columns(prefixes=ENDS) -> list[str]:
    """The enriched measure columns cleared of the missing code, for both ends."""
    return [f"{p}_{m}" for p in prefixes for m in measures_with_sentinel()]


# Lookup coordinate columns and their names for one end of a flight.
COORDINATE_ROLES = {"a_lat": "AIRPORT_LAT", "a_lon": "AIRPORT_LONG", "s_lat": "STATION_LAT",
                    "s_lon": "STATION_LONG"}


def lookup_for(lookup: DataFrame, end: str, keep_coordinates: bool = False) -> DataFrame:
    """The lookup renamed for one end of a flight: ``<END>_STATION`` and ``<END>_STATION_DIST``.

    With ``keep_coordinates`` the airport and station positions come along as
    ``<END>_AIRPORT_LAT``, ``<END>_AIRPORT_LONG``, ``<END>_STATION_LAT`` and
    ``<END>_STATION_LONG``.
    """
    coords = [F.col(c).alias(f"{end}_{role}") for c, role in COORDINATE_ROLES.items()] if keep_coordinates else []
    return lookup.select(F.col("airport").alias(end), F.col("station").alias(f"{end}_STATION"),
                         F.col("station_dist").alias(f"{end}_STATION_DIST"), *coords)


def weather_for(weather: DataFrame, end: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Pruned weather renamed for one end of a flight, keyed by station, flight date and the columns ``by``."""
    return weather.select(F.col("STATION").alias(f"{end}_STATION"), F.col("DATE").alias("FL_DATE"), *by,
                          *[F.col(m).alias(f"{end}_{m}") for m in MEASURES])


def lookup_is_small(lookup: DataFrame) -> bool:
    """Whether the lookup is small enough to broadcast."""
    return fits_broadcast(lookup)


def attach_stations(flights: DataFrame, lookup: DataFrame, small: bool | None = None,
                    keep_coordinates: bool = False) -> DataFrame:
    """Inner-join every lookup row for ORIGIN and for DEST (exact codes); repeats multiply.

    ``small`` is the outcome of ``lookup_is_small`` when the caller has it.
    """
    cols = ["airport", "station", "station_dist"] + (list(COORDINATE_ROLES) if keep_coordinates else [])
    lk = lookup.select(*cols)
    if small is None:
        small = lookup_is_small(lookup)
    if small:
        lk = F.broadcast(lk)
    out = flights
    for end in ENDS:
        out = out.join(lookup_for(lk, end, keep_coordinates), end, "inner")
    return out


def attach_weather(flights: DataFrame, weather: DataFrame, end: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Inner-join every weather row of ``<END>_STATION`` on the flight date, and on the columns ``by`` of both."""
    return flights.join(weather_for(weather, end, by), [f"{end}_STATION", "FL_DATE", *by], "inner")


def weather_of_stations(weather: DataFrame, lookup: DataFrame, small: bool | None = None) -> DataFrame:
    """Pruned weather of the stations some airport is matched to.

    The distinct stations are never more than the lookup rows, so a small
    lookup (``small``) makes them small too.
    """
    if small is None:
        small = lookup_is_small(lookup)
    stations = lookup.select(F.col("station").alias("STATION")).distinct()
    return prune_weather(weather).join(F.broadcast(stations) if small else stations, "STATION", "left_semi")


def used_weather(weather: DataFrame, lookup: DataFrame, small: bool | None = None) -> DataFrame:
    """``weather_of_stations``, size-checked for broadcast."""
    return broadcast_if_small(weather_of_stations(weather, lookup, small))


def flights_with_stations(flights: DataFrame, lookup: DataFrame) -> DataFrame:
    """Uncancelled flights with the nearest stations of both airports."""
    out = attach_stations(uncancelled(flights).select("FL_DATE", "ORIGIN", "DEST"), lookup)
    return out.select("FL_DATE", "ORIGIN", "DEST", "ORIGIN_STATION", "ORIGIN_STATION_DIST",
                      "DEST_STATION", "DEST_STATION_DIST")


def flights_with_origin_weather(flights: DataFrame, lookup: DataFrame, weather: DataFrame) -> DataFrame:
    """Flights with stations at both ends and the raw weather of the origin station."""
    small = lookup_is_small(lookup)
    with_st = attach_stations(uncancelled(flights).select("FL_DATE", "ORIGIN", "DEST"), lookup, small)
    out = attach_weather(with_st, used_weather(weather, lookup, small), "ORIGIN")
    return out.select("FL_DATE", "ORIGIN", "DEST", "ORIGIN_STATION", "DEST_STATION",
                      *[f"ORIGIN_{m}" for m in MEASURES])


def with_both_weathers(located: DataFrame, origin_weather: DataFrame, dest_weather: DataFrame,
                       keep: tuple[str, ...] = (), by: tuple[str, ...] = ()) -> DataFrame:
    """Flights that have stations at both ends, with the day's weather there, as cleaned enriched rows.

    The columns named in ``keep`` follow the 38 enriched ones. ``by`` are further
    columns in which flights and weather must agree.
    """
    out = attach_weather(attach_weather(located, origin_weather, "ORIGIN", by), dest_weather, "DEST", by)
    out = out.withColumn("DATE", F.col("FL_DATE"))
    return replace_sentinels(clean_causes(out), sentinel_columns()).select(*ENRICHED_COLUMNS, *keep)


def enrich(flights: DataFrame, lookup: DataFrame, weather: DataFrame,
           keep_coordinates: bool = False, keep: tuple[str, ...] = (), parts: int | None = None) -> DataFrame:
    """The enriched flight table: 38 columns, one row per matching combination.

    Uncancelled flights get the lookup at both ends and the day's weather at
    both stations; a flight missing any match gives no row, and repeated
    flights, codes and station-days multiply rows. The delay causes are
    cleaned (null and NaN to 0) and the 999.9 code is cleared in every
    measure but mean temperature. ``DATE`` is the flight date. With
    ``keep_coordinates`` both ends' airport and station positions follow the
    38 columns, and then the flight columns named in ``keep``, as delivered.

    With ``parts`` the rows come in so many partitions. If lookup and weather
    are broadcast, the flights are dealt out before they get their stations and
    measures, so a fraction of the bytes moves.
    """
    small = lookup_is_small(lookup)
    wx = weather_of_stations(weather, lookup, small)
    small_weather = fits_broadcast(wx)
    wx = F.broadcast(wx) if small_weather else wx
    early = parts is not None and small and small_weather
    rows = uncancelled(flights).select(*FLIGHT_KEEP, *keep)
    located = attach_stations(rows.repartition(parts) if early else rows, lookup, small, keep_coordinates)
    coords = [f"{end}_{role}" for end in ENDS for role in COORDINATE_ROLES.values()] if keep_coordinates else []
    enriched = with_both_weathers(located, wx, wx, (*coords, *keep))
    return enriched if early or parts is None else enriched.repartition(parts)


def training_table(enriched: DataFrame, end: str = "both") -> DataFrame:
    """The label and one or both ends' twelve measures (``end``: 'both', 'origin' or 'dest')."""
    ends = {"both": ENDS, "origin": ("ORIGIN",), "dest": ("DEST",)}[end]
    return enriched.select("WEATHER_DELAY", *[f"{p}_{m}" for p in ends for m in MEASURES])
