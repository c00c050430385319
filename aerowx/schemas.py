"""Column groups and fixed schemas of the flight-delay tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve daily weather measures, in the feature order of the models.
MEASURES = ["TEMP", "DEWP", "SLP", "STP", "VISIB", "WDSP", "MXSPD", "GUST", "MAX", "MIN", "PRCP", "SNDP"]

# Minutes of delay by cause; WEATHER_DELAY is the label of the models.
CAUSES = ["CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY"]

LABEL = "WEATHER_DELAY"

# The missing-value code cleared by the enrichment, and the measure it is kept in.
SENTINEL = 999.9
SENTINEL_EXEMPT = ["TEMP"]

ORIGIN_MEASURES = [f"ORIGIN_{m}" for m in MEASURES]
DEST_MEASURES = [f"DEST_{m}" for m in MEASURES]
# Slots 0-11 hold the origin's measures and 12-23 the destination's.
FEATURES = ORIGIN_MEASURES + DEST_MEASURES

# Columns of the enriched flight table, in stored order.
ENRICHED_COLUMNS = (
    ["DEST_STATION", "DEST_STATION_DIST", "ORIGIN_STATION", "ORIGIN_STATION_DIST",
     "ORIGIN", "DEST", "DEP_DELAY", "ARR_DELAY"]
    + CAUSES + ORIGIN_MEASURES + ["DATE"] + DEST_MEASURES
)

ENRICHED_SCHEMA = T.StructType([
    T.StructField(c, T.StringType() if c in ("ORIGIN", "DEST") or c.endswith("_STATION")
                  else T.DateType() if c == "DATE" else T.DoubleType())
    for c in ENRICHED_COLUMNS
])

# The stored airport-to-station lookup.
LOOKUP_SCHEMA = T.StructType([
    T.StructField("airport", T.StringType()),
    T.StructField("a_lat", T.DoubleType()),
    T.StructField("a_lon", T.DoubleType()),
    T.StructField("station", T.StringType()),
    T.StructField("s_lat", T.DoubleType()),
    T.StructField("s_lon", T.DoubleType()),
    T.StructField("station_dist", T.DoubleType()),
])
LOOKUP_COLUMNS = [f.name for f in LOOKUP_SCHEMA.fields]

_D, _S, _L = T.DoubleType(), T.StringType(), T.LongType()

# On-time flight records as delivered in monthly CSV files.
FLIGHT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("FL_DATE", T.DateType()), ("OP_CARRIER", _S), ("OP_CARRIER_FL_NUM", _L), ("ORIGIN", _S),
    ("DEST", _S), ("CRS_DEP_TIME", _L), ("DEP_TIME", _D), ("DEP_DELAY", _D), ("TAXI_OUT", _D),
    ("WHEELS_OFF", _D), ("WHEELS_ON", _D), ("TAXI_IN", _D), ("CRS_ARR_TIME", _L), ("ARR_TIME", _D),
    ("ARR_DELAY", _D), ("CANCELLED", _D), ("CANCELLATION_CODE", _S), ("DIVERTED", _D),
    ("CRS_ELAPSED_TIME", _D), ("ACTUAL_ELAPSED_TIME", _D), ("AIR_TIME", _D), ("DISTANCE", _D),
    ("CARRIER_DELAY", _D), ("WEATHER_DELAY", _D), ("NAS_DELAY", _D), ("SECURITY_DELAY", _D),
    ("LATE_AIRCRAFT_DELAY", _D), ("unnamed_27", _S),
]])

# Column names in the header of delivered monthly flight files, in schema order.
FLIGHT_FILE_HEADER = [f.name for f in FLIGHT_SCHEMA.fields][:-1] + ["Unnamed: 27"]

# Daily station summaries as delivered in per-station yearly files.
WEATHER_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("STATION", _S), ("DATE", T.DateType()), ("LATITUDE", _D), ("LONGITUDE", _D), ("ELEVATION", _D),
    ("NAME", _S), ("TEMP", _D), ("TEMP_ATTRIBUTES", _S), ("DEWP", _D), ("DEWP_ATTRIBUTES", _S),
    ("SLP", _D), ("SLP_ATTRIBUTES", _S), ("STP", _D), ("STP_ATTRIBUTES", _S), ("VISIB", _D),
    ("VISIB_ATTRIBUTES", _S), ("WDSP", _D), ("WDSP_ATTRIBUTES", _S), ("MXSPD", _D), ("GUST", _D),
    ("MAX", _D), ("MAX_ATTRIBUTES", _S), ("MIN", _D), ("MIN_ATTRIBUTES", _S), ("PRCP", _D),
    ("PRCP_ATTRIBUTES", _S), ("SNDP", _D), ("FRSHTT", _S),
]])

# The flight columns the enrichment keeps.
FLIGHT_KEEP = ["FL_DATE", "ORIGIN", "DEST", "DEP_DELAY", "ARR_DELAY"] + CAUSES
