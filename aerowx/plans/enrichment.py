"""The enrichment job and the flight-side steps it is made of.

``enrich_job`` is the stored job: it reads the lookup file, the weather and
flight locations and writes the enriched table. The ``(spark, data_dir)``
functions run the same steps on the tables of a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerowx.operators import enrich as ops
from aerowx.operators.joins import broadcast_if_small
from aerowx.plans import catalog
from aerowx.schemas import ENRICHED_SCHEMA
from aerowx.session import job_folder
from aerowx.sinks.files import write_csv
from aerowx.sources import tables
from aerowx.sources.csv import read_typed_csv

ENRICHED_MAX_FILES = 8


def lookup_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport-station lookup computed from the raw catalogs (with ``line_no``)."""
    return catalog.matches(spark, data_dir)


def enriched_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched flight table of a data folder, as a plan (nothing stored)."""
    return ops.enrich(tables.flights(spark, data_dir), lookup_frame(spark, data_dir),
                      tables.weather_daily(spark, data_dir))


def enrich_job(spark: SparkSession, lookup_path: str, weather: DataFrame | str,
               flights: DataFrame | str, output: str | None = None,
               max_files: int = ENRICHED_MAX_FILES) -> DataFrame:
    """Enrich flights with both ends' weather; store as CSV when ``output`` is given.

    ``weather`` and ``flights`` are tables or Parquet locations with fixed
    column types (station IDs as text). The output is replaced, so a rerun
    after a stop gives the same files' rows. Returns the stored table when
    written, else the plan.
    """
    lookup = catalog.read_lookup(spark, lookup_path)
    wx = spark.read.parquet(weather) if isinstance(weather, str) else weather
    fl = spark.read.parquet(flights) if isinstance(flights, str) else flights
    if output is None:
        return ops.enrich(fl, lookup, wx)
    write_csv(ops.enrich(fl, lookup, wx, parts=max_files), output, max_files=None)
    return read_typed_csv(spark, output, ENRICHED_SCHEMA)


def enrich_flights_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup, enrich the folder's flights with weather and store the result."""
    lookup_path = job_folder(spark, "airport-stations")
    catalog.build_lookup(tables.station_catalog(spark, data_dir),
                         tables.airport_catalog(spark, data_dir), lookup_path)
    return enrich_job(spark, lookup_path, tables.weather_daily(spark, data_dir),
                      tables.flights(spark, data_dir), output=job_folder(spark, "enriched"))


def uncancelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that were not cancelled (CANCELLED = 0), diverted ones included."""
    return ops.uncancelled(tables.flights(spark, data_dir)).select(
        "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CANCELLED", "DIVERTED",
        "source_file")


def prune_flight_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight reduced to date, airports, two delays and five causes, unchanged."""
    return ops.prune_flights(tables.flights(spark, data_dir))


def clean_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight's kept columns with missing delay causes set to zero."""
    return ops.clean_causes(ops.prune_flights(tables.flights(spark, data_dir)))


def prune_weather_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather row reduced to station, day and the twelve measures."""
    return ops.prune_weather(tables.weather_daily(spark, data_dir))


def replace_weather_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather measures with the 999.9 code cleared, mean temperature excepted."""
    wx = ops.prune_weather(tables.weather_daily(spark, data_dir))
    return ops.replace_sentinels(wx, ops.measures_with_sentinel())


def flights_with_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncancelled flights with the nearest stations of both airports."""
    return ops.flights_with_stations(tables.flights(spark, data_dir), lookup_frame(spark, data_dir))


def flights_with_origin_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncancelled flights with both stations and the raw weather of the origin station."""
    return ops.flights_with_origin_weather(tables.flights(spark, data_dir),
                                           lookup_frame(spark, data_dir),
                                           tables.weather_daily(spark, data_dir))


def enrichment_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept after each enrichment step, to explain a small output.

    One pass over the flights: they are counted by origin, destination and day,
    and each such group is multiplied by its lookup rows and station-days, so no
    joined row is ever made.
    """
    lookup = lookup_frame(spark, data_dir)
    days = tables.weather_daily(spark, data_dir).groupBy("STATION", "DATE").agg(F.count(F.lit(1)).alias("n"))
    matched = lookup.groupBy("airport", "station").agg(F.count(F.lit(1)).alias("m"))
    stations = matched.groupBy("airport").agg(F.sum("m").alias("stations"))
    weather = (matched.join(days, matched["station"] == days["STATION"]).groupBy("airport", "DATE")
               .agg(F.sum(F.col("m") * F.col("n")).alias("weather")))
    flown = F.col("CANCELLED") == 0.0
    delayed = flown & (ops.zero_if_missing(F.col("WEATHER_DELAY")) > 0)
    rows = tables.flights(spark, data_dir).groupBy("ORIGIN", "DEST", "FL_DATE").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(flown).alias("uncancelled"), F.count_if(delayed).alias("delayed"))
    for end in ops.ENDS:
        rows = (rows.join(stations.select(F.col("airport").alias(end), F.col("stations").alias(f"{end}_s")), end, "left")
                .join(weather.select(F.col("airport").alias(end), F.col("DATE").alias("FL_DATE"),
                                     F.col("weather").alias(f"{end}_w")), [end, "FL_DATE"], "left"))
    n = F.col("uncancelled")
    steps = {
        "flights": F.col("flights"), "uncancelled": n, "with_stations": n * F.col("ORIGIN_s") * F.col("DEST_s"),
        "with_origin_weather": n * F.col("ORIGIN_w") * F.col("DEST_s"),
        "enriched": n * F.col("ORIGIN_w") * F.col("DEST_w"),
        "label_nonzero": F.col("delayed") * F.col("ORIGIN_w") * F.col("DEST_w"),
    }
    totals = rows.agg(*[F.coalesce(F.sum(count), F.lit(0)).alias(step) for step, count in steps.items()])
    return totals.select(F.explode(F.array(*[F.struct(F.lit(s).alias("step"), F.col(s).alias("rows")) for s in steps]))
                         .alias("r")).select("r.step", "r.rows")


def quarantine(flights: DataFrame, lookup: DataFrame, weather: DataFrame,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Uncancelled flights that get no enriched row, with the first reason that applies.

    Reasons: 'unknown_origin', 'unknown_dest', 'no_origin_weather' (no
    matched origin station has weather that day), 'no_dest_weather'. Each
    flight is checked against two small derived sets, the known codes and the
    (airport, day) pairs with weather, so no row identity is needed. Further
    flight columns named in ``keep`` follow the reason.
    """
    fl = ops.uncancelled(flights).select("FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN",
                                         "DEST", "source_file", *keep)
    known = broadcast_if_small(lookup.select("airport").distinct())
    station_days = weather.select(F.col("STATION").alias("station"), "DATE").distinct()
    covered = (lookup.select("airport", "station").distinct()
               .join(station_days, "station").select("airport", "DATE").distinct())
    covered = broadcast_if_small(covered)

    def flag(df, end, table, on_date, name):
        keys = table.select(F.col("airport").alias(end),
                            *([F.col("DATE").alias("FL_DATE")] if on_date else []),
                            F.lit(True).alias(name))
        return df.join(keys, [end, "FL_DATE"] if on_date else [end], "left")

    out = flag(fl, "ORIGIN", known, False, "_ko")
    out = flag(out, "DEST", known, False, "_kd")
    out = flag(out, "ORIGIN", covered, True, "_wo")
    out = flag(out, "DEST", covered, True, "_wd")
    reason = (F.when(F.col("_ko").isNull(), "unknown_origin")
              .when(F.col("_kd").isNull(), "unknown_dest")
              .when(F.col("_wo").isNull(), "no_origin_weather")
              .when(F.col("_wd").isNull(), "no_dest_weather"))
    return (out.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "source_file",
                    "reason", *keep))


def quarantine_unenriched_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the uncancelled flights the enrichment cannot use, apart from the enriched table."""
    q = quarantine(tables.flights(spark, data_dir), lookup_frame(spark, data_dir),
                   tables.weather_daily(spark, data_dir))
    path = job_folder(spark, "quarantine")
    q.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def training_table(spark: SparkSession, data_dir: str, end: str) -> DataFrame:
    return ops.training_table(enriched_frame(spark, data_dir), end)


def _stored_training(spark: SparkSession, data_dir: str, end: str) -> DataFrame:
    table = training_table(spark, data_dir, end)
    path = write_csv(table, job_folder(spark, f"training-{end}"), max_files=ENRICHED_MAX_FILES)
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in table.columns])
    return read_typed_csv(spark, path, schema)


def training_table_both_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather-delay label and both ends' twelve measures, stored as CSV."""
    return _stored_training(spark, data_dir, "both")


def training_table_origin_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and origin-end measures, stored as CSV."""
    return _stored_training(spark, data_dir, "origin")


def training_table_dest_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and destination-end measures, stored as CSV."""
    return _stored_training(spark, data_dir, "dest")

