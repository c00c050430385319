"""Selecting, extracting and compacting the per-station weather archive.

The archive delivers one file per station and year, named after the station
(``<station>.csv``, ``<station>.csv.gz`` ...). Selecting by file name keeps
whole files of the stations airports use; the key set is bounded by the
station catalog and is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.functions.text import file_name, file_stem
from aerowx.operators.joins import broadcast_if_small
from aerowx.plans.enrichment import lookup_frame
from aerowx.session import job_folder
from aerowx.sinks.files import compact_rows
from aerowx.sources import tables

# Rows of one station written by a single task of the extraction.
ROWS_PER_STATION_TASK = 1_000_000


def with_stem(weather: DataFrame) -> DataFrame:
    """Weather rows with ``stem``: their file name up to its first dot (null without a dot)."""
    return weather.withColumn("stem", file_stem(file_name(F.col("source_file"))))


def select_by_stem(weather: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose file stem equals a key exactly (``keys`` has one column, ``stem``)."""
    return with_stem(weather).join(broadcast_if_small(keys.distinct()),
                                   "stem", "left_semi")


def used_station_keys(lookup: DataFrame) -> DataFrame:
    """The station key set of the matched lookup, as ``stem``."""
    return lookup.select(F.col("station").alias("stem")).distinct()


def weather_files_for_stations(spark: SparkSession, data_dir: str, keys: list[str] | None = None) -> DataFrame:
    """Weather rows from the files of the given stations (default: stations airports use)."""
    if keys is None:
        key_frame = used_station_keys(lookup_frame(spark, data_dir))
    else:
        key_frame = spark.createDataFrame([(k,) for k in keys], "stem string")
    return select_by_stem(tables.weather_daily(spark, data_dir), key_frame).select(
        "STATION", "DATE", "source_file", "stem")


def weather_for_used_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather rows whose STATION some airport is matched to; a semi-join never repeats rows."""
    used = broadcast_if_small(lookup_frame(spark, data_dir).select(F.col("station").alias("STATION"))
                              .distinct())
    return (tables.weather_daily(spark, data_dir).join(used, "STATION", "left_semi")
            .select("STATION", "DATE", "source_file"))


def extract_station_weather(weather: DataFrame, lookup: DataFrame, output: str) -> DataFrame:
    """Store the weather files of used stations, partitioned by station, replacing earlier output.

    Every kept row stays, from every folder and year; files that share a
    name never overwrite each other because rows, not files, are stored.
    """
    kept = select_by_stem(weather, used_station_keys(lookup)).withColumnRenamed("stem", "station_key")
    # One task (and file) per station, except that a station with more than
    # ROWS_PER_STATION_TASK rows is split over several, so a station holding
    # a large share of the archive does not rest on one task.
    parts = (kept.groupBy("station_key").count()
             .select("station_key", F.ceil(F.col("count") / ROWS_PER_STATION_TASK).alias("_parts")))
    salted = (kept.join(broadcast_if_small(parts), "station_key")
              .withColumn("_salt", F.pmod(F.xxhash64("source_file", "DATE"), F.col("_parts"))))
    (salted.repartition("station_key", "_salt").drop("_parts", "_salt")
     .write.mode("overwrite").partitionBy("station_key").parquet(output))
    return weather.sparkSession.read.parquet(output).select(*weather.columns)


def extract_station_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extraction into a fresh work location and return the stored rows."""
    return extract_station_weather(tables.weather_daily(spark, data_dir), lookup_frame(spark, data_dir),
                                   job_folder(spark, "station-weather"))


def compact_weather(weather: DataFrame, output: str, max_files: int = 1) -> DataFrame:
    """Rewrite the archive's rows as at most ``max_files`` files.

    Rows of one source file stay together and in their delivered order; no
    row is lost, changed or added. ``weather`` must be read straight from files,
    whose order (by name) and rows' places in them give the delivered order.
    """
    placed = weather.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    compact_rows(placed, output, "source_file", ["_file", "_row"], max_files=max_files)
    return weather.sparkSession.read.parquet(output).drop("_file", "_row")


def compact_weather_archive(spark: SparkSession, data_dir: str, max_files: int = 1) -> DataFrame:
    """Compact the weather archive into a fresh work location and return its rows."""
    out = compact_weather(tables.weather_daily(spark, data_dir), job_folder(spark, "weather-compact"),
                          max_files=max_files)
    return out.select("STATION", "DATE", "source_file")
