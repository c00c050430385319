"""Reading the stored input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def airport_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the airport catalog: ``line_no``, ``line``."""
    return read_table(spark, data_dir, "airport_catalog")


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the fixed-width station catalog: ``line_no``, ``line``."""
    return read_table(spark, data_dir, "station_catalog")


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily station summaries with their delivering ``source_file``."""
    return read_table(spark, data_dir, "weather_daily")


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time flight records with their delivering ``source_file``."""
    return read_table(spark, data_dir, "flights")
