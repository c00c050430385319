"""Enrichment when the weather is too large to broadcast: tables stored by day, joined where they lie.

Both ends of a flight need weather of the same day. Flights and weather are
therefore stored in buckets of the day, and each day of flights is dealt over
``parts``, of which each has a copy of that day's weather. A bucket of flights
then finds the weather of both its ends in one bucket of weather, so the stored
flights are never exchanged again, however often weather is delivered anew, and
neither a busy airport nor a busy day is more than its share of a task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.operators import enrich as ops
from aerowx.plans.enrichment import lookup_frame
from aerowx.session import job_folder
from aerowx.sources import tables

# Flights of one day that a task should handle at most.
FLIGHTS_PER_PART = 2_000_000
BUCKETS = 64
# Lets a join use buckets of the day and part although it also compares stations.
_PARTIAL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def _store(df: DataFrame, day: str, folder: str, buckets: int) -> str:
    """Store ``df`` in buckets of ``day`` and ``part``; returns the name of the new table."""
    name = f"daily_{uuid.uuid4().hex}"
    (df.repartition(buckets, day, "part").write.option("path", folder)
     .bucketBy(buckets, day, "part").saveAsTable(name))
    return name


def parts_for(flights: DataFrame, per_part: int = FLIGHTS_PER_PART) -> int:
    """Into how many parts a day of flights must be cut so that none exceeds ``per_part`` by much."""
    busiest = flights.groupBy("FL_DATE").count().agg(F.max("count").alias("n")).first()["n"] or 0
    return max(1, -(-busiest // per_part))


def store_daily_flights(flights: DataFrame, lookup: DataFrame, folder: str, parts: int, buckets: int = BUCKETS) -> str:
    """Store the uncancelled flights with their stations by day; returns the table's name."""
    located = ops.attach_stations(ops.prune_flights(ops.uncancelled(flights)), lookup)
    return _store(located.withColumn("part", F.pmod(F.xxhash64("*"), F.lit(parts)).cast("int")), "FL_DATE", folder, buckets)


def store_daily_weather(weather: DataFrame, lookup: DataFrame, folder: str, parts: int, buckets: int = BUCKETS) -> str:
    """Store the weather of the lookup's stations by day, one copy for each part; returns the table's name."""
    stations = lookup.select(F.col("station").alias("STATION")).distinct()
    used = ops.prune_weather(weather).join(stations, "STATION", "left_semi")
    return _store(used.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))), "DATE", folder, buckets)


def join_daily(spark: SparkSession, flights: str, weather: str) -> DataFrame:
    """The enriched rows of two tables stored by day, with the same ``parts`` and number of buckets."""
    # Built into a hash table bucket by bucket, the weather needs no sorted flights.
    wx = spark.table(weather).hint("shuffle_hash")
    return ops.with_both_weathers(spark.table(flights), wx, wx, by=("part",))


def enrich_daily(spark: SparkSession, flights: str, weather: str, output: str) -> DataFrame:
    """Store ``join_daily`` of two tables as Parquet, replacing earlier output; returns the stored rows."""
    before = spark.conf.get(_PARTIAL_KEYS)
    spark.conf.set(_PARTIAL_KEYS, "false")
    try:
        join_daily(spark, flights, weather).write.mode("overwrite").parquet(output)
    finally:
        spark.conf.set(_PARTIAL_KEYS, before)
    return spark.read.parquet(output)


def enrich_flights_by_day(spark: SparkSession, data_dir: str, per_part: int = FLIGHTS_PER_PART) -> DataFrame:
    """The enriched flights of a data folder, joined from tables stored by day."""
    flights, lookup = tables.flights(spark, data_dir), lookup_frame(spark, data_dir)
    parts = parts_for(flights, per_part)
    stored = [store_daily_flights(flights, lookup, job_folder(spark, "daily-flights"), parts),
              store_daily_weather(tables.weather_daily(spark, data_dir), lookup, job_folder(spark, "daily-weather"), parts)]
    try:
        return enrich_daily(spark, *stored, job_folder(spark, "enriched-daily"))
    finally:
        for name in stored:
            spark.sql(f"DROP TABLE {name}")
