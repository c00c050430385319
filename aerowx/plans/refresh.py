"""Keeping the stored enriched table up to date as yearly deliveries arrive.

An enriched row appears with the last of its three inputs: the flight, the
origin's weather or the destination's. Each delivery therefore adds its own
flights with all weather so far, and earlier flights that its weather completes.
Its rows go to a folder of their own, so nothing stored is rewritten and a
repeated delivery replaces only itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerowx.operators import enrich as ops
from aerowx.operators.union import union_all
from aerowx.plans import catalog
from aerowx.schemas import ENRICHED_SCHEMA, FLIGHT_KEEP
from aerowx.session import job_folder
from aerowx.sources import tables

# How the stored table is laid out: one folder per delivery, split by whether its flights are new.
_FOLDERS = [T.StructField("delivery", T.IntegerType()), T.StructField("flights", T.StringType())]
NEW, EARLIER = "new", "earlier"


def delivery_year(date: str) -> Column:
    """The first folder of ``source_file`` named by four digits, else the year of column ``date``."""
    folder = F.regexp_extract("source_file", r"(?:^|/)([0-9]{4})/", 1)
    return F.coalesce(folder.try_cast("int"), F.year(date)).alias("delivery")


def add_delivery(table: str, year: int, lookup: DataFrame, flights: DataFrame, weather: DataFrame) -> None:
    """Add one delivery's rows to the enriched table stored at ``table``.

    ``flights`` and ``weather`` hold what was delivered up to now, with the year
    in ``delivery``. Run deliveries in order of year; running one again, also
    after a stop, leaves the same rows.
    """
    small = ops.lookup_is_small(lookup)
    known = weather.where(F.col("delivery") <= year)
    fresh, before = known.where(F.col("delivery") == year), known.where(F.col("delivery") < year)
    new_wx, old_wx, all_wx = (ops.used_weather(w, lookup, small) for w in (fresh, before, known))

    def located(rows: DataFrame) -> DataFrame:
        return ops.attach_stations(ops.uncancelled(rows).select(*FLIGHT_KEEP), lookup, small)

    added = ops.with_both_weathers(located(flights.where(F.col("delivery") == year)), all_wx, all_wx)
    # Only earlier flights on days that the new weather covers can be completed.
    days = fresh.agg(F.min("DATE").alias("first"), F.max("DATE").alias("last")).first()
    earlier = located(flights.where((F.col("delivery") < year) & F.col("FL_DATE").between(days["first"], days["last"])))
    completed = [ops.with_both_weathers(earlier, new_wx, all_wx), ops.with_both_weathers(earlier, old_wx, new_wx)]
    (union_all([added.withColumn("flights", F.lit(NEW)), *(c.withColumn("flights", F.lit(EARLIER)) for c in completed)])
     .write.mode("overwrite").partitionBy("flights").parquet(f"{table}/delivery={year}"))


def read_enriched(spark: SparkSession, table: str) -> DataFrame:
    """The stored enriched table, with the delivery that added each row."""
    return spark.read.schema(T.StructType([*ENRICHED_SCHEMA.fields, *_FOLDERS])).parquet(table)


def refresh_report(enriched: DataFrame, flights: DataFrame, weather: DataFrame) -> DataFrame:
    """What each delivery brought and added, and how many rows were stored after it."""
    delivered = (flights.groupBy("delivery").agg(F.count(F.lit(1)).alias("delivered_flights"))
                 .join(weather.select("delivery").distinct(), "delivery", "full"))
    added = enriched.groupBy("delivery").agg(
        F.count(F.lit(1)).alias("added_rows"), F.count_if(F.col("flights") == EARLIER).alias("completed_rows"))
    rows = delivered.join(added, "delivery", "left").na.fill(0, ["delivered_flights", "added_rows", "completed_rows"])
    # One row per year, so a running sum over all of them stays small.
    so_far = F.sum("added_rows").over(Window.orderBy("delivery"))
    return rows.select(F.col("delivery").alias("year"), "delivered_flights", "added_rows", "completed_rows",
                       so_far.alias("total_rows"))


def refresh_enriched_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the folder's deliveries to an enriched table year by year; report what each one added.

    Rows whose delivery year is unknown (neither folder nor date) are left out.
    """
    root = job_folder(spark, "deliveries")
    staged = {}
    # Split by year once, so that a delivery reads its own rows only.
    for name, date, rows in (("flights", "FL_DATE", tables.flights(spark, data_dir)),
                             ("weather", "DATE", tables.weather_daily(spark, data_dir))):
        columns = [*FLIGHT_KEEP, "CANCELLED"] if name == "flights" else ops.prune_weather(rows).columns
        (rows.select(*columns, delivery_year(date)).where("delivery is not null")
         .write.partitionBy("delivery").parquet(f"{root}/{name}"))
        schema = T.StructType([*rows.select(*columns).schema.fields, _FOLDERS[0]])
        staged[name] = spark.read.schema(schema).parquet(f"{root}/{name}")
    flights, weather = staged["flights"], staged["weather"]
    lookup, table = catalog.matches(spark, data_dir), f"{root}/enriched"
    years = flights.select("delivery").union(weather.select("delivery")).distinct().orderBy("delivery")
    for row in years.toLocalIterator():
        add_delivery(table, row["delivery"], lookup, flights, weather)
    return refresh_report(read_enriched(spark, table), flights, weather)
