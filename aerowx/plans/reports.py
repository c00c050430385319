"""Analyses of weather delay over enriched or uncancelled flights.

All of them are hash aggregations with map-side partial aggregation, so a
hub airport that carries a large share of the flights is reduced inside
each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.operators import enrich as ops
from aerowx.operators.joins import broadcast_if_small
from aerowx.plans.enrichment import enriched_frame, lookup_frame
from aerowx.schemas import CAUSES
from aerowx.sources import tables

QUANTILES = [0.5, 0.9, 0.99, 0.999]
# Percentile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _delay_summary(df: DataFrame, *keys) -> DataFrame:
    total = F.sum("WEATHER_DELAY")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("WEATHER_DELAY") > 0, 1)).alias("delayed"),
        total.alias("total_minutes"),
        (total / F.count(F.lit(1))).alias("mean_minutes"))


def weather_delay_label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of the label."""
    e = enriched_frame(spark, data_dir)
    return e.agg(F.count(F.lit(1)).alias("n"), F.avg("WEATHER_DELAY").alias("mean"),
                 F.stddev_samp("WEATHER_DELAY").alias("stddev"),
                 F.min("WEATHER_DELAY").alias("min"), F.max("WEATHER_DELAY").alias("max"))


def weather_delay_by_origin_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, delayed flights, total and mean weather delay per origin airport."""
    return _delay_summary(enriched_frame(spark, data_dir), "ORIGIN")


def weather_delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary per calendar month, to show the season of weather delay."""
    e = enriched_frame(spark, data_dir).withColumn("month", F.trunc("DATE", "month"))
    return _delay_summary(e, "month")


def weather_delay_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather delay per carrier over uncancelled flights, and its share of all causes."""
    fl = ops.clean_causes(ops.uncancelled(tables.flights(spark, data_dir)).select("OP_CARRIER", *CAUSES))
    total = F.sum("WEATHER_DELAY")
    all_causes = F.sum(sum((F.col(c) for c in CAUSES[1:]), F.col(CAUSES[0])))
    return fl.groupBy("OP_CARRIER").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("WEATHER_DELAY") > 0, 1)).alias("delayed"),
        total.alias("total_minutes"),
        F.when(all_causes != 0, total / all_causes).alias("share_weather"))


def delay_cause_totals_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes of delay by cause per origin airport over uncancelled flights."""
    fl = ops.clean_causes(ops.uncancelled(tables.flights(spark, data_dir)).select("ORIGIN", *CAUSES))
    names = {"CARRIER_DELAY": "carrier", "WEATHER_DELAY": "weather", "NAS_DELAY": "nas",
             "SECURITY_DELAY": "security", "LATE_AIRCRAFT_DELAY": "late_aircraft"}
    return fl.groupBy("ORIGIN").agg(F.count(F.lit(1)).alias("flights"),
                                    *[F.sum(c).alias(n) for c, n in names.items()])


def route_weather_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather delay per route, with how many distinct stations serve each end.

    Flights are added up by route and stations first, so the distinct counts
    see a few rows per route.
    """
    served = enriched_frame(spark, data_dir).groupBy("ORIGIN", "DEST", "ORIGIN_STATION", "DEST_STATION").agg(
        F.count(F.lit(1)).alias("n"), F.sum("WEATHER_DELAY").alias("minutes"), F.max("WEATHER_DELAY").alias("most"))
    return served.groupBy("ORIGIN", "DEST").agg(
        F.sum("n").alias("flights"), (F.sum("minutes") / F.sum("n")).alias("mean_minutes"),
        F.max("most").alias("max_minutes"),
        F.countDistinct("ORIGIN_STATION").alias("origin_stations"),
        F.countDistinct("DEST_STATION").alias("dest_stations"))


def airport_daily_weather_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather delay per origin airport, a time series for dashboards."""
    e = enriched_frame(spark, data_dir)
    return e.groupBy("ORIGIN", "DATE").agg(
        F.count(F.lit(1)).alias("flights"), F.sum("WEATHER_DELAY").alias("total_minutes"),
        F.max("WEATHER_DELAY").alias("max_minutes"))


def precipitation_bucket(prcp):
    """Inches of precipitation as 'missing', 'none', 'light', 'moderate' or 'heavy'."""
    return (F.when(prcp.isNull() | (prcp == 99.99), "missing")
            .when(prcp == 0, "none")
            .when(prcp < 0.1, "light")
            .when(prcp < 0.5, "moderate")
            .otherwise("heavy"))


def _flag_summary(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("WEATHER_DELAY") > 0, 1)).alias("delayed"),
        F.avg("WEATHER_DELAY").alias("mean_minutes"))


def weather_delay_vs_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather delay by precipitation class at the origin station."""
    e = enriched_frame(spark, data_dir).withColumn("bucket", precipitation_bucket(F.col("ORIGIN_PRCP")))
    return _flag_summary(e, "bucket")


def storm_flag(frshtt):
    """'thunder' when the thunder flag is set, else 'snow' when the snow flag is, else 'none'."""
    return (F.when(F.substring(frshtt, 5, 1) == "1", "thunder")
            .when(F.substring(frshtt, 3, 1) == "1", "snow")
            .otherwise("none"))


def storm_flag_delay_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather delay on days with thunder or snow reported at the origin against other days."""
    lookup = lookup_frame(spark, data_dir)
    flights = ops.uncancelled(tables.flights(spark, data_dir)).select("FL_DATE", "ORIGIN", "DEST", "WEATHER_DELAY")
    used = broadcast_if_small(lookup.select(F.col("station").alias("STATION")).distinct())
    wx = broadcast_if_small(tables.weather_daily(spark, data_dir).select("STATION", "DATE", "FRSHTT")
                            .join(used, "STATION", "left_semi"))
    # The flags come from the weather row that the enrichment joins at the origin, so rows multiply as they do there.
    origin = wx.select(F.col("STATION").alias("ORIGIN_STATION"), F.col("DATE").alias("FL_DATE"), "FRSHTT")
    dest = wx.select(F.col("STATION").alias("DEST_STATION"), F.col("DATE").alias("FL_DATE"))
    joined = (ops.attach_stations(flights, lookup).join(origin, ["ORIGIN_STATION", "FL_DATE"])
              .join(dest, ["DEST_STATION", "FL_DATE"]))
    return _flag_summary(ops.clean_causes(joined, ["WEATHER_DELAY"]).withColumn("flag", storm_flag(F.col("FRSHTT"))), "flag")


def approx_weather_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the label from a mergeable sketch (no global sort)."""
    e = enriched_frame(spark, data_dir)
    qs = e.agg(F.percentile_approx("WEATHER_DELAY", QUANTILES, QUANTILE_ACCURACY).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("value"))
    return qs.select(F.explode(pairs).alias("p")).select("p.q", "p.value")


def approx_distinct_routes_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct (ORIGIN, DEST) routes per carrier from HyperLogLog sketches."""
    fl = tables.flights(spark, data_dir)
    return fl.groupBy("OP_CARRIER").agg(
        F.approx_count_distinct(F.struct("ORIGIN", "DEST"), rsd=0.01).alias("routes"))


def weather_disruption_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals per airport that weather cancelled or delayed, of all delivered flights.

    Every flight counts at both of its ends. The two movements are made in the
    scan and added up before the shuffle, so a hub airport costs one row a task.
    """
    delayed = (F.col("CANCELLED") == 0) & (F.col("WEATHER_DELAY") > 0) & ~F.isnan("WEATHER_DELAY")
    cancelled = (F.col("CANCELLED") == 1) & (F.col("CANCELLATION_CODE") == "B")
    movements = tables.flights(spark, data_dir).select(
        F.explode(F.array(F.struct(F.col("ORIGIN").alias("airport"), F.lit(True).alias("leaves")),
                          F.struct(F.col("DEST").alias("airport"), F.lit(False).alias("leaves")))).alias("m"),
        cancelled.alias("cancelled"), F.when(delayed, F.col("WEATHER_DELAY")).alias("minutes"))
    summary = movements.groupBy("m.airport").agg(
        F.count_if("m.leaves").alias("departures"), F.count_if(~F.col("m.leaves")).alias("arrivals"),
        F.count_if("cancelled").alias("weather_cancelled"), F.count("minutes").alias("weather_delayed"),
        F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("weather_minutes"))
    return summary.withColumn("disrupted_share", (F.col("weather_cancelled") + F.col("weather_delayed"))
                              / (F.col("departures") + F.col("arrivals")))


# Copies of one label value drawn by a single task.
COPIES_PER_BLOCK = 1_000_000


def sampled_labels(enriched: DataFrame, fraction: float, seed: int) -> DataFrame:
    """``WEATHER_DELAY`` of rows that are each drawn with probability ``fraction``.

    Rows with one label are alike here, so they are counted and a hash of seed,
    label and copy number decides on each. The same seed thus draws the same
    labels however the rows are stored or joined.
    """
    counts = enriched.groupBy("WEATHER_DELAY").agg(F.count(F.lit(1)).alias("_c"))
    blocks = counts.select("*", F.explode(F.expr(f"sequence(0L, (_c - 1) div {COPIES_PER_BLOCK})")).alias("_b"))
    first = F.col("_b") * COPIES_PER_BLOCK
    copies = blocks.repartition("WEATHER_DELAY", "_b").select(
        "WEATHER_DELAY", F.explode(F.sequence(first, F.least("_c", first + COPIES_PER_BLOCK) - 1)).alias("_i"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "WEATHER_DELAY", "_i"), F.lit(1 << 30)) / float(1 << 30)
    return copies.where(draw < fraction).select("WEATHER_DELAY")


def sampled_label_stats(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                        seed: int = 12345) -> DataFrame:
    """Label statistics from an independent sample of enriched flights."""
    s = sampled_labels(enriched_frame(spark, data_dir), fraction, seed)
    return s.agg(F.count(F.lit(1)).alias("n"), F.avg("WEATHER_DELAY").alias("mean"),
                 F.stddev_samp("WEATHER_DELAY").alias("stddev"))


# Upper bounds (km, exclusive) of the station-distance bands.
DISTANCE_BANDS = [(10.0, "under 10 km"), (25.0, "10-25 km"), (100.0, "25-100 km"), (500.0, "100-500 km")]
FAR_BAND = "500 km or more"


def distance_band(km):
    """The band of a station distance in km."""
    expr = None
    for bound, name in DISTANCE_BANDS:
        expr = F.when(km < bound, name) if expr is None else expr.when(km < bound, name)
    return expr.otherwise(FAR_BAND)


def weather_delay_by_station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather delay by how far the origin's matched station lies from the airport.

    Matching has no radius limit, so some airports take their weather from a
    distant station; if the measured weather explains delay less well there,
    the share of delayed flights and the mean delay per band show it.
    """
    e = enriched_frame(spark, data_dir).withColumn("band", distance_band(F.col("ORIGIN_STATION_DIST")))
    return e.groupBy("band").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("WEATHER_DELAY") > 0, 1)).alias("delayed"),
        F.avg("WEATHER_DELAY").alias("mean_minutes"),
        F.avg(F.when(F.col("ORIGIN_PRCP") != 99.99, F.col("ORIGIN_PRCP"))).alias("mean_origin_prcp"),
        F.min("ORIGIN_STATION_DIST").alias("min_km"), F.max("ORIGIN_STATION_DIST").alias("max_km"))


def route_weather_delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather delay per route and calendar month, for seasonal route planning."""
    e = enriched_frame(spark, data_dir).withColumn("month", F.trunc("DATE", "month"))
    return e.groupBy("ORIGIN", "DEST", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("WEATHER_DELAY") > 0, 1)).alias("delayed"),
        F.sum("WEATHER_DELAY").alias("total_minutes"),
        F.max("WEATHER_DELAY").alias("max_minutes"))
