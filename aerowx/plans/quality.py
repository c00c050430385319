"""Data-quality checks of the delivered flight and weather files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.functions.text import file_name
from aerowx.operators.joins import broadcast_if_small
from aerowx.plans.enrichment import lookup_frame
from aerowx.schemas import MEASURES
from aerowx.session import checkpoint_root
from aerowx.sources import tables

STUDY_START, STUDY_END = "2017-01-01", "2019-12-31"


def repeated_rows(df: DataFrame, *outputs: str) -> DataFrame:
    """Distinct rows that occur more than once, with ``copies``.

    Full rows are only compared for candidates: first every row is reduced
    to a 64-bit hash and the hashes are counted (8 bytes a row shuffled,
    combined map-side), then only rows whose hash repeats are grouped exactly
    on all columns. Nulls equal nulls and NaN equals NaN, as in any grouping.
    """
    cols = df.columns
    h = F.xxhash64(*[F.col(c) for c in cols]).alias("_h")
    hashed = df.select("*", h)
    repeated = hashed.groupBy("_h").count().where(F.col("count") > 1).select("_h")
    checkpoint_root(df.sparkSession)
    repeated = repeated.checkpoint()  # read twice below: to measure it and to join it
    candidates = hashed.join(broadcast_if_small(repeated), "_h", "left_semi")
    exact = candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return exact.select(*(outputs or cols), "copies")


def duplicate_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight records delivered more than once (all columns equal)."""
    return repeated_rows(tables.flights(spark, data_dir), "FL_DATE", "OP_CARRIER",
                         "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "source_file")


def duplicate_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days with more than one weather row; these multiply flights in the weather join."""
    wx = tables.weather_daily(spark, data_dir)
    return (wx.groupBy("STATION", "DATE")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("source_file").alias("files"),
                 (F.countDistinct(F.struct(*MEASURES)) == 1).alias("identical"))
            .where(F.col("rows") > 1))


def late_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight records filed in a monthly file later than their flight month."""
    fl = tables.flights(spark, data_dir)
    name = file_name(F.col("source_file"))
    ym = r"([0-9]{4})-([0-9]{2})"
    file_month = (F.regexp_extract(name, ym, 1).try_cast("int") * 12
                  + F.regexp_extract(name, ym, 2).try_cast("int"))
    months_late = file_month - (F.year("FL_DATE") * 12 + F.month("FL_DATE"))
    return (fl.where(name.rlike(ym))
            .select("FL_DATE", "ORIGIN", "DEST", "source_file", months_late.cast("int").alias("months_late"))
            .where(F.col("months_late") >= 1))


def late_weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather rows filed under a year folder other than their date's year."""
    wx = tables.weather_daily(spark, data_dir)
    year_dir = r"(^|/)([0-9]{4})(/|$)"
    file_year = F.regexp_extract("source_file", year_dir, 2).try_cast("int")
    return (wx.where(F.col("source_file").rlike(year_dir))
            .select("STATION", "DATE", "source_file", file_year.alias("file_year"))
            .where(F.col("file_year") != F.year("DATE")))


def weather_sentinel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and missing-value codes (999.9, 9999.9, 99.99) in each weather measure, one pass."""
    wx = tables.weather_daily(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in MEASURES:
        c = F.col(m)
        aggs += [F.count(F.when(c.isNull() | F.isnan(c), 1)).alias(f"{m}__nulls"),
                 F.count(F.when(c == 999.9, 1)).alias(f"{m}__v999_9"),
                 F.count(F.when(c == 9999.9, 1)).alias(f"{m}__v9999_9"),
                 F.count(F.when(c == 99.99, 1)).alias(f"{m}__v99_99")]
    wide = wx.agg(*aggs)
    per_measure = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col("rows").alias("rows"),
                 *[F.col(f"{m}__{k}").alias(k) for k in ("nulls", "v999_9", "v9999_9", "v99_99")])
        for m in MEASURES])
    return wide.select(F.explode(per_measure).alias("r")).select("r.*")


def station_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each station some airport uses: its airports, days with weather, rows, first and last day."""
    used = (lookup_frame(spark, data_dir).groupBy("station")
            .agg(F.count(F.lit(1)).alias("airports")))
    used = broadcast_if_small(used)
    wx = (tables.weather_daily(spark, data_dir)
          .select(F.col("STATION").alias("station"), "DATE")
          .join(used.select("station"), "station", "left_semi"))
    in_span = F.col("DATE").between(F.lit(STUDY_START).cast("date"), F.lit(STUDY_END).cast("date"))
    per_station = wx.groupBy("station").agg(
        F.countDistinct(F.when(in_span, F.col("DATE"))).alias("days"),
        F.count(F.lit(1)).alias("rows"),
        F.min("DATE").alias("first_day"), F.max("DATE").alias("last_day"))
    out = used.join(per_station, "station", "left")
    return out.select("station", "airports", F.coalesce("days", F.lit(0)).alias("days"),
                      F.coalesce("rows", F.lit(0)).alias("rows"), "first_day", "last_day")
