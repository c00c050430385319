"""Streaming extraction of used stations' weather as archive files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerowx.plans.weather_files import select_by_stem
from aerowx.sources.csv import parse_lines
from aerowx.schemas import WEATHER_SCHEMA

WEATHER_FILE_SCHEMA = T.StructType(WEATHER_SCHEMA.fields + [T.StructField("source_file", T.StringType())])


def weather_file_stream(spark: SparkSession, landing: str, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Weather rows from files arriving in ``landing``."""
    reader = spark.readStream.schema(WEATHER_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        lines = (spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger or 1000)
                 .text(landing).select("value", F.col("_metadata.file_path").alias("source_file")))
        return parse_lines(lines, WEATHER_SCHEMA, keep=("source_file",))
    return reader.format(fmt).load(landing)


def start_weather_extract_stream(weather: DataFrame, keys: DataFrame, output: str, checkpoint: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Append the rows of used stations' files to ``output``, partitioned by station.

    ``keys`` (one column, ``stem``) is fixed when the stream starts.
    """
    kept = select_by_stem(weather, keys).withColumnRenamed("stem", "station_key")
    writer = (kept.writeStream.format("parquet").outputMode("append")
              .partitionBy("station_key")
              .option("path", output).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
