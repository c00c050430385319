"""Streaming jobs over flight files as they land.

Flight files are read as a file stream and joined to the fixed lookup and
weather tables (stream-static joins, broadcast after a size check), so each
micro-batch is a map-only stage. Every job keeps its progress and state in
a checkpoint location: stopped and restarted, it resumes after the last
committed batch, with no file lost or counted twice. Files may arrive in
any order, and late rows count in full (there is no watermark).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerowx.models.features import complete_rows
from aerowx.operators import enrich as ops
from aerowx.sources.csv import parse_lines
from aerowx.schemas import FEATURES, FLIGHT_SCHEMA
from aerowx.session import checkpoint_root

FLIGHT_FILE_SCHEMA = T.StructType(FLIGHT_SCHEMA.fields + [T.StructField("source_file", T.StringType())])


def flight_file_stream(spark: SparkSession, landing: str, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Flight records from files arriving in ``landing``.

    Parquet files carry ``source_file`` as a column; CSV files (one header
    each, columns in schema order) are parsed line by line like the batch
    readers, and ``source_file`` is the file a line came from.
    """
    reader = spark.readStream.schema(FLIGHT_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        lines = (spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger or 1000)
                 .text(landing).select("value", F.col("_metadata.file_path").alias("source_file")))
        return parse_lines(lines, FLIGHT_SCHEMA, keep=("source_file",))
    return reader.format(fmt).load(landing)


def _stored_weather(weather: DataFrame, lookup: DataFrame) -> DataFrame:
    """The weather that the lookup's stations need, stored once so that no batch reads the archive."""
    checkpoint_root(weather.sparkSession)
    return ops.used_weather(weather, lookup).checkpoint()


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_enrich_stream(flights: DataFrame, lookup: DataFrame, weather: DataFrame, output: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the enriched rows of each micro-batch of ``flights`` to the Parquet table ``output``."""
    enriched = ops.enrich(flights, lookup, _stored_weather(weather, lookup))
    writer = (enriched.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def airport_summary(enriched: DataFrame) -> DataFrame:
    """Running per-origin counts and minutes of weather delay (the streaming state)."""
    return enriched.groupBy("ORIGIN").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("WEATHER_DELAY") > 0, 1)).alias("delayed"),
        F.sum("WEATHER_DELAY").alias("total_minutes"))


def start_airport_summary_stream(flights: DataFrame, lookup: DataFrame, weather: DataFrame,
                                 output: str, checkpoint: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Keep a per-airport weather-delay summary table up to date as flight files arrive.

    The aggregation state lives in the checkpoint. Each batch stores the full
    summary (one row per airport, a bounded table) in place of the last but one,
    so a complete one is there at any moment; ``read_airport_summary`` finds it.
    Replaying a batch after a failure stores the same summary again.
    """
    summary = airport_summary(ops.enrich(flights, lookup, _stored_weather(weather, lookup)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # One file, so that a reader sees all of a summary or nothing of it.
        (batch.withColumn("mean_minutes", F.col("total_minutes") / F.col("flights"))
         .withColumn("batch", F.lit(batch_id)).coalesce(1)
         .write.mode("overwrite").parquet(f"{output}/slot={batch_id % 2}"))

    writer = (summary.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def read_airport_summary(spark: SparkSession, output: str) -> DataFrame:
    """The latest complete summary that ``start_airport_summary_stream`` stored at ``output``."""
    stored = spark.read.option("ignoreMissingFiles", True).parquet(output)
    latest = stored.agg(F.max("batch").alias("batch"))
    return stored.join(F.broadcast(latest), "batch", "left_semi").drop("batch", "slot")


def start_scoring_stream(flights: DataFrame, lookup: DataFrame, weather: DataFrame,
                         model: PipelineModel, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Score enriched rows with a saved model as flight files land; append to ``output``."""
    rows = complete_rows(ops.enrich(flights, lookup, _stored_weather(weather, lookup)))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    scored = model.transform(assembled).select("ORIGIN", "DEST", "DATE", "WEATHER_DELAY", "prediction")
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)
