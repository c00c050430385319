"""Loading deliveries as they come: trees of CSV files without a schema, or with damaged files among them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerowx.sources.delivered import (
    CSV_FORMAT, column_types, damaged_files, files_with_keys, list_files, read_by_name, relative_path, with_types,
)


def load_csv_tree(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Store a tree of CSV files as Parquet with the column types that its values allow.

    Returns the types found, as ``column_types`` does. Earlier output is replaced.
    """
    rows = read_by_name(spark, source)
    types = spark.createDataFrame(column_types(rows).collect(), "column string, type string, filled long")
    with_types(rows, types).write.mode("overwrite").parquet(output)
    return types


def load_station_archive(spark: SparkSession, archive: str, keys: DataFrame, schema: T.StructType,
                         output: str) -> DataFrame:
    """Store the readable files of the stations in ``keys(stem)`` and report on every file that is needed.

    A file is needed if the part of its name before the first dot is a key. The
    report has ``source_file`` (its path in the archive), ``station`` (the key),
    ``status`` (``read``, or ``damaged`` if it must be fetched again) and the
    number of ``rows`` stored. A key without any file has one row with the status
    ``missing``. Nothing of a damaged file is stored, and files of other stations
    are never opened. Earlier output is replaced; it holds the columns of
    ``schema`` and ``source_file``.
    """
    needed = files_with_keys(list_files(spark, archive), keys).select("file", "stem").collect()
    checked = damaged_files(spark, [row["file"] for row in needed], schema.names).collect()
    damaged = {row["file"]: row["damaged"] for row in checked}
    sound = [file for file in damaged if not damaged[file]]
    path = relative_path(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), archive)
    # Without any sound file, an empty table is stored.
    rows = (spark.read.options(**CSV_FORMAT, multiLine=True, mode="DROPMALFORMED").schema(schema).csv(sound)
            .select("*", path.alias("source_file")) if sound
            else spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("source_file", T.StringType())])))
    rows.write.mode("overwrite").parquet(output)

    counts = spark.read.parquet(output).groupBy("source_file").agg(F.count("*").alias("rows"))
    files = spark.createDataFrame([(row["file"], row["stem"], damaged[row["file"]]) for row in needed],
                                  "file string, station string, damaged boolean")
    report = (files.withColumn("source_file", relative_path(F.col("file"), archive))
              .join(counts, "source_file", "left"))
    missing = keys.select(F.col("stem").alias("station")).distinct().join(files, "station", "left_anti")
    return (report.select("source_file", "station", F.when(F.col("damaged"), "damaged").otherwise("read").alias("status"),
                          F.coalesce("rows", F.lit(0)).alias("rows"))
            .unionByName(missing.select(F.lit(None).cast("string").alias("source_file"), "station",
                                        F.lit("missing").alias("status"), F.lit(0).cast("long").alias("rows"))))
