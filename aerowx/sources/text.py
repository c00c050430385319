"""Numbered lines of text files, computed without funnelling the file through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_INDEX_BITS = (1 << 33) - 1


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no`` (1-based, in file order; files in path order) and ``line`` of text files.

    Each scan split keeps its lines in order, so a line's number is the
    lines of all earlier splits plus its index within its split. Only one
    row per split (its line count) is ordered globally; the lines themselves
    stay in their partitions.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_INDEX_BITS))).alias("_idx"))
    splits = (lines.groupBy("_file", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")))
    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_offset"))
    numbered = lines.join(F.broadcast(offsets), ["_file", "_block"])
    return numbered.select((F.col("_offset") + F.col("_idx") - F.col("_first") + 1).alias("line_no"), "line")
