"""File sinks: CSV tables, the lookup file, LIBSVM and compaction of small files.

Outputs are folders of part files written with ``mode('overwrite')``, so a
rerun after a stop replaces a partial output with the same rows.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerowx.schemas import LOOKUP_COLUMNS
from aerowx.sources.delivered import read_by_name

# Part-file folders get no _SUCCESS marker, which tools that merge or
# concatenate the parts would otherwise read as data.
_NO_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Text is written as it is, white space at its ends included.
_CSV = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, max_files: int | None = 8) -> str:
    """CSV with a header in at most ``max_files`` part files, replacing earlier output.

    A round-robin repartition (not a coalesce) sets the file count, so the
    work upstream of the write keeps all of its tasks. With None there is a
    file for each partition that ``df`` has.
    """
    rows = df.repartition(max_files) if max_files else df
    rows.write.mode("overwrite").options(**_NO_MARKER, **_CSV).csv(path)
    return path


def write_lookup(lookup: DataFrame, path: str) -> str:
    """The airport-station lookup as one CSV file with a header, in catalog order.

    The lookup has one row per catalogued airport, so one task sorts and
    writes it.
    """
    ordered = lookup.repartition(1).sortWithinPartitions("line_no").select(*LOOKUP_COLUMNS)
    ordered.write.mode("overwrite").options(**_NO_MARKER, **_CSV).csv(path)
    return path


def libsvm_lines(labeled: DataFrame) -> DataFrame:
    """``label index:value ...`` text lines: 1-based ascending indices, zero values omitted."""
    arr = vector_to_array(F.col("features"), "float64") \
        if not isinstance(labeled.schema["features"].dataType, T.ArrayType) else F.col("features")
    entries = F.filter(F.transform(arr, lambda x, i: F.struct((i + 1).alias("i"), x.alias("v"))),
                       lambda e: e["v"] != 0)
    pairs = F.transform(entries, lambda e: F.concat(e["i"].cast("string"), F.lit(":"),
                                                    e["v"].cast("string")))
    return labeled.select(F.concat_ws(" ", F.col("label").cast("double").cast("string"), pairs)
                          .alias("value"))


def write_libsvm(labeled: DataFrame, path: str) -> str:
    """``label, features`` rows as LIBSVM text (zero values omitted), replacing earlier output."""
    libsvm_lines(labeled).write.mode("overwrite").options(**_NO_MARKER).text(path)
    return path


def merge_csv_parts(spark: SparkSession, src: str, dst: str, max_files: int = 1, columns: list[str] | None = None,
                    nested: bool = False) -> str:
    """Merge CSV files, each with its own header, into at most ``max_files`` files with one header each.

    Values go under their own column's name wherever a file has them, and are
    copied as text, so nothing is reformatted on the way. A column that a file
    lacks is null in its rows. If ``columns`` are given, a file with any other
    column makes the job fail, and earlier output stays. ``nested`` also takes the
    files of folders below ``src``. Files whose names begin with '_' or '.' (markers,
    checksums) are skipped.
    """
    parts = read_by_name(spark, src, columns, nested=nested)
    (parts.repartition(max_files).write.mode("overwrite")
     .options(**_NO_MARKER, **_CSV, escape='"').csv(dst))
    return dst


def compact_rows(df: DataFrame, dst: str, group_col: str, order_cols: list[str],
                 max_files: int = 1) -> str:
    """Rewrite ``df`` as at most ``max_files`` Parquet files.

    Rows sharing ``group_col`` (the file they came from) go to the same file
    and keep their order by ``order_cols``.
    """
    (df.repartition(max_files, group_col)
     .sortWithinPartitions(group_col, *order_cols)
     .write.mode("overwrite").parquet(dst))
    return dst


def concatenate_text(spark: SparkSession, src: str, dst: str, max_files: int = 1) -> str:
    """Every line of every text file below ``src`` in at most ``max_files`` files.

    Each file's lines stay together and in order, its header included, as a
    concatenation of the files would give; lines carry no file marker.
    """
    lines = (spark.read.option("recursiveFileLookup", True).text(src)
             .select("value",
                     F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_pos")))
    (lines.repartition(max_files, "_file")
     .sortWithinPartitions("_file", "_block", "_pos")
     .select("value")
     .write.mode("overwrite").options(**_NO_MARKER).text(dst))
    return dst
