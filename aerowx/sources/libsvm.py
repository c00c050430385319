"""Sparse labeled text (LIBSVM): ``label index:value ...`` with 1-based ascending indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """``label, features`` with exactly ``num_features`` slots.

    Passing the width matters: inferred from the file, a width would be too
    narrow whenever the last features are zero (and so omitted) on every line.
    """
    return (spark.read.format("libsvm")
            .option("numFeatures", num_features)
            .load(path))
