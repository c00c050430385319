"""Size checks of sides that are to be broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerowx.operators.joins import fits_broadcast


def test_elements_of_arrays_count(spark):
    rows = spark.range(100).select("id", F.sequence(F.lit(1), F.lit(1000)).alias("values"))
    assert not fits_broadcast(rows, max_bytes=100_000)
    assert fits_broadcast(rows, max_bytes=1_000_000)
    assert fits_broadcast(rows.limit(0), max_bytes=0)
    assert fits_broadcast(rows.select("id", F.lit(None).cast("array<double>").alias("values")), max_bytes=100_000)
