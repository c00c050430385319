"""Labeled feature rows, a repeatable hold-out split and categorical indexing."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler, VectorIndexer, VectorIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerowx.schemas import FEATURES, LABEL

DEFAULT_SEED = 12345
TEST_FRACTION = 0.1
MAX_CATEGORIES = 4
# Copies of one row emitted by a single task before the work is spread out.
_COPIES_PER_BLOCK = 1_000_000


def complete_rows(training: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Training rows without a null or NaN measure."""
    ok = F.lit(True)
    for c in features:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return training.where(ok)


def feature_arrays(training: DataFrame, features: list[str] = FEATURES,
                   label: str = LABEL) -> DataFrame:
    """``label`` and ``features`` as ``array<double>`` in slot order, complete rows only."""
    rows = complete_rows(training, features)
    return rows.select(F.col(label).cast("double").alias("label"),
                       F.array(*[F.col(c).cast("double") for c in features]).alias("features"))


def assemble(training: DataFrame, features: list[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """``label`` and a ``features`` vector, complete rows only (Spark ML's input shape)."""
    rows = complete_rows(training, features).withColumnRenamed(label, "label")
    return VectorAssembler(inputCols=features, outputCol="features").transform(rows) \
        .select(F.col("label").cast("double").alias("label"), "features")


def to_vectors(arrays: DataFrame) -> DataFrame:
    """Replace an ``array<double>`` ``features`` column by a dense vector."""
    return arrays.withColumn("features", array_to_vector("features"))


def to_arrays(vectors: DataFrame) -> DataFrame:
    """Replace a vector ``features`` column by ``array<double>``."""
    return vectors.withColumn("features", vector_to_array("features"))


def holdout_split(rows: DataFrame, seed: int = DEFAULT_SEED, test_fraction: float = TEST_FRACTION,
                  key_cols: list[str] | None = None) -> DataFrame:
    """Mark about ``test_fraction`` of the rows ``test``, repeatably and whatever the partitioning.

    Identical rows are counted once (a hash aggregate, combined map-side),
    then a row with ``c`` copies sends ``floor(c * fraction + u)`` of them to
    the test part, ``u`` being a uniform number hashed from the seed and the
    row. Every copy comes back exactly once, a single row is held out with
    probability ``fraction``, and many copies of one row are split in that
    proportion instead of landing on one side together. Copies are re-emitted
    where the row was counted; a row with more copies than a block is cut
    into blocks that a shuffle spreads over tasks, so it never rests on one
    task. The order within partitions is fixed too, so a seeded model
    trained on the result is reproducible.

    With ``key_cols``, rows keep all their columns and those with equal keys
    stay together on one side.
    """
    if key_cols:
        place = F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(1 << 30)) / float(1 << 30)
        return rows.withColumn("test", place < test_fraction)
    marked = mark_test(numbered_copies(rows), seed, test_fraction)
    return marked.select(*rows.columns, "test")


def numbered_copies(rows: DataFrame) -> DataFrame:
    """All rows, those that are alike side by side: ``_c`` is how many there are, ``_i`` numbers them from 0.

    This is the part of a split that doesn't depend on its seed. Stored once, it
    serves any number of splits by ``mark_test``, which moves no row.
    """
    cols = rows.columns
    counted = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    # Rows with up to a block of copies are re-emitted where they were counted;
    # only heavier rows are cut into blocks that a shuffle spreads over tasks.
    light = counted.where(F.col("_c") <= _COPIES_PER_BLOCK).select(
        *cols, "_c", F.explode(F.sequence(F.lit(0), F.col("_c") - 1)).alias("_i"))
    blocks = counted.where(F.col("_c") > _COPIES_PER_BLOCK).select(
        *cols, "_c", F.xxhash64(*cols).alias("_h"),
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_c") - 1) / _COPIES_PER_BLOCK))).alias("_b"))
    first = F.col("_b") * _COPIES_PER_BLOCK
    last = F.least(F.col("_c"), first + _COPIES_PER_BLOCK) - 1
    heavy = blocks.repartition("_h", "_b").select(*cols, "_c", F.explode(F.sequence(first, last)).alias("_i"))
    return light.unionByName(heavy)


def mark_test(copies: DataFrame, seed: int = DEFAULT_SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Rows of ``numbered_copies`` with ``test``, as ``holdout_split`` describes, in a fixed order within partitions."""
    cols = [c for c in copies.columns if c not in ("_c", "_i")]
    h = F.xxhash64(F.lit(seed), *cols)
    u = F.pmod(F.col("_h"), F.lit(1 << 30)).cast("double") / float(1 << 30)
    held_out = F.floor(F.col("_c") * test_fraction + u)
    return (copies.withColumn("_h", h).withColumn("test", F.col("_i") < held_out)
            .sortWithinPartitions("_h", "_i").drop("_h", "_c", "_i"))


def fit_indexer(labeled: DataFrame, max_categories: int = MAX_CATEGORIES,
                handle_invalid: str = "error") -> VectorIndexerModel:
    """Decide the categorical slots (at most ``max_categories`` values) over all given rows."""
    return VectorIndexer(inputCol="features", outputCol="indexedFeatures",
                         maxCategories=max_categories, handleInvalid=handle_invalid).fit(labeled)


def category_codes(spark, indexer: VectorIndexerModel, names: list[str] = FEATURES) -> DataFrame:
    """One row per (slot, value) of each categorical slot with its code (0.0 codes 0)."""
    rows = [(int(slot), names[int(slot)] if int(slot) < len(names) else f"f{slot}",
             float(value), int(code))
            for slot, mapping in indexer.categoryMaps.items() for value, code in mapping.items()]
    schema = T.StructType([T.StructField("slot", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("value", T.DoubleType()), T.StructField("code", T.IntegerType())])
    return spark.createDataFrame(sorted(rows), schema)
