"""Split documents into shards of nearly equal bytes by a histogram sort.

Every document gets a sort key: a hash of its text, then a hash of its id, so
copies of a text are neighbours and yet a text copied a million times has a
million keys. The key space is probed at evenly spaced boundaries, and exact
byte and row counts between them are added up over all partitions. Only where a
shard must end inside an interval that holds more than the tolerance are finer
boundaries probed. With the boundaries known, one exchange moves every document
to its place.

All steps are DataFrame operations. The counts also say how many rows come
before each range of keys, so rows are numbered without another pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerowx.operators.joins import broadcast_if_small
from aerowx.session import job_folder
from aerowx.sources.tables import read_table

ROW_BYTES = 16
TOLERANCE = 0.01
# What one task sorts and writes: a larger shard is made of several such ranges.
RANGE_BYTES = 512 * 1024 * 1024
MAX_RANGES = 20_000

_KEY_BITS, _TEXT_BITS = 60, 28
# Leading key bits that tell the probed intervals apart, round by round.
_ROUNDS = (12, 20, 28, 36, 44, 52, 60)
_INDEX_IN_TASK = (1 << 33) - 1


def row_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text (null: none) and a fixed share for the rest of the row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def _sort_key() -> Column:
    text = F.shiftrightunsigned(F.xxhash64("text"), 64 - _TEXT_BITS)
    row = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _KEY_BITS + _TEXT_BITS)
    return F.shiftleft(text, _KEY_BITS - _TEXT_BITS).bitwiseOR(row)


def _interval(bits: int) -> Column:
    """The probed interval of a key when its first ``bits`` bits count."""
    return F.shiftright("key", _KEY_BITS - bits)


def key_ranges(keys: DataFrame, ranges: int, tolerance: float = TOLERANCE) -> list[DataFrame]:
    """Cut the key space into ``ranges`` parts of nearly equal bytes.

    ``keys`` has ``key`` (0 to 2**60 - 1) and ``size``. Returns one table for
    each round of probing: ``interval``, and the ``range`` that its keys belong
    to with ``rows_before``, the rows below the interval. The range is null where
    the next round looks closer. Ends of ranges are off by at most half of
    ``tolerance`` times a range, or half of the rows of one key.
    """
    spark, found = keys.sparkSession, []
    total = keys.agg(F.sum("size").alias("total")).first()["total"] or 0
    share = total / ranges
    opened = spark.range(1).select(F.col("id").alias("parent"), F.lit(0).cast("long").alias("bytes_below"),
                                   F.lit(0).cast("long").alias("rows_below"))
    before = 0
    for bits in _ROUNDS:
        counts = (keys.groupBy(_interval(bits).alias("interval"))
                  .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"),
                       (F.min("key") == F.max("key")).alias("one_key"))
                  .withColumn("parent", F.shiftright("interval", bits - before)))
        earlier = Window.partitionBy("parent").orderBy("interval").rowsBetween(Window.unboundedPreceding, -1)
        below = (counts.join(F.broadcast(opened), "parent")
                 .withColumn("bytes_before", F.col("bytes_below") + F.coalesce(F.sum("bytes").over(earlier), F.lit(0)))
                 .withColumn("rows_before", F.col("rows_below") + F.coalesce(F.sum("rows").over(earlier), F.lit(0))))
        first = F.floor(F.col("bytes_before") / share)
        last = F.floor((F.col("bytes_before") + F.col("bytes") - 1) / share)
        settled = F.col("one_key") | (first == last) | (F.col("bytes") <= tolerance * share)
        middle = F.floor((F.col("bytes_before") + F.col("bytes") / 2) / share)
        folder = job_folder(spark, "key-ranges")
        (below.select("interval", "bytes_before", "rows_before", "bytes",
                      F.when(settled, F.least(middle, F.lit(ranges - 1))).cast("int").alias("range"))
         .write.parquet(folder))
        level = spark.read.parquet(folder)
        found.append(level)
        unsettled = level.where("range is null")
        if unsettled.isEmpty():
            break
        opened = unsettled.select(F.col("interval").alias("parent"), F.col("bytes_before").alias("bytes_below"),
                                  F.col("rows_before").alias("rows_below"))
        keys = keys.join(F.broadcast(opened.select(F.col("parent").alias("inside"))),
                         _interval(bits) == F.col("inside"), "left_semi")
        before = bits
    return found


def shard_documents(docs: DataFrame, shards: int = 40, tolerance: float = TOLERANCE,
                    range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's place in its shard, gapless from 0.

    Bytes of the shards differ from their mean by at most ``tolerance``, or by one
    row where a row is larger than that. Copies of a text share a shard unless
    they are too many for the tolerance. Rows that agree in id and text count as
    one key and stay together. A null text has no bytes, a null id is an id like
    any other, and columns already named ``shard`` or ``slot`` are replaced. An
    empty table gives an empty one; a shard can be empty if there are few rows.

    Each partition of the result is a range of one shard, in order of ``slot``.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "shard-keys")
    docs.select(_sort_key().alias("key"), row_size().alias("size")).write.parquet(folder)
    keys = spark.read.parquet(folder)
    total = keys.agg(F.sum("size").alias("total")).first()["total"] or 0
    pieces = max(1, -(-min(total // range_bytes, MAX_RANGES) // shards))
    levels = key_ranges(keys, shards * pieces, tolerance)

    settled = reduce(DataFrame.union, [level.withColumn("bits", F.lit(bits)) for bits, level in zip(_ROUNDS, levels)])
    starts = (settled.where("range is not null").groupBy("range").agg(F.min("rows_before").alias("first"))
              .withColumn("offset", F.col("first") - F.min("first").over(
                  Window.partitionBy(F.floor(F.col("range") / pieces))))
              .select("range", "offset"))
    folder = job_folder(spark, "shard-places")
    settled.join(broadcast_if_small(starts), "range").select("bits", "interval", "range", "offset").write.parquet(folder)
    places = spark.read.parquet(folder)

    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    placed = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), _sort_key().alias("key"))
    names = []
    for bits, _ in zip(_ROUNDS, levels):
        names.append(f"place{bits}")
        probed = places.where(F.col("bits") == bits).select("interval", F.struct("range", "offset").alias(names[-1]))
        placed = placed.join(broadcast_if_small(probed), _interval(bits) == F.col("interval"), "left").drop("interval")
    placed = placed.select("row", "key", F.coalesce(*names).alias("place"))
    # One task holds one range, so a row's index in its task continues the rows of earlier ranges.
    index = F.monotonically_increasing_id().bitwiseAND(F.lit(_INDEX_IN_TASK))
    return (placed.repartitionById(shards * pieces, F.col("place.range"))
            .sortWithinPartitions("key", "row.doc_id", "row.text")
            .select("row.*", F.floor(F.col("place.range") / pieces).cast("int").alias("shard"),
                    (F.col("place.offset") + index).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the checksum of the text that went there."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shard_documents(docs).select(
        "doc_id", row_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
