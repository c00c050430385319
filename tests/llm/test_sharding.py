"""Shards of nearly equal bytes: balance, numbering and odd rows."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from aerowx.llm.sharding import key_ranges, row_size, shard_documents


def test_every_row_gets_a_gapless_slot(docs):
    rows = shard_documents(docs, shards=4).select("doc_id", "text", "shard", "slot").collect()
    want = Counter((r["doc_id"], r["text"]) for r in docs.collect())
    assert Counter((r["doc_id"], r["text"]) for r in rows) == want
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) <= set(range(4))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_many_copies_are_split_evenly_and_few_stay_together(spark):
    size = F.when(F.col("id") % 3 == 0, F.lit(50)).otherwise(F.col("id") % 90 + 1).cast("int")
    letter = F.when(F.col("id") % 3 == 0, F.lit("copy ")).otherwise(F.concat((F.col("id") / 2).cast("long").cast("string"), F.lit("-")))
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.repeat(letter, size).alias("text"))
    shards = shard_documents(docs, shards=8, range_bytes=1 << 18).groupBy("shard").agg(
        F.sum(row_size()).alias("bytes"), F.count("*").alias("rows"), F.max("slot").alias("last")).collect()
    mean = sum(r["bytes"] for r in shards) / 8
    assert len(shards) == 8 and all(abs(r["bytes"] - mean) <= 0.01 * mean for r in shards)
    assert all(r["last"] == r["rows"] - 1 for r in shards)

    pairs = docs.where("doc_id % 3 <> 0")
    cut = (shard_documents(pairs, shards=8).groupBy("text").agg(F.count_distinct("shard").alias("shards"))
           .where("shards > 1").count())
    assert cut == 0


def test_equal_keys_stay_in_one_range(spark):
    keys = spark.range(1000).select(F.lit(7).cast("long").alias("key"), F.lit(1).cast("long").alias("size"))
    places = key_ranges(keys, 10)[-1].collect()
    assert len(places) == 1 and places[0]["range"] is not None


def test_empty_tables_and_columns_with_the_same_names(spark, docs):
    assert shard_documents(docs.limit(0)).columns == [*docs.columns, "shard", "slot"]
    assert shard_documents(docs.limit(0)).count() == 0
    named = docs.withColumn("shard", F.lit("old")).withColumn("key", F.lit(1)).withColumn("interval", F.lit(2))
    result = shard_documents(named, shards=3)
    assert result.columns == [*docs.columns, "key", "interval", "shard", "slot"]
    assert result.where("key = 1 and interval = 2 and shard < 3").count() == docs.count()
