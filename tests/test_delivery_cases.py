"""Deliveries that are easy to get wrong: headers, white space, file order, restarts and new values."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerowx.models import features as feats
from aerowx.models import forest as rf
from aerowx.plans import catalog, reports, training, weather_files
from aerowx.plans.enrichment import enriched_frame
from aerowx.sinks.files import write_lookup
from aerowx.sources import tables

SCHEMA = T.StructType([T.StructField("d", T.StringType()), T.StructField("x", T.StringType())])


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as file:
        file.write(text)
    return os.path.dirname(path)


def test_lookup_keeps_white_space_in_codes(spark, tmp_dir):
    schema = T.StructType([*catalog.read_lookup(spark, _write(f"{tmp_dir}/none/a.csv", "\n")).schema,
                           T.StructField("line_no", T.LongType())])
    rows = [{**dict.fromkeys(schema.names), "airport": code, "station": "S", "line_no": i} for i, code in enumerate([" AAA", "AAA"])]
    for row in rows:
        row.update({f.name: 1.0 for f in schema if isinstance(f.dataType, T.DoubleType)})
    write_lookup(spark.createDataFrame(rows, schema), f"{tmp_dir}/lookup")
    assert [r.airport for r in catalog.read_lookup(spark, f"{tmp_dir}/lookup").orderBy("airport").collect()] == [" AAA", "AAA"]


def test_compaction_keeps_file_order(spark, tmp_dir):
    source = f"{tmp_dir}/parts"
    for name, first, n in (("part-0", 0, 50), ("part-1", 50, 5000)):
        frame = spark.range(first, first + n, numPartitions=1).select("id", F.lit("one.csv").alias("source_file"))
        frame.coalesce(1).write.parquet(f"{tmp_dir}/{name}")
        made = next(f for f in os.listdir(f"{tmp_dir}/{name}") if f.endswith(".parquet"))
        os.makedirs(source, exist_ok=True)
        os.link(f"{tmp_dir}/{name}/{made}", f"{source}/{name}.parquet")
    out = weather_files.compact_weather(spark.read.parquet(source), f"{tmp_dir}/out", max_files=1)
    assert [r.id for r in out.collect()] == list(range(5050))


def test_split_by_key_keeps_all_columns(spark):
    rows = spark.range(1000).select((F.col("id") % 100).alias("key"), "id")
    split = feats.holdout_split(rows, key_cols=["key"])
    assert split.columns == ["key", "id", "test"] and split.count() == 1000
    assert split.groupBy("key").agg(F.count_distinct("test").alias("sides")).where("sides > 1").isEmpty()


def test_sample_does_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr(reports, "COPIES_PER_BLOCK", 100)
    rows = spark.range(5000).select((F.col("id") % 7).cast("double").alias("WEATHER_DELAY"))
    draws = [sorted(r[0] for r in reports.sampled_labels(rows.repartition(n), 0.1, 3).collect()) for n in (1, 9)]
    assert draws[0] == draws[1] and 380 < len(draws[0]) < 620


def test_unseen_category_still_gets_a_prediction(spark, tmp_dir):
    rows = [(float(i % 3), [float(i % 3), float(i)]) for i in range(60)]
    labeled = feats.to_vectors(spark.createDataFrame(rows, "label double, features array<double>"))
    model = rf.train(labeled, feats.fit_indexer(labeled), num_trees=2)
    loaded = rf.load_model(rf.save_model(model, f"{tmp_dir}/model"))
    new = feats.to_vectors(spark.createDataFrame([(0.0, [9.0, 1.0])], "label double, features array<double>"))
    assert loaded.transform(new).first().prediction >= 0
