"""The corpus pipeline from end to end, on tables with odd rows."""

from __future__ import annotations

import os

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder)
    kept = pieces.select("doc_id").distinct()
    assert 0 < kept.count() < docs.count()
    assert kept.join(docs, "doc_id", "left_anti").count() == 0
    # Each document's pieces follow each other without a gap or an overlap.
    ends: dict[int, int] = {}
    for piece in sorted(pieces.collect(), key=lambda piece: (piece["doc_id"], piece["start"])):
        assert piece["start"] == ends.get(piece["doc_id"], 0)
        ends[piece["doc_id"]] = piece["start"] + piece["length"]


def test_stages_take_an_empty_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
