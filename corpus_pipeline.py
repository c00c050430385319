"""From raw documents to packed training sequences.

Each stage takes what the one before it kept; ``run`` writes every stage's
result as Parquet below the session's checkpoint folder and reads it again, so a
lost executor costs at most the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm.contamination import drop_contaminated
from aerowx.llm.packing import TOKENIZER_FILE, pack_documents
from aerowx.llm.quality_model import fit_quality, keep_good
from aerowx.llm.secrets import fit_secrets, mask_secrets
from aerowx.llm.simhash import drop_near_duplicates
from aerowx.llm.tokens import read_tokenizer
from aerowx.session import job_folder
from aerowx.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted to the labels, rejects."""
    return keep_good(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts and count their characters again."""
    masked = mask_secrets(docs, fit_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs, read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmarks),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = job_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
