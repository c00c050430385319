"""Text-quality classifier: an additive model of lookup tables with pairwise terms.

Boosting goes round the features again and again; each visit fits one shallow
tree on one feature's bins and adds it to that feature's table. The feature
pairs that explain most of what is left then get two-way tables the same way. A
text's score is the sum of the table cells that its features fall into.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm.text_features import FEATURES, text_features
from aerowx.llm.words import text_slices
from aerowx.sources.tables import read_table

SAMPLE_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
KEEP_SCORE = 0.7


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``pairs`` maps two features to a two-way table."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x, side="right") for e, x in zip(self.edges, features.T)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        bins = self.bins(features)
        total = self.base + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        for (a, b), table in self.pairs.items():
            total += table[bins[:, a] * PAIR_BINS // BINS, bins[:, b] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def _gain(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    return grad ** 2 / (hess + 1.0)


def _split(grad: np.ndarray, hess: np.ndarray) -> tuple[int, float]:
    """The best cut of a row of bins into two and what it gains."""
    g, h = np.cumsum(grad), np.cumsum(hess)
    gains = _gain(g[:-1], h[:-1]) + _gain(g[-1] - g[:-1], h[-1] - h[:-1]) - _gain(g[-1], h[-1])
    cut = int(np.argmax(gains))
    return cut + 1, float(gains[cut])


def _stump_tree(grad: np.ndarray, hess: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree over ordered bins, written out as one value for each bin."""
    if depth and len(grad) > 1:
        cut, gain = _split(grad, hess)
        if gain > 1e-6:
            return np.concatenate([_stump_tree(grad[:cut], hess[:cut], depth - 1),
                                   _stump_tree(grad[cut:], hess[cut:], depth - 1)])
    return np.full(len(grad), grad.sum() / (hess.sum() + 1.0))


def _pair_tree(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """A tree over two-way bins: one cut of the rows, then one of the columns on either side."""
    cut, _ = _split(grad.sum(axis=1), hess.sum(axis=1))
    out = np.empty_like(grad)
    for rows in (slice(None, cut), slice(cut, None)):
        out[rows] = _stump_tree(grad[rows].sum(axis=0), hess[rows].sum(axis=0), depth=1)
    return out


def fit_additive(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1) -> AdditiveModel:
    """Fit the model to feature rows and 0/1 labels. With no rows at all, every score is 0.5."""
    n, width = features.shape
    # Quantiles of either label, so that a rare label's range is cut as finely.
    inner = np.linspace(0, 1, BINS // 2 + 1)[1:-1]
    classes = [features[labels == y] for y in (0, 1) if (labels == y).any()]
    edges = [np.unique([np.quantile(c[:, i], inner) for c in classes]) for i in range(width)]
    mean = (labels.sum() + 0.5) / (n + 1)
    model = AdditiveModel(float(np.log(mean / (1 - mean))), edges, np.zeros((width, BINS)), {})
    if not n:
        return model
    bins = model.bins(features)
    total = np.full(n, model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for i in range(width):
            grad, hess = (np.bincount(bins[:, i], x, BINS) for x in slopes())
            step = rate * _stump_tree(grad, hess)
            model.tables[i] += step
            total += step[bins[:, i]]

    coarse = bins * PAIR_BINS // BINS
    cells = {(a, b): coarse[:, a] * PAIR_BINS + coarse[:, b] for a, b in combinations(range(width), 2)}

    def grids(pair: tuple[int, int]) -> list[np.ndarray]:
        return [np.bincount(cells[pair], x, PAIR_BINS ** 2).reshape(PAIR_BINS, PAIR_BINS) for x in slopes()]

    strength = {pair: float((_pair_tree(*(g := grids(pair))) * g[0]).sum()) for pair in cells}
    for pair in sorted(strength, key=strength.get, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros((PAIR_BINS, PAIR_BINS))
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            step = rate * _pair_tree(*grids(pair))
            table += step
            total += step.ravel()[cells[pair]]
    return model


def held_out(doc_id: str) -> Column:
    """Whether a document's label is kept back for testing: a quarter of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on the labelled documents that are not held out.

    At most ``max_rows`` of them, drawn by a hash of their id, are read; that
    bounds what the driver holds. Ids whose labels contradict each other and
    rows with a null are left out.
    """
    known = (labels.where(~held_out("doc_id")).groupBy("doc_id")
             .agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
             .where("doc_id is not null and low = high")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
             .select("doc_id", F.col("low").cast("double").alias("label")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            rows = text_features(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(list(rows))], ["label", "features"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("label", "text")
            .mapInArrow(run, "label double, features array<double>")
            .orderBy(F.xxhash64("features"), "label").limit(2 * max_rows).toArrow())
    features = rows.column("features").combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return fit_additive(features, rows.column("label").to_numpy())


def score_texts(batch: pa.RecordBatch, model: AdditiveModel) -> np.ndarray:
    """The score of each row's ``text``; a null text counts as empty."""
    parts = [model.score(text_features(p.column("text"))) for p in text_slices(iter([batch]), "text")]
    return np.concatenate([np.zeros(0), *parts])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row, repeats included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score_texts(batch, model))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: AdditiveModel, least: float = KEEP_SCORE) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores at least ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(batch, model) >= least))

    return docs.mapInArrow(run, docs.schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
