"""Random-forest regression of weather delay: training, evaluation, persistence, sweeps.

Training and scoring run as Spark ML jobs over the partitioned rows; only the
fitted trees and one metric per configuration come back to the driver.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorIndexerModel, VectorSlicer
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.models.features import DEFAULT_SEED

# The recorded parameter grids of the forest experiments.
DEPTH_GRID = [1, 2, 3, 4, 5, 7, 10]
BINS_GRID = [10, 25, 50, 75, 100, 150, 200]
TREES_GRID = [10, 20, 30, 40, 50, 60, 70, 80, 90, 100]

# Spark's forest defaults, which the experiments vary one at a time.
DEFAULTS = {"num_trees": 20, "max_depth": 5, "max_bins": 32}


@dataclass
class Evaluation:
    rmse: float | None
    n: int
    seconds: float


def forest(num_trees: int = 20, max_depth: int = 5, max_bins: int = 32,
           seed: int = DEFAULT_SEED, features_col: str = "indexedFeatures") -> RandomForestRegressor:
    """The weather-delay forest: variance impurity, bootstrap, seeded."""
    return RandomForestRegressor(labelCol="label", featuresCol=features_col, numTrees=num_trees,
                                 maxDepth=max_depth, maxBins=max_bins, impurity="variance",
                                 seed=seed)


def train(train_rows: DataFrame, indexer: VectorIndexerModel, **params) -> PipelineModel:
    """Fit indexer-then-forest on the training rows; the indexer was fitted on all rows."""
    return Pipeline(stages=[indexer, forest(**params)]).fit(train_rows)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``prediction``, the mean of the trees' outputs, to labeled or unlabeled rows."""
    return model.transform(rows)


def preview(predictions: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """``prediction, label, features`` of at most ``n`` rows; ordered first when ``order_by`` is given."""
    rows = predictions.select("prediction", "label", "features")
    if order_by:
        rows = rows.orderBy(*order_by)
    return rows.limit(n)


def rmse_frame(predictions: DataFrame) -> DataFrame:
    """One row: ``n`` and ``rmse = sqrt(mean((prediction - label)^2))`` (null when n = 0)."""
    sq = F.pow(F.col("prediction") - F.col("label"), 2)
    return predictions.agg(F.count(F.lit(1)).alias("n"),
                           F.sqrt(F.avg(sq)).alias("rmse"))


def evaluate(model: PipelineModel, test_rows: DataFrame) -> tuple[float | None, int]:
    row = rmse_frame(model.transform(test_rows)).first()
    return row["rmse"], row["n"]


def fit_and_score(train_rows: DataFrame, test_rows: DataFrame, indexer: VectorIndexerModel,
                  **params) -> tuple[PipelineModel, Evaluation]:
    """Train, then score the held-out rows; ``seconds`` covers both."""
    start = time.perf_counter()
    model = train(train_rows, indexer, **params)
    rmse, n = evaluate(model, test_rows)
    return model, Evaluation(rmse, n, time.perf_counter() - start)


@contextmanager
def indexed(train_rows: DataFrame, test_rows: DataFrame, indexer: VectorIndexerModel) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Both parts with their indexed features, kept in memory while several forests are fitted on them.

    A fit reads its rows three times. What doesn't fit in memory is computed again.
    """
    parts = [indexer.transform(rows).select("label", "indexedFeatures").persist(StorageLevel.MEMORY_ONLY)
             for rows in (train_rows, test_rows)]
    try:
        for part in parts:
            part.count()
        yield parts[0], parts[1]
    finally:
        for part in parts:
            part.unpersist()


def fit_and_score_indexed(train_rows: DataFrame, test_rows: DataFrame, **params) -> Evaluation:
    """Train on rows from ``indexed`` and score the held-out ones; ``seconds`` covers both."""
    start = time.perf_counter()
    scored = rmse_frame(forest(**params).fit(train_rows).transform(test_rows)).first()
    return Evaluation(scored["rmse"], scored["n"], time.perf_counter() - start)


def sweep(train_rows: DataFrame, test_rows: DataFrame, indexer: VectorIndexerModel,
          param: str, values: list[int], **fixed) -> list[tuple[int, float | None, float]]:
    """RMSE and seconds of one forest per value of ``param`` on one split."""
    out = []
    with indexed(train_rows, test_rows, indexer) as (train_part, test_part):
        for v in values:
            ev = fit_and_score_indexed(train_part, test_part, **{**fixed, param: v})
            out.append((v, ev.rmse, ev.seconds))
    return out


def sweep_first_trees(train_rows: DataFrame, test_rows: DataFrame, indexer: VectorIndexerModel,
                      values: list[int], **fixed) -> list[tuple[int, float | None]]:
    """RMSE of forests of ``values`` trees: the first so many trees of a single fitted one.

    Each tree is drawn on its own, so any of them make a forest. One fit and one pass
    over the held-out rows serve all values.
    """
    names = [f"_tree{i}" for i in range(max(values))]

    def rmse(count: int) -> Column:
        mean = F.aggregate(F.slice("trees", 1, count), F.lit(0.0), lambda total, tree: total + tree) / count
        return F.sqrt(F.avg(F.pow(mean - F.col("label"), 2)))

    with indexed(train_rows, test_rows, indexer) as (train_part, scored):
        model = forest(num_trees=max(values), **fixed).fit(train_part)
        for name, tree in zip(names, model.trees):
            scored = tree.setFeaturesCol("indexedFeatures").setPredictionCol(name).transform(scored)
        scored = scored.select("label", F.array(*names).alias("trees"))
        return list(zip(values, scored.agg(*[rmse(v).alias(str(v)) for v in values]).first()))


def slice_features(rows: DataFrame, slots: list[int]) -> DataFrame:
    """Keep only the given slots of ``features`` (in that order)."""
    sliced = VectorSlicer(inputCol="features", outputCol="_sliced", indices=slots).transform(rows)
    return sliced.drop("features").withColumnRenamed("_sliced", "features")


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Store indexer and forest together; an existing location is an error unless ``overwrite``."""
    if overwrite:
        model.write().overwrite().save(path)
    else:
        model.save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """A saved model, ready for new data.

    A category that training never held gets an extra code instead of ending
    the job, so it still has a prediction.
    """
    model = PipelineModel.load(path)
    for stage in model.stages:
        if stage.hasParam("handleInvalid"):
            stage.set(stage.getParam("handleInvalid"), "keep")
    return model


def model_num_features(model: PipelineModel) -> int:
    """The feature width a saved model expects."""
    return int(model.stages[-1].numFeatures)


def feature_importances(model: PipelineModel) -> list[float]:
    """Importance of each feature slot in the fitted forest (they sum to 1)."""
    return [float(x) for x in model.stages[-1].featureImportances.toArray()]


def mean_baseline(train_rows: DataFrame, test_rows: DataFrame) -> DataFrame:
    """Held-out RMSE of always predicting the mean training label, and the held-out spread."""
    mean = train_rows.agg(F.avg("label")).first()[0]
    return test_rows.agg(F.sqrt(F.avg(F.pow(F.col("label") - F.lit(mean), 2))).alias("mean_rmse"),
                         F.stddev_pop("label").alias("test_stddev"))
