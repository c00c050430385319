"""Training-data preparation and the weather-delay forest experiments.

The labeled rows come from the enriched flights (both ends' measures, rows
with a missing measure left out). They are split by a row hash, stored once
in the work folder and read back, so every experiment of a run sees the same
rows in the same partitions and seeded forests are reproducible.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler, VectorIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerowx.models import features as feats
from aerowx.models import forest as rf
from aerowx.operators.enrich import enrich, training_table
from aerowx.plans.enrichment import enriched_frame, lookup_frame
from aerowx.schemas import FEATURES
from aerowx.session import job_folder
from aerowx.sinks.files import write_libsvm
from aerowx.sources import tables
from aerowx.sources.libsvm import read_libsvm

NUM_FEATURES = len(FEATURES)
PREVIEW_ROWS = 20
SCORE_PREVIEW_ROWS = 1000
FEATURE_SETS = {"both": list(range(24)), "dest": list(range(12, 24)), "origin": list(range(12))}
ORIGIN_PRCP_SLOT = FEATURES.index("ORIGIN_PRCP")
# A fit keeps each task's rows in memory, at several hundred bytes a row.
ROWS_PER_TASK = 500_000


@dataclass
class Prepared:
    """One stored hold-out split with the indexer fitted on all its rows."""
    rows: DataFrame
    train: DataFrame
    test: DataFrame
    indexer: VectorIndexerModel


def labeled_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, features array<double>`` of the enriched flights without missing measures."""
    return feats.feature_arrays(training_table(enriched_frame(spark, data_dir), "both"))


def stored_for_fits(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` stored in the work folder and read back, about ``ROWS_PER_TASK`` of them to a task at most.

    Spark sizes the tasks of a scan by the bytes of its files. Weather measures
    repeat, so a task's share of a large table would be many times larger in
    memory than on disk. Such a table is read by a session that gives each task
    one file.
    """
    spark = rows.sparkSession
    path = job_folder(spark, name)
    rows.write.option("maxRecordsPerFile", ROWS_PER_TASK).parquet(path)
    stored = spark.read.parquet(path)
    if stored.count() <= ROWS_PER_TASK * stored.rdd.getNumPartitions():
        return stored
    by_file = spark.newSession()
    for limit in ("maxPartitionBytes", "openCostInBytes"):
        by_file.conf.set(f"spark.sql.files.{limit}", "1g")
    return by_file.read.parquet(path)


def prepare(rows: DataFrame, seed: int = feats.DEFAULT_SEED, slots: list[int] | None = None) -> Prepared:
    """Split ``label, features`` rows (array or vector), store the split, fit the indexer on all rows."""
    if not isinstance(rows.schema["features"].dataType, T.ArrayType):
        rows = feats.to_arrays(rows)
    if slots is not None:
        rows = rows.select("label", F.array(*[F.col("features")[i] for i in slots]).alias("features"))
    stored = feats.to_vectors(stored_for_fits(feats.holdout_split(rows, seed=seed), "holdout"))
    indexer = feats.fit_indexer(stored.select("features"))
    return Prepared(stored, stored.where(~F.col("test")).drop("test"),
                    stored.where(F.col("test")).drop("test"), indexer)


def prepared(spark: SparkSession, data_dir: str, seed: int = feats.DEFAULT_SEED,
             slots: list[int] | None = None) -> Prepared:
    return prepare(labeled_arrays(spark, data_dir), seed=seed, slots=slots)


def stored_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labeled rows, enriched and put side by side once, stored for several splits."""
    return stored_for_fits(feats.numbered_copies(labeled_arrays(spark, data_dir)), "labeled")


def repeat_runs(copies: DataFrame, indexer: VectorIndexerModel, runs: int, **params) -> list[tuple[int, int, rf.Evaluation]]:
    """Run, seed and evaluation of one forest on each of ``runs`` fresh splits of the stored rows.

    The indexer sees all rows, so it is the same for every split.
    """
    out = []
    for run in range(1, runs + 1):
        seed = feats.DEFAULT_SEED + run
        rows = feats.to_vectors(feats.mark_test(copies, seed))
        with rf.indexed(rows.where(~F.col("test")), rows.where("test"), indexer) as (train, test):
            out.append((run, seed, rf.fit_and_score_indexed(train, test, **params)))
    return out


def _frame(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and the 24-slot feature array of each complete training row."""
    return labeled_arrays(spark, data_dir)


def holdout_split(spark: SparkSession, data_dir: str, seed: int = feats.DEFAULT_SEED) -> DataFrame:
    """The labeled rows, each marked ``test`` by the repeatable hash split."""
    return feats.holdout_split(labeled_arrays(spark, data_dir), seed=seed)


def index_categorical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which slots are categorical (at most 4 values over all rows) and how values are coded."""
    rows = feats.to_vectors(labeled_arrays(spark, data_dir))
    return feats.category_codes(spark, feats.fit_indexer(rows))


def export_libsvm(training: DataFrame, output: str) -> str:
    """Write complete training rows as LIBSVM (indices 1-24, zeros omitted), replacing earlier output."""
    return write_libsvm(feats.assemble(training), output)


def export_training_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training table as LIBSVM and read it back with 24 features."""
    path = export_libsvm(training_table(enriched_frame(spark, data_dir), "both"),
                         job_folder(spark, "training-libsvm"))
    return read_libsvm(spark, path, NUM_FEATURES)


def train_and_evaluate(labeled: DataFrame, model_path: str, seed: int = feats.DEFAULT_SEED,
                       preview: int = PREVIEW_ROWS, **params) -> tuple[dict, PipelineModel, DataFrame]:
    """The training job: index on all rows, split, fit, save (failing if the path exists), evaluate.

    Prints a preview of held-out predictions; returns the summary, the model
    and the held-out predictions.
    """
    p = prepare(labeled, seed=seed)
    model = rf.train(p.train, p.indexer, **params)
    rf.save_model(model, model_path)
    predictions = model.transform(p.test).select("prediction", "label", "features")
    predictions.show(preview)
    row = rf.rmse_frame(predictions).first()
    summary = {"train_rows": p.train.count(), "test_rows": row["n"],
               "num_features": int(p.indexer.numFeatures), "rmse": row["rmse"]}
    return summary, model, predictions


def _trained(spark: SparkSession, data_dir: str, **params):
    p = prepared(spark, data_dir)
    model = rf.train(p.train, p.indexer, **params)
    return p, model


def train_evaluate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the default forest; report split sizes, width and held-out RMSE."""
    labeled = feats.to_vectors(labeled_arrays(spark, data_dir))
    summary, _, _ = train_and_evaluate(labeled, job_folder(spark, "forest-model"))
    return _frame(spark, [(summary["train_rows"], summary["test_rows"], summary["num_features"],
                           summary["rmse"])],
                  "train_rows bigint, test_rows bigint, num_features int, rmse double")


def score(model_path: str, labeled_path: str, preview: int = SCORE_PREVIEW_ROWS) -> DataFrame:
    """Score LIBSVM rows with a saved model, reading the feature width from the model."""
    model = rf.load_model(model_path)
    spark = SparkSession.getActiveSession()
    rows = read_libsvm(spark, labeled_path, rf.model_num_features(model))
    scored = model.transform(rows).select("label", "features", "prediction")
    print(f"scored rows: {scored.count()}")
    scored.limit(preview).show(preview)
    return scored


def score_new_flights(flights: DataFrame, lookup: DataFrame, weather: DataFrame, model_path: str) -> DataFrame:
    """Predicted weather delay of newly delivered flights, by a saved model.

    Flights are enriched as for training; rows with a missing measure have no
    prediction and are left out. Returns the flight's keys, airports and date
    with ``prediction``.
    """
    keys = ("OP_CARRIER", "OP_CARRIER_FL_NUM", "CRS_DEP_TIME")
    rows = feats.complete_rows(enrich(flights, lookup, weather, keep=keys))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    return rf.load_model(model_path).transform(assembled).select(*keys, "ORIGIN", "DEST", "DATE", "prediction")


def score_new_flights_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the default forest, then score all delivered flights with the stored model."""
    model_path = job_folder(spark, "forest-model")
    train_and_evaluate(feats.to_vectors(labeled_arrays(spark, data_dir)), model_path)
    return score_new_flights(tables.flights(spark, data_dir), lookup_frame(spark, data_dir),
                             tables.weather_daily(spark, data_dir), model_path)


def score_with_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the default forest, export the labeled rows and score them with the loaded model."""
    training = training_table(enriched_frame(spark, data_dir), "both")
    labeled_path = export_libsvm(training, job_folder(spark, "training-libsvm"))
    labeled = read_libsvm(spark, labeled_path, NUM_FEATURES)
    model_path = job_folder(spark, "forest-model")
    train_and_evaluate(labeled, model_path)
    return score(model_path, labeled_path)


def save_load_forest_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose prediction changes after saving and reloading the model (should be none)."""
    p, model = _trained(spark, data_dir)
    path = rf.save_model(model, job_folder(spark, "forest-model"))
    loaded = rf.load_model(path)
    first = model.transform(p.rows).select("features", F.col("prediction").alias("_before"))
    both = loaded.transform(first)
    return both.agg(F.count(F.lit(1)).alias("rows"),
                    F.count(F.when(~F.col("prediction").eqNullSafe(F.col("_before")), 1)).alias("mismatches"))


def forest_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out row count and RMSE of the default forest."""
    p, model = _trained(spark, data_dir)
    return rf.rmse_frame(model.transform(p.test))


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """A few held-out predictions beside their labels (a preview; the limit is the feature)."""
    p, model = _trained(spark, data_dir)
    return rf.preview(model.transform(p.test), PREVIEW_ROWS)


def _sweep(spark: SparkSession, data_dir: str, param: str, grid: list[int]) -> DataFrame:
    p = prepared(spark, data_dir)
    rows = rf.sweep(p.train, p.test, p.indexer, param, grid)
    return _frame(spark, rows, "value int, rmse double, seconds double")


def sweep_forest_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and seconds per maximum tree depth of the recorded grid."""
    return _sweep(spark, data_dir, "max_depth", rf.DEPTH_GRID)


def sweep_forest_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and seconds per maximum bin count of the recorded grid."""
    return _sweep(spark, data_dir, "max_bins", rf.BINS_GRID)


def sweep_forest_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and seconds per tree count (depth 5) of the recorded grid."""
    return _sweep(spark, data_dir, "num_trees", rf.TREES_GRID)


def compare_feature_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forests on both ends', destination-only and origin-only weather, on one split."""
    p = prepared(spark, data_dir)
    out = []
    for name, slots in FEATURE_SETS.items():
        train, test = rf.slice_features(p.train, slots), rf.slice_features(p.test, slots)
        indexer = feats.fit_indexer(rf.slice_features(p.rows, slots))
        _, ev = rf.fit_and_score(train, test, indexer)
        out.append((name, ev.rmse, ev.seconds))
    return _frame(spark, out, "features string, rmse double, seconds double")


def repeat_holdout_runs(spark: SparkSession, data_dir: str, runs: int = 10) -> DataFrame:
    """The default forest on ``runs`` fresh splits (one seed each), to show the spread of RMSE."""
    copies = stored_copies(spark, data_dir)
    indexer = feats.fit_indexer(feats.to_vectors(copies).select("features"))
    out = [(run, seed, ev.rmse, ev.seconds) for run, seed, ev in repeat_runs(copies, indexer, runs)]
    return _frame(spark, out, "run int, seed bigint, rmse double, seconds double")


def origin_precip_only_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A minimal forest on origin precipitation alone."""
    p = prepared(spark, data_dir)
    slots = [ORIGIN_PRCP_SLOT]
    train, test = rf.slice_features(p.train, slots), rf.slice_features(p.test, slots)
    indexer = feats.fit_indexer(rf.slice_features(p.rows, slots))
    _, ev = rf.fit_and_score(train, test, indexer)
    return _frame(spark, [(ev.rmse, ev.n)], "rmse double, test_rows bigint")


def forest_vs_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of the forest against always predicting the mean training label."""
    p, model = _trained(spark, data_dir)
    forest_rmse_value, _ = rf.evaluate(model, p.test)
    base = rf.mean_baseline(p.train, p.test).first()
    return _frame(spark, [(forest_rmse_value, base["mean_rmse"], base["test_stddev"])],
                  "forest_rmse double, mean_rmse double, test_stddev double")


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each weather measure in the default forest."""
    _, model = _trained(spark, data_dir)
    imp = rf.feature_importances(model)
    return _frame(spark, [(i, FEATURES[i], imp[i]) for i in range(len(imp))],
                  "slot int, name string, importance double")


def best_grid_point(p: Prepared) -> tuple[dict, float | None]:
    """The grid point of least held-out RMSE over the three one-at-a-time sweeps.

    Ties go to the smaller parameter value, then to the earlier sweep
    (depth, bins, trees).
    """
    found = {param: [(value, rmse) for value, rmse, _ in rf.sweep(p.train, p.test, p.indexer, param, grid)]
             for param, grid in (("max_depth", rf.DEPTH_GRID), ("max_bins", rf.BINS_GRID))}
    found["num_trees"] = rf.sweep_first_trees(p.train, p.test, p.indexer, rf.TREES_GRID)
    points = [(rmse, value, order, param) for order, (param, results) in enumerate(found.items())
              for value, rmse in results if rmse is not None and math.isfinite(rmse)]
    if not points:
        return dict(rf.DEFAULTS), None
    rmse, value, _, param = min(points)
    return {**rf.DEFAULTS, param: value}, rmse


def select_best_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick the best depth, bin count and tree count from the grids, refit and save that model."""
    p = prepared(spark, data_dir)
    params, rmse = best_grid_point(p)
    model = rf.train(p.train, p.indexer, **params)
    rf.save_model(model, job_folder(spark, "best-forest"))
    return _frame(spark, [(params["max_depth"], params["max_bins"], params["num_trees"], rmse)],
                  "max_depth int, max_bins int, num_trees int, rmse double")


def reproduce_optimal_runs(spark: SparkSession, data_dir: str, runs: int = 10) -> DataFrame:
    """The best grid point re-run on ``runs`` fresh splits, to see how repeatable its error is."""
    copies = stored_copies(spark, data_dir)
    rows = feats.to_vectors(feats.mark_test(copies))
    indexer = feats.fit_indexer(rows.select("features"))
    params, _ = best_grid_point(Prepared(rows, rows.where(~F.col("test")).drop("test"), rows.where("test").drop("test"), indexer))
    out = [(run, seed, params["max_depth"], params["max_bins"], params["num_trees"], ev.rmse, ev.seconds)
           for run, seed, ev in repeat_runs(copies, indexer, runs, **params)]
    return _frame(spark, out, "run int, seed bigint, max_depth int, max_bins int, num_trees int, "
                              "rmse double, seconds double")


def forest_error_by_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the default forest by precipitation class at the origin.

    Shows where the forest errs: the class comes from the origin
    precipitation slot of each held-out row, and the per-class squared
    errors add up to the overall held-out RMSE.
    """
    from pyspark.ml.functions import vector_to_array
    from aerowx.plans.reports import precipitation_bucket
    p, model = _trained(spark, data_dir)
    scored = model.transform(p.test).withColumn(
        "bucket", precipitation_bucket(vector_to_array("features")[ORIGIN_PRCP_SLOT]))
    sq = F.pow(F.col("prediction") - F.col("label"), 2)
    return scored.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("test_rows"), F.sqrt(F.avg(sq)).alias("rmse"),
        F.avg("label").alias("mean_label"), F.avg("prediction").alias("mean_prediction"))


def backtest_forest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of a coming year: the default forest trained on all earlier years.

    Forest and category codes see earlier years only. The mean label of those
    years is the baseline.
    """
    complete = feats.complete_rows(enriched_frame(spark, data_dir))
    labeled = complete.select(F.year("DATE").alias("year"), F.col("WEATHER_DELAY").alias("label"),
                              F.array(*FEATURES).alias("features"))
    rows = feats.to_vectors(stored_for_fits(labeled, "labeled-by-year"))
    years = [r["year"] for r in rows.select("year").distinct().orderBy("year").collect()]
    out = []
    for year in years[1:]:
        train, test = (rows.where(part).drop("year") for part in (F.col("year") < year, F.col("year") == year))
        indexer = feats.fit_indexer(train.select("features"), handle_invalid="keep")
        _, result = rf.fit_and_score(train, test, indexer)
        out.append((year, train.count(), result.n, result.rmse, rf.mean_baseline(train, test).first()["mean_rmse"]))
    return _frame(spark, out, "test_year int, train_rows bigint, test_rows bigint, rmse double, mean_rmse double")


def classify_weather_delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a forest for the probability of any weather delay; report its held-out ranking.

    ``auc`` is the share of pairs of a delayed and an undelayed flight that the
    stored model ranks rightly, ties counting half; null without such a pair.
    """
    p = prepared(spark, data_dir)
    train, test = (rows.withColumn("delayed", (F.col("label") > 0).cast("double")) for rows in (p.train, p.test))
    forest = RandomForestClassifier(labelCol="delayed", featuresCol="features", numTrees=rf.DEFAULTS["num_trees"],
                                    maxDepth=rf.DEFAULTS["max_depth"], seed=feats.DEFAULT_SEED)
    path = job_folder(spark, "delay-classifier")
    forest.fit(train).write().save(path)
    scored = RandomForestClassificationModel.load(path).transform(test)
    n, delayed = test.agg(F.count(F.lit(1)), F.coalesce(F.sum("delayed"), F.lit(0.0))).first()
    # Without bins the curve has a point for each distinct probability, so its area is exact.
    measure = BinaryClassificationEvaluator(labelCol="delayed", rawPredictionCol="probability", numBins=0)
    auc = measure.evaluate(scored) if 0 < delayed < n else None
    return _frame(spark, [(train.count(), n, int(delayed), auc)],
                  "train_rows bigint, test_rows bigint, test_delayed bigint, auc double")
