"""Model invariants: the forest learns, persists exactly and stays within the label range."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from aerowx.models import forest as rf
from aerowx.plans import training
from aerowx.plans.training import prepare


def _labeled(spark, n=3000):
    rng = random.Random(3)
    rows = []
    for _ in range(n):
        prcp = rng.choice([0.0, 0.0, 0.0, 0.2, 0.8, 1.5])
        wind = rng.uniform(0, 30)
        label = 40.0 * (prcp > 0.5) + 0.5 * wind + rng.gauss(0, 2)
        rows.append((max(label, 0.0), [prcp, wind, rng.uniform(-10, 30)]))
    return spark.createDataFrame(rows, "label double, features array<double>")


def test_forest_beats_mean_and_round_trips(spark, tmp_dir):
    p = prepare(_labeled(spark))
    model = rf.train(p.train, p.indexer, num_trees=10, max_depth=4)
    rmse, n = rf.evaluate(model, p.test)
    base = rf.mean_baseline(p.train, p.test).first()
    assert n == p.test.count() and rmse < 0.8 * base["mean_rmse"]
    path = rf.save_model(model, f"{tmp_dir}/model")
    loaded = rf.load_model(path)
    a = model.transform(p.test).select("features", F.col("prediction").alias("p1"))
    b = loaded.transform(a)
    assert b.where(F.col("prediction") != F.col("p1")).count() == 0
    lo, hi = p.train.agg(F.min("label"), F.max("label")).first()
    assert b.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0
    imp = rf.feature_importances(model)
    assert abs(sum(imp) - 1.0) < 1e-9 and min(imp) >= 0


def test_save_refuses_existing_location(spark, tmp_dir):
    p = prepare(_labeled(spark, 400))
    model = rf.train(p.train, p.indexer, num_trees=2, max_depth=2)
    rf.save_model(model, f"{tmp_dir}/m")
    try:
        rf.save_model(model, f"{tmp_dir}/m")
    except Exception:
        pass
    else:
        raise AssertionError("saving over an existing model must fail")


def test_same_seed_same_rmse(spark):
    rows = _labeled(spark, 1500)
    r1 = rf.fit_and_score(*_parts(prepare(rows, seed=5)), num_trees=5)[1].rmse
    r2 = rf.fit_and_score(*_parts(prepare(rows, seed=5)), num_trees=5)[1].rmse
    assert r1 == r2


def _parts(p):
    return p.train, p.test, p.indexer


def test_rows_of_a_fit_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(training, "ROWS_PER_TASK", 300)
    rows = spark.range(2000).select(F.col("id").cast("double").alias("label"), F.array(F.rand(1), F.rand(2)).alias("features"))
    split = training.prepare(rows)
    assert max(split.rows.rdd.glom().map(len).collect()) <= 300
    assert split.rows.count() == 2000
    assert rf.evaluate(rf.train(split.train, split.indexer, num_trees=2), split.test)[1] == split.test.count()


def test_first_trees_of_one_fit_serve_every_count(spark, monkeypatch):
    p = prepare(_labeled(spark, 1500))
    fitted = []
    build = rf.forest
    monkeypatch.setattr(rf, "forest", lambda **params: fitted.append(params["num_trees"]) or build(**params))
    found = dict(rf.sweep_first_trees(p.train, p.test, p.indexer, [2, 5, 8]))
    assert fitted == [8]
    whole = build(num_trees=8).fit(p.indexer.transform(p.train)).transform(p.indexer.transform(p.test))
    assert abs(found[8] - rf.rmse_frame(whole).first()["rmse"]) < 1e-9
    assert len(set(found.values())) == 3


def test_repeated_runs_share_rows_and_indexer(spark, monkeypatch):
    rows, fits = _labeled(spark, 1500), []
    fit = training.feats.fit_indexer
    monkeypatch.setattr(training, "labeled_arrays", lambda *_: rows)
    monkeypatch.setattr(training.feats, "fit_indexer", lambda *a, **k: fits.append(1) or fit(*a, **k))
    runs = training.repeat_holdout_runs(spark, "", runs=2).collect()
    assert len(fits) == 1
    for run in runs:
        alone = rf.fit_and_score(*_parts(prepare(rows, seed=run["seed"])))[1]
        assert abs(run["rmse"] - alone.rmse) < 1e-9
