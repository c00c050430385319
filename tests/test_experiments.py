"""The forest experiment queries on the smallest tables: shapes and invariants of their results."""

from __future__ import annotations

import math

import pytest

from aerowx.models import forest as rf
from aerowx.plans import training


def _finite(x):
    return x is not None and math.isfinite(x) and x >= 0


@pytest.mark.parametrize("fn,grid", [(training.sweep_forest_depth, rf.DEPTH_GRID),
                                     (training.sweep_forest_bins, rf.BINS_GRID)])
def test_sweeps_cover_their_grid(spark, small_dir, fn, grid):
    rows = fn(spark, small_dir).collect()
    assert sorted(r["value"] for r in rows) == grid
    assert all(_finite(r["rmse"]) and r["seconds"] > 0 for r in rows)


def test_feature_sets_and_minimal_forest(spark, small_dir):
    rows = {r["features"]: r for r in training.compare_feature_ends(spark, small_dir).collect()}
    assert set(rows) == {"both", "dest", "origin"} and all(_finite(r["rmse"]) for r in rows.values())
    split = training.holdout_split(spark, small_dir)
    minimal = training.origin_precip_only_forest(spark, small_dir).first()
    assert _finite(minimal["rmse"]) and minimal["test_rows"] == split.where("test").count()


def test_repeated_runs_are_repeatable(spark, small_dir):
    a = {r["run"]: (r["seed"], r["rmse"]) for r in training.repeat_holdout_runs(spark, small_dir, runs=3).collect()}
    b = {r["run"]: (r["seed"], r["rmse"]) for r in training.repeat_holdout_runs(spark, small_dir, runs=3).collect()}
    assert a == b and len({s for s, _ in a.values()}) == 3
    assert all(_finite(x) for _, x in a.values())


def test_training_job_and_baseline(spark, small_dir):
    summary = training.train_evaluate_forest(spark, small_dir).first()
    total = training.assemble_feature_vectors(spark, small_dir).count()
    assert summary["train_rows"] + summary["test_rows"] == total and summary["num_features"] == 24
    base = training.forest_vs_mean_baseline(spark, small_dir).first()
    assert base["mean_rmse"] >= base["test_stddev"] - 1e-12
    assert base["forest_rmse"] == pytest.approx(summary["rmse"], rel=1e-12)
    assert training.save_load_forest_roundtrip(spark, small_dir).first()["mismatches"] == 0
    imp = training.forest_feature_importances(spark, small_dir).collect()
    assert len(imp) == 24 and abs(sum(r["importance"] for r in imp) - 1) < 1e-9
    assert 0 < training.prediction_preview(spark, small_dir).count() <= 20


def test_best_point_is_least_of_its_grids(spark, small_dir):
    p = training.prepared(spark, small_dir)
    params, best = training.best_grid_point(p)
    assert params["max_depth"] in rf.DEPTH_GRID and params["max_bins"] in rf.BINS_GRID + [32]
    assert params["num_trees"] in rf.TREES_GRID
    points = [rmse for param, grid in (("max_depth", rf.DEPTH_GRID), ("max_bins", rf.BINS_GRID))
              for _, rmse, _ in rf.sweep(p.train, p.test, p.indexer, param, grid)]
    points += [rmse for _, rmse in rf.sweep_first_trees(p.train, p.test, p.indexer, rf.TREES_GRID)]
    assert best == min(points)


def test_error_by_precipitation_recombines(spark, small_dir):
    parts = training.forest_error_by_precipitation(spark, small_dir).collect()
    overall = training.forest_rmse(spark, small_dir).first()
    assert sum(r["test_rows"] for r in parts) == overall["n"]
    combined = math.sqrt(sum(r["test_rows"] * r["rmse"] ** 2 for r in parts) / overall["n"])
    assert combined == pytest.approx(overall["rmse"], rel=1e-9)
