"""Jobs that judge models on flights they have not seen."""

from __future__ import annotations

import pytest

from aerowx.plans import training


def test_backtest_beats_the_mean_in_the_latest_year(spark, small_dir):
    rows = sorted(training.backtest_forest_by_year(spark, small_dir.replace("sf0.001", "sf0.01")).collect())
    assert [r.test_year for r in rows] == [2018, 2019]
    assert rows[1].train_rows == rows[0].train_rows + rows[0].test_rows
    assert rows[1].rmse < rows[1].mean_rmse


def test_classifier_ranks_delayed_flights_higher(spark, small_dir):
    row = training.classify_weather_delayed_flights(spark, small_dir.replace("sf0.001", "sf0.01")).first()
    assert row.train_rows + row.test_rows == training.labeled_arrays(spark, small_dir.replace("sf0.001", "sf0.01")).count()
    assert row.auc > 0.5


def test_forest_beats_the_mean(spark, small_dir):
    row = training.forest_vs_mean_baseline(spark, small_dir).first()
    assert row.forest_rmse < row.mean_rmse


def test_saved_forest_scores_every_labeled_row(spark, small_dir):
    scored = training.score_with_saved_forest(spark, small_dir)
    least, most = scored.selectExpr("min(label)", "max(label)").first()
    assert scored.count() == training.labeled_arrays(spark, small_dir).count()
    assert scored.where(f"prediction not between {least} and {most}").isEmpty()


@pytest.mark.parametrize("grid", [[1, 2, 3]])
def test_tree_sweep_has_every_point(spark, small_dir, monkeypatch, grid):
    monkeypatch.setattr(training.rf, "TREES_GRID", grid)
    assert [r[0] for r in training.sweep_forest_trees(spark, small_dir).collect()] == grid
