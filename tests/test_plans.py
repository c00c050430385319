"""Plan shapes that matter at scale: no pairwise joins, checked broadcasts, pruned scans, no Python."""

from __future__ import annotations

import os

from aerowx.plans import catalog, enrichment, quality, reports
from aerowx.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _no_python(plan: str) -> None:
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_matching_never_pairs_everything(spark, small_dir):
    plan = _plan(catalog.nearest_station_per_airport(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    _no_python(plan)


def test_enrichment_scans_flights_once_pruned_and_unshuffled(spark, small_dir):
    df = enrichment.enriched_frame(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    flights_scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "flights.parquet" in line]
    assert len(flights_scan) == 1
    scan = flights_scan[0]
    assert "EqualTo(CANCELLED,0.0)" in scan
    assert "OP_CARRIER" not in scan and "source_file" not in scan and "TAXI_OUT" not in scan
    _no_python(plan)


def test_reports_aggregate_partially_before_shuffle(spark, small_dir):
    plan = _plan(reports.weather_delay_by_origin_airport(spark, small_dir))
    assert "HashAggregate" in plan and "partial_" in plan
    _no_python(plan)


def test_duplicates_shuffle_hashes_first(spark, small_dir):
    # The repeated hashes are counted and stored first; one more scan joins them.
    plan = _plan(quality.duplicate_flight_records(spark, small_dir))
    assert plan.count("FileScan parquet") == 1 and "LeftSemi" in plan and "_h#" in plan
    _no_python(plan)


def test_loss_report_reads_flights_once(spark, small_dir):
    plan = _plan(enrichment.enrichment_loss_report(spark, small_dir))
    assert len([line for line in plan.splitlines() if "FileScan" in line and "flights.parquet" in line]) == 1


def test_stored_lookup_reads_back_without_python(spark, small_dir, tmp_dir):
    path = os.path.join(tmp_dir, "lookup")
    stored, counts = catalog.build_lookup(tables.station_catalog(spark, small_dir),
                                          tables.airport_catalog(spark, small_dir), path)
    assert counts["matches"] == stored.count()
    _no_python(_plan(stored))


def test_stored_lookup_is_one_file_in_catalog_order(spark, small_dir, tmp_dir):
    import glob
    path = os.path.join(tmp_dir, "lookup_order")
    catalog.build_lookup(tables.station_catalog(spark, small_dir), tables.airport_catalog(spark, small_dir), path)
    files = glob.glob(f"{path}/part-*.csv")
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "airport,a_lat,a_lon,station,s_lat,s_lon,station_dist"
    expected = [r["airport"] for r in catalog.nearest_station_per_airport(spark, small_dir).orderBy("line_no").collect()]
    assert [line.split(",")[0] for line in lines[1:]] == expected
