"""Approximate and sampled answers checked against exact ones on the small tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from aerowx.plans import enrichment, reports
from aerowx.sources import tables


def test_quantiles_hit_the_rank_window(spark, small_dir):
    labels = sorted(r[0] for r in enrichment.enriched_frame(spark, small_dir).select("WEATHER_DELAY").collect())
    n = len(labels)
    for row in reports.approx_weather_delay_quantiles(spark, small_dir).collect():
        ranks = [i + 1 for i, v in enumerate(labels) if v == row["value"]]
        assert ranks, "the estimate must be an actual label value"
        lo, hi = row["q"] * n - 0.001 * n, row["q"] * n + 0.001 * n
        assert ranks[0] <= hi + 1 and ranks[-1] >= lo - 1


def test_distinct_routes_within_five_percent(spark, small_dir):
    exact = {r["OP_CARRIER"]: r["n"] for r in tables.flights(spark, small_dir)
             .groupBy("OP_CARRIER").agg(F.countDistinct("ORIGIN", "DEST").alias("n")).collect()}
    approx = {r["OP_CARRIER"]: r["routes"] for r in reports.approx_distinct_routes_by_carrier(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v + 1e-9


def test_sample_statistics_within_bounds(spark, small_dir):
    e = enrichment.enriched_frame(spark, small_dir)
    full = e.agg(F.count(F.lit(1)).alias("n"), F.avg("WEATHER_DELAY").alias("m"),
                 F.stddev_samp("WEATHER_DELAY").alias("s")).first()
    f = 0.2
    a = reports.sampled_label_stats(spark, small_dir, fraction=f, seed=7).first()
    b = reports.sampled_label_stats(spark, small_dir, fraction=f, seed=7).first()
    assert a == b
    big_n = full["n"]
    assert abs(a["n"] - big_n * f) <= 4 * math.sqrt(big_n * f * (1 - f))
    assert abs(a["mean"] - full["m"]) <= 4 * full["s"] / math.sqrt(a["n"])


def test_approximate_matching_within_bound_on_tables(spark, small_dir):
    import duckdb
    from aerowx.plans import catalog
    from aerowx.plans.result_sql import NEAREST_STATION_SQL
    con = duckdb.connect()
    for t in ["airport_catalog", "station_catalog"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{small_dir}/{t}.parquet'")
    exact = {r[0]: r[8] for r in con.sql(NEAREST_STATION_SQL).fetchall()}
    eps, floor_km = 0.01, 1.0
    got = catalog.approx_nearest_station(spark, small_dir, eps=eps, floor_km=floor_km).collect()
    assert {r["line_no"] for r in got} == set(exact)
    stations = {r["station_ord"]: (r["s_lat"], r["s_lon"]) for r in catalog.stations(spark, small_dir).collect()}
    airports = {r["line_no"]: (r["a_lat"], r["a_lon"]) for r in catalog.airports(spark, small_dir).collect()}
    for r in got:
        la, lo = airports[r["line_no"]]
        s_la, s_lo = stations[r["station_ord"]]
        p1, p2 = math.radians(la), math.radians(s_la)
        a = (math.sin(math.radians(s_la - la) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(s_lo - lo) / 2) ** 2)
        true_km = 6371.0 * 2 * math.atan2(math.sqrt(min(a, 1.0)), math.sqrt(1 - min(a, 1.0)))
        assert abs(r["station_dist"] - true_km) <= 1e-9 * max(1.0, true_km)
        assert r["station_dist"] <= (1 + eps) * exact[r["line_no"]] + floor_km + 1e-9
