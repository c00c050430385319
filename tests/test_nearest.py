"""Grid-pruned nearest-station matching against an all-pairs brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from aerowx.operators import nearest
from aerowx.operators.nearest import approx_nearest_station, candidate_stations, nearest_station

R = 6371.0


def _dist(la1, lo1, la2, lo2):
    p1, p2 = math.radians(la1), math.radians(la2)
    a = (math.sin(math.radians(la2 - la1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2)
    a = min(a, 1.0)
    return R * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def _brute(airports, stations):
    out = {}
    for line_no, _, la, lo in airports:
        best = min(((_dist(la, lo, s_la, s_lo), ordn, st) for ordn, st, s_la, s_lo in stations), default=None)
        if best:
            out[line_no] = best
    return out


def _points(seed, n_airports, n_stations):
    rng = random.Random(seed)
    stations = []
    for i in range(n_stations):
        if stations and i % 5 == 1:  # exact tie with the previous station
            stations.append((100 + i, f"S{i:05d}", stations[-1][2], stations[-1][3]))
        else:
            stations.append((100 + i, f"S{i:05d}", rng.uniform(-90, 90), rng.uniform(-180, 180)))
    airports = [(i, f"A{i % 7}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(n_airports)]
    airports += [(900, "POL", 90.0, 0.0), (901, "DAT", 0.0, 179.999), (902, "DUP", stations[1][2], stations[1][3])]
    return airports, stations


@pytest.mark.parametrize("seed,n_air,n_st", [(1, 40, 300), (2, 25, 7), (3, 30, 2000)])
def test_exact_matches_brute_force(spark, seed, n_air, n_st):
    airports, stations = _points(seed, n_air, n_st)
    a = spark.createDataFrame(airports, "line_no long, airport string, a_lat double, a_lon double")
    s = spark.createDataFrame(stations, "station_ord long, station string, s_lat double, s_lon double")
    got = {r["line_no"]: r for r in nearest_station(a, s).collect()}
    want = _brute(airports, stations)
    assert set(got) == set(want)
    for k, (d, ordn, st) in want.items():
        assert got[k]["station_ord"] == ordn and got[k]["station"] == st
        assert got[k]["station_dist"] == pytest.approx(d, rel=1e-9, abs=1e-9)


def test_tie_goes_to_earliest_station(spark):
    a = spark.createDataFrame([(1, "AAA", 10.0, 10.0), (2, "AAA", 10.0, 10.0)],
                              "line_no long, airport string, a_lat double, a_lon double")
    s = spark.createDataFrame([(30, "LATE", 10.5, 10.5), (20, "EARLY", 10.5, 10.5), (10, "FAR", -10.0, 10.0)],
                              "station_ord long, station string, s_lat double, s_lon double")
    rows = nearest_station(a, s).orderBy("line_no").collect()
    assert [(r["line_no"], r["station"]) for r in rows] == [(1, "EARLY"), (2, "EARLY")]


def test_no_stations_no_rows(spark):
    a = spark.createDataFrame([(1, "AAA", 10.0, 10.0)], "line_no long, airport string, a_lat double, a_lon double")
    s = spark.createDataFrame([], "station_ord long, station string, s_lat double, s_lon double")
    assert nearest_station(a, s).count() == 0


def test_approx_within_bound(spark):
    airports, stations = _points(4, 40, 1500)
    a = spark.createDataFrame(airports, "line_no long, airport string, a_lat double, a_lon double")
    s = spark.createDataFrame(stations, "station_ord long, station string, s_lat double, s_lon double")
    want = _brute(airports, stations)
    pos = {ordn: (la, lo) for ordn, _, la, lo in stations}
    eps, floor_km = 0.01, 1.0
    got = approx_nearest_station(a, s, eps=eps, floor_km=floor_km).collect()
    assert len(got) == len(want)
    for r in got:
        la, lo = next((x[2], x[3]) for x in airports if x[0] == r["line_no"])
        true_d = _dist(la, lo, *pos[r["station_ord"]])
        assert r["station_dist"] == pytest.approx(true_d, rel=1e-9, abs=1e-9)
        assert r["station_dist"] <= (1 + eps) * want[r["line_no"]][0] + floor_km + 1e-9


def test_candidates_stay_few_where_stations_crowd(spark):
    rng = random.Random(5)
    stations = [(i, f"S{i}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(300)]
    stations += [(i, f"C{i}", 48 + rng.gauss(0, 0.2), 2 + rng.gauss(0, 0.2)) for i in range(300, 30_300)]
    airports = [(i, "CTY", 48 + rng.gauss(0, 0.2), 2 + rng.gauss(0, 0.2)) for i in range(40)]
    airports += [(i, "FAR", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(40, 50)]
    a = spark.createDataFrame(airports, "line_no long, airport string, a_lat double, a_lon double")
    s = spark.createDataFrame(stations, "station_ord long, station string, s_lat double, s_lon double")
    counts = candidate_stations(a, s).where("airport = 'CTY'").groupBy("line_no").count().collect()
    assert len(counts) == 40 and max(r["count"] for r in counts) < 1000
    want = _brute(airports, stations)
    assert {r.line_no: r.station_ord for r in nearest_station(a, s).collect()} == {k: v[1] for k, v in want.items()}


def test_candidates_stay_few_outside_dense_regions(spark):
    rng = random.Random(6)
    stations = [(i, f"S{i}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(2_000)]
    stations += [(i, f"C{i}", rng.uniform(20, 60), rng.uniform(-180, -60)) for i in range(2_000, 20_000)]
    airports = [(i, "ANY", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(200)]
    a = spark.createDataFrame(airports, "line_no long, airport string, a_lat double, a_lon double")
    s = spark.createDataFrame(stations, "station_ord long, station string, s_lat double, s_lon double")
    assert candidate_stations(a, s).count() < 100 * len(airports)
    want = _brute(airports, stations)
    assert {r.line_no: r.station_ord for r in nearest_station(a, s).collect()} == {k: v[1] for k, v in want.items()}


def test_search_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "AIRPORTS_PER_TASK", 50)
    airports, stations = _points(7, 200, 500)
    a = spark.createDataFrame(airports, "line_no long, airport string, a_lat double, a_lon double")
    s = spark.createDataFrame(stations, "station_ord long, station string, s_lat double, s_lon double")
    assert candidate_stations(a, s).select(F.spark_partition_id()).distinct().count() == 4


def test_matches_stay_within_groups(spark):
    a = spark.createDataFrame([(1, "A", 10.0, 10.0, "x"), (1, "A", 10.0, 10.0, "y"), (2, "B", 0.0, 0.0, "z")],
                              "line_no long, airport string, a_lat double, a_lon double, day string")
    s = spark.createDataFrame([(1, "NEAR", 10.0, 10.1, "x"), (2, "ANTIPODE", -10.0, -170.0, "y")],
                              "station_ord long, station string, s_lat double, s_lon double, day string")
    assert {(r.line_no, r.day, r.station) for r in nearest_station(a, s, by=("day",)).collect()} == {
        (1, "x", "NEAR"), (1, "y", "ANTIPODE")}
