"""Extraction by station: every kept row stored once, heavy stations split over several files."""

from __future__ import annotations

import datetime as dt
import glob
from collections import Counter

from aerowx.plans import weather_files
from aerowx.streaming.weather import WEATHER_FILE_SCHEMA


def _weather(spark):
    base = {f.name: None for f in WEATHER_FILE_SCHEMA.fields}
    rows = []
    for station, n in (("HOT", 300), ("COLD", 5), ("UNUSED", 7)):
        for i in range(n):
            r = dict(base, STATION=station, DATE=dt.date(2017, 1, 1) + dt.timedelta(days=i % 1000),
                     TEMP=float(i), source_file=f"gsod/{2017 + i % 3}/{station}.csv")
            rows.append(tuple(r[f.name] for f in WEATHER_FILE_SCHEMA.fields))
    rows.append(rows[0])  # a repeated row stays repeated
    return spark.createDataFrame(rows, WEATHER_FILE_SCHEMA)


def test_extraction_keeps_rows_and_splits_heavy_station(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(weather_files, "ROWS_PER_STATION_TASK", 50)
    wx = _weather(spark)
    lookup = spark.createDataFrame([("A1", "HOT"), ("A2", "COLD"), ("A3", "HOT")], "airport string, station string")
    # Small test data would otherwise be coalesced into one task by adaptive execution.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        out = weather_files.extract_station_weather(wx, lookup, f"{tmp_dir}/ex")
    finally:
        spark.conf.set(key, "true")
    want = Counter(tuple(r) for r in wx.where("STATION != 'UNUSED'").collect())
    assert Counter(tuple(r) for r in out.collect()) == want
    assert len(glob.glob(f"{tmp_dir}/ex/station_key=HOT/*.parquet")) > 1
    assert len(glob.glob(f"{tmp_dir}/ex/station_key=COLD/*.parquet")) == 1
