"""Streaming enrichment and summaries: stopped and restarted, they equal the batch result."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from aerowx.operators import enrich as ops
from aerowx.schemas import FLIGHT_SCHEMA, MEASURES
from aerowx.streaming import flights as fs
from aerowx.streaming.weather import start_weather_extract_stream, weather_file_stream


def _flights(spark):
    base = {f.name: None for f in FLIGHT_SCHEMA.fields}
    rows = []
    for i in range(60):
        r = dict(base, FL_DATE=dt.date(2018, 1, 1 + i % 3), OP_CARRIER="XX", OP_CARRIER_FL_NUM=i,
                 ORIGIN=["AAA", "BBB", "CCC"][i % 3], DEST=["BBB", "AAA", "AAA"][i % 3], CRS_DEP_TIME=900,
                 CANCELLED=0.0 if i % 10 else 1.0, WEATHER_DELAY=float(i % 4) if i % 5 else None,
                 source_file=f"ontime/2018/2018-0{1 + i % 4}-b00.csv")
        rows.append(tuple(r[f.name] for f in fs.FLIGHT_FILE_SCHEMA.fields))
    return spark.createDataFrame(rows, fs.FLIGHT_FILE_SCHEMA)


def _dims(spark):
    lookup = spark.createDataFrame([("AAA", "01", 1.0), ("BBB", "02", 2.0), ("CCC", "03", 3.0)],
                                   "airport string, station string, station_dist double")
    wx = [(s, dt.date(2018, 1, d), *[float(d)] * len(MEASURES)) for s in ("01", "02", "03") for d in (1, 2)]
    weather = spark.createDataFrame(wx, "STATION string, DATE date, " + ", ".join(f"{m} double" for m in MEASURES))
    return lookup, weather


def _land(df, landing, wave):
    part = F.pmod(F.xxhash64("source_file"), F.lit(2)) == wave
    df.where(part).repartition(2, "source_file").write.mode("append").parquet(landing)


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_enrich_stream_restart_equals_batch(spark, tmp_dir):
    flights, (lookup, weather) = _flights(spark), _dims(spark)
    landing, out, ckpt = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    for wave in (0, 1):
        _land(flights, landing, wave)
        q = fs.start_enrich_stream(fs.flight_file_stream(spark, landing, max_files_per_trigger=1),
                                   lookup, weather, out, ckpt)
        q.awaitTermination()
    streamed = spark.read.parquet(out)
    batch = ops.enrich(flights, lookup, weather)
    assert _multiset(streamed) == _multiset(batch.select(*streamed.columns))


def test_summary_stream_restart_equals_batch(spark, tmp_dir):
    flights, (lookup, weather) = _flights(spark), _dims(spark)
    landing, out, ckpt = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    for wave in (0, 1):
        _land(flights, landing, wave)
        fs.start_airport_summary_stream(fs.flight_file_stream(spark, landing), lookup, weather,
                                        out, ckpt).awaitTermination()
        # Every batch leaves a complete summary beside the one that the next batch replaces.
        assert fs.read_airport_summary(spark, out).count() > 0
    got = {r["ORIGIN"]: (r["flights"], r["delayed"], r["total_minutes"])
           for r in fs.read_airport_summary(spark, out).collect()}
    batch = fs.airport_summary(ops.enrich(flights, lookup, weather)).collect()
    assert got == {r["ORIGIN"]: (r["flights"], r["delayed"], r["total_minutes"]) for r in batch}


def test_weather_extract_stream_keeps_used_files(spark, tmp_dir):
    from aerowx.streaming.weather import WEATHER_FILE_SCHEMA
    base = {f.name: None for f in WEATHER_FILE_SCHEMA.fields}
    rows = []
    for name in ("123.csv", "123.csv.gz", "123", "1234.csv"):
        for year in (2017, 2018):
            r = dict(base, STATION="123", DATE=dt.date(year, 1, 1), source_file=f"gsod/{year}/{name}")
            rows.append(tuple(r[f.name] for f in WEATHER_FILE_SCHEMA.fields))
    wx = spark.createDataFrame(rows, WEATHER_FILE_SCHEMA)
    keys = spark.createDataFrame([("123",)], "stem string")
    landing, out, ckpt = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    for wave in (0, 1):
        _land(wx, landing, wave)
        start_weather_extract_stream(weather_file_stream(spark, landing), keys, out, ckpt).awaitTermination()
    got = sorted(r["source_file"] for r in spark.read.parquet(out).collect())
    assert got == sorted(f"gsod/{y}/{n}" for y in (2017, 2018) for n in ("123.csv", "123.csv.gz"))


def test_enrich_stream_from_csv_files(spark, tmp_dir):
    flights, (lookup, weather) = _flights(spark), _dims(spark)
    landing, out, ckpt = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    csv_cols = [f.name for f in FLIGHT_SCHEMA.fields]
    for wave in (0, 1):
        part = F.pmod(F.xxhash64("source_file"), F.lit(2)) == wave
        flights.where(part).select(*csv_cols).coalesce(1).write.mode("append").option("header", True).csv(landing)
        fs.start_enrich_stream(fs.flight_file_stream(spark, landing, fmt="csv"), lookup, weather,
                               out, ckpt).awaitTermination()
    streamed = spark.read.parquet(out)
    batch = ops.enrich(flights, lookup, weather)
    assert _multiset(streamed) == _multiset(batch.select(*streamed.columns))
