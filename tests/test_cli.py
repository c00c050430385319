"""The command line on raw files: catalogs, extraction, training export, training and scoring."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from aerowx.cli import main
from aerowx.plans import catalog
from aerowx.sources import tables


def _raw_text(df, path):
    lines = [r["line"] for r in df.orderBy("line_no").collect()]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_lookup_from_raw_catalog_files(spark, small_dir, tmp_dir):
    stations = _raw_text(tables.station_catalog(spark, small_dir), f"{tmp_dir}/stations.txt")
    airports = _raw_text(tables.airport_catalog(spark, small_dir), f"{tmp_dir}/airports.csv")
    assert main(["lookup", "--stations", stations, "--airports", airports, "--output", f"{tmp_dir}/lk"]) == 0
    got = sorted(tuple(r) for r in catalog.read_lookup(spark, f"{tmp_dir}/lk").collect())
    want = sorted(tuple(r) for r in catalog.build_airport_station_lookup(spark, small_dir).collect())
    assert got == want


def test_extract_reads_weather_files_by_name(spark, small_dir, tmp_dir):
    stations = _raw_text(tables.station_catalog(spark, small_dir), f"{tmp_dir}/stations.txt")
    airports = _raw_text(tables.airport_catalog(spark, small_dir), f"{tmp_dir}/airports.csv")
    main(["lookup", "--stations", stations, "--airports", airports, "--output", f"{tmp_dir}/lk"])
    wx = tables.weather_daily(spark, small_dir)
    used = catalog.read_lookup(spark, f"{tmp_dir}/lk").select("station").first()[0]
    target = wx.where(F.col("STATION") == used).drop("source_file")
    os.makedirs(f"{tmp_dir}/gsod/2018", exist_ok=True)
    frame = target.toPandas()
    frame.to_csv(f"{tmp_dir}/gsod/2018/{used}.csv", index=False)
    frame.to_csv(f"{tmp_dir}/gsod/2018/{used}", index=False)
    main(["extract", "--weather", f"{tmp_dir}/gsod", "--lookup", f"{tmp_dir}/lk", "--output", f"{tmp_dir}/ex"])
    out = spark.read.parquet(f"{tmp_dir}/ex")
    assert out.count() == target.count()
    files = [r[0] for r in out.select("source_file").distinct().collect()]
    assert len(files) == 1 and files[0].endswith(f"{tmp_dir}/gsod/2018/{used}.csv")


def test_training_commands(spark, small_dir, tmp_dir):
    from aerowx.plans.enrichment import enriched_frame
    from aerowx.schemas import ENRICHED_COLUMNS
    enriched_frame(spark, small_dir).select(*ENRICHED_COLUMNS).coalesce(2).write \
        .option("header", True).csv(f"{tmp_dir}/enriched")
    assert main(["strip", "--enriched", f"{tmp_dir}/enriched", "--output", f"{tmp_dir}/training"]) == 0
    assert main(["merge", "--input", f"{tmp_dir}/training", "--output", f"{tmp_dir}/one"]) == 0
    assert len(glob.glob(f"{tmp_dir}/one/part-*.csv")) == 1
    assert main(["libsvm", "--training", f"{tmp_dir}/one", "--output", f"{tmp_dir}/labeled"]) == 0
    assert main(["train", "--labeled", f"{tmp_dir}/labeled", "--model", f"{tmp_dir}/model", "--trees", "5"]) == 0
    assert os.path.isdir(f"{tmp_dir}/model/stages")
    assert main(["score", "--model", f"{tmp_dir}/model", "--labeled", f"{tmp_dir}/labeled"]) == 0
