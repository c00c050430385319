"""Command line: one subcommand per job, on raw files or stored tables.

    python -m aerowx lookup   --stations isd-history.txt --airports airports.csv --output lookup/
    python -m aerowx extract  --weather gsod/ --lookup lookup/ --output station_weather/
    python -m aerowx enrich   --lookup lookup/ --weather gsod/ --flights ontime/ --output enriched/
    python -m aerowx strip    --enriched enriched/ --output training/ [--end origin|dest|both]
    python -m aerowx merge    --input training/ --output training_one/
    python -m aerowx libsvm   --training training/ --output labeled/
    python -m aerowx concat   --input gsod/ --output weather_one/
    python -m aerowx train    --labeled labeled/ --model model/ [--trees 20 --depth 5 --bins 32]
    python -m aerowx score    --model model/ --labeled labeled/

Weather and flights are read as CSV trees with a header per file (``--format
parquet`` reads Parquet instead). Without ``--master`` the session comes
from the environment (``spark-submit``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerowx.schemas import ENRICHED_SCHEMA, FLIGHT_FILE_HEADER, FLIGHT_SCHEMA, WEATHER_SCHEMA


def _table(spark: SparkSession, path: str, schema: T.StructType, fmt: str,
           header_names: list[str] | None = None) -> DataFrame:
    from aerowx.sources.csv import read_csv_tree
    if fmt == "parquet":
        return spark.read.parquet(path)
    return read_csv_tree(spark, path, schema, header_names=header_names)


def _lookup(args, spark):
    from aerowx.plans.catalog import build_lookup
    from aerowx.sources.text import numbered_lines
    _, counts = build_lookup(numbered_lines(spark, args.stations), numbered_lines(spark, args.airports),
                             args.output)
    return counts


def _extract(args, spark):
    from aerowx.plans.catalog import read_lookup
    from aerowx.plans.weather_files import extract_station_weather
    weather = _weather_with_files(spark, args.weather, args.format)
    out = extract_station_weather(weather, read_lookup(spark, args.lookup), args.output)
    return {"rows": out.count()}


def _weather_with_files(spark, path, fmt):
    """Weather rows with ``source_file``, the file each row came from."""
    from pyspark.sql import functions as F
    from aerowx.sources.csv import check_headers, parse_lines
    if fmt == "parquet":
        return spark.read.parquet(path)
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        "value", F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"))
    check_headers(lines.select("value", F.col("source_file").alias("_file"), "_block",
                               F.monotonically_increasing_id().alias("_pos")), WEATHER_SCHEMA)
    return parse_lines(lines, WEATHER_SCHEMA, keep=("source_file",))


def _enrich(args, spark):
    from aerowx.plans.enrichment import enrich_job
    weather = _table(spark, args.weather, WEATHER_SCHEMA, args.format)
    names = FLIGHT_FILE_HEADER if args.delivered_header else None
    flights = _table(spark, args.flights, FLIGHT_SCHEMA, args.format, names)
    out = enrich_job(spark, args.lookup, weather, flights, output=args.output)
    return {"rows": out.count()} if args.output else {"rows": out.count(), "stored": False}


def _strip(args, spark):
    from aerowx.operators.enrich import training_table
    from aerowx.sinks.files import write_csv
    from aerowx.sources.csv import read_typed_csv
    enriched = read_typed_csv(spark, args.enriched, ENRICHED_SCHEMA)
    write_csv(training_table(enriched, args.end), args.output, max_files=args.max_files)
    return {"output": args.output}


def _merge(args, spark):
    from aerowx.sinks.files import merge_csv_parts
    return {"output": merge_csv_parts(spark, args.input, args.output)}


def _libsvm(args, spark):
    from aerowx.plans.training import export_libsvm
    from aerowx.sources.csv import read_typed_csv
    from aerowx.schemas import FEATURES, LABEL
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in [LABEL] + FEATURES])
    return {"output": export_libsvm(read_typed_csv(spark, args.training, schema), args.output)}


def _concat(args, spark):
    from aerowx.sinks.files import concatenate_text
    return {"output": concatenate_text(spark, args.input, args.output, max_files=args.max_files)}


def _train(args, spark):
    from aerowx.plans.training import NUM_FEATURES, train_and_evaluate
    from aerowx.sources.libsvm import read_libsvm
    labeled = read_libsvm(spark, args.labeled, NUM_FEATURES)
    summary, _, _ = train_and_evaluate(labeled, args.model, seed=args.seed, num_trees=args.trees,
                                       max_depth=args.depth, max_bins=args.bins)
    return summary


def _score(args, spark):
    from aerowx.plans.training import score
    return {"rows": score(args.model, args.labeled).count()}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="aerowx", description="Weather-caused flight delay jobs on Spark")
    p.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    sub = p.add_subparsers(dest="command", required=True)

    s = sub.add_parser("lookup", help="match airports to their nearest stations from the raw catalogs")
    s.add_argument("--stations", required=True)
    s.add_argument("--airports", required=True)
    s.add_argument("--output", required=True)
    s.set_defaults(run=_lookup)

    s = sub.add_parser("extract", help="store the weather of stations airports use, by station")
    s.add_argument("--weather", required=True)
    s.add_argument("--lookup", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--format", choices=["csv", "parquet"], default="csv")
    s.set_defaults(run=_extract)

    s = sub.add_parser("enrich", help="attach both ends' weather to uncancelled flights")
    s.add_argument("--lookup", required=True)
    s.add_argument("--weather", required=True)
    s.add_argument("--flights", required=True)
    s.add_argument("--output")
    s.add_argument("--format", choices=["csv", "parquet"], default="csv")
    s.add_argument("--delivered-header", action="store_true",
                   help="flight files name their last, empty column 'Unnamed: 27'")
    s.set_defaults(run=_enrich)

    s = sub.add_parser("strip", help="reduce enriched flights to the label and weather measures")
    s.add_argument("--enriched", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--end", choices=["both", "origin", "dest"], default="both")
    s.add_argument("--max-files", type=int, default=8)
    s.set_defaults(run=_strip)

    s = sub.add_parser("merge", help="merge CSV part files into one file with one header")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.set_defaults(run=_merge)

    s = sub.add_parser("libsvm", help="write a training table as sparse labeled text")
    s.add_argument("--training", required=True)
    s.add_argument("--output", required=True)
    s.set_defaults(run=_libsvm)

    s = sub.add_parser("concat", help="concatenate text files line by line, headers kept")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--max-files", type=int, default=1)
    s.set_defaults(run=_concat)

    s = sub.add_parser("train", help="train, save and evaluate the weather-delay forest")
    s.add_argument("--labeled", required=True)
    s.add_argument("--model", required=True)
    s.add_argument("--seed", type=int, default=12345)
    s.add_argument("--trees", type=int, default=20)
    s.add_argument("--depth", type=int, default=5)
    s.add_argument("--bins", type=int, default=32)
    s.set_defaults(run=_train)

    s = sub.add_parser("score", help="score labeled rows with a saved model")
    s.add_argument("--model", required=True)
    s.add_argument("--labeled", required=True)
    s.set_defaults(run=_score)
    return p


def main(argv: list[str] | None = None) -> int:
    from aerowx.session import build_session
    args = parser().parse_args(argv)
    spark = build_session(args.master, app_name=f"aerowx-{args.command}")
    result = args.run(args, spark)
    print(result)
    return 0


if __name__ == "__main__":
    sys.exit(main())
