"""Enrichment from tables stored by day: the same rows as with broadcast weather, and no exchange."""

from __future__ import annotations

from collections import Counter

from aerowx.plans import daily_buckets
from aerowx.plans.enrichment import enriched_frame, lookup_frame
from aerowx.sources import tables


def _bag(df):
    return Counter(str(tuple(row)) for row in df.toLocalIterator())


def test_rows_equal_the_broadcast_enrichment(spark, small_dir):
    want = _bag(enriched_frame(spark, small_dir))
    assert want and _bag(daily_buckets.enrich_flights_by_day(spark, small_dir, per_part=2)) == want


def test_stored_flights_are_not_exchanged(spark, small_dir, tmp_dir):
    flights, lookup = tables.flights(spark, small_dir), lookup_frame(spark, small_dir)
    stored = [daily_buckets.store_daily_flights(flights, lookup, f"{tmp_dir}/flights", 3, 16),
              daily_buckets.store_daily_weather(tables.weather_daily(spark, small_dir), lookup, f"{tmp_dir}/weather", 3, 16)]
    keys = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(keys)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set(keys, "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = daily_buckets.join_daily(spark, *stored)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ShuffledHashJoin") == 2 and "Exchange" not in plan
    finally:
        spark.conf.set(keys, before)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        for name in stored:
            spark.sql(f"DROP TABLE {name}")
