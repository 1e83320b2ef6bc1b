"""Physical-plan properties: pushdown, pruning and the stored layout."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from strata.plans import layers, publish, trips
from strata.plans.run import TripRun


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_keep_rules_reach_the_scan_and_columns_are_pruned(spark, small_dir):
    run = TripRun(spark, small_dir)
    plan = _plan(run.kept.agg(F.count(F.lit(1))))
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan and "LessThan(tpep_pickup_datetime" in plan
    schemas = [line.split("ReadSchema: ", 1)[1] for line in plan.splitlines() if "ReadSchema: " in line]
    trip_scan = [r for r in schemas if "tpep_pickup_datetime" in r]
    assert trip_scan and all("fare_amount" not in r and "tip_amount" not in r for r in trip_scan)


def test_file_plan_is_broadcast_not_shuffled(spark, small_dir):
    plan = _plan(TripRun(spark, small_dir).bronze.agg(F.count(F.lit(1))))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_hourly_metric_prunes_silver_days(spark, small_dir):
    run = TripRun(spark, small_dir)
    silver = run.stored_silver
    plan = _plan(layers.gold_hourly(silver, run.ts))
    assert re.search(r"PartitionFilters: \[isnotnull\(pickup_date#\d+\), \(pickup_date#\d+ >= 2023-05-01\)", plan)
    assert "PushedFilters: [IsNotNull(has_valid_passenger_count)" in plan
    paths = {r[0] for r in silver.select("_metadata.file_path").distinct().collect()}
    assert paths and all(p.startswith(run.store.location(trips.SILVER_TABLE) + "/pickup_date=") for p in paths)


def test_serving_reads_come_sorted(spark, small_dir):
    months = [r.pickup_month for r in publish.serve_monthly_amount(spark, small_dir).collect()]
    hours = [r.pickup_hour for r in publish.serve_hourly_passengers(spark, small_dir).collect()]
    assert months == sorted(months) and hours == sorted(hours)
