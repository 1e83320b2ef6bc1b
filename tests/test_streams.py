"""Streams give what the same question over stored tables gives, also after a restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.plans import layers, quality, trips
from strata.plans.run import TripRun
from strata.sources.tables import TableStore, work_root
from strata.streaming import jobs, trip_streams


def _rows(df, *columns):
    return sorted(map(repr, df.select(*columns).collect()))


def test_streamed_silver_equals_stored_silver(spark, small_dir):
    same = [c for c in trips.SILVER_COLUMNS if c not in ("source_file", "ingestion_timestamp", "updated_at", "is_total_amount_outlier")]
    assert _rows(trip_streams.streaming_silver_clean(spark, small_dir), *same) == _rows(TripRun(spark, small_dir).silver, *same)


def test_streamed_monthly_amount_equals_gold(spark, small_dir):
    run = TripRun(spark, small_dir)
    columns = ["pickup_month", "avg_total_amount", "total_trips"]
    assert _rows(trip_streams.streaming_monthly_amount(spark, small_dir), *columns) == _rows(layers.gold_monthly(run.silver, run.ts), *columns)


def test_streamed_counters_add_up_to_the_rule_report(spark, small_dir):
    got = trip_streams.streaming_quality_counters(spark, small_dir).agg(
        F.sum("rows").alias("rows"), F.sum("kept").alias("kept")).first()
    run = TripRun(spark, small_dir)
    assert (got.rows, got.kept) == (run.bronze.count(), run.kept.count())


def test_streamed_windows_hold_every_trip_that_is_not_late(spark, small_dir):
    got = trip_streams.streaming_hourly_window_counts(spark, small_dir)
    assert all(r.window_end - r.window_start == dt.timedelta(hours=1) for r in got.collect())
    assert got.agg(F.sum("trips")).first()[0] == TripRun(spark, small_dir).silver.count()


def test_a_later_wave_counts_trips_in_time_and_drops_late_ones(spark):
    store, root = TableStore(spark, work_root(spark)), work_root(spark)
    schema = "tpep_pickup_datetime timestamp_ntz, n int"
    noon = dt.datetime(2023, 3, 5, 12)
    # made up: after noon was seen, a trip from 10 o'clock is in time and one from the day before is late
    waves = [[noon, noon + dt.timedelta(minutes=5)], [noon - dt.timedelta(hours=2), noon - dt.timedelta(hours=30), noon + dt.timedelta(minutes=50)]]
    for wave in waves:
        spark.createDataFrame([(t, 1) for t in wave], schema).write.mode("append").parquet(f"{root}/silver")
        counts = jobs.hourly_window_stream(spark, store, f"{root}/silver", spark.read.parquet(f"{root}/silver").schema, f"{root}/checkpoint")
    assert {r.window_start: r.trips for r in counts.collect()} == {noon: 3, noon - dt.timedelta(hours=2): 1}


def test_sketch_quantiles_of_the_cohort_lie_near_the_exact_ones(spark, small_dir):
    exact = quality.cohort_quantiles(spark, small_dir).collect()
    near = quality.approx_cohort_quantiles(spark, small_dir).collect()
    assert len(near) == len(exact)
    for a, b in zip(sorted(near, key=repr), sorted(exact, key=repr), strict=True):
        for x, y in zip(a, b, strict=True):
            assert x == y or abs(x - y) <= 0.1 * abs(y)
