"""Gold metrics on small hand-built Silver rows (values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.plans import layers

D = dt.date


def test_monthly_mean_per_trip(spark):
    df = spark.createDataFrame([(D(2023, 1, 1), 10.0), (D(2023, 1, 2), 20.0), (D(2023, 2, 1), 30.0)],
                               "pickup_date date, total_amount double")
    rows = {r.pickup_month.month: (r.avg_total_amount, r.total_trips)
            for r in layers.gold_monthly(df, F.current_timestamp()).collect()}
    assert rows == {1: (15.0, 2), 2: (30.0, 1)}


def test_monthly_mean_skips_null_but_counts_it(spark):
    df = spark.createDataFrame([(D(2023, 3, 1), 10.0), (D(2023, 3, 2), None), (D(2023, 4, 1), None)],
                               "pickup_date date, total_amount double")
    rows = {r.pickup_month.month: (r.avg_total_amount, r.total_trips)
            for r in layers.gold_monthly(df, F.current_timestamp()).collect()}
    assert rows == {3: (10.0, 2), 4: (None, 1)}


def test_hourly_passengers_in_may_only(spark):
    rows = [(D(2023, 5, 1), 10, 1.0, True), (D(2023, 5, 2), 10, 3.0, True), (D(2023, 5, 3), 10, None, False),
            (D(2023, 5, 4), 11, 2.0, True), (D(2023, 4, 30), 10, 10.0, True), (D(2023, 6, 1), 10, 10.0, True)]
    df = spark.createDataFrame(rows, "pickup_date date, pickup_hour int, passenger_count double, "
                                     "has_valid_passenger_count boolean")
    out = {r.pickup_hour: (r.avg_passenger_count, r.valid_passenger_records)
           for r in layers.gold_hourly(df, F.current_timestamp()).collect()}
    assert out == {10: (2.0, 2), 11: (2.0, 1)}


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(D(2023, 1, 1), 1.005), (D(2023, 2, 1), -1.005), (D(2023, 3, 1), 2.675)],
                               "pickup_date date, total_amount double")
    out = {r.pickup_month.month: r.avg_total_amount for r in layers.gold_monthly(df, F.current_timestamp()).collect()}
    assert out == {1: 1.01, 2: -1.01, 3: 2.68}
