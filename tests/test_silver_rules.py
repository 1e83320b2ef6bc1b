"""Silver keep rules and flags on small hand-built trips (values made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import layers

BRONZE = ("VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "passenger_count double, total_amount double, payment_type bigint, trip_distance double, "
          "source_file string, ingestion_timestamp timestamp")
T0 = dt.datetime(2023, 1, 1, 0, 0)


def row(pickup, dropoff, distance=3.5, passengers=1.0, amount=20.0, payment=2):
    return (1, pickup, dropoff, passengers, amount, payment, distance, "file.parquet", T0)


def silver(spark, rows, threshold=None):
    df = spark.createDataFrame(rows, BRONZE)
    t = F.lit(threshold).cast("double") if threshold is not None else None
    return layers.silver(df, F.current_timestamp(), t)


def at(h, m=0, s=0, us=0, day=1, month=1):
    return dt.datetime(2023, month, day, h, m, s, us)


def test_reference_example_keeps_one_row(spark):
    rows = [row(at(10), at(10, 15)),
            row(dt.datetime(2023, 6, 1, 10), dt.datetime(2023, 6, 1, 10, 15)),
            row(at(10, 15), at(10)),
            row(at(10), at(10, 0, 30), distance=0.0)]
    out = silver(spark, rows).collect()
    assert len(out) == 1
    r = out[0]
    assert r.VendorID == 1 and r.has_valid_passenger_count and r.has_valid_distance and not r.has_negative_amount


@pytest.mark.parametrize("pickup,dropoff,distance,kept", [
    (dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1, 0, 15), 3.5, True),
    (dt.datetime(2023, 6, 1), dt.datetime(2023, 6, 1, 0, 15), 3.5, False),
    (dt.datetime(2023, 5, 31, 23, 59, 59), dt.datetime(2023, 6, 1, 0, 20), 3.5, True),
    (at(10), at(10), 3.5, False),
    (at(10), None, 3.5, False),
    (None, at(10), 3.5, False),
    (at(10, 0, 0, 900000), at(10, 0, 1, 100000), 3.5, True),
    (at(10), at(10, 1), 0.0, True),
    (at(10), at(10, 0, 30), None, False),
    (at(10), at(10, 1), None, True),
    (at(10), at(10, 0, 30), -1.0, True),
])
def test_keep_rule_edges(spark, pickup, dropoff, distance, kept):
    out = silver(spark, [row(pickup, dropoff, distance=distance)]).collect()
    assert (len(out) == 1) == kept


def test_fractional_seconds_are_cut_before_subtracting(spark):
    r = silver(spark, [row(at(10, 0, 0, 900000), at(10, 0, 1, 100000))]).first()
    assert r.trip_duration_minutes == pytest.approx(1 / 60)


def test_flags_on_edge_values(spark):
    rows = [row(at(10), at(10, 1), distance=0.0),
            row(at(10), at(10, 1), distance=None),
            row(at(10), at(10, 20), passengers=None),
            row(at(10), at(10, 20), passengers=0.0),
            row(at(10), at(10, 20), amount=-10.0, payment=4),
            row(at(10), at(10, 20), amount=None)]
    out = silver(spark, rows, threshold=100.0).collect()
    assert len(out) == 6
    zero, null_dist, no_pass, zero_pass, disputed, null_amount = out
    assert zero.has_valid_distance is False
    assert null_dist.has_valid_distance is None
    assert no_pass.has_passenger_information is False and no_pass.has_valid_passenger_count is False
    assert zero_pass.has_passenger_information is True and zero_pass.has_valid_passenger_count is False
    assert disputed.has_negative_amount and disputed.is_disputed_trip
    assert null_amount.has_negative_amount is None and null_amount.is_total_amount_outlier is None


def test_amount_equal_to_threshold_is_not_an_outlier(spark):
    out = silver(spark, [row(at(10), at(10, 20), amount=50.0), row(at(11), at(11, 20), amount=50.01)],
                 threshold=50.0).collect()
    assert [r.is_total_amount_outlier for r in out] == [False, True]


def test_duration_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = silver(spark, [row(dt.datetime(2023, 3, 12, 1, 55), dt.datetime(2023, 3, 12, 3, 5))]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert r.trip_duration_minutes == pytest.approx(70.0)


def test_empty_input_gives_empty_silver_and_null_threshold(spark):
    from strata.operators.quantiles import approx_threshold

    df = spark.createDataFrame([], BRONZE)
    assert layers.silver(df, F.current_timestamp()).count() == 0
    r = approx_threshold(layers.kept_rows(df), "total_amount", 0.995).first()
    assert r["values"] == 0 and r.threshold is None
    e = layers.exact_threshold(layers.kept_rows(df)).first()
    assert e["values"] == 0 and e.threshold is None
