"""Forecasts, level changes and quantiles by zone, drift between loads, and linked corrections."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators.quantiles import many_group_quantiles
from strata.operators.segments import cut_series, level_periods
from strata.plans import billing, monitoring, trips, zones
from strata.plans.run import TripRun


def _cost(counts, cuts):
    ends = [*cuts[1:], len(counts)]
    total = 0.0
    for a, b in zip(cuts, ends):
        s = sum(counts[a:b])
        total += 3 * np.log(len(counts)) - (2 * s * np.log(s / (b - a)) if s else 0)
    return total


def test_series_are_cut_as_trying_every_cut_would():
    rng = np.random.default_rng(5)
    series = np.stack([np.append(rng.poisson(a, 5), rng.poisson(b, 5)) for a, b in
                       [(1, 30), (4, 4), (50, 5), (0, 0), (0, 9), (7, 20), (3, 2), (100, 160)]])
    rows, firsts = cut_series(series.astype(float))
    for i, counts in enumerate(series):
        every = ((0, *c) for n in range(10) for c in itertools.combinations(range(1, 10), n))
        assert _cost(counts, list(firsts[rows == i])) == pytest.approx(min(_cost(counts, c) for c in every))


def test_a_planted_shift_is_found_and_periods_cover_the_series(spark):
    rows = [(1, [5] * 60 + [40] * 91), (2, [0] * 151), (3, [12] * 151)]
    got = level_periods(spark.createDataFrame(rows, "zone long, counts array<int>"), "zone").collect()
    assert sorted((r.zone, r.first, r.length, r.events) for r in got) == [
        (1, 0, 60, 300), (1, 60, 91, 3640), (2, 0, 151, 0), (3, 0, 151, 1812)]


def test_change_points_keep_every_trip(spark, small_dir):
    got = zones.demand_change_points(spark, small_dir).collect()
    trips_by_zone = {r.PULocationID: r.n for r in TripRun(spark, small_dir).kept.where("PULocationID IS NOT NULL")
                     .groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n")).collect()}
    for zone, periods in itertools.groupby(sorted(got, key=lambda r: (r.PULocationID, r.first_day)), key=lambda r: r.PULocationID):
        periods = list(periods)
        assert sum(p.trips for p in periods) == trips_by_zone.pop(zone)
        assert periods[0].first_day == dt.date(2023, 1, 1) and periods[-1].last_day == dt.date(2023, 5, 31)
        assert all(a.last_day + dt.timedelta(1) == b.first_day for a, b in itertools.pairwise(periods))
    assert not trips_by_zone


def test_the_forecast_beats_the_plain_mean_and_never_looks_ahead(spark, small_dir):
    counts = zones.hourly_counts(TripRun(spark, small_dir).kept).checkpoint()
    got = zones.forecast_week(counts)
    plain = zones.week_outlook(counts, zones.FORECAST_WEEK).select("PULocationID", "pickup_date", "pickup_hour", "by_hour")
    errors = got.join(plain, ["PULocationID", "pickup_date", "pickup_hour"]).agg(
        F.sum((F.col("predicted_trips") - F.col("trips")) ** 2).alias("mine"), F.sum((F.col("by_hour") - F.col("trips")) ** 2).alias("plain"),
        F.min("predicted_trips").alias("least"), F.count(F.lit(1)).alias("rows")).first()
    assert errors.mine <= 1.05 * errors.plain and errors.least >= 0
    assert errors.rows == 168 * counts.where(F.col("pickup_date") < F.lit(zones.FORECAST_WEEK)).select("PULocationID").distinct().count()
    past = zones.forecast_week(counts.where(F.col("pickup_date") < F.lit(zones.FORECAST_WEEK)))
    assert past.join(got, ["PULocationID", "pickup_date", "pickup_hour", "predicted_trips"]).count() == errors.rows


def test_quantiles_of_many_groups_equal_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(int(g), float(v), None if v > 8 else float(v * 2)) for g, v in zip(rng.zipf(1.5, 3000) % 50, rng.integers(0, 12, 3000))]
    rows += [(99, None, None), (100, 4.0, None)]
    got = many_group_quantiles(spark.createDataFrame(rows, "g long, a double, b double"), ["g"],
                               {"a_mid": ("a", 0.5), "a_top": ("a", 0.9), "b_mid": ("b", 0.5)})
    for r in got.collect():
        a, b = ([row[i] for row in rows if row[0] == r.g and row[i] is not None] for i in (1, 2))
        assert r.rows == sum(row[0] == r.g for row in rows)
        for value, mine, p in ((r.a_mid, a, 50), (r.a_top, a, 90), (r.b_mid, b, 50)):
            assert value == (pytest.approx(np.percentile(mine, p)) if mine else None)


def test_a_shifted_load_is_reported_and_others_are_not(spark):
    rng = np.random.default_rng(1)
    loads = {month: rng.normal(20 + 8 * (month == 4), 10, 2000) for month in range(1, 6)}
    rows = [(2023, m, None if i % 50 == 0 else float(v)) for m, values in loads.items() for i, v in enumerate(values)]
    summaries = monitoring.summarize_loads(spark.createDataFrame(rows, "year int, month int, fare double"), ["year", "month"], ["fare"])
    got = {r.month: r for r in monitoring.compare_with_history(summaries, ["year", "month"]).collect()}
    assert {m: r.drifted for m, r in got.items()} == {1: None, 2: False, 3: False, 4: True, 5: False}
    for month in range(2, 6):
        here, before = ([-1e9 if r[2] is None else r[2] for r in rows if (r[1] == month if now else r[1] < month)] for now in (True, False))
        points = np.sort(np.concatenate([here, before]))
        exact = np.abs(np.searchsorted(np.sort(here), points, "right") / len(here)
                       - np.searchsorted(np.sort(before), points, "right") / len(before)).max()
        assert got[month].distance == pytest.approx(exact, abs=0.01)


def test_corrections_find_their_trip_or_nothing(spark):
    # made-up trips; the copies differ from trips 0 to 9 in one field each, the last one belongs to none
    start = dt.datetime(2023, 1, 1)
    rows = [(i, 1 + i % 2, start + dt.timedelta(seconds=97 * i), start + dt.timedelta(seconds=97 * i + 600 + i % 500), 1.0 + i % 3,
             (i % 370) / 10, 1 + i % 60, 1 + i % 71, 1 + i % 2, 10 + (i % 410) / 4) for i in range(3000)]
    schema = ("trip_id long, VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count double, "
              "trip_distance double, PULocationID long, DOLocationID long, payment_type long, total_amount double")
    changed = [list(r) for r in rows[:10]]
    for i, r in enumerate(changed):
        field = (9, 5, 3, 7, 2)[i % 5]
        r[field] = r[field] + (dt.timedelta(minutes=7) if field in (2, 3) else 3)
    stranger = [77, 1, start + dt.timedelta(seconds=97 * 50), start + dt.timedelta(days=3), 5.0, 99.0, rows[50][6], 3, 4, 999.0]
    got = billing.link_corrections(spark.createDataFrame([*changed, stranger], schema), spark.createDataFrame(rows, schema))
    assert {r.trip_id: r.linked_trip_id for r in got.collect()} == {**{i: i for i in range(10)}, 77: None}


def test_trip_fields_are_columns_of_the_standard_schema():
    assert set(billing.TRIP_FIELDS) <= set(trips.STANDARD_COLUMNS)
