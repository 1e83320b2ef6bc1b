"""Jobs without exact reference SQL, checked against brute force, bounds and held-out accuracy."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.plans import cleaning, files, layers, publish, quality, trips
from strata.plans.layers import TRIP_LAYERS_SQL
from strata.plans.run import TripRun, kept_run
from tests.conftest import data_dir

TABLES = ["trip_records", "raw_files", "file_columns", "load_log"]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _kept_amounts(duck) -> list[float]:
    return sorted(r[0] for r in duck.execute(TRIP_LAYERS_SQL + "SELECT total_amount FROM kept "
                                                               "WHERE total_amount IS NOT NULL").fetchall())


def _disc(xs, p):
    return xs[max(1, math.ceil(p * len(xs))) - 1]


def test_silver_build_rows_and_outlier_bound(spark, folder, duck):
    silver = cleaning.silver_build(spark, folder)
    assert silver.columns == trips.SILVER_COLUMNS
    assert dict(silver.dtypes)["tpep_pickup_datetime"] == "timestamp_ntz"
    rows = silver.collect()
    assert len(rows) == duck.execute(TRIP_LAYERS_SQL + "SELECT count(*) FROM kept").fetchone()[0]
    xs = _kept_amounts(duck)
    lo, hi = _disc(xs, 0.994), _disc(xs, 0.996)
    for r in rows:
        if r.total_amount is None:
            assert r.is_total_amount_outlier is None
        elif r.total_amount > hi:
            assert r.is_total_amount_outlier
        elif r.total_amount <= lo:
            assert not r.is_total_amount_outlier


def test_gold_build_and_hourly_match_sql(spark, folder, duck):
    gold = sorted((r.pickup_month, r.avg_total_amount, r.total_trips) for r in publish.gold_build(spark, folder).collect())
    assert gold == sorted(duck.execute(publish.SERVE_MONTHLY_AMOUNT_SQL).fetchall())
    hourly = sorted((r.pickup_hour, r.avg_passenger_count, r.valid_passenger_records)
                    for r in publish.hourly_passengers(spark, folder).collect())
    assert hourly == sorted(duck.execute(publish.SERVE_HOURLY_PASSENGERS_SQL).fetchall())


def test_scorecard_equals_separate_reports(spark, folder):
    card = quality.quality_scorecard(spark, folder).first().asDict()
    run = TripRun(spark, folder)
    retention = quality.retention_report(spark, folder).first().asDict()
    flags = quality.flag_counts(spark, folder).first().asDict()
    for k in ("bronze_records", "silver_records", "removed_records", "removed_pct", "retained_pct"):
        assert card[k] == retention[k]
    for k in ("missing_passenger_information", "invalid_passenger_count_flagged", "negative_amount_flagged",
              "zero_distance_flagged"):
        assert card[k] == flags[k]
    assert card["disputed_trips"] == run.silver.where("is_disputed_trip").count()


def test_outlier_extract_and_dedup_match_brute_force(spark, folder, duck):
    xs = _kept_amounts(duck)
    t = _disc(xs, 0.995)
    out = cleaning.outlier_trip_extract(spark, folder).collect()
    assert len(out) == sum(1 for x in xs if x > t) and all(r.threshold == t for r in out)
    distinct = duck.execute(TRIP_LAYERS_SQL + "SELECT count(*) FROM (SELECT DISTINCT " +
                            ", ".join(trips.STANDARD_COLUMNS) + " FROM kept)").fetchone()[0]
    assert cleaning.deduplicated_trips(spark, folder).count() == distinct


def test_sketch_jobs_within_their_bounds(spark, folder, duck):
    n = duck.execute(TRIP_LAYERS_SQL + "SELECT count(*) FROM kept").fetchone()[0]
    zones = dict(duck.execute(TRIP_LAYERS_SQL + "SELECT PULocationID, count(*) FROM kept "
                                                "WHERE PULocationID IS NOT NULL GROUP BY 1").fetchall())
    heavy = {r.PULocationID: r for r in publish.approx_top_pickup_locations(spark, folder).collect()}
    assert {z for z, c in zones.items() if c >= 0.01 * n} <= set(heavy)
    assert all(zones[z] >= 0.009 * n and abs(r.est_trips - zones[z]) <= 0.001 * n and r.n_trips == n
               for z, r in heavy.items())
    distinct = dict(duck.execute(TRIP_LAYERS_SQL + "SELECT pickup_month, count(DISTINCT PULocationID) FROM kept "
                                                   "GROUP BY 1").fetchall())
    for r in publish.approx_distinct_locations_by_month(spark, folder).collect():
        assert abs(r.pickup_zones - distinct[r.pickup_month]) <= 0.05 * distinct[r.pickup_month]
    by_month = {}
    for m, x in duck.execute(TRIP_LAYERS_SQL + "SELECT pickup_month, total_amount FROM kept "
                                               "WHERE total_amount IS NOT NULL").fetchall():
        by_month.setdefault(m, []).append(x)
    for r in publish.approx_amount_quantiles_by_month(spark, folder).collect():
        vals = by_month[r.pickup_month]
        assert r["values"] == len(vals) and r.p25 <= r.p50 <= r.p75 <= r.p95 <= r.p99
        for p, q in ((0.25, r.p25), (0.5, r.p50), (0.99, r.p99)):
            rank = sum(1 for v in vals if v <= q)
            assert abs(rank - p * len(vals)) <= 0.01 * len(vals) + 1


def test_fare_outliers_match_numpy(spark, folder):
    run = TripRun(spark, folder)
    rows = [(r.trip_distance, r.trip_duration_minutes, r.total_amount) for r in run.silver.where(
        (F.col("total_amount") > 0) & (F.col("trip_distance") > 0) & (F.col("trip_distance") <= 100)
        & (F.col("trip_duration_minutes") <= 180)).collect()]
    a = np.array(rows)
    design = np.column_stack([np.ones(len(a)), a[:, 0], a[:, 1]])
    coef, *_ = np.linalg.lstsq(design, a[:, 2], rcond=None)
    resid = a[:, 2] - design @ coef
    rmse = float(np.sqrt(np.mean(resid ** 2)))
    fit = cleaning.fare_model_fit(spark, folder).first()
    assert fit.rows == len(a) and fit.rmse == pytest.approx(rmse, rel=1e-7)
    assert cleaning.fare_model_outliers(spark, folder).count() == int(np.sum(np.abs(resid) > 4 * rmse))


def test_preview_rows_come_from_silver(spark, folder):
    preview = quality.silver_preview(spark, folder).collect()
    # landed paths differ between runs (each run has its own folder), so compare the other columns
    silver = TripRun(spark, folder).silver.drop("updated_at", "ingestion_timestamp", "is_total_amount_outlier",
                                                "source_file")
    keys = {tuple(r) for r in silver.collect()}
    assert len(preview) == 10
    assert all(tuple(r[c] for c in silver.columns) in keys for r in preview)


def test_negative_examples_are_the_lowest_amounts(spark, folder, duck):
    got = {}
    for r in quality.negative_amount_examples(spark, folder).collect():
        got.setdefault(r.payment_type, []).append((r.example_rank, r.total_amount))
    want = {}
    for p, x in duck.execute(TRIP_LAYERS_SQL + "SELECT payment_type, total_amount FROM bronze "
                                               "WHERE total_amount < 0").fetchall():
        want.setdefault(p, []).append(x)
    assert set(got) == set(want)
    for p, xs in want.items():
        assert [x for _, x in sorted(got[p])] == sorted(xs)[:3]


def test_imputation_beats_global_mode_on_held_out_counts(spark):
    data = data_dir("sf0.01")
    run = TripRun(spark, data)
    valid = run.silver.where("has_valid_passenger_count").withColumn("row_id", F.monotonically_increasing_id())
    valid = valid.checkpoint(eager=True)
    held = valid.where(F.hash("row_id") % 5 == 0)
    hidden = (valid.withColumn("truth", F.col("passenger_count"))
              .withColumn("passenger_count", F.when(F.hash("row_id") % 5 == 0, F.lit(None).cast("double"))
                          .otherwise(F.col("passenger_count")))
              .withColumn("has_passenger_information", F.col("passenger_count").isNotNull())
              .withColumn("has_valid_passenger_count", F.col("passenger_count").isNotNull()))
    filled = cleaning.impute_passengers(hidden).where("passenger_count_imputed")
    acc = filled.agg(F.avg((F.col("passenger_count") == F.col("truth")).cast("double"))).first()[0]
    mode = valid.groupBy("passenger_count").count().orderBy(F.desc("count")).first()["passenger_count"]
    base = held.agg(F.avg((F.col("passenger_count") == mode).cast("double"))).first()[0]
    assert filled.count() == held.count()
    assert acc >= base


def test_schema_validation_lists_the_files_to_reject(spark, small_dir):
    checks = files.raw_schema_validation(spark, small_dir).collect()
    listed = {r.source_file for r in kept_run(spark, small_dir, "checks").store.read("ops.rejected_files").collect()}
    assert listed == {r.source_file for r in checks if not r.valid}
