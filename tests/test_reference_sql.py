"""Each job with reference SQL gives the same rows in Spark as the SQL gives in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from strata.plans import billing, changes, cleaning, files, gates, publish, quality, zones
from tests.conftest import data_dir

CASES = {
    "missing_passenger_breakdown": (quality.missing_passenger_breakdown, quality.MISSING_PASSENGER_BREAKDOWN_SQL),
    "cohort_quantiles": (quality.cohort_quantiles, quality.COHORT_QUANTILES_SQL),
    "negative_amount_breakdown": (quality.negative_amount_breakdown, quality.NEGATIVE_AMOUNT_BREAKDOWN_SQL),
    "monthly_flag_rates": (quality.monthly_flag_rates, quality.MONTHLY_FLAG_RATES_SQL),
    "null_profile": (quality.null_profile, quality.NULL_PROFILE_SQL),
    "range_profile": (quality.range_profile, quality.RANGE_PROFILE_SQL),
    "retention_report": (quality.retention_report, quality.RETENTION_REPORT_SQL),
    "column_profile": (quality.column_profile, quality.COLUMN_PROFILE_SQL),
    "file_quality_report": (quality.file_quality_report, quality.FILE_QUALITY_REPORT_SQL),
    "rule_impact": (quality.rule_impact, quality.RULE_IMPACT_SQL),
    "ruleset_comparison": (quality.ruleset_comparison, quality.RULESET_COMPARISON_SQL),
    "late_arrival_report": (quality.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    "silver_partition_counts": (quality.silver_partition_counts, quality.SILVER_PARTITION_COUNTS_SQL),
    "metric_extremes": (publish.metric_extremes, publish.METRIC_EXTREMES_SQL),
    "dashboard_series": (publish.dashboard_series, publish.DASHBOARD_SERIES_SQL),
    "serve_monthly_amount": (publish.serve_monthly_amount, publish.SERVE_MONTHLY_AMOUNT_SQL),
    "serve_hourly_passengers": (publish.serve_hourly_passengers, publish.SERVE_HOURLY_PASSENGERS_SQL),
    "daily_trip_metrics": (publish.daily_trip_metrics, publish.DAILY_TRIP_METRICS_SQL),
    "hourly_amount_profile": (publish.hourly_amount_profile, publish.HOURLY_AMOUNT_PROFILE_SQL),
    "monthly_hourly_passengers": (publish.monthly_hourly_passengers, publish.MONTHLY_HOURLY_PASSENGERS_SQL),
    "vendor_monthly_summary": (publish.vendor_monthly_summary, publish.VENDOR_MONTHLY_SUMMARY_SQL),
    "payment_type_monthly_summary": (publish.payment_type_monthly_summary, publish.PAYMENT_TYPE_MONTHLY_SUMMARY_SQL),
    "passenger_count_distribution": (publish.passenger_count_distribution, publish.PASSENGER_COUNT_DISTRIBUTION_SQL),
    "duration_histogram": (publish.duration_histogram, publish.DURATION_HISTOGRAM_SQL),
    "top_pickup_locations": (publish.top_pickup_locations, publish.TOP_PICKUP_LOCATIONS_SQL),
    "zone_hourly_demand": (publish.zone_hourly_demand, publish.ZONE_HOURLY_DEMAND_SQL),
    "zone_pair_travel_times": (zones.zone_pair_travel_times, zones.ZONE_PAIR_TRAVEL_TIMES_SQL),
    "gold_change_report": (changes.gold_change_report, changes.GOLD_CHANGE_REPORT_SQL),
    "quality_gated_publish": (gates.quality_gated_publish, gates.QUALITY_GATED_PUBLISH_SQL),
    "cancelled_charge_matching": (billing.cancelled_charge_matching, billing.CANCELLED_CHARGE_MATCHING_SQL),
    "amount_threshold_exact": (cleaning.amount_threshold_exact, cleaning.AMOUNT_THRESHOLD_EXACT_SQL),
    "threshold_sensitivity": (cleaning.threshold_sensitivity, cleaning.THRESHOLD_SENSITIVITY_SQL),
    "duplicate_trip_report": (cleaning.duplicate_trip_report, cleaning.DUPLICATE_TRIP_REPORT_SQL),
    "source_manifest": (files.source_manifest, files.SOURCE_MANIFEST_SQL),
    "landing_routes": (files.landing_routes, files.LANDING_ROUTES_SQL),
    "raw_schema_validation": (files.raw_schema_validation, files.RAW_SCHEMA_VALIDATION_SQL),
    "schema_drift_report": (files.schema_drift_report, files.SCHEMA_DRIFT_REPORT_SQL),
    "load_log_status": (files.load_log_status, files.LOAD_LOG_STATUS_SQL),
    "landing_reconciliation": (files.landing_reconciliation, files.LANDING_RECONCILIATION_SQL),
}

TABLES = ["trip_records", "raw_files", "file_columns", "load_log", "billed_trips"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    got = _rows([tuple(r) for r in job(spark, path).collect()])
    want = _rows(_duck(path).execute(sql).fetchall())
    assert got == want
