"""Silver build, outlier thresholds and the cleaning analyses of the trip preset."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import percent
from strata.operators.dedup import drop_repeats, repeat_report
from strata.operators.joins import join_small
from strata.operators.models import fit_linear_two, residual_outliers, sigma_clip, smoothed_mode
from strata.operators.quantiles import approx_threshold, exact_quantiles_disc
from strata.plans import layers, trips
from strata.plans.layers import TRIP_LAYERS_SQL
from strata.plans.run import TripRun

# Quantile levels compared by the threshold sensitivity report.
SENSITIVITY_LEVELS = [0.99, 0.995, 0.999]

# Fare model: training-row bounds and the residual multiple that marks an outlier.
FARE_MAX_DISTANCE = 100.0
FARE_MAX_MINUTES = 180.0
FARE_OUTLIER_RMSE = 4.0

# Distance bands (miles) used to group trips when imputing passenger counts.
IMPUTE_DISTANCE_BANDS = [0.0, 1.0, 2.0, 5.0, 10.0, 20.0]


def silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Bronze, then Silver from it (partitioned by pickup day); return stored Silver."""
    run = TripRun(spark, tables_dir, catalog=True)
    return run.stored_silver


def amount_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sketch 0.995 quantile of kept trip amounts, the outlier threshold, with the count."""
    run = TripRun(spark, tables_dir)
    return approx_threshold(run.kept, "total_amount", trips.OUTLIER_QUANTILE, trips.OUTLIER_ACCURACY)


def amount_threshold_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact discrete 0.995 quantile of kept trip amounts, with the count."""
    run = TripRun(spark, tables_dir)
    return layers.exact_threshold(run.kept)


def threshold_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quantile level: exact threshold, rows strictly above it and their share of values."""
    run = TripRun(spark, tables_dir)
    q = exact_quantiles_disc(run.kept.select("total_amount"), "total_amount", SENSITIVITY_LEVELS)
    above = F.when(F.col("values") > 0, F.col("values") - F.col("at_most")).otherwise(F.lit(0))
    return q.select("p", F.col("value").alias("threshold"), above.alias("rows_above"),
                    percent(above, "values", 4).alias("share_pct"))


def outlier_trip_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver trips above the exact outlier threshold, for review, with the threshold."""
    run = TripRun(spark, tables_dir)
    t = layers.exact_threshold(run.kept).select("threshold").scalar()
    return (run.kept.where(F.col("total_amount") > t)
            .select("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "payment_type",
                    "total_amount", "source_file", t.alias("threshold")))


def deduplicated_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with one copy of each repeated trip (same 19 standard columns, any source file)."""
    run = TripRun(spark, tables_dir)
    t = layers.sketch_threshold(run.kept)
    unique = drop_repeats(run.kept, trips.STANDARD_COLUMNS)
    return (unique.withColumns(trips.quality_flags(t)).withColumn("updated_at", run.ts)
            .select(*trips.SILVER_COLUMNS))


def duplicate_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingested raw file: rows, distinct trips, extra copies, and trips shared with other files."""
    run = TripRun(spark, tables_dir)
    report = repeat_report(run.bronze_by_raw_file, trips.STANDARD_COLUMNS, "raw_file")
    return report.withColumnRenamed("raw_file", "source_file")


def _fare_training(run: TripRun) -> DataFrame:
    silver = run.silver
    return silver.where((F.col("total_amount") > 0) & (F.col("trip_distance") > 0)
                        & (F.col("trip_distance") <= FARE_MAX_DISTANCE)
                        & (F.col("trip_duration_minutes") <= FARE_MAX_MINUTES))


def fare_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fare model: amount on distance and duration, with fit quality."""
    run = TripRun(spark, tables_dir)
    fit = fit_linear_two(_fare_training(run), "total_amount", "trip_distance", "trip_duration_minutes")
    return fit.select("intercept", F.col("coef_1").alias("coef_distance"), F.col("coef_2").alias("coef_duration"),
                      "rows", "r2", "rmse")


def fare_model_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training trips whose amount is more than four model errors from the fare model's prediction."""
    run = TripRun(spark, tables_dir)
    training = _fare_training(run)
    model = fit_linear_two(training, "total_amount", "trip_distance", "trip_duration_minutes")
    out = residual_outliers(training, model, "total_amount", "trip_distance", "trip_duration_minutes",
                            FARE_OUTLIER_RMSE)
    return out.select("tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "trip_duration_minutes",
                      "total_amount", "predicted_amount", "residual")


def iterative_amount_clipping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical-amount range by repeated three-sigma clipping of Silver amounts until stable."""
    run = TripRun(spark, tables_dir)
    result = sigma_clip(run.silver.select("total_amount"), "total_amount", 3.0)
    return spark.createDataFrame(
        [(result["iterations"], result["lower_bound"], result["upper_bound"], result["mean"],
          result["kept_values"], result["removed_values"])],
        "iterations int, lower_bound double, upper_bound double, mean double, kept_values bigint, "
        "removed_values bigint")


def _distance_band() -> F.Column:
    band = F.lit(None).cast("int")
    for i, lo in enumerate(IMPUTE_DISTANCE_BANDS):
        band = F.when(F.col("trip_distance") >= lo, F.lit(i)).otherwise(band)
    return band


def impute_passengers(silver: DataFrame) -> DataFrame:
    """Silver-shaped rows with missing passenger counts filled in.

    The filled value is the likeliest valid count among trips of the same vendor, pickup hour and
    distance band, where sparse groups lean on vendor and hour, then vendor, then all trips (see
    ``smoothed_mode``). Rows that already have a count keep it; ``passenger_count_imputed`` marks filled
    rows. The trips are counted once; the table of guesses has one row per vendor, hour and band.
    """
    keys = ["VendorID", "pickup_hour", "distance_band"]
    banded = silver.withColumn("distance_band", _distance_band())
    valid = F.when(F.col("has_valid_passenger_count"), F.col("passenger_count")).alias("guess")
    counts = banded.groupBy(*keys, valid).agg(F.count(F.lit(1)).alias("support")).checkpoint(eager=True)
    guesses = smoothed_mode(counts, keys, "guess").select(*[F.col(k).alias(f"guess_{k}") for k in keys], "guess")
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"guess_{k}")) for k in keys))
    missing = F.col("passenger_count").isNull()
    return (join_small(banded, guesses, same, "left").withColumn("passenger_count_imputed", missing)
            .withColumn("passenger_count", F.coalesce("passenger_count", "guess"))
            .drop("distance_band", "guess", *(f"guess_{k}" for k in keys)))


def passenger_count_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows with missing passenger counts filled from similar trips (see impute_passengers)."""
    run = TripRun(spark, tables_dir)
    return impute_passengers(run.silver).select(*trips.SILVER_COLUMNS, "passenger_count_imputed")


# Reference SQL (DuckDB) for the exact thresholds.
_RANKED_AMOUNTS_SQL = TRIP_LAYERS_SQL + """
, v AS (SELECT total_amount AS x FROM kept WHERE total_amount IS NOT NULL AND NOT isnan(total_amount))
, n AS (SELECT count(*) AS n FROM v)
, r AS (SELECT x, row_number() OVER (ORDER BY x) AS rn FROM v)
"""

AMOUNT_THRESHOLD_EXACT_SQL = _RANKED_AMOUNTS_SQL + """
SELECT n AS "values", (SELECT min(x) FROM r WHERE rn >= ceil(0.995 * n)) AS threshold FROM n
"""

THRESHOLD_SENSITIVITY_SQL = _RANKED_AMOUNTS_SQL + """
, p(p) AS (VALUES (0.99), (0.995), (0.999))
, t AS (SELECT CAST(p.p AS DOUBLE) AS p, n.n, (SELECT min(x) FROM r WHERE rn >= ceil(p.p * n.n)) AS threshold
        FROM p CROSS JOIN n)
SELECT p, threshold, (SELECT count(*) FROM v WHERE v.x > t.threshold) AS rows_above,
       CASE WHEN n > 0 THEN CAST(round(CAST(100.0 * (SELECT count(*) FROM v WHERE v.x > t.threshold) / n
                                           AS DECIMAL(38,10)), 4) AS DOUBLE) END AS share_pct
FROM t
"""

DUPLICATE_TRIP_REPORT_SQL = TRIP_LAYERS_SQL + """
, per AS (
  SELECT source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
         RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
         tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
         count(*) AS copies
  FROM bronze GROUP BY ALL
), spread AS (
  SELECT *, count(*) OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
         trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
         mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee)
         AS sources
  FROM per
)
SELECT source_file, sum(copies) AS rows, count(*) AS distinct_rows, sum(copies) - count(*) AS extra_copies,
       count(*) FILTER (WHERE sources > 1) AS shared_distinct_rows
FROM spread GROUP BY source_file
"""
