"""Gold publication and the metric jobs of the trip preset.

``gold_build`` writes both Gold tables; the serving jobs read them back sorted. The other metric
jobs are single group-by plans over the lazily derived Silver rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import count_true, month_start, round_half_away
from strata.operators.metrics import bucket_metrics, extremes_with_keys, long_series
from strata.operators.models import fixed_histogram
from strata.operators.quantiles import approx_quantiles
from strata.operators.ranking import heavy_hitters, top_keys
from strata.plans import layers, trips
from strata.plans.layers import TRIP_LAYERS_SQL
from strata.plans.run import TripRun, served_gold

# Lower bounds (minutes) of the trip-duration histogram buckets; the last bucket is open-ended.
DURATION_EDGES = [0, 1, 5, 10, 20, 30, 60, 180]

# The serving reads, as Spark SQL over the stored Gold tables.
SERVE_MONTHLY_QUERY = "SELECT pickup_month, avg_total_amount, total_trips FROM {gold} ORDER BY pickup_month"
SERVE_HOURLY_QUERY = ("SELECT pickup_hour, avg_passenger_count, valid_passenger_records FROM {gold} "
                      "ORDER BY pickup_hour")


def _month() -> dict:
    return {"pickup_month": month_start("pickup_date")}


def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Gold monthly amount and Gold May hourly passengers from Silver; return monthly."""
    run = TripRun(spark, tables_dir, catalog=True)
    monthly, _ = run.stored_gold
    return monthly


def hourly_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean passengers per pickup hour in May 2023 over trips with a valid passenger count."""
    run = TripRun(spark, tables_dir)
    return layers.gold_hourly(run.silver, run.ts)


def serve_monthly_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly question, read from the stored Gold table in month order."""
    monthly, _ = served_gold(spark, tables_dir)
    return spark.sql(SERVE_MONTHLY_QUERY, gold=monthly)


def serve_hourly_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly question, read from the stored Gold table in hour order."""
    _, hourly = served_gold(spark, tables_dir)
    return spark.sql(SERVE_HOURLY_QUERY, gold=hourly)


def dashboard_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four dashboard series as one long (series, bucket, value) table from the stored Gold tables."""
    monthly, hourly = served_gold(spark, tables_dir)
    month_label = F.date_format("pickup_month", "yyyy-MM")
    hour_label = F.lpad(F.col("pickup_hour").cast("string"), 2, "0")
    return long_series([
        (monthly, "trips_per_month", month_label, F.col("total_trips")),
        (monthly, "avg_amount_per_month", month_label, F.col("avg_total_amount")),
        (hourly, "trips_per_hour", hour_label, F.col("valid_passenger_records")),
        (hourly, "avg_passengers_per_hour", hour_label, F.col("avg_passenger_count")),
    ])


def metric_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest hourly mean passenger count of the May metric, with their hours."""
    run = TripRun(spark, tables_dir)
    hourly = layers.gold_hourly(run.silver, run.ts)
    return extremes_with_keys(hourly, "avg_passenger_count", "pickup_hour", "min_avg_passenger_count",
                              "hour_of_min", "max_avg_passenger_count", "hour_of_max")


def daily_trip_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup day: trips, revenue, and mean amount, distance and duration."""
    run = TripRun(spark, tables_dir)
    return bucket_metrics(run.silver, ["pickup_date"], count_name="trips", sums={"revenue": "total_amount"},
                          means={"avg_total_amount": "total_amount", "avg_trip_distance": "trip_distance",
                                 "avg_duration_minutes": "trip_duration_minutes"}).select(
        "pickup_date", "trips", "revenue", "avg_total_amount", "avg_trip_distance", "avg_duration_minutes")


def hourly_amount_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean amount per pickup hour of day over the whole period."""
    run = TripRun(spark, tables_dir)
    return bucket_metrics(run.silver, ["pickup_hour"], count_name="trips",
                          means={"avg_total_amount": "total_amount"}).select("pickup_hour", "trips", "avg_total_amount")


def monthly_hourly_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly passenger metric for every month."""
    run = TripRun(spark, tables_dir)
    return bucket_metrics(run.silver, {**_month(), "pickup_hour": F.col("pickup_hour")},
                          means={"avg_passenger_count": "passenger_count"}, count_name="valid_passenger_records",
                          where=F.col("has_valid_passenger_count"))


def vendor_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and vendor: trips, mean amount and trips missing a passenger count."""
    run = TripRun(spark, tables_dir)
    return bucket_metrics(run.silver, {**_month(), "VendorID": F.col("VendorID")}, count_name="trips",
                          means={"avg_total_amount": "total_amount"},
                          extra=[count_true(~F.col("has_passenger_information")).alias("missing_passenger")]
                          ).select("pickup_month", "VendorID", "trips", "avg_total_amount", "missing_passenger")


def payment_type_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and payment type: trips, revenue and negative-amount trips."""
    run = TripRun(spark, tables_dir)
    out = run.silver.groupBy(month_start("pickup_date").alias("pickup_month"), "payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        round_half_away(F.coalesce(F.sum("total_amount"), F.lit(0.0))).alias("revenue"),
        count_true(F.col("has_negative_amount")).alias("negative_trips"))
    return out


def passenger_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per month and passenger count (NULL its own group)."""
    run = TripRun(spark, tables_dir)
    return run.silver.groupBy(month_start("pickup_date").alias("pickup_month"), "passenger_count").agg(
        F.count(F.lit(1)).alias("trips"))


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver trips per fixed duration bucket, empty buckets included."""
    run = TripRun(spark, tables_dir)
    return fixed_histogram(run.silver, "trip_duration_minutes", DURATION_EDGES, lower_name="lower_minutes",
                           count_name="trips")


def top_pickup_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten pickup zones with most cleaned trips and their share of all cleaned trips."""
    run = TripRun(spark, tables_dir)
    return top_keys(run.kept, "PULocationID", 10, count_name="trips")


def zone_hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips per pickup zone and hour of day, to see where and when demand arises."""
    run = TripRun(spark, tables_dir)
    return run.kept.groupBy("PULocationID", "pickup_hour").agg(F.count(F.lit(1)).alias("trips"))


def approx_top_pickup_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup zones holding at least one percent of cleaned trips, with their counts."""
    run = TripRun(spark, tables_dir)
    return heavy_hitters(run.kept, "PULocationID", 0.01)


def approx_distinct_locations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup month: trips and the estimated number of distinct pickup and drop-off zones."""
    run = TripRun(spark, tables_dir)
    return run.kept.groupBy(month_start("pickup_date").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("PULocationID", 0.02).alias("pickup_zones"),
        F.approx_count_distinct("DOLocationID", 0.02).alias("dropoff_zones"))


def approx_amount_quantiles_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup month: amount count and sketch quartiles, p95 and p99."""
    run = TripRun(spark, tables_dir)
    probs = [0.25, 0.5, 0.75, 0.95, 0.99]
    names = ["p25", "p50", "p75", "p95", "p99"]
    amount = F.nanvl("total_amount", F.lit(None).cast("double"))
    out = run.silver.where(amount.isNotNull()).groupBy(month_start("pickup_date").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("values"), approx_quantiles("total_amount", probs).alias("q"))
    return out.select("pickup_month", "values", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


# Reference SQL (DuckDB) for the metric jobs whose result it states exactly.
_R = "CAST(round(CAST({x} AS DECIMAL(38,10)), {d}) AS DOUBLE)"

_GOLD_SQL = TRIP_LAYERS_SQL + f"""
, gold_monthly AS (
  SELECT pickup_month, {_R.format(x="avg(total_amount)", d=2)} AS avg_total_amount, count(*) AS total_trips
  FROM kept GROUP BY pickup_month
), gold_hourly AS (
  SELECT pickup_hour, {_R.format(x="avg(passenger_count)", d=2)} AS avg_passenger_count,
         count(*) AS valid_passenger_records
  FROM kept WHERE pickup_date >= DATE '2023-05-01' AND pickup_date < DATE '2023-06-01' AND has_valid_passenger_count
  GROUP BY pickup_hour
)
"""

SERVE_MONTHLY_AMOUNT_SQL = _GOLD_SQL + """
SELECT pickup_month, avg_total_amount, total_trips FROM gold_monthly ORDER BY pickup_month
"""

SERVE_HOURLY_PASSENGERS_SQL = _GOLD_SQL + """
SELECT pickup_hour, avg_passenger_count, valid_passenger_records FROM gold_hourly ORDER BY pickup_hour
"""

DASHBOARD_SERIES_SQL = _GOLD_SQL + """
SELECT 'trips_per_month' AS series, strftime(pickup_month, '%Y-%m') AS bucket, CAST(total_trips AS DOUBLE) AS value
FROM gold_monthly
UNION ALL SELECT 'avg_amount_per_month', strftime(pickup_month, '%Y-%m'), avg_total_amount FROM gold_monthly
UNION ALL SELECT 'trips_per_hour', lpad(CAST(pickup_hour AS VARCHAR), 2, '0'), CAST(valid_passenger_records AS DOUBLE)
FROM gold_hourly
UNION ALL SELECT 'avg_passengers_per_hour', lpad(CAST(pickup_hour AS VARCHAR), 2, '0'), avg_passenger_count
FROM gold_hourly
"""

METRIC_EXTREMES_SQL = _GOLD_SQL + """
SELECT min(avg_passenger_count) AS min_avg_passenger_count,
       arg_min(pickup_hour, (avg_passenger_count, pickup_hour)) AS hour_of_min,
       max(avg_passenger_count) AS max_avg_passenger_count,
       arg_min(pickup_hour, (-avg_passenger_count, pickup_hour)) AS hour_of_max
FROM gold_hourly WHERE avg_passenger_count IS NOT NULL
"""

DAILY_TRIP_METRICS_SQL = TRIP_LAYERS_SQL + f"""
SELECT pickup_date, count(*) AS trips, {_R.format(x="sum(total_amount)", d=2)} AS revenue,
       {_R.format(x="avg(total_amount)", d=2)} AS avg_total_amount,
       {_R.format(x="avg(trip_distance)", d=2)} AS avg_trip_distance,
       {_R.format(x="avg(trip_duration_minutes)", d=2)} AS avg_duration_minutes
FROM kept GROUP BY pickup_date
"""

HOURLY_AMOUNT_PROFILE_SQL = TRIP_LAYERS_SQL + f"""
SELECT pickup_hour, count(*) AS trips, {_R.format(x="avg(total_amount)", d=2)} AS avg_total_amount
FROM kept GROUP BY pickup_hour
"""

MONTHLY_HOURLY_PASSENGERS_SQL = TRIP_LAYERS_SQL + f"""
SELECT pickup_month, pickup_hour, {_R.format(x="avg(passenger_count)", d=2)} AS avg_passenger_count,
       count(*) AS valid_passenger_records
FROM kept WHERE has_valid_passenger_count GROUP BY pickup_month, pickup_hour
"""

VENDOR_MONTHLY_SUMMARY_SQL = TRIP_LAYERS_SQL + f"""
SELECT pickup_month, VendorID, count(*) AS trips, {_R.format(x="avg(total_amount)", d=2)} AS avg_total_amount,
       count(*) FILTER (WHERE NOT has_passenger_information) AS missing_passenger
FROM kept GROUP BY pickup_month, VendorID
"""

PAYMENT_TYPE_MONTHLY_SUMMARY_SQL = TRIP_LAYERS_SQL + f"""
SELECT pickup_month, payment_type, count(*) AS trips,
       {_R.format(x="coalesce(sum(total_amount), 0)", d=2)} AS revenue,
       count(*) FILTER (WHERE has_negative_amount) AS negative_trips
FROM kept GROUP BY pickup_month, payment_type
"""

PASSENGER_COUNT_DISTRIBUTION_SQL = TRIP_LAYERS_SQL + """
SELECT pickup_month, passenger_count, count(*) AS trips FROM kept GROUP BY pickup_month, passenger_count
"""

DURATION_HISTOGRAM_SQL = TRIP_LAYERS_SQL + f"""
, edges(lower_minutes, upper_minutes) AS (VALUES (0, 1), (1, 5), (5, 10), (10, 20), (20, 30), (30, 60),
                                                 (60, 180), (180, NULL))
, n AS (SELECT count(*) AS total FROM kept)
SELECT e.lower_minutes, count(k.trip_duration_minutes) AS trips,
       CASE WHEN max(n.total) > 0 THEN {_R.format(x="100.0 * count(k.trip_duration_minutes) / max(n.total)", d=2)}
       END AS share_pct
FROM edges e CROSS JOIN n
LEFT JOIN kept k ON k.trip_duration_minutes >= e.lower_minutes
                AND (e.upper_minutes IS NULL OR k.trip_duration_minutes < e.upper_minutes)
GROUP BY e.lower_minutes
"""

TOP_PICKUP_LOCATIONS_SQL = TRIP_LAYERS_SQL + f"""
, c AS (SELECT PULocationID, count(*) AS trips FROM kept WHERE PULocationID IS NOT NULL GROUP BY PULocationID)
, r AS (SELECT CAST(row_number() OVER (ORDER BY trips DESC, PULocationID) AS INTEGER) AS rank, PULocationID, trips
        FROM c)
SELECT rank, PULocationID, trips, {_R.format(x="100.0 * trips / (SELECT count(*) FROM kept)", d=4)} AS share_pct
FROM r WHERE rank <= 10
"""

# Reference SQL (DuckDB): trips per pickup zone and hour.
ZONE_HOURLY_DEMAND_SQL = TRIP_LAYERS_SQL + """
SELECT PULocationID, pickup_hour, count(*) AS trips FROM kept GROUP BY ALL
"""
