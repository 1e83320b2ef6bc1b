"""Bronze, Silver and Gold for the trip preset, as lazy DataFrame plans.

* :func:`file_plan` decides, per raw object, whether it is ingested and why not.
* :func:`bronze_from_records` builds Bronze from a raw-records table that carries each row's
  source path (one scan, the small file plan broadcast after a size check).
* :func:`bronze_from_files` builds Bronze from landed Parquet files with drifting schemas.
* :func:`silver` cleans Bronze; :func:`gold_monthly` and :func:`gold_hourly` publish metrics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import month_start
from strata.operators.joins import join_small
from strata.operators.metrics import bucket_metrics
from strata.operators.quantiles import approx_quantile, exact_quantiles_disc
from strata.operators.rules import apply_rules
from strata.plans import trips
from strata.sources.footers import validate_footers
from strata.sources.ingest import path_partitions, scan_files, schema_groups
from strata.sources.listing import landing_routes, parquet_objects


def file_plan(listing: DataFrame, footers: DataFrame, year: int = trips.INGEST_YEAR) -> DataFrame:
    """One row per Parquet object of the raw listing: what happens to it and where it lands.

    Columns: path, name, status, year, month, destination. Status is the first that applies:
    'skipped_name' (name does not route), 'other_year', 'rejected_schema' (footer lacks a
    standard column, or no footer), else 'ingested'.
    """
    routes = landing_routes(parquet_objects(listing, trips.FILE_SUFFIX), trips.FILE_NAME_PATTERN)
    checks = validate_footers(footers, trips.standard_physical_types()).select(
        F.col("source_file").alias("path"), "valid")
    status = (F.when(F.col("status") == "skipped", F.lit("skipped_name"))
              .when(F.col("year") != F.lit(year), F.lit("other_year"))
              .when(~F.coalesce(F.col("valid"), F.lit(False)), F.lit("rejected_schema"))
              .otherwise(F.lit("ingested")))
    return (routes.join(checks, "path", "left")
            .select("path", "name", status.alias("status"), "year", "month", "destination"))


def landed_path(landing_root: str, destination: Column | str) -> Column:
    """Full landed path of a file from its destination relative to the landing root."""
    dest = F.col(destination) if isinstance(destination, str) else destination
    return F.concat(F.lit(landing_root.rstrip("/") + "/"), dest)


def bronze_from_records(records: DataFrame, plan: DataFrame, landing_root: str, run_ts: Column,
                        raw_path: str | None = None) -> DataFrame:
    """Bronze rows from a raw-records table whose ``source_file`` names the raw object.

    Only rows of ingested files are kept; each gets its landed path, the file's year and month
    taken from that path, and the run's ingestion time. Repeated rows stay. ``raw_path`` names an
    extra column that keeps the raw object's path, for reports per raw file.
    """
    # lineage columns are computed once per file in the small plan, not once per row
    landed = landed_path(landing_root, "destination")
    parts = path_partitions(landed)
    ingested = (plan.where(F.col("status") == "ingested")
                .select(F.col("path").alias("source_file"), landed.alias("landed"),
                        parts["year"].alias("file_year"), parts["month"].alias("file_month")))
    rows = join_small(records, ingested, on="source_file", size_hint=plan)
    return rows.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in trips.STANDARD_SCHEMA.fields],
        F.col("landed").alias("source_file"), F.col("file_year").alias("year"), F.col("file_month").alias("month"),
        run_ts.alias("ingestion_timestamp"),
        *([F.col("source_file").alias(raw_path)] if raw_path else []),
    )


def bronze_from_files(spark: SparkSession, footers: DataFrame, files: DataFrame, run_ts: Column) -> DataFrame:
    """Bronze rows read from landed Parquet files, one scan per distinct footer schema.

    ``footers`` is the footer table of the landed files; ``files`` lists the landed files to read
    (column ``source_file``). Files lacking a standard column must already be filtered out.
    """
    groups = schema_groups(footers, files, trips.STANDARD_SCHEMA)
    rows = scan_files(spark, groups, trips.STANDARD_SCHEMA)
    parts = path_partitions(F.col("source_file"))
    return rows.select(*trips.STANDARD_COLUMNS, "source_file", parts["year"].alias("year"),
                       parts["month"].alias("month"), run_ts.alias("ingestion_timestamp"))


def kept_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows with the derived time fields that pass the three keep rules."""
    return apply_rules(bronze.withColumns(trips.derived_fields()), trips.keep_rules())


def sketch_threshold(kept: DataFrame) -> Column:
    """The outlier threshold as a lazy scalar subquery: 0.995 sketch quantile of kept amounts."""
    return kept.agg(approx_quantile("total_amount", trips.OUTLIER_QUANTILE, trips.OUTLIER_ACCURACY)).scalar()


def exact_threshold(kept: DataFrame) -> DataFrame:
    """One row: values (non-NULL kept amounts) and threshold, the exact 0.995 discrete quantile."""
    q = exact_quantiles_disc(kept.select("total_amount"), "total_amount", [trips.OUTLIER_QUANTILE])
    return q.select("values", F.col("value").alias("threshold"))


def silver(bronze: DataFrame, run_ts: Column, threshold: Column | None = None) -> DataFrame:
    """Clean Bronze into Silver: derive time fields, drop impossible trips, flag odd values.

    ``threshold`` defaults to the sketch quantile of the kept amounts, computed in the same plan.
    When no flag needs it (reports that ignore the outlier flag), Catalyst prunes that subquery.
    """
    kept = kept_rows(bronze)
    t = threshold if threshold is not None else sketch_threshold(kept)
    return (kept.withColumns(trips.quality_flags(t)).withColumn("updated_at", run_ts)
            .select(*trips.SILVER_COLUMNS))


def gold_monthly(silver_df: DataFrame, run_ts: Column) -> DataFrame:
    """Per pickup month: rounded mean amount per trip and all trips, with the run time."""
    return (bucket_metrics(silver_df, {"pickup_month": month_start("pickup_date")},
                           means={"avg_total_amount": "total_amount"}, count_name="total_trips")
            .withColumn("updated_at", run_ts))


def gold_hourly(silver_df: DataFrame, run_ts: Column, window: tuple[str, str] = trips.HOURLY_WINDOW) -> DataFrame:
    """Per pickup hour within the window: rounded mean passengers over valid counts, and rows."""
    start, end = window
    cond = ((F.col("pickup_date") >= F.lit(start).cast("date")) & (F.col("pickup_date") < F.lit(end).cast("date"))
            & F.col("has_valid_passenger_count"))
    return (bucket_metrics(silver_df, ["pickup_hour"], means={"avg_passenger_count": "passenger_count"},
                           count_name="valid_passenger_records", where=cond)
            .withColumn("updated_at", run_ts))


# Reference SQL (DuckDB dialect) for the rows the plans above produce, over the input tables
# registered as views: the ingested files, the Bronze rows (raw path kept as source_file) and the
# kept rows with derived time fields. Queries' reference SQL starts with this WITH clause.
TRIP_LAYERS_SQL = """
WITH routed AS (
  SELECT path, name,
         regexp_matches(name, 'yellow_tripdata_(\\d{4})-(\\d{2})') AS matched,
         TRY_CAST(regexp_extract(name, 'yellow_tripdata_(\\d{4})-(\\d{2})', 1) AS INTEGER) AS year,
         TRY_CAST(regexp_extract(name, 'yellow_tripdata_(\\d{4})-(\\d{2})', 2) AS INTEGER) AS month
  FROM raw_files WHERE suffix(name, '.parquet')
), complete AS (
  SELECT source_file FROM file_columns
  WHERE lower(column_name) IN ('vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
    'trip_distance', 'ratecodeid', 'store_and_fwd_flag', 'pulocationid', 'dolocationid', 'payment_type',
    'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount',
    'congestion_surcharge', 'airport_fee')
  GROUP BY source_file HAVING count(DISTINCT lower(column_name)) = 19
), plan AS (
  SELECT r.path, r.name, r.year, r.month,
         CASE WHEN NOT r.matched THEN 'skipped_name' WHEN r.year <> 2023 THEN 'other_year'
              WHEN c.source_file IS NULL THEN 'rejected_schema' ELSE 'ingested' END AS status
  FROM routed r LEFT JOIN complete c ON c.source_file = r.path
), bronze AS (
  SELECT t.*, p.year, p.month FROM trip_records t JOIN plan p ON t.source_file = p.path AND p.status = 'ingested'
), derived AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0 AS trip_duration_minutes
  FROM bronze
), kept AS (
  SELECT *, CAST(date_trunc('month', pickup_date) AS TIMESTAMP) AS pickup_month,
         passenger_count IS NOT NULL AS has_passenger_information,
         coalesce(passenger_count > 0, false) AS has_valid_passenger_count,
         total_amount < 0 AS has_negative_amount, payment_type = 4 AS is_disputed_trip,
         trip_distance > 0 AS has_valid_distance
  FROM derived
  WHERE tpep_pickup_datetime >= TIMESTAMP '2023-01-01' AND tpep_pickup_datetime < TIMESTAMP '2023-06-01'
    AND trip_duration_minutes > 0 AND NOT (trip_distance = 0 AND trip_duration_minutes < 1)
)
"""
