"""Jobs over the raw folder inventory, the footers and the load ledger.

These read only metadata tables (one row per file, per footer column or per ledger line), except
the reconciliation, which also counts the raw records per file with one partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.ledger import ledger_status
from strata.plans import trips
from strata.plans.layers import TRIP_LAYERS_SQL
from strata.plans.loads import REJECTED_TABLE
from strata.plans.run import TripRun, kept_run
from strata.sources.footers import drift_report, validate_footers
from strata.sources.listing import landing_routes as route_objects
from strata.sources.listing import source_manifest as parquet_manifest


def source_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw folder's Parquet objects; fails when there are none."""
    run = TripRun(spark, tables_dir)
    return parquet_manifest(run.input("raw_files"), trips.FILE_SUFFIX)


def landing_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing destination of each raw Parquet object, or that it is skipped."""
    run = TripRun(spark, tables_dir)
    return route_objects(parquet_manifest(run.input("raw_files"), trips.FILE_SUFFIX), trips.FILE_NAME_PATTERN)


def raw_schema_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw footer checked against the standard columns.

    Files that lack one are listed in a rejected-files table, as a Bronze load does. It is kept for
    the input folder (see kept_run), apart from the table of real loads.
    """
    run = kept_run(spark, tables_dir, "checks")
    checks = validate_footers(run.input("file_columns"), trips.standard_physical_types())
    run.store.write(checks.where(~F.col("valid")).select("source_file", "missing_columns"), REJECTED_TABLE)
    return checks


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns whose stored physical type differs between raw files."""
    run = TripRun(spark, tables_dir)
    return drift_report(run.input("file_columns"))


def load_log_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every file and stage in the load ledger."""
    run = TripRun(spark, tables_dir)
    return ledger_status(run.input("load_log"))


def landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw Parquet object from folder to Bronze: status and raw versus Bronze row counts.

    For ingested files every raw row becomes a Bronze row, so Bronze rows are the raw count of
    ingested files and 0 otherwise.
    """
    run = TripRun(spark, tables_dir)
    parquet_manifest(run.input("raw_files"), trips.FILE_SUFFIX)
    raw_counts = run.input("trip_records").groupBy(F.col("source_file").alias("path")).agg(
        F.count(F.lit(1)).alias("raw_rows"))
    raw = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint")
    return (run.plan.join(raw_counts, "path", "left")
            .select("path", "status", raw.alias("raw_rows"),
                    F.when(F.col("status") == "ingested", raw).otherwise(F.lit(0).cast("bigint")).alias("bronze_rows")))


# Reference SQL (DuckDB) for the metadata jobs.
SOURCE_MANIFEST_SQL = """
SELECT path, name, size_bytes, modified_at FROM raw_files WHERE suffix(name, '.parquet')
"""

LANDING_ROUTES_SQL = """
WITH m AS (
  SELECT path, name, regexp_matches(name, 'yellow_tripdata_(\\d{4})-(\\d{2})') AS ok,
         regexp_extract(name, 'yellow_tripdata_(\\d{4})-(\\d{2})', 1) AS y,
         regexp_extract(name, 'yellow_tripdata_(\\d{4})-(\\d{2})', 2) AS mo
  FROM raw_files WHERE suffix(name, '.parquet')
)
SELECT path, name, CASE WHEN ok THEN 'routed' ELSE 'skipped' END AS status,
       CASE WHEN ok THEN CAST(y AS INTEGER) END AS year, CASE WHEN ok THEN CAST(mo AS INTEGER) END AS month,
       CASE WHEN ok THEN 'year=' || y || '/month=' || mo || '/' || name END AS destination
FROM m
"""

SCHEMA_DRIFT_REPORT_SQL = """
WITH t AS (SELECT lower(column_name) AS column_name, physical_type, count(DISTINCT source_file) AS files,
                  min(source_file) AS example_file
           FROM file_columns GROUP BY 1, 2)
SELECT * FROM t WHERE column_name IN (SELECT column_name FROM t GROUP BY 1 HAVING count(*) > 1)
"""

LOAD_LOG_STATUS_SQL = """
WITH l AS (SELECT DISTINCT * FROM load_log),
r AS (SELECT *, row_number() OVER (PARTITION BY source_file, stage ORDER BY logged_at DESC, run_id DESC,
             CASE status WHEN 'failed' THEN 2 WHEN 'succeeded' THEN 1 WHEN 'started' THEN 0 ELSE -1 END DESC) AS k,
      row_number() OVER (PARTITION BY source_file, stage, status = 'succeeded'
                         ORDER BY logged_at DESC, run_id DESC, row_count DESC) AS ks
      FROM l)
SELECT source_file, stage, max(status) FILTER (WHERE k = 1) AS latest_status,
       max(run_id) FILTER (WHERE k = 1) AS last_run_id, max(logged_at) FILTER (WHERE k = 1) AS last_logged_at,
       count(DISTINCT run_id) AS runs, max(row_count) FILTER (WHERE status = 'succeeded' AND ks = 1) AS loaded_rows
FROM r GROUP BY source_file, stage
"""

LANDING_RECONCILIATION_SQL = TRIP_LAYERS_SQL + """
, raw AS (SELECT source_file, count(*) AS n FROM trip_records GROUP BY source_file)
SELECT p.path, p.status, coalesce(raw.n, 0) AS raw_rows,
       CASE WHEN p.status = 'ingested' THEN coalesce(raw.n, 0) ELSE 0 END AS bronze_rows
FROM plan p LEFT JOIN raw ON raw.source_file = p.path
"""

RAW_SCHEMA_VALIDATION_SQL = """
WITH std(std_name, physical) AS (VALUES ('VendorID', 'INT64'), ('tpep_pickup_datetime', 'INT64'),
  ('tpep_dropoff_datetime', 'INT64'), ('passenger_count', 'DOUBLE'), ('trip_distance', 'DOUBLE'),
  ('RatecodeID', 'DOUBLE'), ('store_and_fwd_flag', 'BYTE_ARRAY'), ('PULocationID', 'INT64'),
  ('DOLocationID', 'INT64'), ('payment_type', 'INT64'), ('fare_amount', 'DOUBLE'), ('extra', 'DOUBLE'),
  ('mta_tax', 'DOUBLE'), ('tip_amount', 'DOUBLE'), ('tolls_amount', 'DOUBLE'), ('improvement_surcharge', 'DOUBLE'),
  ('total_amount', 'DOUBLE'), ('congestion_surcharge', 'DOUBLE'), ('airport_fee', 'DOUBLE')),
f AS (SELECT DISTINCT source_file FROM file_columns),
j AS (SELECT c.*, s.std_name, s.physical FROM file_columns c LEFT JOIN std s ON lower(c.column_name) = lower(s.std_name)),
missing AS (SELECT f.source_file, list_sort(list(s.std_name)) AS l FROM f CROSS JOIN std s
            WHERE NOT EXISTS (SELECT 1 FROM j WHERE j.source_file = f.source_file AND j.std_name = s.std_name)
            GROUP BY f.source_file)
SELECT f.source_file,
       coalesce(m.l, CAST([] AS VARCHAR[])) AS missing_columns,
       coalesce((SELECT list_sort(list(DISTINCT column_name)) FROM j WHERE j.source_file = f.source_file
                 AND std_name IS NULL), CAST([] AS VARCHAR[])) AS extra_columns,
       coalesce((SELECT list_sort(list(DISTINCT std_name)) FROM j WHERE j.source_file = f.source_file
                 AND std_name IS NOT NULL AND physical_type <> physical), CAST([] AS VARCHAR[])) AS retyped_columns,
       coalesce((SELECT list_sort(list(DISTINCT column_name)) FROM j WHERE j.source_file = f.source_file
                 AND std_name IS NOT NULL AND column_name <> std_name), CAST([] AS VARCHAR[])) AS renamed_columns,
       m.l IS NULL AS valid
FROM f LEFT JOIN missing m ON m.source_file = f.source_file
"""
