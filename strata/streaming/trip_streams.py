"""The trip preset's streaming jobs over stored Bronze and Silver tables.

Each job first stores the layer it streams from (derived from the input tables), then runs its
stream to completion from a checkpoint and returns the sink's contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import layers, trips
from strata.plans.run import TripRun
from strata.sources.ingest import path_partitions
from strata.streaming import jobs

# How far a trip's pickup may lie behind the latest one seen before.
LATENESS = "62 days"


def streaming_silver_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver from streamed Bronze rows with the exact outlier threshold fixed before the start.

    The stream is started twice from the same checkpoint; the restart finds nothing new, so no
    row is lost or repeated.
    """
    run = TripRun(spark, tables_dir)
    run.stored_bronze
    threshold = layers.exact_threshold(run.kept).first()["threshold"]
    bronze_path = run.store.location(trips.BRONZE_TABLE)
    silver_path, checkpoint = f"{run.root}/stream/silver", f"{run.root}/stream/silver_checkpoint"
    for _ in range(2):
        jobs.clean_stream(spark, bronze_path, silver_path, checkpoint, threshold, max_files=50)
    return spark.read.parquet(silver_path).select(*trips.SILVER_COLUMNS)


def streaming_monthly_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold monthly kept current from streamed Silver rows; returns the final table."""
    run = TripRun(spark, tables_dir)
    silver = run.stored_silver
    path = run.store.location(trips.SILVER_TABLE)
    gold = jobs.monthly_amount_stream(spark, run.store, path, silver.schema, f"{run.root}/stream/monthly_checkpoint",
                                      max_files=100)
    return gold.select("pickup_month", "avg_total_amount", "total_trips")


def streaming_quality_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running keep-rule failure counts per Bronze file period from streamed Bronze rows."""
    run = TripRun(spark, tables_dir)
    run.stored_bronze
    out = jobs.quality_counter_stream(spark, run.store, run.store.location(trips.BRONZE_TABLE),
                                      f"{run.root}/stream/quality_checkpoint", max_files=4)
    return out.select("year", "month", "rows", "failing_period", "failing_duration", "failing_no_movement", "kept")


def streaming_hourly_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time hourly trip counts over streamed Silver rows; a watermark drops late trips.

    Silver arrives in two waves, the files up to March and those after them, and the stream is started
    after each. A file may hold trips of the month before, so trips count as late after ``LATENESS``.
    """
    run = TripRun(spark, tables_dir)
    path, checkpoint = f"{run.root}/stream/hourly_silver", f"{run.root}/stream/hourly_checkpoint"
    early = path_partitions(F.col("source_file"))["month"] <= 3
    for wave in (early, ~early):
        run.silver.where(wave).write.mode("append").parquet(path)
        counts = jobs.hourly_window_stream(spark, run.store, path, run.silver.schema, checkpoint, lateness=LATENESS)
    return counts
