"""What a load changed in published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.ledger import succeeded_files
from strata.plans import layers, trips
from strata.plans.layers import TRIP_LAYERS_SQL
from strata.plans.run import TripRun, kept_run


def gold_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per month of two versions of Gold monthly: 'added', 'changed' or 'unchanged'.

    Update times do not count. A month that only the earlier version has is 'changed'.
    """
    old = before.select("pickup_month", F.lit(True).alias("had"), F.col("total_trips").alias("trips_before"),
                        F.col("avg_total_amount").alias("avg_before"))
    new = after.select("pickup_month", F.col("total_trips").alias("trips_after"), F.col("avg_total_amount").alias("avg_after"))
    same = F.col("trips_before").eqNullSafe(F.col("trips_after")) & F.col("avg_before").eqNullSafe(F.col("avg_after"))
    change = F.when(F.col("had").isNull(), "added").when(same, "unchanged").otherwise("changed")
    return old.join(new, "pickup_month", "full").select("pickup_month", change.alias("change"), "trips_before",
                                                        "trips_after", "avg_before", "avg_after")


def loaded_before(run: TripRun) -> DataFrame:
    """Bronze rows of the files that the load log calls loaded."""
    done = succeeded_files(run.input("load_log"), "bronze").withColumnRenamed("source_file", "raw_file")
    return run.bronze_by_raw_file.join(done, "raw_file", "left_semi").select(*trips.BRONZE_COLUMNS)


def gold_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the stored Gold monthly table changed when the files not yet loaded came in.

    Both versions of the table are kept, so that asking again only reads them.
    """
    run = kept_run(spark, tables_dir, "gold_versions")
    table = trips.GOLD_MONTHLY_TABLE
    if len(run.store.versions(table)) < 2:
        run.store.write(layers.gold_monthly(layers.silver(loaded_before(run), run.ts), run.ts), table, label="before")
        run.store.write(layers.gold_monthly(run.silver, run.ts), table, label="after")
    return gold_changes(run.store.read(table, version="before"), run.store.read(table, version="after"))


# Reference SQL (DuckDB): Gold monthly over the loaded files and over all of them, side by side.
GOLD_CHANGE_REPORT_SQL = TRIP_LAYERS_SQL + """
, done AS (SELECT DISTINCT source_file FROM load_log WHERE stage = 'bronze' AND status = 'succeeded')
, b AS (SELECT pickup_month, count(*) AS trips, CAST(round(CAST(avg(total_amount) AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean
        FROM kept WHERE source_file IN (FROM done) GROUP BY pickup_month)
, a AS (SELECT pickup_month, count(*) AS trips, CAST(round(CAST(avg(total_amount) AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean
        FROM kept GROUP BY pickup_month)
SELECT pickup_month, CASE WHEN b.trips IS NULL THEN 'added'
                          WHEN b.trips IS DISTINCT FROM a.trips OR b.mean IS DISTINCT FROM a.mean THEN 'changed'
                          ELSE 'unchanged' END AS change,
       b.trips AS trips_before, a.trips AS trips_after, b.mean AS avg_before, a.mean AS avg_after
FROM b FULL JOIN a USING (pickup_month)
"""
