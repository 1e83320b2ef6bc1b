"""The whole refresh: landing, Bronze, Silver, Gold and the quality scorecard, in order.

Each stage reads the table the previous stage stored; a failing stage raises, so later stages
never write. Re-running gives the same Bronze, Silver and Gold rows (apart from audit times)
even though landed files of earlier runs stay in place: a re-landed file overwrites its copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from strata.plans import layers, loads, trips
from strata.plans.quality import scorecard
from strata.sources.tables import TableStore

SCORECARD_TABLE = "ops.quality_scorecard"


def refresh_all_layers(spark: SparkSession, store: TableStore, raw_folder: str, landing_root: str,
                       run_ts: Column) -> DataFrame:
    """Run every stage from the raw folder; return the stored Gold monthly table."""
    loads.land_raw_folder(spark, store, raw_folder, landing_root)
    bronze = loads.ingest_landed(spark, store, landing_root, run_ts)
    silver = store.write(layers.silver(bronze, run_ts), trips.SILVER_TABLE, partition_by=["pickup_date"])
    monthly = store.write(layers.gold_monthly(silver, run_ts), trips.GOLD_MONTHLY_TABLE)
    store.write(layers.gold_hourly(silver, run_ts), trips.GOLD_HOURLY_TABLE)
    store.write(scorecard(bronze, silver), SCORECARD_TABLE)
    return monthly
