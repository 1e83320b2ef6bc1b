"""One run of the trip jobs over a folder of input tables.

The input folder holds the raw tables as Parquet: ``trip_records`` (raw rows, each with the raw
path of the file it came from), ``raw_files`` (the raw folder listing), ``file_columns`` (each
file's footer) and ``load_log`` (ledger lines of earlier loads). A run keeps its own folder under
``spark.checkpoint.dir`` for the tables it writes, and a single audit timestamp. Only jobs that publish
tables name them in the session's catalog; a report's own layers are read by their place.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.plans import layers, trips
from strata.sources.tables import TableStore, kept_root, run_timestamp, work_root


class TripRun:
    """Inputs, stored layers and audit time of one run."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str | None = None, catalog: bool = False):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self.root = root or work_root(spark)
        self.store = TableStore(spark, self.root, catalog=catalog)
        self.ts = run_timestamp()
        self.landing_root = f"{self.root}/landing"

    def input(self, name: str) -> DataFrame:
        """An input table of the folder, read lazily."""
        return self.spark.read.parquet(f"{self.tables_dir}/{name}.parquet")

    @cached_property
    def plan(self) -> DataFrame:
        """Per raw Parquet object: ingest status, year, month and landing destination.

        The plan is file metadata (one row per file, like Spark's own file index), so it is
        computed once per run and kept as a local table that later joins broadcast for free.
        """
        plan = layers.file_plan(self.input("raw_files"), self.input("file_columns"))
        return self.spark.createDataFrame(plan.collect(), plan.schema)

    @cached_property
    def bronze(self) -> DataFrame:
        """Bronze rows (lazy), built from the raw records of ingested files."""
        return layers.bronze_from_records(self.input("trip_records"), self.plan, self.landing_root, self.ts)

    @cached_property
    def bronze_by_raw_file(self) -> DataFrame:
        """Bronze rows (lazy) with an extra ``raw_file`` column holding the raw object's path."""
        return layers.bronze_from_records(self.input("trip_records"), self.plan, self.landing_root, self.ts,
                                          raw_path="raw_file")

    @cached_property
    def kept(self) -> DataFrame:
        """Bronze rows passing the keep rules, with derived time fields (lazy)."""
        return layers.kept_rows(self.bronze)

    @cached_property
    def silver(self) -> DataFrame:
        """Silver rows (lazy; the outlier threshold is a subquery of the same plan)."""
        return layers.silver(self.bronze, self.ts)

    def require_ingested(self) -> None:
        """Fail when no file qualifies for ingestion."""
        from pyspark.sql import functions as F

        if self.plan.where(F.col("status") == "ingested").isEmpty():
            raise ValueError("no file to ingest")

    @cached_property
    def stored_bronze(self) -> DataFrame:
        """Bronze written as a table partitioned by file year and month, read back."""
        self.require_ingested()
        return self.store.write(self.bronze, trips.BRONZE_TABLE, partition_by=["year", "month"])

    @cached_property
    def stored_silver(self) -> DataFrame:
        """Silver written from stored Bronze, partitioned by pickup day, read back."""
        df = layers.silver(self.stored_bronze, self.ts)
        return self.store.write(df, trips.SILVER_TABLE, partition_by=["pickup_date"])

    @cached_property
    def stored_gold(self) -> tuple[DataFrame, DataFrame]:
        """Both Gold tables written from Silver, read back (monthly, hourly)."""
        self.require_ingested()
        monthly = self.store.write(layers.gold_monthly(self.silver, self.ts), trips.GOLD_MONTHLY_TABLE)
        hourly = self.store.write(layers.gold_hourly(self.silver, self.ts), trips.GOLD_HOURLY_TABLE)
        return monthly, hourly


def kept_run(spark: SparkSession, tables_dir: str, purpose: str) -> TripRun:
    """A run whose stored tables later runs over the same input find again.

    ``purpose`` keeps the tables of different jobs apart.
    """
    names = ["trip_records", "raw_files", "file_columns", "load_log"]
    found = [f"{tables_dir.rstrip('/')}/{n}.parquet" for n in names]
    return TripRun(spark, tables_dir, root=kept_root(spark, found, purpose))


def served_gold(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored Gold tables of an input folder (monthly, hourly).

    They are built when they are first asked for. From then on this only reads: it writes no file and
    leaves the catalog as it is.
    """
    run = kept_run(spark, tables_dir, "gold")
    if run.store.exists(trips.GOLD_MONTHLY_TABLE) and run.store.exists(trips.GOLD_HOURLY_TABLE):
        return run.store.read(trips.GOLD_MONTHLY_TABLE), run.store.read(trips.GOLD_HOURLY_TABLE)
    return run.stored_gold
