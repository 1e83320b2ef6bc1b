"""Structured Streaming jobs: continuous Bronze ingest, Silver cleaning and running metrics.

Every stream keeps its progress in a checkpoint folder, so a stopped job restarts where it left
off. Sinks are exactly-once: the Parquet file sink commits through the checkpoint's log, and the
``foreachBatch`` sinks make each batch idempotent (a replayed batch replaces what it wrote), so a
restart never loses or repeats rows. Streams are run here with ``availableNow`` triggers: each
start processes everything that has arrived and stops, which is how a scheduled incremental job
runs; the same plans run unchanged with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import count_true, month_start, round_half_away, wall_clock_seconds
from strata.operators.rules import all_rules_pass
from strata.plans import layers, loads, trips
from strata.sources.footers import read_footers, validate_footers
from strata.sources.tables import TableStore, run_timestamp, spread


# Fixed schema of Spark's binary file source; only the path is selected, so no body is read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def bronze_schema() -> T.StructType:
    """The declared Bronze schema: standard columns, lineage, file period and audit time."""
    return T.StructType(list(trips.STANDARD_SCHEMA.fields) + [
        T.StructField("source_file", T.StringType()), T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()), T.StructField("ingestion_timestamp", T.TimestampType())])


def _run(query, timeout: int | None = None) -> None:
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()


def ingest_landed_stream(spark: SparkSession, store: TableStore, landing_root: str, checkpoint: str,
                         year: int = trips.INGEST_YEAR) -> None:
    """Ingest Parquet files as they land, until everything that has arrived is in Bronze.

    The stream source is the landing folder's file listing (paths only); each micro-batch reads
    the footers of its new files on executors, lists files lacking a standard column in the
    rejected-files table, reads the rest with one scan per footer schema and replaces those files'
    rows in Bronze (partitioned by year and month). Replacing by file makes a replayed batch
    harmless. The batch's timestamp becomes ``ingestion_timestamp``.
    """
    paths = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
             .option("pathGlobFilter", f"*{trips.FILE_SUFFIX}")
             .load(f"{landing_root.rstrip('/')}/year={year}/month=*/").select("path"))

    def batch(df: DataFrame, batch_id: int) -> None:
        new = df.select("path").distinct()
        if new.isEmpty():
            return
        footers = store.snapshot(read_footers(new), f"stream_footers_{batch_id}")
        checks = validate_footers(footers, trips.standard_physical_types())
        loads.list_rejected(store, checks.where(~F.col("valid")))
        valid = checks.where("valid").select("source_file")
        if valid.isEmpty():
            return
        ts = F.lit(spark.sql("SELECT current_timestamp() AS t").first()["t"]).cast("timestamp")
        rows = layers.bronze_from_files(spark, footers, valid, ts)
        loads.replace_file_rows(spark, store, trips.BRONZE_TABLE, rows, valid, loads.BRONZE_PARTITIONS,
                                loads.file_places())

    query = (paths.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run(query)


def clean_stream(spark: SparkSession, bronze_path: str, silver_path: str, checkpoint: str, threshold: float | None,
                 max_files: int | None = None) -> None:
    """Clean streamed Bronze rows into Silver with a threshold fixed before the start.

    Appends to a Parquet Silver folder partitioned by pickup_date through the exactly-once file
    sink; ``updated_at`` is the batch time.
    """
    reader = spark.readStream.schema(bronze_schema())
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    bronze = reader.parquet(bronze_path)
    t = F.lit(threshold).cast("double")
    kept = layers.kept_rows(bronze)
    silver = (kept.withColumns(trips.quality_flags(t)).withColumn("updated_at", F.current_timestamp())
              .select(*trips.SILVER_COLUMNS))
    query = (spread(silver, ["pickup_date"]).writeStream.format("parquet").option("path", silver_path)
             .option("checkpointLocation", checkpoint).partitionBy("pickup_date")
             .trigger(availableNow=True).start())
    _run(query)


def _complete_to_table(agg: DataFrame, store: TableStore, table: str, checkpoint: str) -> None:
    """Run a streaming aggregate in complete mode, replacing ``table`` with each batch's result.

    ``updated_at`` is the time of the batch.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        store.write(df.withColumn("updated_at", run_timestamp()), table)

    query = (agg.writeStream.outputMode("complete").foreachBatch(batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run(query)


def monthly_amount_stream(spark: SparkSession, store: TableStore, silver_path: str, silver_schema_: T.StructType,
                          checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Keep Gold monthly current while Silver rows stream in; returns the Gold table.

    Running sums and counts live in the stream's state, so no row is ever too late; each batch
    replaces the Gold table with the complete, rounded result.
    """
    reader = spark.readStream.schema(silver_schema_)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    silver = reader.parquet(silver_path)
    agg = (silver.groupBy(month_start("pickup_date").alias("pickup_month"))
           .agg(F.avg("total_amount").alias("mean"), F.count(F.lit(1)).alias("total_trips"))
           .select("pickup_month", round_half_away("mean").alias("avg_total_amount"), "total_trips"))
    _complete_to_table(agg, store, trips.GOLD_MONTHLY_TABLE, checkpoint)
    return store.read(trips.GOLD_MONTHLY_TABLE)


def quality_counter_stream(spark: SparkSession, store: TableStore, bronze_path: str, checkpoint: str,
                           table: str = "ops.stream_quality_counters", max_files: int | None = None) -> DataFrame:
    """Running per-file-period counts of rows failing each keep rule, while Bronze streams in."""
    reader = spark.readStream.schema(bronze_schema())
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    bronze = reader.parquet(bronze_path)
    rules = trips.raw_keep_rules()
    aggs = [F.count(F.lit(1)).alias("rows")]
    names = {"period": "failing_period", "positive_duration": "failing_duration", "no_movement": "failing_no_movement"}
    aggs += [count_true(~F.coalesce(r.keep, F.lit(False))).alias(names[r.name]) for r in rules]
    aggs.append(count_true(all_rules_pass(rules)).alias("kept"))
    agg = bronze.groupBy("year", "month").agg(*aggs)
    _complete_to_table(agg, store, table, checkpoint)
    return store.read(table)


def _event_time(ts: Column) -> Column:
    """A wall-clock time as an instant (read as UTC), the type event-time watermarks need."""
    return F.timestamp_seconds(wall_clock_seconds(ts))


def _wall_clock(instant: Column) -> Column:
    """Back from such an instant to the zone-free wall clock."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.unix_seconds(instant).cast("decimal(18,6)"))


def hourly_window_stream(spark: SparkSession, store: TableStore, silver_path: str, silver_schema_: T.StructType,
                         checkpoint: str, lateness: str = "6 hours",
                         table: str = "ops.stream_hourly_trips") -> DataFrame:
    """Event-time hourly trip counts with a watermark: trips later than ``lateness`` are dropped.

    The aggregate runs in update mode; each batch appends its updated windows with the batch id
    to a log table, and the result keeps each window's latest count. All files that have arrived
    form one batch: files are not in pickup order, so with smaller batches a late day in one would
    turn on-time trips of the next into late ones. Columns: window_start, window_end (pickup wall
    clock), trips.
    """
    silver = spark.readStream.schema(silver_schema_).parquet(silver_path)
    agg = (silver.withColumn("event_time", _event_time(F.col("tpep_pickup_datetime")))
           .withWatermark("event_time", lateness)
           .groupBy(F.window("event_time", "1 hour")).agg(F.count(F.lit(1)).alias("trips")))

    def batch(df: DataFrame, batch_id: int) -> None:
        out = df.select(_wall_clock(F.col("window.start")).alias("window_start"),
                        _wall_clock(F.col("window.end")).alias("window_end"), "trips",
                        F.lit(batch_id).cast("long").alias("batch_id"))
        store.append(out, table)

    query = (agg.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run(query)
    if not store.exists(table):
        return spark.createDataFrame([], "window_start timestamp_ntz, window_end timestamp_ntz, trips bigint")
    log = store.read(table).dropDuplicates(["window_start", "batch_id"])
    latest = log.groupBy("window_start", "window_end").agg(F.max_by("trips", "batch_id").alias("trips"))
    return latest
