"""Data-quality reports of the trip preset over Bronze and Silver.

Each job takes a Spark session and the folder of input tables and returns a DataFrame. Reports
that only count are single aggregate passes over a lazily derived layer: the Bronze rows come
straight from the raw records (one scan with pushed filters), so a report never writes a table
it does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import count_true, minutes_between, month_start, percent
from strata.operators import profiles, rules
from strata.operators.quantiles import approx_quantiles, clean_double, exact_quantiles_linear
from strata.operators.ranking import top_rows_per_group
from strata.plans import trips
from strata.plans.layers import TRIP_LAYERS_SQL
from strata.plans.run import TripRun
from strata.sources.ingest import path_partitions

# Measures profiled for trips without a passenger count.
COHORT_MEASURES = ["total_amount", "trip_distance", "trip_duration_minutes"]


def _flag_report_columns() -> dict:
    return {
        "missing_passenger_information": ~F.col("has_passenger_information"),
        "invalid_passenger_count_flagged": ~F.col("has_valid_passenger_count"),
        "negative_amount_flagged": F.col("has_negative_amount"),
        "zero_distance_flagged": ~F.col("has_valid_distance"),
        "amount_outliers_flagged": F.col("is_total_amount_outlier"),
    }


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the key Silver columns, one row."""
    run = TripRun(spark, tables_dir)
    return profiles.null_counts(run.silver, {
        "null_vendor_id": "VendorID", "null_total_amount": "total_amount",
        "null_pickup_datetime": "tpep_pickup_datetime", "null_dropoff_datetime": "tpep_dropoff_datetime",
        "null_pickup_date": "pickup_date", "null_pickup_hour": "pickup_hour"})


def range_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum of pickup day, duration, amount and distance in Silver, one row."""
    run = TripRun(spark, tables_dir)
    return profiles.min_max(run.silver, ["pickup_date", "trip_duration_minutes", "total_amount", "trip_distance"])


def flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows carrying each reported quality flag, one row (NULL flags count neither way)."""
    run = TripRun(spark, tables_dir)
    return profiles.predicate_counts(run.silver, _flag_report_columns())


def retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze and Silver counts, rows removed, and removed/retained percent."""
    run = TripRun(spark, tables_dir)
    return profiles.retention(run.bronze.withColumns(trips.derived_fields()), rules.all_rules_pass(trips.keep_rules()))


def quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention, NULL and flag counts of one load, in one row, over the stored tables.

    Bronze and Silver are written once; Silver is then profiled in a single aggregate pass and
    Bronze is only counted.
    """
    run = TripRun(spark, tables_dir)
    bronze, silver = run.stored_bronze, run.stored_silver
    return scorecard(bronze, silver)


def scorecard(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """The fused quality row from stored Bronze and Silver tables."""
    b = bronze.agg(F.count(F.lit(1))).scalar()
    aggs = [F.count(F.lit(1)).alias("silver_records"),
            count_true(F.col("total_amount").isNull()).alias("null_total_amount")]
    aggs += [count_true(c).alias(n) for n, c in _flag_report_columns().items()]
    aggs.append(count_true(F.col("is_disputed_trip")).alias("disputed_trips"))
    one = silver.agg(*aggs).withColumn("bronze_records", b)
    return one.select(
        "bronze_records", "silver_records",
        (F.col("bronze_records") - F.col("silver_records")).alias("removed_records"),
        percent(F.col("bronze_records") - F.col("silver_records"), "bronze_records").alias("removed_pct"),
        percent("silver_records", "bronze_records").alias("retained_pct"),
        "null_total_amount", *_flag_report_columns().keys(), "disputed_trips")


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs, zeros, negatives, range and mean of every numeric standard Bronze column."""
    run = TripRun(spark, tables_dir)
    return profiles.column_profile(run.bronze, trips.NUMERIC_COLUMNS)


def rule_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows each keep rule fails, alone and as the first failing rule."""
    run = TripRun(spark, tables_dir)
    return rules.rule_impact(run.bronze, trips.raw_keep_rules())


def ruleset_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of Bronze rows removed by the final rules and by a broader generic rule set."""
    run = TripRun(spark, tables_dir)
    final = [r.keep for r in trips.raw_keep_rules()]
    return rules.ruleset_comparison(run.bronze, {"final": final, "generic": final + trips.generic_extra_rules()})


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingested raw file: rows in, kept, removed per first failing rule, and flagged rows."""
    run = TripRun(spark, tables_dir)
    keep = trips.raw_keep_rules()
    first = rules.first_failing_rule(keep)
    kept = rules.all_rules_pass(keep)
    amount, dist = F.col("total_amount"), F.col("trip_distance")
    return (run.bronze_by_raw_file.groupBy(F.col("raw_file").alias("source_file")).agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        count_true(kept).alias("silver_rows"),
        count_true(first == "period").alias("removed_period"),
        count_true(first == "positive_duration").alias("removed_duration"),
        count_true(first == "no_movement").alias("removed_no_movement"),
        count_true(kept & (amount < 0)).alias("negative_amount"),
        count_true(kept & F.col("passenger_count").isNull()).alias("missing_passenger"),
        count_true(kept & ~(dist > 0)).alias("zero_or_negative_distance"),
    ))


def missing_passenger_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows with no passenger count: total, and split by payment type and by vendor."""
    run = TripRun(spark, tables_dir)
    cohort = run.bronze.where(F.col("passenger_count").isNull())
    return profiles.breakdown(cohort, {"payment_type": "payment_type", "vendor": "VendorID"})


def _cohort_long(run: TripRun) -> DataFrame:
    """Trips missing a passenger count as (measure, value) rows."""
    cohort = (run.bronze.where(F.col("passenger_count").isNull())
              .withColumn("trip_duration_minutes",
                          minutes_between("tpep_pickup_datetime", "tpep_dropoff_datetime")))
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                      for m in COHORT_MEASURES])
    return cohort.select(F.inline(pairs))


def _for_every_measure(spark: SparkSession, found: DataFrame) -> DataFrame:
    """One row per measure, also for those without a value: none counted, no quantiles."""
    names = spark.range(1).select(F.explode(F.array(*[F.lit(m) for m in COHORT_MEASURES])).alias("measure"))
    return names.join(found, "measure", "left").select(
        "measure", F.coalesce("values", F.lit(0)).alias("values"), "p50", "p75")


def cohort_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 75th percentile (linear interpolation) of amount, distance and duration
    for trips missing a passenger count."""
    run = TripRun(spark, tables_dir)
    q = exact_quantiles_linear(_cohort_long(run), "value", [0.5, 0.75], keys=["measure"])
    return _for_every_measure(spark, q.groupBy("measure", "values").agg(
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("p50"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("p75")))


def approx_cohort_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch median and 75th percentile for trips missing a passenger count."""
    run = TripRun(spark, tables_dir)
    found = _cohort_long(run).groupBy("measure").agg(
        F.count(clean_double("value")).alias("values"), approx_quantiles("value", [0.5, 0.75]).alias("q"))
    return _for_every_measure(spark, found.select("measure", "values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p75")))


def negative_amount_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze trips with a negative total per payment type, largest group first."""
    run = TripRun(spark, tables_dir)
    groups = run.bronze.where(F.col("total_amount") < 0).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return (groups.withColumn("share_pct", percent("rows", total))
            .orderBy(F.col("rows").desc(), F.col("payment_type").asc_nulls_last()))


def negative_amount_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most negative Bronze trips of each payment type."""
    run = TripRun(spark, tables_dir)
    neg = run.bronze.where(F.col("total_amount") < 0)
    top = top_rows_per_group(neg, ["payment_type"], [("total_amount", True)], 3, rank_name="example_rank")
    return top.select("payment_type", "example_rank", "total_amount", "fare_amount", "trip_distance",
                      "tpep_pickup_datetime", "VendorID", "source_file")


def monthly_flag_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup month: trips and the percent carrying each quality flag."""
    run = TripRun(spark, tables_dir)
    flags = {
        "pct_missing_passenger": ~F.col("has_passenger_information"),
        "pct_invalid_passenger": ~F.col("has_valid_passenger_count"),
        "pct_negative_amount": F.col("has_negative_amount"),
        "pct_disputed": F.col("is_disputed_trip"),
        "pct_invalid_distance": ~F.col("has_valid_distance"),
    }
    counted = run.silver.groupBy(month_start("pickup_date").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"), *[count_true(c).alias(n) for n, c in flags.items()])
    return counted.select("pickup_month", "trips", *[percent(n, "trips").alias(n) for n in flags])


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows per file period and pickup month, and whether the pickup is earlier, the same
    or later than the file's period."""
    run = TripRun(spark, tables_dir)
    pickup = F.col("tpep_pickup_datetime")
    pkey = F.year(pickup) * 100 + F.month(pickup)
    fkey = F.col("year") * 100 + F.col("month")
    relation = (F.when(pickup.isNull(), F.lit(None).cast("string"))
                .when(pkey == fkey, F.lit("same")).when(pkey < fkey, F.lit("earlier")).otherwise(F.lit("later")))
    return (run.bronze.groupBy(F.col("year").alias("file_year"), F.col("month").alias("file_month"),
                               F.date_format(pickup, "yyyy-MM").alias("pickup_month"), relation.alias("relation"))
            .agg(F.count(F.lit(1)).alias("rows")))


def silver_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A handful (ten) of Silver rows for a quick look."""
    run = TripRun(spark, tables_dir)
    return run.silver.limit(10)


def silver_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored Silver pickup-day partition: rows, contributing files and late rows.

    Late rows came from a Bronze file whose period (from its landed path) is not the pickup month.
    """
    run = TripRun(spark, tables_dir)
    silver = run.stored_silver
    parts = path_partitions(F.col("source_file"))
    late = (parts["year"] != F.year("pickup_date")) | (parts["month"] != F.month("pickup_date"))
    return silver.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("source_file").alias("files"),
        count_true(late).alias("late_rows"))


# Reference SQL (DuckDB) for the reports above whose result it states exactly.
_R2 = "CAST(round(CAST({x} AS DECIMAL(38,10)), 2) AS DOUBLE)"

MISSING_PASSENGER_BREAKDOWN_SQL = TRIP_LAYERS_SQL + """
SELECT 'total' AS breakdown, CAST(NULL AS BIGINT) AS code, count(*) AS rows FROM bronze WHERE passenger_count IS NULL
UNION ALL
SELECT 'payment_type', payment_type, count(*) FROM bronze WHERE passenger_count IS NULL GROUP BY payment_type
UNION ALL
SELECT 'vendor', VendorID, count(*) FROM bronze WHERE passenger_count IS NULL GROUP BY VendorID
"""

COHORT_QUANTILES_SQL = TRIP_LAYERS_SQL + """
, cohort AS (SELECT * FROM derived WHERE passenger_count IS NULL)
SELECT 'total_amount' AS measure, count(total_amount) AS "values",
       quantile_cont(total_amount, 0.5) AS p50, quantile_cont(total_amount, 0.75) AS p75 FROM cohort
UNION ALL
SELECT 'trip_distance', count(trip_distance), quantile_cont(trip_distance, 0.5), quantile_cont(trip_distance, 0.75)
FROM cohort
UNION ALL
SELECT 'trip_duration_minutes', count(trip_duration_minutes), quantile_cont(trip_duration_minutes, 0.5),
       quantile_cont(trip_duration_minutes, 0.75) FROM cohort
"""

NEGATIVE_AMOUNT_BREAKDOWN_SQL = TRIP_LAYERS_SQL + f"""
, g AS (SELECT payment_type, count(*) AS rows FROM bronze WHERE total_amount < 0 GROUP BY payment_type)
SELECT payment_type, rows, {_R2.format(x="100.0 * rows / sum(rows) OVER ()")} AS share_pct FROM g
ORDER BY rows DESC, payment_type ASC NULLS LAST
"""

_FLAG_PCT = ", ".join(
    _R2.format(x=f"100.0 * count(*) FILTER (WHERE {cond}) / count(*)") + f" AS {name}"
    for name, cond in [("pct_missing_passenger", "NOT has_passenger_information"),
                       ("pct_invalid_passenger", "NOT has_valid_passenger_count"),
                       ("pct_negative_amount", "has_negative_amount"), ("pct_disputed", "is_disputed_trip"),
                       ("pct_invalid_distance", "NOT has_valid_distance")])
MONTHLY_FLAG_RATES_SQL = TRIP_LAYERS_SQL + f"""
SELECT pickup_month, count(*) AS trips, {_FLAG_PCT} FROM kept GROUP BY pickup_month
"""

NULL_PROFILE_SQL = TRIP_LAYERS_SQL + """
SELECT count(*) AS total_records,
       count(*) FILTER (WHERE VendorID IS NULL) AS null_vendor_id,
       count(*) FILTER (WHERE total_amount IS NULL) AS null_total_amount,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup_datetime,
       count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS null_dropoff_datetime,
       count(*) FILTER (WHERE pickup_date IS NULL) AS null_pickup_date,
       count(*) FILTER (WHERE pickup_hour IS NULL) AS null_pickup_hour
FROM kept
"""

RANGE_PROFILE_SQL = TRIP_LAYERS_SQL + """
SELECT min(pickup_date) AS min_pickup_date, max(pickup_date) AS max_pickup_date,
       min(trip_duration_minutes) AS min_trip_duration_minutes, max(trip_duration_minutes) AS max_trip_duration_minutes,
       min(total_amount) AS min_total_amount, max(total_amount) AS max_total_amount,
       min(trip_distance) AS min_trip_distance, max(trip_distance) AS max_trip_distance
FROM kept
"""

RETENTION_REPORT_SQL = TRIP_LAYERS_SQL + f"""
, c AS (SELECT (SELECT count(*) FROM bronze) AS b, (SELECT count(*) FROM kept) AS s)
SELECT b AS bronze_records, s AS silver_records, b - s AS removed_records,
       CASE WHEN b > 0 THEN {_R2.format(x="100.0 * (b - s) / b")} END AS removed_pct,
       CASE WHEN b > 0 THEN {_R2.format(x="100.0 * s / b")} END AS retained_pct
FROM c
"""

_NUMERIC = ["VendorID", "passenger_count", "trip_distance", "RatecodeID", "PULocationID", "DOLocationID",
            "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
            "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee"]
COLUMN_PROFILE_SQL = TRIP_LAYERS_SQL + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE {c} = 0) AS zeros, count(*) FILTER (WHERE {c} < 0) AS negatives,
       CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value,
       avg(CAST({c} AS DOUBLE)) AS mean_value FROM bronze"""
    for c in _NUMERIC)

_PERIOD = "(tpep_pickup_datetime >= TIMESTAMP '2023-01-01' AND tpep_pickup_datetime < TIMESTAMP '2023-06-01')"
_DURATION = "(trip_duration_minutes > 0)"
_MOVEMENT = "(NOT (trip_distance = 0 AND trip_duration_minutes < 1))"
_FIRST = (f"CASE WHEN NOT coalesce({_PERIOD}, false) THEN 'period' "
          f"WHEN NOT coalesce({_DURATION}, false) THEN 'positive_duration' "
          f"WHEN NOT coalesce({_MOVEMENT}, false) THEN 'no_movement' END")

FILE_QUALITY_REPORT_SQL = TRIP_LAYERS_SQL + f"""
, f AS (SELECT *, {_FIRST} AS first_fail FROM derived)
SELECT source_file, count(*) AS bronze_rows, count(*) FILTER (WHERE first_fail IS NULL) AS silver_rows,
       count(*) FILTER (WHERE first_fail = 'period') AS removed_period,
       count(*) FILTER (WHERE first_fail = 'positive_duration') AS removed_duration,
       count(*) FILTER (WHERE first_fail = 'no_movement') AS removed_no_movement,
       count(*) FILTER (WHERE first_fail IS NULL AND total_amount < 0) AS negative_amount,
       count(*) FILTER (WHERE first_fail IS NULL AND passenger_count IS NULL) AS missing_passenger,
       count(*) FILTER (WHERE first_fail IS NULL AND NOT (trip_distance > 0)) AS zero_or_negative_distance
FROM f GROUP BY source_file
"""

RULE_IMPACT_SQL = TRIP_LAYERS_SQL + f"""
, f AS (SELECT *, {_FIRST} AS first_fail FROM derived)
SELECT 'period' AS rule, 1 AS rule_order, count(*) FILTER (WHERE NOT coalesce({_PERIOD}, false)) AS failing_rows,
       count(*) FILTER (WHERE first_fail = 'period') AS first_failing_rows FROM f
UNION ALL
SELECT 'positive_duration', 2, count(*) FILTER (WHERE NOT coalesce({_DURATION}, false)),
       count(*) FILTER (WHERE first_fail = 'positive_duration') FROM f
UNION ALL
SELECT 'no_movement', 3, count(*) FILTER (WHERE NOT coalesce({_MOVEMENT}, false)),
       count(*) FILTER (WHERE first_fail = 'no_movement') FROM f
"""

_GENERIC = (f"coalesce({_PERIOD}, false) AND coalesce({_DURATION}, false) AND coalesce({_MOVEMENT}, false)")
RULESET_COMPARISON_SQL = TRIP_LAYERS_SQL + f"""
, c AS (SELECT count(*) AS n,
        count(*) FILTER (WHERE NOT ({_GENERIC})) AS final_removed,
        count(*) FILTER (WHERE NOT ({_GENERIC} AND coalesce(passenger_count > 0, false)
                                 AND coalesce(trip_distance > 0, false) AND coalesce(total_amount > 0, false)))
          AS generic_removed
        FROM derived)
SELECT 'final' AS rule_set, final_removed AS removed_rows,
       CASE WHEN n > 0 THEN {_R2.format(x="100.0 * final_removed / n")} END AS removed_pct FROM c
UNION ALL
SELECT 'generic', generic_removed, CASE WHEN n > 0 THEN {_R2.format(x="100.0 * generic_removed / n")} END FROM c
"""

LATE_ARRIVAL_REPORT_SQL = TRIP_LAYERS_SQL + """
SELECT year AS file_year, month AS file_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
       CASE WHEN tpep_pickup_datetime IS NULL THEN NULL
            WHEN year(tpep_pickup_datetime) * 100 + month(tpep_pickup_datetime) = year * 100 + month THEN 'same'
            WHEN year(tpep_pickup_datetime) * 100 + month(tpep_pickup_datetime) < year * 100 + month THEN 'earlier'
            ELSE 'later' END AS relation,
       count(*) AS rows
FROM bronze GROUP BY ALL
"""

SILVER_PARTITION_COUNTS_SQL = TRIP_LAYERS_SQL + """
SELECT pickup_date, count(*) AS rows, count(DISTINCT source_file) AS files,
       count(*) FILTER (WHERE year <> year(pickup_date) OR month <> month(pickup_date)) AS late_rows
FROM kept GROUP BY pickup_date
"""
