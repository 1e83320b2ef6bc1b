"""Watching loads for shifted values, from stored summaries alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.quantiles import clean_double
from strata.plans import trips
from strata.plans.run import TripRun

MEASURES = ["total_amount", "trip_distance", "passenger_count", "trip_duration_minutes"]

# Size of the value sketches (rank error about 0.1 percent) and how many of their quantiles are compared.
SKETCH_SIZE = 4000
COMPARED = 1000

SUMMARY_TABLE = "ops.load_summaries"


def summarize_loads(rows: DataFrame, load: list[str], measures: list[str]) -> DataFrame:
    """One row per load and measure: its rows, those with a number, and a mergeable sketch of the numbers.

    One pass with map-side aggregation; a summary has the same size however many rows it stands for.
    """
    parts = [c for m in measures for c in (F.count(clean_double(m)).alias(f"n_{m}"),
                                           F.kll_sketch_agg_double(clean_double(m), F.lit(SKETCH_SIZE)).alias(f"s_{m}"))]
    wide = rows.groupBy(*load).agg(F.count(F.lit(1)).alias("rows"), *parts)
    return wide.select(*load, "rows", F.inline(F.array(*[F.struct(
        F.lit(m).alias("measure"), F.col(f"n_{m}").alias("numbers"), F.col(f"s_{m}").alias("sketch")) for m in measures])))


def _steps(rows: str, numbers: str, sketch: str, sign: int) -> Column:
    """A distribution as steps: values, each with the share of rows that it adds, times ``sign``.

    The steps are the sketch's quantiles at equal distances; missing values come before all numbers.
    """
    levels = F.array(*[F.lit(i / COMPARED) for i in range(1, COMPARED + 1)])
    share = F.lit(sign / COMPARED) * F.col(numbers) / F.col(rows)
    values = F.when(F.col(numbers) > 0, F.kll_sketch_get_quantile_double(sketch, levels)).otherwise(F.array().cast("array<double>"))
    missing = F.struct(F.lit(None).cast("double").alias("x"), (sign * (F.col(rows) - F.col(numbers)) / F.col(rows)).alias("share"))
    return F.concat(F.array(missing), F.transform(values, lambda v: F.struct(v.alias("x"), share.alias("share"))))


def compare_with_history(summaries: DataFrame, load: list[str]) -> DataFrame:
    """Each load's values against those of all earlier loads, from summaries alone.

    ``distance`` is the greatest difference between the two distributions; it is ``drifted`` above
    0.05 plus what chance explains for this many rows. All three are NULL for the first load.
    """
    earlier = Window.partitionBy("measure").orderBy(*load).rowsBetween(Window.unboundedPreceding, -1)
    seen = (summaries.withColumn("history_rows", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
            .withColumn("history_numbers", F.coalesce(F.sum("numbers").over(earlier), F.lit(0)))
            .withColumn("history_sketch", F.kll_merge_agg_double("sketch").over(earlier)))
    one = [*load, "measure", "rows", "history_rows"]
    known = F.col("history_rows") > 0
    steps = F.when(known, F.concat(_steps("rows", "numbers", "sketch", 1), _steps("history_rows", "history_numbers", "history_sketch", -1)))
    rises = seen.select(*one, F.inline_outer(steps)).groupBy(*one, "x").agg(F.sum("share").alias("share"))
    apart = F.sum("share").over(Window.partitionBy(*one).orderBy("x").rowsBetween(Window.unboundedPreceding, 0))
    distance = rises.select(*one, F.abs(apart).alias("apart")).groupBy(*one).agg(F.max("apart").alias("distance"))
    limit = F.when(known, 0.05 + 1.63 * F.sqrt(1 / F.col("rows") + 1 / F.col("history_rows")))
    return distance.withColumn("distance_limit", limit).withColumn("drifted", F.col("distance") > F.col("distance_limit"))


def load_drift_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each monthly load's values with those of all earlier loads.

    Each load's summary is stored when it comes in; the comparison reads summaries only.
    """
    run = TripRun(spark, tables_dir)
    rows = run.bronze.withColumns(trips.derived_fields())
    return compare_with_history(run.store.write(summarize_loads(rows, ["year", "month"], MEASURES), SUMMARY_TABLE), ["year", "month"])
