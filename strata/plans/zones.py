"""Demand and travel times by taxi zone: forecasts, level changes and typical trips."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quantiles import many_group_quantiles
from strata.operators.segments import level_periods
from strata.plans import trips
from strata.plans.layers import TRIP_LAYERS_SQL
from strata.plans.run import TripRun

# The week to forecast, and the days before it that a forecast looks at.
FORECAST_WEEK = dt.date(2023, 5, 25)
LOOKBACK_DAYS = 28

ZONE = "PULocationID"


def zone_pair_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical travel time and distance between every two zones, by hour of day."""
    kept = TripRun(spark, tables_dir).kept.where(F.col(ZONE).isNotNull() & F.col("DOLocationID").isNotNull())
    return many_group_quantiles(kept, [ZONE, "DOLocationID", "pickup_hour"], {
        "median_minutes": ("trip_duration_minutes", 0.5), "p90_minutes": ("trip_duration_minutes", 0.9),
        "median_distance": ("trip_distance", 0.5)}, count_name="trips")


def hourly_counts(kept: DataFrame) -> DataFrame:
    """Trips per zone, pickup day and hour, where there are any."""
    return (kept.where(F.col(ZONE).isNotNull()).groupBy(ZONE, "pickup_date", "pickup_hour")
            .agg(F.count(F.lit(1)).alias("trips")))


def week_outlook(counts: DataFrame, first_day: dt.date) -> DataFrame:
    """Three plain forecasts of the week from ``first_day``, each from earlier days alone.

    One row per zone with an earlier trip, day and hour: ``by_hour`` is the zone's mean at this hour,
    ``by_profile`` spreads the zone's daily mean as the whole city's trips spread over the day (steadier
    where a zone has few trips), ``by_weekday`` scales ``by_hour`` by how busy this day of the week is.
    ``trips`` are those that really started then.
    """
    start = F.lit(first_day)
    earlier = counts.where(F.col("pickup_date") < start)
    recent = earlier.where(F.col("pickup_date") >= F.date_sub(start, LOOKBACK_DAYS))
    hours = recent.groupBy(ZONE, "pickup_hour").agg((F.sum("trips") / LOOKBACK_DAYS).alias("by_hour"))
    zones = earlier.groupBy(ZONE).agg(F.coalesce(F.sum(F.when(
        F.col("pickup_date") >= F.date_sub(start, LOOKBACK_DAYS), F.col("trips"))), F.lit(0)).alias("recent_trips"))
    city = recent.agg(F.sum("trips")).scalar()
    profile = recent.groupBy("pickup_hour").agg((F.sum("trips") / city).alias("hour_share"))
    weekday = recent.groupBy(F.weekday("pickup_date").alias("day")).agg((F.sum("trips") * 7 / city).alias("day_factor"))
    days = F.sequence(start, F.date_add(start, 6))
    grid = (zones.withColumn("pickup_date", F.explode(days))
            .withColumn("pickup_hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).withColumn("day", F.weekday("pickup_date")))
    daily = F.col("recent_trips") / LOOKBACK_DAYS
    joined = (grid.join(hours, [ZONE, "pickup_hour"], "left").join(F.broadcast(profile), "pickup_hour", "left")
              .join(F.broadcast(weekday), "day", "left").join(counts, [ZONE, "pickup_date", "pickup_hour"], "left"))
    by_hour = F.coalesce("by_hour", F.lit(0.0))
    return joined.select(ZONE, "pickup_date", "pickup_hour", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
                         by_hour.alias("by_hour"), F.coalesce(daily * F.col("hour_share"), F.lit(0.0)).alias("by_profile"),
                         (by_hour * F.coalesce("day_factor", F.lit(0.0))).alias("by_weekday"))


FORECASTS = ["by_hour", "by_profile", "by_weekday"]


def blend_weights(outlook: DataFrame, steps: int = 20) -> list[float]:
    """Shares of the three plain forecasts, summing to 1, with the least squared error over ``outlook``.

    The error of every blend follows from ten sums, so one pass is enough for all of them.
    """
    columns = [*FORECASTS, "trips"]
    pairs = list(itertools.combinations_with_replacement(range(4), 2))
    sums = outlook.agg(*[F.sum(F.col(columns[i]) * F.col(columns[j])).alias(f"s{i}{j}") for i, j in pairs]).first()
    if sums[0] is None:
        return [1.0, 0.0, 0.0]

    def error(shares: tuple[int, int, int]) -> float:
        parts = [s / steps for s in shares] + [-1.0]
        return sum(parts[i] * parts[j] * sums[f"s{i}{j}"] * (1 if i == j else 2) for i, j in pairs)

    blends = ((a, b, steps - a - b) for a in range(steps, -1, -1) for b in range(steps - a + 1))
    return [s / steps for s in min(blends, key=error)]


def forecast_week(counts: DataFrame, first_day: dt.date = FORECAST_WEEK) -> DataFrame:
    """Hourly pickups per zone for a week, from the days before it.

    The plain forecasts are blended with the shares that would have done best one week earlier.
    """
    shares = blend_weights(week_outlook(counts.where(F.col("pickup_date") < F.lit(first_day)), first_day - dt.timedelta(7)))
    blend = sum((F.col(name) * F.lit(share) for name, share in zip(FORECASTS, shares)), F.lit(0.0))
    return week_outlook(counts, first_day).select(ZONE, "pickup_date", "pickup_hour", "trips", blend.alias("predicted_trips"))


def zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of each zone's hourly pickups in the last week of May, beside the real ones."""
    run = TripRun(spark, tables_dir)
    return forecast_week(run.store.snapshot(hourly_counts(run.kept), "hourly_counts"))


def daily_series(kept: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """One row per zone: its trips on every day of the period, as an array."""
    counts = (kept.where(F.col(ZONE).isNotNull()).groupBy(ZONE, "pickup_date").agg(F.count(F.lit(1)).alias("trips")))
    by_day = F.map_from_entries(F.collect_list(F.struct("pickup_date", "trips")))
    days = F.sequence(F.lit(first_day), F.lit(last_day))
    return counts.groupBy(ZONE).agg(by_day.alias("by_day")).select(
        ZONE, F.transform(days, lambda day: F.coalesce(F.try_element_at("by_day", day), F.lit(0))).alias("counts"))


def demand_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a zone's daily demand stayed at one level."""
    first = dt.date.fromisoformat(trips.PERIOD_START[:10])
    last = dt.date.fromisoformat(trips.PERIOD_END[:10]) - dt.timedelta(1)
    periods = level_periods(daily_series(TripRun(spark, tables_dir).kept, first, last), ZONE)
    began = F.date_add(F.lit(first), F.col("first"))
    return periods.select(ZONE, began.alias("first_day"), F.date_add(began, F.col("length") - 1).alias("last_day"),
                          F.col("events").alias("trips"), (F.col("events") / F.col("length")).alias("trips_per_day"))


# Reference SQL (DuckDB): quantiles per zone pair and hour.
ZONE_PAIR_TRAVEL_TIMES_SQL = TRIP_LAYERS_SQL + """
SELECT PULocationID, DOLocationID, pickup_hour, count(*) AS trips, quantile_cont(trip_duration_minutes, 0.5) AS median_minutes,
       quantile_cont(trip_duration_minutes, 0.9) AS p90_minutes, quantile_cont(trip_distance, 0.5) AS median_distance
FROM kept WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY ALL
"""
