"""Jobs over the billing system's trip entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.linkage import link_records

# What a cancellation and its charge have in common, besides opposite amounts.
SAME_TRIP = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]


def match_cancellations(entries: DataFrame) -> DataFrame:
    """Pair each negative entry with the charge it cancels: same trip, exactly opposite amount.

    Among entries that fit each other, the n-th cancellation by ``trip_id`` takes the n-th charge, so no
    charge is cancelled twice; surplus cancellations, and those with a NULL in a key, take none.
    """
    turn = Window.partitionBy(*SAME_TRIP, "amount").orderBy("trip_id")
    ranked = entries.withColumn("amount", F.abs("total_amount")).where(F.col("amount") > 0)
    whole = F.lit(True)
    for key in SAME_TRIP:
        whole &= F.col(key).isNotNull()
    # entries with a NULL key match nothing; they stay out of the ranking, where they would share a group
    negative = F.col("total_amount") < 0
    charges = ranked.where(whole & ~negative).withColumn("turn", F.row_number().over(turn)).select(
        *SAME_TRIP, "amount", "turn", F.col("trip_id").alias("cancelled_trip_id"))
    cancellations = ranked.where(whole & negative).withColumn("turn", F.row_number().over(turn))
    out = ["trip_id", "payment_type", "total_amount", "cancelled_trip_id"]
    return cancellations.join(charges, [*SAME_TRIP, "amount", "turn"], "left").select(*out).union(
        ranked.where(~whole & negative).withColumn("cancelled_trip_id", F.lit(None).cast("long")).select(*out))


def cancelled_charge_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The charge that each negative billing entry cancels, if any."""
    return match_cancellations(spark.read.parquet(f"{tables_dir.rstrip('/')}/billed_trips.parquet"))


# What billing knows of a trip, and the parts that identify it. A correction changes one field, so it
# keeps one of the two parts.
TRIP_FIELDS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
               "PULocationID", "DOLocationID", "payment_type", "total_amount"]
IDENTIFYING = [["tpep_pickup_datetime", "PULocationID"], ["tpep_dropoff_datetime", "DOLocationID"]]


def link_corrections(corrections: DataFrame, originals: DataFrame) -> DataFrame:
    """The original entry that each correction replaces: trip_id (the correction's) and linked_trip_id.

    The ids only name the rows; they take no part in finding the original.
    """
    links = link_records(corrections, originals, "trip_id", "trip_id", TRIP_FIELDS, IDENTIFYING)
    return links.select(F.col("copy").alias("trip_id"), F.col("original").alias("linked_trip_id"))


# Reference SQL (DuckDB): cancellations with the charges they take.
CANCELLED_CHARGE_MATCHING_SQL = """
WITH e AS (
  SELECT *, abs(total_amount) AS amount, row_number() OVER (
    PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount
    ORDER BY trip_id) AS turn
  FROM billed_trips WHERE total_amount <> 0)
SELECT n.trip_id, n.payment_type, n.total_amount, c.trip_id AS cancelled_trip_id
FROM e n LEFT JOIN e c ON c.total_amount = -n.total_amount AND c.turn = n.turn AND c.VendorID = n.VendorID
  AND c.tpep_pickup_datetime = n.tpep_pickup_datetime AND c.tpep_dropoff_datetime = n.tpep_dropoff_datetime
  AND c.PULocationID = n.PULocationID AND c.DOLocationID = n.DOLocationID
WHERE n.total_amount < 0
"""
