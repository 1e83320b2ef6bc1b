"""The yellow-taxi trip preset: every trip-specific name, type, rule and constant in one place.

The operators in ``strata.operators`` and ``strata.sources`` are column-agnostic; this module
configures them for monthly trip files. A different feed gets its own preset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import minutes_between, ntz_literal
from strata.operators.rules import KeepRule

# The 19 standard trip columns, in file order, with the Spark type each is conformed to.
STANDARD_SCHEMA = T.StructType([
    T.StructField("VendorID", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
])
STANDARD_COLUMNS = [f.name for f in STANDARD_SCHEMA.fields]

# Numeric standard columns (ids, codes and money/distance doubles), profiled column by column.
NUMERIC_COLUMNS = [f.name for f in STANDARD_SCHEMA.fields
                   if isinstance(f.dataType, (T.LongType, T.DoubleType))]

# Bronze adds lineage and audit columns to the standard ones.
BRONZE_COLUMNS = STANDARD_COLUMNS + ["source_file", "year", "month", "ingestion_timestamp"]

# Silver columns, in table order.
SILVER_COLUMNS = [
    "VendorID", "passenger_count", "total_amount", "tpep_pickup_datetime", "tpep_dropoff_datetime",
    "pickup_date", "pickup_hour", "trip_duration_minutes", "payment_type", "trip_distance",
    "has_passenger_information", "has_valid_passenger_count", "has_negative_amount",
    "is_disputed_trip", "has_valid_distance", "is_total_amount_outlier",
    "source_file", "ingestion_timestamp", "updated_at",
]

# Raw file names: 'yellow_tripdata_' then YYYY-MM anywhere in the name (first match, case-sensitive).
FILE_NAME_PATTERN = r"yellow_tripdata_(\d{4})-(\d{2})"
FILE_SUFFIX = ".parquet"
INGEST_YEAR = 2023

# Cleaning period [start, end) of pickup wall-clock times.
PERIOD_START = "2023-01-01 00:00:00"
PERIOD_END = "2023-06-01 00:00:00"

# Outlier threshold: quantile level and sketch accuracy (rank error 1/accuracy).
OUTLIER_QUANTILE = 0.995
OUTLIER_ACCURACY = 1000

# Hourly passenger metric window on pickup_date, [start, end).
HOURLY_WINDOW = ("2023-05-01", "2023-06-01")

# Table names, one namespace per layer.
BRONZE_TABLE = "bronze.yellow_taxi_trips"
SILVER_TABLE = "silver.yellow_taxi_trips"
GOLD_MONTHLY_TABLE = "gold.monthly_amount"
GOLD_HOURLY_TABLE = "gold.may_hourly_passengers"

# Payment type code for a disputed trip.
DISPUTE_PAYMENT_TYPE = 4


def derived_fields() -> dict[str, Column]:
    """Time fields every Silver row carries, from the pickup and drop-off wall clocks."""
    pickup = F.col("tpep_pickup_datetime")
    return {
        "pickup_date": F.to_date(pickup),
        "pickup_hour": F.hour(pickup).cast("int"),
        "trip_duration_minutes": minutes_between(pickup, F.col("tpep_dropoff_datetime")),
    }


def keep_rules(duration: Column | None = None) -> list[KeepRule]:
    """The three removal rules, in order. ``duration`` defaults to the derived column."""
    minutes = duration if duration is not None else F.col("trip_duration_minutes")
    pickup = F.col("tpep_pickup_datetime")
    return [
        KeepRule("period", (pickup >= ntz_literal(PERIOD_START)) & (pickup < ntz_literal(PERIOD_END))),
        KeepRule("positive_duration", minutes > 0),
        KeepRule("no_movement", ~((F.col("trip_distance") == 0) & (minutes < 1))),
    ]


def raw_keep_rules() -> list[KeepRule]:
    """The keep rules over Bronze columns only (duration computed inline)."""
    return keep_rules(minutes_between("tpep_pickup_datetime", "tpep_dropoff_datetime"))


def quality_flags(threshold: Column) -> dict[str, Column]:
    """The six quality flags; they label rows and never remove them."""
    passengers = F.col("passenger_count")
    amount = F.col("total_amount")
    return {
        "has_passenger_information": passengers.isNotNull(),
        "has_valid_passenger_count": passengers.isNotNull() & F.coalesce(passengers > 0, F.lit(False)),
        "has_negative_amount": amount < 0,
        "is_disputed_trip": F.col("payment_type") == DISPUTE_PAYMENT_TYPE,
        "has_valid_distance": F.col("trip_distance") > 0,
        "is_total_amount_outlier": amount > threshold,
    }


def generic_extra_rules() -> list[Column]:
    """The broader generic rule set's extra predicates, compared against the final rules."""
    return [F.col("passenger_count") > 0, F.col("trip_distance") > 0, F.col("total_amount") > 0]


# Standard physical Parquet type of each standard column, used to spot retyped columns.
def standard_physical_types() -> dict[str, str]:
    """Physical type each standard column is expected to be stored with."""
    out = {}
    for f in STANDARD_SCHEMA.fields:
        if isinstance(f.dataType, (T.LongType, T.TimestampNTZType)):
            out[f.name] = "INT64"
        elif isinstance(f.dataType, T.StringType):
            out[f.name] = "BYTE_ARRAY"
        else:
            out[f.name] = "DOUBLE"
    return out
