"""Monthly production runs over real files, in processes of their own and stopped halfway; quality gates."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata.plans import gates, layers, trips
from strata.sources.tables import TableStore, run_timestamp, work_root


def _trips(spark, month: int, n: int):
    """Made-up trips of one month."""
    at = F.make_timestamp_ntz(F.lit(2023), F.lit(month), F.col("id").cast("int") % 27 + 1, F.lit(8), F.lit(0), F.lit(0))
    values = {"tpep_pickup_datetime": at, "tpep_dropoff_datetime": at + F.expr("INTERVAL 9 MINUTES"), "store_and_fwd_flag": F.lit("N"),
              "total_amount": F.col("id") * 1.5}
    return spark.range(n).select(*[values.get(f.name, F.lit(1)).cast(f.dataType).alias(f.name) for f in trips.STANDARD_SCHEMA.fields])


@pytest.fixture
def raw_folder(spark):
    folder = f"{work_root(spark)}/raw"
    os.makedirs(folder)
    for month, n in ((1, 300), (2, 200), (3, 100)):
        _trips(spark, month, n).toPandas().to_parquet(f"{folder}/yellow_tripdata_2023-{month:02d}.parquet", coerce_timestamps="us", index=False)
    _trips(spark, 2, 5).drop("total_amount").toPandas().to_parquet(f"{folder}/yellow_tripdata_2023-02-short.parquet", coerce_timestamps="us", index=False)
    return folder


def test_a_failing_month_keeps_its_old_gold_row(spark):
    store = TableStore(spark, work_root(spark))
    kept = layers.kept_rows(_trips(spark, 1, 200).unionByName(_trips(spark, 2, 100)))
    rule = gates.Expectation("amount_known", 0.0, F.col("total_amount").isNotNull())
    assert {r.published for r in gates.publish_passing_months(store, kept, [rule], run_timestamp()).collect()} == {True}
    worse = layers.kept_rows(_trips(spark, 1, 250).unionByName(_trips(spark, 2, 100).withColumn("total_amount", F.lit(None).cast("double"))))
    got = {r.pickup_month: r.published for r in gates.publish_passing_months(store, worse, [rule], run_timestamp()).collect()}
    january, february = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)
    assert got == {january: True, february: False}
    gold = {r.pickup_month: (r.total_trips, r.avg_total_amount) for r in store.read(trips.GOLD_MONTHLY_TABLE).collect()}
    assert gold == {january: (250, 186.75), february: (100, 74.25)}
