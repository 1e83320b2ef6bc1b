"""Tables that a later process opens again, and replacing the rows of single files."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from strata.operators.models import smoothed_mode
from strata.operators.profiles import breakdown
from strata.plans import publish
from strata.plans.run import kept_run
from strata.sources.tables import TableStore, work_root

SCHEMA = "v int, source_file string, year int, month int"


@pytest.fixture
def bronze(spark):
    store = TableStore(spark, work_root(spark))
    rows = [(1, "a", 2023, 1), (2, "a", 2023, 1), (3, "b", 2023, 1), (4, "c", 2023, 2)]
    store.write(spark.createDataFrame(rows, SCHEMA), "reopened.bronze", partition_by=["year", "month"])
    return store


def test_another_root_starts_afresh(spark, bronze):
    assert not TableStore(spark, work_root(spark)).exists("reopened.bronze")


def test_a_write_that_stops_halfway_leaves_the_old_table(spark, bronze):
    before = sorted(map(tuple, bronze.read("reopened.bronze").collect()))
    broken = spark.range(0, 400, 1, 4).select(
        F.when(F.col("id") < 399, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).cast("int").alias("v"))
    with pytest.raises(Exception, match="stopped"):
        bronze.write(broken, "reopened.bronze")
    # a killed process cleans nothing up: its data files stay, without the file that finishes a version
    spark.range(5).write.parquet(bronze.new_version("reopened.bronze"))
    for store in (bronze, TableStore(spark, bronze.root)):
        assert sorted(map(tuple, store.read("reopened.bronze").collect())) == before
    assert bronze.write(spark.range(3), "reopened.bronze").count() == 3
    assert TableStore(spark, bronze.root).read("reopened.bronze").columns == ["id"]


def test_earlier_versions_stay_readable(spark, bronze):
    bronze.write(spark.range(3), "kept.numbers", label="before")
    bronze.write(spark.range(5), "kept.numbers", label="after")
    assert [bronze.read("kept.numbers", version=v).count() for v in ("before", "after", None)] == [3, 5, 5]
    with pytest.raises(LookupError):
        bronze.read("kept.numbers", version="never")


def test_only_a_publishing_store_touches_the_catalog(spark, bronze):
    production = TableStore(spark, work_root(spark), catalog=True)
    production.write(spark.range(3), "shop.numbers")
    TableStore(spark, work_root(spark)).write(spark.range(9), "shop.numbers")
    assert spark.table("shop.numbers").count() == 3
    production.write(spark.range(4), "shop.numbers")
    assert spark.table("shop.numbers").count() == 4
    production.write(spark.createDataFrame([], SCHEMA), "shop.numbers", partition_by=["year", "month"])
    assert spark.table("shop.numbers").columns == ["v", "source_file", "year", "month"]
    assert spark.table("shop.numbers").isEmpty()


@pytest.mark.parametrize("ask", [publish.serve_monthly_amount, publish.serve_hourly_passengers, publish.dashboard_series])
def test_reading_gold_again_writes_nothing(spark, small_dir, ask):
    first = list(map(tuple, ask(spark, small_dir).collect()))
    root = os.path.dirname(kept_run(spark, small_dir, "gold").root)
    files = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{root}/**", recursive=True)}
    tables = spark.catalog.listDatabases()
    assert list(map(tuple, ask(spark, small_dir).collect())) == first
    assert {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{root}/**", recursive=True)} == files
    assert spark.catalog.listDatabases() == tables


def test_a_breakdown_without_rows_has_a_total_of_zero(spark):
    none = spark.createDataFrame([], "k long")
    assert [tuple(r) for r in breakdown(none, {"k": "k"}).collect()] == [("total", None, 0)]


def test_smoothed_modes_follow_the_group_and_lean_on_wider_ones(spark):
    counts = [(1, 8, 1.0, 900), (1, 9, 3.0, 400), (1, 9, 1.0, 100), (2, 8, 2.0, 500), (2, 9, 1.0, 1), (2, 7, None, 5)]
    got = smoothed_mode(spark.createDataFrame(counts, "vendor int, hour int, n double, support long"), ["vendor", "hour"], "n")
    assert {(r.vendor, r.hour): r.n for r in got.collect()} == {(1, 8): 1.0, (1, 9): 3.0, (2, 8): 2.0, (2, 9): 2.0, (2, 7): 2.0}


def test_a_partitioned_write_does_not_follow_the_scan_tasks(spark):
    store = TableStore(spark, work_root(spark))
    rows = spark.range(0, 4000, 1, 40).withColumn("month", F.col("id") % 3)
    stored = store.write(rows, "bronze.trips", partition_by=["month"])
    assert stored.count() == 4000 and len(stored.inputFiles()) < 40
