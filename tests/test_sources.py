"""Listings, routing, footers and drift-tolerant scans over small files written by the tests.

The files are made up for the tests: a few trips written with drifting physical schemas.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import layers, trips
from strata.sources import footers as ft
from strata.sources import listing
from strata.sources.ingest import schema_groups, scan_files

TS = dt.datetime(2023, 1, 5, 10, 0)


def _trip(vendor: int, passengers: float) -> dict:
    row = {c: None for c in trips.STANDARD_COLUMNS}
    row.update(VendorID=vendor, tpep_pickup_datetime=TS, tpep_dropoff_datetime=TS + dt.timedelta(minutes=9),
               passenger_count=passengers, trip_distance=1.5, RatecodeID=1.0, store_and_fwd_flag="N",
               PULocationID=138, DOLocationID=7, payment_type=1, total_amount=12.5, airport_fee=0.0)
    return row


def _write(spark, folder, name, casts, order=None, extra=None, drop=None):
    rows = [_trip(1, 1.0), _trip(2, 3.0)]
    df = spark.createDataFrame(rows, trips.STANDARD_SCHEMA)
    cols = [F.col(c).cast(casts.get(c, df.schema[c].dataType)).alias(c) for c in trips.STANDARD_COLUMNS if c != drop]
    out = df.select(*cols)
    if extra:
        out = out.withColumn(extra, F.lit(None).cast("double"))
    if order == "reversed":
        out = out.select(*reversed(out.columns)).withColumnRenamed("airport_fee", "Airport_fee")
    tmp = tempfile.mkdtemp(dir=folder)
    out.coalesce(1).write.parquet(tmp + "/d")
    part = [f for f in os.listdir(tmp + "/d") if f.endswith(".parquet")][0]
    os.rename(f"{tmp}/d/{part}", f"{folder}/{name}")


@pytest.fixture(scope="module")
def drifted(spark):
    folder = tempfile.mkdtemp(prefix="strata-drift-")
    month = os.path.join(folder, "year=2023")
    for m in ("01", "02", "03", "04"):
        os.makedirs(os.path.join(month, f"month={m}"))
    _write(spark, f"{month}/month=01", "yellow_tripdata_2023-01.parquet",
           {"VendorID": "int", "PULocationID": "int", "DOLocationID": "int", "passenger_count": "bigint",
            "RatecodeID": "bigint"})
    _write(spark, f"{month}/month=02", "yellow_tripdata_2023-02.parquet", {}, order="reversed")
    _write(spark, f"{month}/month=03", "yellow_tripdata_2023-03.parquet", {}, extra="ehail_fee")
    _write(spark, f"{month}/month=04", "yellow_tripdata_2023-04.parquet", {}, drop="total_amount")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not a table\n")
    return folder


def test_footers_and_validation(spark, drifted):
    paths = listing.list_objects(spark, f"{drifted}/year=2023/month=*/", glob="*.parquet")
    foot = ft.read_footers(paths.select("path"))
    rows = {(r.source_file.rsplit("/", 1)[-1], r.column_name): (r.physical_type, r.logical_type) for r in foot.collect()}
    assert rows[("yellow_tripdata_2023-01.parquet", "VendorID")] == ("INT32", None)
    assert rows[("yellow_tripdata_2023-01.parquet", "passenger_count")] == ("INT64", None)
    assert rows[("yellow_tripdata_2023-02.parquet", "tpep_pickup_datetime")] == ("INT64", "TIMESTAMP(MICROS,false)")
    checks = {r.source_file.rsplit("/", 1)[-1]: r for r in
              ft.validate_footers(foot, trips.standard_physical_types()).collect()}
    assert checks["yellow_tripdata_2023-04.parquet"].missing_columns == ["total_amount"]
    assert not checks["yellow_tripdata_2023-04.parquet"].valid
    assert checks["yellow_tripdata_2023-03.parquet"].extra_columns == ["ehail_fee"]
    assert checks["yellow_tripdata_2023-02.parquet"].renamed_columns == ["Airport_fee"]
    assert set(checks["yellow_tripdata_2023-01.parquet"].retyped_columns) == {
        "VendorID", "PULocationID", "DOLocationID", "passenger_count", "RatecodeID"}
    drift = {(r.column_name, r.physical_type) for r in ft.drift_report(foot).collect()}
    assert ("vendorid", "INT32") in drift and ("vendorid", "INT64") in drift


def test_drifted_files_conform_to_standard_types(spark, drifted):
    paths = listing.list_objects(spark, f"{drifted}/year=2023/month=*/", glob="*.parquet")
    foot = ft.read_footers(paths.select("path"))
    valid = ft.validate_footers(foot, trips.standard_physical_types()).where("valid").select("source_file")
    groups = schema_groups(foot, valid, trips.STANDARD_SCHEMA)
    assert len(groups) == 2  # the INT32 month, and the three others sharing types despite order and case
    bronze = layers.bronze_from_files(spark, foot, valid, F.current_timestamp())
    assert dict(bronze.dtypes)["VendorID"] == "bigint" and dict(bronze.dtypes)["passenger_count"] == "double"
    assert dict(bronze.dtypes)["tpep_pickup_datetime"] == "timestamp_ntz"
    rows = bronze.collect()
    assert len(rows) == 6
    assert sorted({r.month for r in rows}) == [1, 2, 3]
    assert {r.passenger_count for r in rows} == {1.0, 3.0} and {r.airport_fee for r in rows} == {0.0}
    assert all(r.source_file.endswith(f"year=2023/month={r.month:02d}/yellow_tripdata_2023-{r.month:02d}.parquet")
               for r in rows)


def test_manifest_routes_and_empty_folders(spark, drifted):
    listed = listing.list_objects(spark, drifted, recursive=True)
    manifest = listing.source_manifest(listed)
    assert "notes.txt" not in {r.name for r in manifest.collect()}
    routes = {r.name: r for r in listing.landing_routes(manifest, trips.FILE_NAME_PATTERN).collect()}
    assert routes["yellow_tripdata_2023-02.parquet"].destination == "year=2023/month=02/yellow_tripdata_2023-02.parquet"
    empty = tempfile.mkdtemp(prefix="strata-empty-")
    with pytest.raises(ValueError):
        listing.source_manifest(listing.list_objects(spark, empty))
    with pytest.raises(ValueError):
        listing.landing_manifest(spark, empty, 2023)
    manifest = listing.landing_manifest(spark, drifted, 2023)
    assert sorted(r.month for r in manifest.collect()) == [1, 2, 3, 4]


def test_routes_of_odd_names(spark):
    names = ["yellow_tripdata_2023-13.parquet", "x_yellow_tripdata_2022-12_more.parquet", "misc.parquet",
             "Yellow_tripdata_2023-01.parquet", "yellow_tripdata_2023-1.parquet"]
    df = spark.createDataFrame([(f"/raw/{n}", n, 1, dt.datetime(2023, 1, 1)) for n in names],
                               "path string, name string, size_bytes bigint, modified_at timestamp")
    got = {r.name: (r.status, r.year, r.month) for r in listing.landing_routes(df, trips.FILE_NAME_PATTERN).collect()}
    assert got == {
        "yellow_tripdata_2023-13.parquet": ("routed", 2023, 13),
        "x_yellow_tripdata_2022-12_more.parquet": ("routed", 2022, 12),
        "misc.parquet": ("skipped", None, None),
        "Yellow_tripdata_2023-01.parquet": ("skipped", None, None),
        "yellow_tripdata_2023-1.parquet": ("skipped", None, None),
    }


def test_landing_copy_is_byte_identical(spark, drifted):
    listed = listing.list_objects(spark, f"{drifted}/year=2023/month=01/")
    routes = listing.landing_routes(listing.source_manifest(listed), trips.FILE_NAME_PATTERN)
    target = tempfile.mkdtemp(prefix="strata-landing-")
    ledger = listing.land_files(routes, target).collect()
    assert [r.status for r in ledger] == ["copied"]
    src = f"{drifted}/year=2023/month=01/yellow_tripdata_2023-01.parquet"
    with open(src, "rb") as a, open(f"{target}/{ledger[0].destination}", "rb") as b:
        assert a.read() == b.read()


def test_object_store_paths_use_the_scheme_of_the_file_reader():
    assert listing._as_uri("s3a://bucket/2023/a.parquet") == "s3://bucket/2023/a.parquet"
    assert listing._as_uri("file:///data/a.parquet") == listing._as_uri("/data/a.parquet") == "/data/a.parquet"
