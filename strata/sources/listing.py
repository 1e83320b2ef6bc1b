"""Folder listings, the source manifest, landing routes, landing copies and the landing manifest.

A listing is a DataFrame with one row per stored object: ``path, name, size_bytes, modified_at``.
It comes either from a catalogued inventory table or from :func:`list_objects`, a
``binaryFile`` scan that reads only file metadata (the ``content`` column is never selected,
so no object body is read). Copies run on executors, one task per group of files.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LISTING_COLUMNS = ["path", "name", "size_bytes", "modified_at"]


def list_objects(spark: SparkSession, folder: str, glob: str | None = None, recursive: bool = False) -> DataFrame:
    """One row per file under ``folder`` (one level unless ``recursive``): path, name, size, time.

    Zero-length objects are not returned by Spark's binary file source.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    try:
        df = reader.load(folder)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], "path string, name string, size_bytes bigint, modified_at timestamp")
        raise
    return df.select(
        F.col("path"),
        F.element_at(F.split(F.col("path"), "/"), -1).alias("name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def parquet_objects(listing: DataFrame, suffix: str = ".parquet") -> DataFrame:
    """Objects whose name ends with ``suffix`` (case-sensitive), listing columns unchanged."""
    return listing.where(F.col("name").endswith(suffix)).select(*LISTING_COLUMNS)


def source_manifest(listing: DataFrame, suffix: str = ".parquet") -> DataFrame:
    """The Parquet objects of a raw folder listing; fails when there are none.

    The emptiness check is a ``limit(1)`` probe, so it stops at the first qualifying object.
    """
    manifest = parquet_objects(listing, suffix)
    if manifest.isEmpty():
        raise ValueError(f"no object ending {suffix!r} in the raw folder")
    return manifest


def landing_routes(manifest: DataFrame, pattern: str) -> DataFrame:
    """Where each object lands in a ``year=YYYY/month=MM/`` layout, or that it is skipped.

    ``pattern`` has two groups, year and month digits, matched at the first occurrence anywhere in
    the name. Columns: path, name, status ('routed' or 'skipped'), year, month, destination
    (relative to the landing root; NULL when skipped). The month keeps its written digits.
    """
    matched = F.col("name").rlike(pattern)
    year_text = F.regexp_extract("name", pattern, 1)
    month_text = F.regexp_extract("name", pattern, 2)
    return manifest.select(
        "path", "name",
        F.when(matched, F.lit("routed")).otherwise(F.lit("skipped")).alias("status"),
        F.when(matched, year_text.cast("int")).alias("year"),
        F.when(matched, month_text.cast("int")).alias("month"),
        F.when(matched, F.concat(F.lit("year="), year_text, F.lit("/month="), month_text, F.lit("/"),
                                 F.col("name"))).alias("destination"),
    )


def _copy_batches(landing_root: str, chunk: int) -> callable:
    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as pafs

        for batch in batches:
            paths = batch.column("path").to_pylist()
            dests = batch.column("destination").to_pylist()
            sizes = []
            for src, rel in zip(paths, dests):
                src_fs, src_path = pafs.FileSystem.from_uri(_as_uri(src))
                dst_uri = f"{landing_root.rstrip('/')}/{rel}"
                dst_fs, dst_path = pafs.FileSystem.from_uri(_as_uri(dst_uri))
                dst_fs.create_dir(os.path.dirname(dst_path), recursive=True)
                # write under a unique name, then move into place: a retried task never
                # leaves a half-written file at the destination
                tmp_path = f"{os.path.dirname(dst_path)}/.{os.path.basename(dst_path)}.{uuid.uuid4().hex}.tmp"
                with src_fs.open_input_stream(src_path) as fin, dst_fs.open_output_stream(tmp_path) as fout:
                    while True:
                        block = fin.read(chunk)
                        if not block:
                            break
                        fout.write(block)
                dst_fs.move(tmp_path, dst_path)
                sizes.append(dst_fs.get_file_info(dst_path).size)
            yield pa.RecordBatch.from_pydict(
                {"path": paths, "destination": dests, "size_bytes": pa.array(sizes, pa.int64())})
    return copy


def _as_uri(path: str) -> str:
    """A location pyarrow's file systems accept.

    Local ``file:`` URIs become absolute paths, and Spark's ``s3a:`` is what pyarrow calls ``s3:``.
    """
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    if path.startswith("s3a:"):
        return "s3:" + path[len("s3a:"):]
    return path


def land_files(routes: DataFrame, landing_root: str, files_per_task: int = 1,
               chunk_bytes: int = 8 << 20) -> DataFrame:
    """Copy every routed object byte for byte to ``landing_root/destination``; sources untouched.

    Returns a lazy ledger: path, destination, status ('copied' or 'skipped'), size_bytes of the
    landed copy (NULL when skipped). Copies stream in chunks, so file size is not bounded by
    memory, and spread over ``ceil(files / files_per_task)`` tasks. Evaluate the ledger once
    (write it) so that the copies are not repeated.
    """
    routed = routes.where(F.col("status") == "routed").select("path", "destination")
    n = max(1, routed.count() // max(1, files_per_task))
    copied = (routed.repartition(n, "path")
              .mapInArrow(_copy_batches(landing_root, chunk_bytes),
                          "path string, destination string, size_bytes bigint")
              .withColumn("status", F.lit("copied")))
    skipped = routes.where(F.col("status") != "routed").select(
        "path", F.lit(None).cast("string").alias("destination"), F.lit("skipped").alias("status"),
        F.lit(None).cast("bigint").alias("size_bytes"))
    return copied.select("path", "destination", "status", "size_bytes").unionByName(skipped)


def landing_manifest(spark: SparkSession, landing_root: str, year: int, suffix: str = ".parquet") -> DataFrame:
    """Landed files of ``year``: those directly inside a ``month=MM`` folder under ``year=<year>/``.

    Columns: destination (relative to the landing root), year, month. Fails when none is found.
    """
    listing = list_objects(spark, f"{landing_root.rstrip('/')}/year={year}/month=*/", glob=f"*{suffix}")
    rel = F.regexp_extract("path", rf"(year={year}/month=(\d\d)/[^/]+)$", 1)
    out = (listing.where(F.col("name").endswith(suffix) & (rel != ""))
           .select(rel.alias("destination"), F.lit(year).cast("int").alias("year"),
                   F.regexp_extract("path", rf"year={year}/month=(\d\d)/[^/]+$", 1).cast("int").alias("month")))
    if out.isEmpty():
        raise ValueError(f"no landed {suffix} file under year={year}/")
    return out
