"""Parquet footers as a table: read them on executors, validate them, find type drift.

A footer table has one row per column of each file: source_file, column_index, column_name,
physical_type, logical_type. :func:`read_footers` builds it from a list of paths by opening only
the footer of each file inside ``mapInArrow`` tasks, so thousands of files are inspected in
parallel and the driver never touches them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.listing import _as_uri

FOOTER_SCHEMA = ("source_file string, column_index int, column_name string, "
                 "physical_type string, logical_type string")


def _logical_text(logical) -> str | None:
    """Footer annotation in the short form used by the footer table, e.g. TIMESTAMP(MICROS,false)."""
    if logical is None:
        return None
    info = logical.to_json() if hasattr(logical, "to_json") else str(logical)
    import json

    try:
        data = json.loads(info)
    except (TypeError, ValueError):
        return str(logical).upper() or None
    kind = str(data.get("Type", "")).upper()
    if kind in ("", "NONE"):
        return None
    if kind == "TIMESTAMP":
        unit = {"milliseconds": "MILLIS", "microseconds": "MICROS", "nanoseconds": "NANOS"}.get(
            data.get("timeUnit"), str(data.get("timeUnit", "")).upper())
        return f"TIMESTAMP({unit},{str(data.get('isAdjustedToUTC', False)).lower()})"
    if kind == "DECIMAL":
        return f"DECIMAL({data.get('precision')},{data.get('scale')})"
    if kind == "INT":
        return f"INT({data.get('bitWidth')},{str(data.get('isSigned', True)).lower()})"
    return kind


def _footer_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    for batch in batches:
        out = {"source_file": [], "column_index": [], "column_name": [], "physical_type": [], "logical_type": []}
        for path in batch.column("path").to_pylist():
            fs, inner = pafs.FileSystem.from_uri(_as_uri(path))
            with fs.open_input_file(inner) as handle:
                schema = pq.ParquetFile(handle).schema
            for i in range(len(schema)):
                column = schema.column(i)
                out["source_file"].append(path)
                out["column_index"].append(i)
                out["column_name"].append(column.name)
                out["physical_type"].append(column.physical_type)
                out["logical_type"].append(_logical_text(column.logical_type))
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("source_file", pa.string()), ("column_index", pa.int32()), ("column_name", pa.string()),
            ("physical_type", pa.string()), ("logical_type", pa.string())]))


def read_footers(paths: DataFrame, files_per_task: int = 64) -> DataFrame:
    """Footer table of the Parquet files in column ``path`` of ``paths``."""
    n = max(1, paths.count() // files_per_task)
    return paths.select("path").repartition(n, "path").mapInArrow(_footer_rows, FOOTER_SCHEMA)


def _standard_table(footers: DataFrame, standard: Mapping[str, str]) -> DataFrame:
    """The (fixed, small) standard column list as an inline literal table: std_name, std_key,
    std_physical."""
    rows = F.array(*[F.struct(F.lit(name).alias("std_name"), F.lit(name.lower()).alias("std_key"),
                              F.lit(phys).alias("std_physical")) for name, phys in standard.items()])
    return footers.sparkSession.range(1).select(F.inline(rows))


def validate_footers(footers: DataFrame, standard: Mapping[str, str]) -> DataFrame:
    """Check each file's footer against the standard columns (names compared ignoring case).

    ``standard`` maps each standard column name to its expected physical type. One row per file:
    source_file, missing_columns, extra_columns, retyped_columns, renamed_columns (sorted arrays,
    empty when none) and valid (no standard column missing). The standard list is a literal of
    a few dozen rows joined by broadcast; each file's lists are bounded by its column count.
    """
    std = _standard_table(footers, standard)
    names = [F.lit(n) for n in standard]
    matched = footers.withColumn("key", F.lower("column_name")).join(
        F.broadcast(std), F.col("key") == F.col("std_key"), "left")
    empty = F.array().cast("array<string>")
    per_file = matched.groupBy("source_file").agg(
        F.collect_set("std_name").alias("present"),
        F.collect_set(F.when(F.col("std_name").isNull(), F.col("column_name"))).alias("extra"),
        F.collect_set(F.when(F.col("std_name").isNotNull() & (F.col("physical_type") != F.col("std_physical")),
                             F.col("std_name"))).alias("retyped"),
        F.collect_set(F.when(F.col("std_name").isNotNull() & (F.col("column_name") != F.col("std_name")),
                             F.col("column_name"))).alias("renamed"),
    )
    missing = F.array_sort(F.array_except(F.array(*names), F.coalesce("present", empty)))
    return per_file.select(
        "source_file",
        missing.alias("missing_columns"),
        F.array_sort(F.coalesce("extra", empty)).alias("extra_columns"),
        F.array_sort(F.coalesce("retyped", empty)).alias("retyped_columns"),
        F.array_sort(F.coalesce("renamed", empty)).alias("renamed_columns"),
        (F.size(missing) == 0).alias("valid"),
    )


def drift_report(footers: DataFrame) -> DataFrame:
    """Columns stored with two or more physical types across files, one row per (name, type).

    Names compare ignoring case and are reported in lower case. Columns: column_name,
    physical_type, files, example_file (smallest path in byte order).
    """
    per_type = (footers.withColumn("column_name", F.lower("column_name"))
                .groupBy("column_name", "physical_type")
                .agg(F.countDistinct("source_file").alias("files"), F.min("source_file").alias("example_file")))
    types = per_type.groupBy("column_name").agg(F.count(F.lit(1)).alias("types"))
    return per_type.join(types.where(F.col("types") > 1), "column_name").drop("types")


def read_schema_of(columns: list[tuple[str, str, str | None]], standard: T.StructType) -> T.StructType:
    """Read schema for files sharing a footer: standard fields under their stored names and types.

    ``columns`` holds (stored name, physical, logical) of the standard columns of one schema
    group; other stored columns are left out so the scan never reads them.
    """
    from strata.functions.types import parquet_to_spark_type

    stored = {name.lower(): (name, phys, logical) for name, phys, logical in columns}
    fields = []
    for f in standard.fields:
        name, phys, logical = stored[f.name.lower()]
        fields.append(T.StructField(name, parquet_to_spark_type(phys, logical)))
    return T.StructType(fields)
