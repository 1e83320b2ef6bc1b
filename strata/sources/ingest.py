"""Drift-tolerant Parquet ingestion: one scan per distinct footer schema, cast, union.

Files of one feed drift over time (a column stored as INT32 one month and INT64 the next, a
column renamed by case, an extra or a reordered column). A single combined read fails on such
drift, and one scan per file makes the plan grow with the file count. Instead the footer table
(read on executors) groups files by the schema of their standard columns; each group is read in
one scan with an explicit read schema of just the standard columns, then cast to the standard
types and stacked by name. The driver only receives the path list of each group.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.footers import read_schema_of


def schema_groups(footers: DataFrame, accepted: DataFrame, standard: T.StructType) -> list[tuple[list[str], T.StructType]]:
    """(paths, read schema) per distinct footer schema of the standard columns of accepted files.

    ``accepted`` holds the ``source_file`` values to read. Column order and name case do not split
    groups: the Parquet reader resolves columns by name, ignoring case.
    """
    std = [f.name.lower() for f in standard.fields]
    cols = (footers.join(accepted.select("source_file"), "source_file", "left_semi")
            .where(F.lower("column_name").isin(std))
            .select("source_file", F.struct(F.lower("column_name").alias("k"), "column_name", "physical_type",
                                            "logical_type").alias("c")))
    signature = (cols.groupBy("source_file")
                 .agg(F.array_sort(F.collect_list(F.struct(F.col("c.k"), F.col("c.physical_type"),
                                                           F.col("c.logical_type")))).alias("sig"),
                      F.collect_list("c").alias("columns")))
    groups = signature.groupBy("sig").agg(F.collect_list("source_file").alias("paths"),
                                          F.first("columns").alias("columns")).collect()
    out = []
    for g in groups:
        columns = [(c["column_name"], c["physical_type"], c["logical_type"]) for c in g["columns"]]
        out.append((sorted(g["paths"]), read_schema_of(columns, standard)))
    return out


def conform(df: DataFrame, standard: T.StructType) -> list[Column]:
    """Standard columns, resolved ignoring case and cast to the standard types."""
    by_key = {c.lower(): c for c in df.columns}
    return [F.col(f"`{by_key[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in standard.fields]


def scan_files(spark: SparkSession, groups: list[tuple[list[str], T.StructType]], standard: T.StructType,
               lineage: str = "source_file") -> DataFrame:
    """Read every group with its own schema, conform, add the file path, and stack by name."""
    parts = []
    for paths, schema in groups:
        df = spark.read.schema(schema).parquet(*paths)
        parts.append(df.select(*conform(df, standard), F.col("_metadata.file_path").alias(lineage)))
    if not parts:
        raise ValueError("no file to ingest")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def path_partitions(path: Column, names: Mapping[str, str] = None) -> dict[str, Column]:
    """Hive-style ``key=value`` digits from a path as int columns (NULL when absent)."""
    names = names or {"year": r"year=(\d{4})/", "month": r"month=(\d{2})/"}
    return {k: F.regexp_extract(path, rx, 1).try_cast("int") for k, rx in names.items()}
