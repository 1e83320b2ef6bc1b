"""Data-quality profiles: one aggregate pass each, returned as small DataFrames.

Every function takes the columns to profile as arguments and builds a single ``agg`` (a partial
aggregate on each task, then one tiny final merge), so a profile costs one scan whatever the
number of columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import count_true, percent


def null_counts(df: DataFrame, columns: Mapping[str, str], total_name: str = "total_records") -> DataFrame:
    """One row: all rows as ``total_name``, then for each output name the NULL count of its column."""
    aggs = [F.count(F.lit(1)).alias(total_name)]
    aggs += [count_true(F.col(src).isNull()).alias(out) for out, src in columns.items()]
    return df.agg(*aggs)


def min_max(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: ``min_<c>`` and ``max_<c>`` for each column, NULLs ignored."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.agg(*aggs)


def predicate_counts(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """One row: for each output name, rows where the predicate is TRUE (NULL counts neither way)."""
    return df.agg(*[count_true(pred).alias(name) for name, pred in predicates.items()])


def retention(df: DataFrame, kept: Column, before_name: str = "bronze_records",
              after_name: str = "silver_records") -> DataFrame:
    """All rows, those where ``kept`` is TRUE and those removed, in counts and percent of all.

    One aggregate over one scan; percentages are NULL when there are no rows.
    """
    return (df.agg(F.count(F.lit(1)).alias(before_name), count_true(kept).alias(after_name))
            .withColumn("removed_records", F.col(before_name) - F.col(after_name))
            .withColumn("removed_pct", percent("removed_records", before_name))
            .withColumn("retained_pct", percent(after_name, before_name)))


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: rows, nulls, zeros, negatives, min, max and mean (as double).

    All columns are profiled in one aggregate pass, then the single result row is unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            count_true(F.col(c).isNull()).alias(f"n{i}"),
            count_true(v == 0).alias(f"z{i}"),
            count_true(v < 0).alias(f"g{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
            F.avg(v).alias(f"m{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("rows"), F.col(f"n{i}").alias("nulls"),
                 F.col(f"z{i}").alias("zeros"), F.col(f"g{i}").alias("negatives"),
                 F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"),
                 F.col(f"m{i}").alias("mean_value"))
        for i, c in enumerate(columns)
    ])
    return one.select(F.inline(rows))


def breakdown(df: DataFrame, keys: Mapping[str, str], total_label: str = "total",
              code_type: str = "bigint") -> DataFrame:
    """Row counts in total and per value of each key column (NULL is its own code).

    ``keys`` maps a breakdown label to a column. Uses one ``GROUPING SETS`` aggregate, so the
    input is scanned once and partially aggregated per task. Columns: breakdown, code, rows.
    """
    labels = list(keys)
    tagged = df.select(*[F.col(src).cast(code_type).alias(f"k{i}") for i, src in enumerate(keys.values())])
    key_cols = [f"k{i}" for i in range(len(labels))]
    sets = [[]] + [[k] for k in key_cols]
    agg = tagged.groupingSets(sets, *key_cols).agg(
        *[F.grouping(k).alias(f"g{i}") for i, k in enumerate(key_cols)], F.count(F.lit(1)).alias("rows"))
    # without any row the grand total is a row of its own
    none = df.limit(1).agg(F.count(F.lit(1)).alias("rows")).where("rows = 0").select(
        F.lit(total_label).alias("breakdown"), F.lit(None).cast(code_type).alias("code"), "rows")
    label = F.lit(total_label)
    code = F.lit(None).cast(code_type)
    for i, name in reversed(list(enumerate(labels))):
        label = F.when(F.col(f"g{i}") == 0, F.lit(name)).otherwise(label)
        code = F.when(F.col(f"g{i}") == 0, F.col(f"k{i}")).otherwise(code)
    return agg.select(label.alias("breakdown"), code.alias("code"), F.col("rows")).union(none)
