"""Bucketed metrics: mean and count of a value per time or category bucket.

A bucket with no rows produces no output row. Means skip NULL values while row counts include
them, and means are rounded half away from zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import round_half_away


def bucket_metrics(df: DataFrame, buckets: Mapping[str, Column] | Sequence[str],
                   means: Mapping[str, str] | None = None, count_name: str | None = "rows",
                   sums: Mapping[str, str] | None = None, extra: Sequence[Column] = (),
                   digits: int = 2, where: Column | None = None) -> DataFrame:
    """Group by the bucket expressions and report rounded means, rounded sums and a row count.

    ``means`` and ``sums`` map output names to source columns. ``extra`` adds further aggregate
    columns as given. ``where`` filters rows first (pushed to the scan when it names bare columns).
    """
    if where is not None:
        df = df.where(where)
    if isinstance(buckets, Mapping):
        keys = [expr.alias(name) for name, expr in buckets.items()]
    else:
        keys = [F.col(b) for b in buckets]
    aggs: list[Column] = []
    for name, src in (means or {}).items():
        aggs.append(round_half_away(F.avg(src), digits).alias(name))
    for name, src in (sums or {}).items():
        aggs.append(round_half_away(F.sum(src), digits).alias(name))
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    aggs.extend(extra)
    return df.groupBy(*keys).agg(*aggs)


def extremes_with_keys(df: DataFrame, value: str, key: str, low_name: str, low_key: str,
                       high_name: str, high_key: str) -> DataFrame:
    """One row: the smallest and largest value with the smallest key holding each.

    ``min_by`` over a (value, key) struct keeps it to a single aggregate pass; an empty input gives
    one row of NULLs.
    """
    lo = F.min(F.struct(F.col(value).alias("v"), F.col(key).alias("k")))
    hi = F.min(F.struct((-F.col(value)).alias("v"), F.col(key).alias("k")))
    nonnull = df.where(F.col(value).isNotNull())
    return nonnull.agg(lo.alias("lo"), hi.alias("hi")).select(
        F.col("lo.v").alias(low_name), F.col("lo.k").alias(low_key),
        (-F.col("hi.v")).alias(high_name), F.col("hi.k").alias(high_key))


def long_series(tables: Sequence[tuple[DataFrame, str, Column, Column]]) -> DataFrame:
    """Stack several metric tables into one long (series, bucket, value) table.

    Each entry is (table, series name, bucket label expression, value expression).
    """
    parts = [t.select(F.lit(name).alias("series"), label.cast("string").alias("bucket"),
                      value.cast("double").alias("value"))
             for t, name, label, value in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
