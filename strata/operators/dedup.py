"""Repeated rows: reporting them per source and keeping one copy.

Rows have no key, so a "same row" test compares every listed column with NULL equal to NULL.
Both operators first deal the rows into tasks of even size that hold copies of a row together, and aggregate
there: memory does not follow the size of scan tasks, and of a row repeated millions of times each task sends
on one entry, so a hot duplicate never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.tables import spread


def _copies_together(df: DataFrame, same_columns: Sequence[str]) -> DataFrame:
    return spread(df.withColumn("__same", F.hash(*same_columns)), ["__same"]).drop("__same")


def drop_repeats(df: DataFrame, same_columns: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``same_columns``; other columns from any copy."""
    return _copies_together(df, same_columns).dropDuplicates(list(same_columns))


def repeat_report(df: DataFrame, same_columns: Sequence[str], source: str) -> DataFrame:
    """Per source: rows, distinct rows, extra copies, and distinct rows also found in another source.

    Plan: count copies per (row, source) with map-side combine; count the sources holding each
    distinct row with a window partitioned by the row's columns (NULL-safe); total per source.
    """
    cols = list(same_columns)
    per_source = _copies_together(df, cols).groupBy(*cols, source).agg(F.count(F.lit(1)).alias("copies"))
    sources_of_row = per_source.withColumn("sources", F.count(F.lit(1)).over(Window.partitionBy(*cols)))
    return (sources_of_row.groupBy(source)
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.count(F.when(F.col("sources") > 1, F.lit(1))).alias("shared_distinct_rows"))
            .select(source, "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
                    "shared_distinct_rows"))
