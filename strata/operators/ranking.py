"""Top-k and heavy hitters over counted keys, and top rows per group.

Counting a key is a hash aggregate with map-side combine, so a key holding a third of all rows
costs one entry per task. Ranking then touches only the counted keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import round_half_away


def _key_counts(df: DataFrame, key: str, count_name: str) -> DataFrame:
    """Rows per key, NULL included: stored once, so that their total needs no second scan of ``df``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name)).checkpoint()


def top_keys(df: DataFrame, key: str, k: int, count_name: str = "trips", share_digits: int = 4) -> DataFrame:
    """The ``k`` keys with most rows (NULL keys excluded), ties by key ascending.

    Columns: rank, key, count, share_pct (of all rows of ``df``, NULL keys included).
    ``orderBy().limit()`` becomes a per-partition top-k followed by one small merge.
    """
    counted = _key_counts(df, key, count_name)
    total = counted.agg(F.sum(count_name)).scalar()
    top = counted.where(F.col(key).isNotNull()).orderBy(F.col(count_name).desc(), F.col(key).asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col(count_name).desc(), F.col(key).asc())).cast("int"))
    share = round_half_away(F.try_divide(F.col(count_name) * F.lit(100.0), total.cast("double")), share_digits)
    return ranked.select("rank", key, count_name, share.alias("share_pct"))


def heavy_hitters(df: DataFrame, key: str, min_share: float, count_name: str = "est_trips",
                  total_name: str = "n_trips") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their counts and the total.

    The per-key counts are exact partial aggregates, which is as cheap as a frequency sketch for
    keys of modest cardinality and never misses or invents a heavy key.
    """
    counted = _key_counts(df, key, count_name)
    total = counted.agg(F.sum(count_name)).scalar()
    return (counted.where(F.col(key).isNotNull() & (F.col(count_name) >= F.lit(min_share) * total))
            .select(key, count_name, total.alias(total_name)))


def top_rows_per_group(df: DataFrame, group: Sequence[str], order: Sequence[tuple[str, bool]], k: int,
                       rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` ((column, ascending) pairs), numbered 1..k.

    Spark limits each group to ``k`` rows per task before the shuffle (``WindowGroupLimit``), so even a
    group holding most of the data sends few rows to the final ranking.
    """
    cols = [F.col(c).asc_nulls_first() if a else F.col(c).desc_nulls_last() for c, a in order]
    w = Window.partitionBy(*group).orderBy(*cols)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
