"""Statistical operators: least-squares fits, sigma clipping, histograms, imputation.

Fits are computed from stable central moments (``covar_pop``/``var_pop``) in one aggregate pass,
so they scale like a global ``agg``; the model is a one-row DataFrame that other plans use
through a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import round_half_away


def fit_linear_two(df: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """Ordinary least squares y = b0 + b1*x1 + b2*x2 over the rows of ``df``.

    One row: intercept, coef_1, coef_2, rows, r2, rmse (NULL coefficients when the inputs are
    collinear or fewer than three rows).
    """
    m = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(y).alias("my"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
        F.var_pop(x1).alias("v11"), F.var_pop(x2).alias("v22"), F.var_pop(y).alias("vyy"),
        F.covar_pop(x1, x2).alias("c12"), F.covar_pop(x1, y).alias("c1y"), F.covar_pop(x2, y).alias("c2y"),
    )
    det = F.col("v11") * F.col("v22") - F.col("c12") * F.col("c12")
    ok = (F.col("rows") >= 3) & (F.abs(det) > F.lit(1e-12) * F.col("v11") * F.col("v22"))
    b1 = F.when(ok, (F.col("v22") * F.col("c1y") - F.col("c12") * F.col("c2y")) / det)
    b2 = F.when(ok, (F.col("v11") * F.col("c2y") - F.col("c12") * F.col("c1y")) / det)
    fit = m.withColumn("coef_1", b1).withColumn("coef_2", b2)
    explained = F.col("coef_1") * F.col("c1y") + F.col("coef_2") * F.col("c2y")
    return fit.select(
        (F.col("my") - F.col("coef_1") * F.col("m1") - F.col("coef_2") * F.col("m2")).alias("intercept"),
        "coef_1", "coef_2", "rows",
        F.when(F.col("vyy") > 0, explained / F.col("vyy")).alias("r2"),
        F.sqrt(F.greatest(F.col("vyy") - explained, F.lit(0.0))).alias("rmse"),
    )


def residual_outliers(df: DataFrame, model: DataFrame, y: str, x1: str, x2: str, k: float) -> DataFrame:
    """Rows whose |y - prediction| exceeds ``k`` times the model's rmse, with prediction and residual.

    The one-row model enters as a single scalar subquery of a struct, not as a join.
    """
    mdl = model.select(F.struct("intercept", "coef_1", "coef_2", "rmse")).scalar()
    pred = mdl.getField("intercept") + mdl.getField("coef_1") * F.col(x1) + mdl.getField("coef_2") * F.col(x2)
    return (df.withColumn("predicted_amount", pred)
            .withColumn("residual", F.col(y) - F.col("predicted_amount"))
            .where(F.abs(F.col("residual")) > F.lit(k) * mdl.getField("rmse")))


def sigma_clip(values: DataFrame, value: str, sigmas: float = 3.0) -> dict:
    """Repeated k-sigma clipping of a value column until no value is removed.

    The distinct values and their counts are written once to a checkpoint (a table in the
    cluster's checkpoint folder) and every pass aggregates that table, so each iteration costs a
    scan of the distinct values rather than of the data. Sets shrink monotonically, so the set at
    every pass is the values within the latest bounds.
    Returns iterations, lower_bound, upper_bound, mean, kept_values, removed_values.
    """
    v = F.col(value).cast("double")
    counts = (values.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
              .groupBy("v").agg(F.count(F.lit(1)).alias("c")).checkpoint(eager=True))
    start = counts.agg(F.sum("c").alias("n")).first()["n"] or 0
    if start == 0:
        return dict(iterations=0, lower_bound=None, upper_bound=None, mean=None, kept_values=0,
                    removed_values=0)
    lo, hi = float("-inf"), float("inf")
    size, iterations = start, 0
    while True:
        iterations += 1
        cur = counts.where((F.col("v") >= lo) & (F.col("v") <= hi))
        first = cur.agg((F.sum(F.col("v") * F.col("c")) / F.sum("c")).alias("m")).first()
        mean = first["m"]
        second = cur.agg((F.sum(F.col("c") * (F.col("v") - F.lit(mean)) ** 2) / F.sum("c")).alias("var")).first()
        std = max(second["var"], 0.0) ** 0.5
        new_lo, new_hi = mean - sigmas * std, mean + sigmas * std
        kept = counts.where((F.col("v") >= new_lo) & (F.col("v") <= new_hi)
                            & (F.col("v") >= lo) & (F.col("v") <= hi)).agg(F.sum("c").alias("k")).first()["k"] or 0
        if kept == size:
            return dict(iterations=iterations, lower_bound=new_lo, upper_bound=new_hi, mean=mean,
                        kept_values=size, removed_values=start - size)
        lo, hi = max(lo, new_lo), min(hi, new_hi)
        size = kept


def fixed_histogram(df: DataFrame, value: str, edges: Sequence[float], lower_name: str = "lower",
                    count_name: str = "rows", share_digits: int = 2) -> DataFrame:
    """Counts per [edge_i, edge_i+1) bucket (last bucket open-ended), empty buckets included.

    Rows below the first edge or NULL are counted in no bucket. One aggregate pass of counters.
    """
    aggs = []
    for i, lo in enumerate(edges):
        cond = F.col(value) >= F.lit(lo)
        if i + 1 < len(edges):
            cond = cond & (F.col(value) < F.lit(edges[i + 1]))
        aggs.append(F.count(F.when(cond, F.lit(1))).alias(f"b{i}"))
    one = df.agg(F.count(F.lit(1)).alias("__n"), *aggs)
    rows = F.array(*[F.struct(F.lit(lo).alias("lo"), F.col(f"b{i}").alias("cnt")) for i, lo in enumerate(edges)])
    share = F.when(F.col("__n") > 0, round_half_away(F.col("cnt") * F.lit(100.0) / F.col("__n"), share_digits))
    return one.select("__n", F.inline(rows)).select(
        F.col("lo").cast("int").alias(lower_name), F.col("cnt").alias(count_name), share.alias("share_pct"))


def smoothed_mode(counts: DataFrame, keys: Sequence[str], value: str, weight: float = 50.0) -> DataFrame:
    """Likeliest value of each group of ``keys``, most general key first, from a table of counts.

    ``counts`` has the keys, ``value`` and ``support``; rows with a NULL value only name a group. A group's
    share of a value is its own count plus ``weight`` times the share in the group one key
    shorter, over its rows plus ``weight``. So sparse groups lean on the wider ones, at every size
    and without a threshold. Ties go to the smallest value. Columns: the keys and ``value``.
    """
    values = counts.where(F.col(value).isNotNull()).agg(F.array_sort(F.collect_set(value))).scalar()
    cells = (counts.select(*keys).distinct().withColumn(value, F.explode(values))
             .join(counts.select(*[F.col(k).alias(f"own_{k}") for k in keys], F.col(value).alias("own_value"), "support"),
                   reduce(and_, (F.col(k).eqNullSafe(F.col(f"own_{k}")) for k in keys)) & (F.col(value) == F.col("own_value")), "left")
             .select(*keys, value, F.coalesce("support", F.lit(0)).alias("support")))
    for level in range(len(keys) + 1):
        group = Window.partitionBy(*(keys[:level] or [F.lit(0)]))
        own, rows = F.sum("support").over(Window.partitionBy(*keys[:level], value)), F.sum("support").over(group)
        cells = cells.withColumn("share", F.try_divide(own, rows) if level == 0 else (own + weight * F.col("share")) / (rows + weight))
    return cells.groupBy(*keys).agg(F.max_by(value, F.struct("share", -F.col(value))).alias(value))
