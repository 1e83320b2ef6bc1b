"""Quantiles: sketch-based for every load, exact for reproducible thresholds.

Spark's exact ``percentile``/``percentile_disc`` keep every value of a group in one buffer, which
does not survive a global quantile over billions of rows. The exact operator here is instead a
distributed selection:

1. count each distinct value (partial aggregation absorbs hot values);
2. split the distinct values into ``buckets`` ranges with a sketch over them;
3. total each range, and turn the totals into running offsets (a table of ``buckets`` rows per
   group);
4. keep a running count inside each range with a window partitioned by range, so no task sorts
   more than one range;
5. pick, for every wanted rank, the value whose running count first reaches it.

Everything stays lazy; the only joins are against tables of at most groups x buckets rows, which
adaptive execution broadcasts once their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import join_small

DEFAULT_ACCURACY = 1000


def clean_double(c: Column | str) -> Column:
    """The value as double with NaN turned into NULL, so sketches and exact ranks agree."""
    v = F.col(c) if isinstance(c, str) else c
    return F.nanvl(v.cast("double"), F.lit(None).cast("double"))


def approx_quantile(c: Column | str, p: float, accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Aggregate: a value whose rank is within n/accuracy of p*n (Greenwald-Khanna sketch)."""
    return F.percentile_approx(clean_double(c), F.lit(p), F.lit(accuracy))


def approx_quantiles(c: Column | str, probs: Sequence[float], accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Aggregate: an array of sketch quantiles, one per probability."""
    return F.percentile_approx(clean_double(c), F.array(*[F.lit(float(p)) for p in probs]),
                               F.lit(accuracy))


def approx_threshold(df: DataFrame, value: str, p: float,
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row: values (non-NULL count) and threshold (sketch p-quantile, NULL on no value)."""
    v = clean_double(value)
    return df.agg(F.count(v).alias("values"), approx_quantile(value, p, accuracy).alias("threshold"))


def value_counts(df: DataFrame, value: str, keys: Sequence[str] = (), checkpoint: bool = True) -> DataFrame:
    """Rows per distinct (group, value), NULL and NaN dropped: columns keys..., v, cnt.

    A partial aggregate, so a value held by a third of all rows is one entry per task. With
    ``checkpoint`` the (much smaller) result is written once to the checkpoint folder, so the
    several passes of an exact quantile read it instead of rescanning the input.
    """
    v = clean_double(value)
    counts = (df.select(*keys, v.alias("v")).where(F.col("v").isNotNull())
              .groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("cnt")))
    return counts.checkpoint(eager=True) if checkpoint else counts


def value_at_ranks(counts: DataFrame, ranks: DataFrame, keys: Sequence[str] = (),
                   buckets: int = 128) -> DataFrame:
    """Exact order statistics: for each row of ``ranks`` the ``rank``-th smallest value (1-based).

    ``counts`` is a :func:`value_counts` table; ``ranks`` holds the group columns, a ``rank``
    column and any other tag columns, which are carried through. Output adds ``v`` (the value)
    and ``at_most`` (values at most it). Ranks outside 1..n find no value and are dropped.
    """
    probs = [i / buckets for i in range(1, buckets)]
    spread = F.percentile_approx("v", F.array(*[F.lit(p) for p in probs]), F.lit(buckets * 20)).alias("bounds")
    bounded = (join_small(counts, counts.groupBy(*keys).agg(spread), list(keys), size_hint=counts.select(*keys).distinct()) if keys
               else counts.withColumn("bounds", counts.agg(spread).scalar()))
    bucketed = (bounded.withColumn("bucket", F.size(F.filter("bounds", lambda b: b < F.col("v"))))
                .drop("bounds"))
    totals = bucketed.groupBy(*keys, "bucket").agg(F.sum("cnt").alias("bucket_rows"))
    offsets = totals.withColumn(
        "before", F.coalesce(F.sum("bucket_rows").over(
            Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
    # each wanted rank finds its range among the small table of range totals
    if keys:
        placed = ranks.join(offsets, on=keys)
    else:
        ranges = offsets.agg(F.collect_list(F.struct("bucket", "bucket_rows", "before"))).scalar()
        placed = ranks.withColumn("ranges", ranges).select("*", F.inline("ranges")).drop("ranges")
    wanted = (placed.where((F.col("rank") > F.col("before")) & (F.col("rank") <= F.col("before") + F.col("bucket_rows")))
              .drop("bucket_rows"))
    running = bucketed.withColumn(
        "upto", F.sum("cnt").over(Window.partitionBy(*keys, "bucket").orderBy("v")
                                  .rowsBetween(Window.unboundedPreceding, 0)))
    found = (running.join(wanted, on=[*keys, "bucket"])
             .where((F.col("before") + F.col("upto") >= F.col("rank"))
                    & (F.col("before") + F.col("upto") - F.col("cnt") < F.col("rank")))
             .withColumn("at_most", F.col("before") + F.col("upto"))
             .drop("bucket", "before", "upto", "cnt"))
    return found


def _sizes_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    if keys:
        return counts.groupBy(*keys).agg(F.sum("cnt").cast("long").alias("values"))
    return counts.agg(F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("values"))


def _with_probs(sizes: DataFrame, probs: Sequence[float]) -> DataFrame:
    """One row per group and probability (explode of a literal array, no join)."""
    return sizes.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))


def exact_quantiles_disc(df: DataFrame, value: str, probs: Sequence[float], keys: Sequence[str] = (),
                         sizes: DataFrame | None = None) -> DataFrame:
    """Discrete quantiles: the smallest value t with at least ceil(p*n) values at most t.

    One row per group and probability: keys..., p, values (n), value (NULL when n is 0), and
    at_most, the number of values at most ``value``.
    """
    counts = value_counts(df, value, keys)
    sizes = sizes if sizes is not None else _sizes_from_counts(counts, keys)
    wanted = _with_probs(sizes, probs)
    wanted = wanted.withColumn("rank", F.greatest(F.ceil(F.col("p") * F.col("values")), F.lit(1)).cast("long"))
    found = value_at_ranks(counts, wanted.select(*keys, "p", "rank"), keys).withColumnRenamed("v", "value")
    return (wanted.join(found, on=[*keys, "p", "rank"], how="left")
            .select(*keys, "p", "values", F.when(F.col("values") > 0, F.col("value")).alias("value"),
                    F.coalesce("at_most", F.lit(0)).alias("at_most")))


def exact_quantiles_linear(df: DataFrame, value: str, probs: Sequence[float],
                           keys: Sequence[str] = (), sizes: DataFrame | None = None) -> DataFrame:
    """Quantiles with linear interpolation between closest ranks: position (n-1)p from 0.

    One row per group and probability: keys..., p, values, value (NULL when n is 0).
    """
    counts = value_counts(df, value, keys)
    sizes = sizes if sizes is not None else _sizes_from_counts(counts, keys)
    pos = (F.col("values") - 1) * F.col("p")
    wanted = (_with_probs(sizes, probs)
              .withColumn("lo", (F.floor(pos) + 1).cast("long"))
              .withColumn("hi", (F.ceil(pos) + 1).cast("long"))
              .withColumn("frac", pos - F.floor(pos)))
    ranks = (wanted.select(*keys, "p", F.col("lo").alias("rank"))
             .unionByName(wanted.select(*keys, "p", F.col("hi").alias("rank"))).distinct())
    found = value_at_ranks(counts, ranks, keys).drop("at_most")
    lo = found.select(*keys, "p", F.col("rank").alias("lo"), F.col("v").alias("x_lo"))
    hi = found.select(*keys, "p", F.col("rank").alias("hi"), F.col("v").alias("x_hi"))
    out = (wanted.join(lo, on=[*keys, "p", "lo"], how="left").join(hi, on=[*keys, "p", "hi"], how="left")
           .withColumn("value", F.when(F.col("values") > 0,
                                       F.col("x_lo") + (F.col("x_hi") - F.col("x_lo")) * F.col("frac"))))
    return out.select(*keys, "p", "values", "value")


def many_group_quantiles(df: DataFrame, keys: Sequence[str], wanted: dict[str, tuple[str, float]],
                         count_name: str = "rows") -> DataFrame:
    """Exact interpolated quantiles for very many groups, most of them small and a few huge.

    ``wanted`` names each output column and says which value and probability it stands for. One row
    per group: keys..., ``count_name`` (all rows), then the quantiles, each over the non-NULL values at
    position (n-1)p from 0, and NULL without any.

    Equal values of a group are first counted, within each task too, so a group's rows never meet
    in one place: what is sorted by value are a group's distinct values. One more shuffle, by group,
    serves the running counts and the final pick.
    """
    names = sorted({value for value, _ in wanted.values()})
    stacked = df.select(*keys, F.inline(F.array(*[F.struct(F.lit(i).alias("which"), F.col(n).cast("double").alias("v"))
                                                  for i, n in enumerate(names)])))
    counts = stacked.groupBy(*keys, "which", "v").agg(F.count(F.lit(1)).alias("cnt")).repartition(*keys)
    group = Window.partitionBy(*keys, "which", F.col("v").isNull())
    running = (counts.withColumn("upto", F.sum("cnt").over(group.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("n", F.sum("cnt").over(group)))
    picks = {}
    for name, (value, p) in wanted.items():
        mine = (F.col("which") == names.index(value)) & F.col("v").isNotNull()
        place = (F.col("n") - 1) * F.lit(float(p))
        picks[name] = [F.min(F.when(mine & (F.col("upto") > rank), F.col("v"))).alias(f"{name}_{end}")
                       for end, rank in (("low", F.floor(place)), ("high", F.ceil(place)))]
        picks[name].append(F.max(F.when(mine, place - F.floor(place))).alias(f"{name}_part"))
    rows = F.sum(F.when(F.col("which") == 0, F.col("cnt"))).alias(count_name)
    found = running.groupBy(*keys).agg(rows, *[c for three in picks.values() for c in three])
    return found.select(*keys, count_name, *[
        F.when(F.col(f"{n}_part") == 0, F.col(f"{n}_low")).otherwise(
            F.col(f"{n}_low") + (F.col(f"{n}_high") - F.col(f"{n}_low")) * F.col(f"{n}_part")).alias(n) for n in wanted])
