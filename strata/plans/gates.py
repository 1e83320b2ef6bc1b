"""Quality gates: declared expectations decide which months reach Gold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import month_start
from strata.plans import layers, trips
from strata.plans.layers import TRIP_LAYERS_SQL
from strata.plans.run import kept_run
from strata.sources.tables import TableStore

CHECKS_TABLE = "ops.quality_checks"


@dataclass(frozen=True)
class Expectation:
    """A test of rows and the percentage of a month's rows that may fail it.

    ``test`` is a condition over the standard trip columns; a row passes where it is TRUE. Without a
    test, the expectation is that no trip repeats: of equal rows, all but one fail.
    """

    name: str
    allowed_pct: float
    test: Column | None = None

    def failing(self, copies: Column) -> Column:
        """How many of ``copies`` equal rows fail."""
        if self.test is None:
            return copies - 1
        return F.when(F.coalesce(self.test, F.lit(False)), F.lit(0)).otherwise(copies)


def expectations() -> list[Expectation]:
    """What each published month has to meet."""
    return [Expectation("amount_known", 0.1, F.col("total_amount").isNotNull()),
            Expectation("passengers_known", 5.0, F.col("passenger_count").isNotNull()),
            Expectation("not_repeated", 1.0)]


def check_months(kept: DataFrame, expected: Sequence[Expectation]) -> DataFrame:
    """One row per pickup month and expectation, with the verdict on the month.

    Equal rows are first counted (within each task too), which answers the question about repeats and
    leaves one row per distinct trip for the other tests; then a month is a handful of sums.
    """
    copies = kept.groupBy(*trips.STANDARD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    sums = copies.groupBy(month_start("tpep_pickup_datetime").alias("pickup_month")).agg(
        F.sum("copies").alias("checked_rows"), *[F.sum(e.failing(F.col("copies"))).alias(f"failing_{i}")
                                                  for i, e in enumerate(expected)])
    share = [F.col(f"failing_{i}") * F.lit(100.0) / F.col("checked_rows") for i in range(len(expected))]
    passed = [s <= F.lit(float(e.allowed_pct)) for s, e in zip(share, expected)]
    checks = F.array(*[F.struct(F.lit(e.name).alias("expectation"), F.col(f"failing_{i}").alias("failing_rows"),
                                share[i].alias("failing_pct"), F.lit(float(e.allowed_pct)).alias("allowed_pct"),
                                passed[i].alias("passed")) for i, e in enumerate(expected)])
    return sums.select("pickup_month", "checked_rows", reduce(and_, passed, F.lit(True)).alias("published"), F.inline(checks)).select(
        "pickup_month", "expectation", "checked_rows", "failing_rows", "failing_pct", "allowed_pct", "passed", "published")


def publish_passing_months(store: TableStore, kept: DataFrame, expected: Sequence[Expectation], run_ts: Column) -> DataFrame:
    """Store the check results, and write the months that meet every expectation to Gold monthly.

    ``kept`` holds the cleaned trips with all standard columns. Other months keep the Gold row they
    had, or have none. Returns the stored results.
    """
    results = store.write(check_months(kept, expected), CHECKS_TABLE)
    good = sorted({r["pickup_month"] for r in results.where("published").select("pickup_month").collect()})  # a few months
    fresh = layers.gold_monthly(kept.where(month_start("pickup_date").isin(good)), run_ts)
    if store.exists(trips.GOLD_MONTHLY_TABLE):
        old = store.read(trips.GOLD_MONTHLY_TABLE)
        fresh = old.where(~F.col("pickup_month").isin(good)).unionByName(fresh.select(*old.columns))
    store.write(fresh, trips.GOLD_MONTHLY_TABLE)
    return results


def quality_gated_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each month of Silver and publish those that meet every expectation."""
    run = kept_run(spark, tables_dir, "gated_gold")
    return publish_passing_months(run.store, run.kept, expectations(), run.ts)


# Reference SQL (DuckDB): the three checks of each month.
QUALITY_GATED_PUBLISH_SQL = TRIP_LAYERS_SQL + f"""
, copies AS (SELECT pickup_month, {", ".join(trips.STANDARD_COLUMNS)}, count(*) AS n FROM kept GROUP BY ALL)
, months AS (SELECT pickup_month, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) FILTER (total_amount IS NULL) AS BIGINT) AS a,
                    CAST(sum(n) FILTER (passenger_count IS NULL) AS BIGINT) AS p, CAST(sum(n - 1) AS BIGINT) AS r
             FROM copies GROUP BY pickup_month)
, checks AS (SELECT pickup_month, 'amount_known' AS expectation, rows, coalesce(a, 0) AS failing, 0.1::DOUBLE AS allowed FROM months
             UNION ALL SELECT pickup_month, 'passengers_known', rows, coalesce(p, 0), 5 FROM months
             UNION ALL SELECT pickup_month, 'not_repeated', rows, r, 1 FROM months)
SELECT pickup_month, expectation, rows AS checked_rows, failing AS failing_rows, failing * 100.0::DOUBLE / rows AS failing_pct,
       allowed AS allowed_pct, failing * 100.0::DOUBLE / rows <= allowed AS passed,
       bool_and(failing * 100.0::DOUBLE / rows <= allowed) OVER (PARTITION BY pickup_month) AS published
FROM checks
"""
