"""Operators against brute-force versions on small generated tables (made up for the tests)."""

from __future__ import annotations

import collections
import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators import dedup
from strata.operators.dedup import repeat_report
from strata.operators.ledger import ledger_status
from strata.operators.models import fit_linear_two, fixed_histogram, sigma_clip
from strata.operators.ranking import top_rows_per_group
from strata.operators.rules import KeepRule, rule_impact


def test_repeat_report_matches_counting(spark):
    rng = random.Random(3)
    base = [(rng.randint(0, 30), rng.choice([None, "a", "b"])) for _ in range(400)]
    rows = [(f"f{rng.randint(0, 3)}",) + t for t in base]
    df = spark.createDataFrame(rows, "src string, a int, b string")
    got = {r.src: (r.rows, r.distinct_rows, r.extra_copies, r.shared_distinct_rows)
           for r in repeat_report(df, ["a", "b"], "src").collect()}
    per = collections.defaultdict(collections.Counter)
    for s, a, b in rows:
        per[s][(a, b)] += 1
    for s, c in per.items():
        shared = sum(1 for k in c if any(k in per[o] for o in per if o != s))
        assert got[s] == (sum(c.values()), len(c), sum(c.values()) - len(c), shared)


def test_top_rows_per_group_with_hot_group(spark):
    rng = random.Random(5)
    rows = [("hot" if i % 3 else (None if i % 7 == 0 else f"g{i % 7}"), rng.uniform(-100, 0)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    got = collections.defaultdict(list)
    for r in top_rows_per_group(df, ["g"], [("v", True)], 3).collect():
        got[r.g].append((r["rank"], r.v))
    for g in {g for g, _ in rows}:
        want = sorted(v for gg, v in rows if gg == g)[:3]
        assert [v for _, v in sorted(got[g])] == want


def test_sigma_clip_matches_loop(spark):
    rng = random.Random(9)
    values = [rng.gauss(30, 5) for _ in range(2000)] + [500.0, 900.0, -300.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = sigma_clip(df, "x", 3.0)
    s = np.array(values)
    it = 0
    while True:
        it += 1
        m, sd = s.mean(), s.std()
        kept = s[(s >= m - 3 * sd) & (s <= m + 3 * sd)]
        if len(kept) == len(s):
            break
        s = kept
    assert got["iterations"] == it
    assert got["kept_values"] == len(s) and got["removed_values"] == len(values) - len(s)
    assert got["mean"] == pytest.approx(m, rel=1e-9)
    assert got["upper_bound"] == pytest.approx(m + 3 * sd, rel=1e-9)


def test_linear_fit_matches_lstsq(spark):
    rng = np.random.default_rng(4)
    x1 = rng.uniform(0, 20, 500)
    x2 = rng.uniform(1, 60, 500)
    y = 3 + 2.5 * x1 + 0.4 * x2 + rng.normal(0, 2, 500)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)], "x1 double, x2 double, y double")
    r = fit_linear_two(df, "y", "x1", "x2").first()
    coef, *_ = np.linalg.lstsq(np.column_stack([np.ones(500), x1, x2]), y, rcond=None)
    assert (r.intercept, r.coef_1, r.coef_2) == pytest.approx(tuple(coef), rel=1e-8)
    resid = y - np.column_stack([np.ones(500), x1, x2]) @ coef
    assert r.rmse == pytest.approx(float(np.sqrt(np.mean(resid ** 2))), rel=1e-8)
    assert r.r2 == pytest.approx(1 - float(np.sum(resid ** 2) / np.sum((y - y.mean()) ** 2)), rel=1e-8)


def test_histogram_includes_empty_buckets(spark):
    df = spark.createDataFrame([(0.5,), (2.0,), (2.5,), (200.0,), (None,)], "m double")
    got = [(r.lower, r.rows) for r in fixed_histogram(df, "m", [0, 1, 5, 180]).collect()]
    assert got == [(0, 1), (1, 2), (5, 0), (180, 1)]


def test_rule_impact_first_failures_sum_to_removed(spark):
    rows = [(1, None), (-1, 5), (2, -3), (3, 4), (None, None)]
    df = spark.createDataFrame(rows, "a int, b int")
    rules = [KeepRule("a_pos", F.col("a") > 0), KeepRule("b_pos", F.col("b") > 0)]
    got = {r.rule: (r.failing_rows, r.first_failing_rows) for r in rule_impact(df, rules).collect()}
    assert got == {"a_pos": (2, 2), "b_pos": (3, 2)}
    assert sum(v[1] for v in got.values()) == len(rows) - 1


def test_ledger_status_latest_line_and_ties(spark):
    t = dt.datetime(2023, 6, 1, 1, 0, tzinfo=dt.timezone.utc)
    rows = [(1, "f", "bronze", "started", None, t), (1, "f", "bronze", "succeeded", 10, t),
            (1, "f", "bronze", "succeeded", 10, t), (2, "g", "bronze", "started", None, t),
            (2, "g", "bronze", "failed", None, t + dt.timedelta(seconds=5))]
    df = spark.createDataFrame(rows, "run_id bigint, source_file string, stage string, status string, "
                                     "row_count bigint, logged_at timestamp")
    got = {r.source_file: (r.latest_status, r.runs, r.loaded_rows) for r in ledger_status(df).collect()}
    assert got == {"f": ("succeeded", 1, 10), "g": ("failed", 1, None)}


def test_repeats_are_first_aggregated_in_even_tasks(spark):
    rows = spark.range(0, 300, 1, 3).select((F.col("id") % 7).alias("trip"), F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("file"))
    once, report = dedup.drop_repeats(rows, ["trip"]), dedup.repeat_report(rows, ["trip"], "file")
    assert once.count() == 7 and sorted(map(tuple, report.collect())) == [("a", 150, 7, 143, 7), ("b", 150, 7, 143, 7)]
    for result in (once, report):
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        assert plan.rindex("Aggregate") < plan.index("RebalancePartitions")
