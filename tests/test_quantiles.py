"""Exact and sketch quantiles against brute force on generated values (made up for the tests)."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from strata.operators.quantiles import approx_threshold, exact_quantiles_disc, exact_quantiles_linear


def _disc(values, p):
    xs = sorted(values)
    k = max(1, math.ceil(p * len(xs)))
    return xs[k - 1]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_discrete_matches_sorting(spark, seed):
    rng = random.Random(seed)
    # heavy repeats (a third of the rows share one value), ties, negatives, NULLs and NaN
    values = [rng.choice([5.0, 5.0, 5.0, rng.uniform(-50, 500), round(rng.uniform(0, 20), 1)]) for _ in range(3000)]
    rows = [(v,) for v in values] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "x double")
    probs = [0.0001, 0.25, 0.5, 0.9, 0.995, 1.0]
    got = {r.p: (r["values"], r.value, r.at_most) for r in exact_quantiles_disc(df, "x", probs).collect()}
    for p in probs:
        want = _disc(values, p)
        assert got[p][0] == len(values)
        assert got[p][1] == want
        assert got[p][2] == sum(1 for v in values if v <= want)


def test_exact_grouped_linear_matches_numpy(spark):
    rng = random.Random(7)
    rows = [(g, rng.gauss(10 * g, 3)) for g in range(4) for _ in range(200 + 50 * g)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {(r.g, r.p): r.value for r in exact_quantiles_linear(df, "x", [0.5, 0.75], keys=["g"]).collect()}
    for g in range(4):
        xs = np.array([x for gg, x in rows if gg == g])
        for p in (0.5, 0.75):
            assert got[(g, p)] == pytest.approx(float(np.quantile(xs, p)), rel=1e-12)


def test_sketch_threshold_rank_bound(spark):
    rng = random.Random(11)
    values = [round(rng.lognormvariate(3, 1), 2) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r = approx_threshold(df, "x", 0.995, 1000).first()
    n = len(values)
    rank = sum(1 for v in values if v <= r.threshold)
    assert math.floor(0.994 * n) <= rank <= math.ceil(0.996 * n)
    assert r["values"] == n


def test_exact_quantiles_without_groups_plan_no_cross_join(spark):
    df = spark.range(1000).selectExpr("cast(id as double) as x")
    found = exact_quantiles_disc(df, "x", [0.25, 0.995])
    plan = found._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert {r.p: r.value for r in found.collect()} == {0.25: 249.0, 0.995: 994.0}
