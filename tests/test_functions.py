"""Column helpers against Python's decimal arithmetic on generated values (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from strata.functions.columns import minutes_between, percent, round_half_away


def test_round_half_away_matches_decimal_rounding(spark):
    rng = random.Random(21)
    # three-decimal values, half of them exactly on a rounding midpoint, both signs
    values = [rng.randint(-200000, 200000) / 1000 for _ in range(2000)] + [
        (rng.randint(-20000, 20000) * 10 + 5) / 1000 for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    want = [float(Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for v in values]
    assert got == want


def test_percent_is_null_on_empty_whole(spark):
    df = spark.createDataFrame([(1, 0), (1, 3), (2, None)], "part int, whole int")
    assert [r[0] for r in df.select(percent("part", "whole")).collect()] == [None, 33.33, None]


def test_minutes_between_over_day_and_year_ends(spark):
    rows = [(dt.datetime(2022, 12, 31, 23, 59, 30), dt.datetime(2023, 1, 1, 0, 0, 30)),
            (dt.datetime(2023, 2, 28, 23, 0), dt.datetime(2023, 3, 1, 1, 0)),
            (dt.datetime(2023, 1, 1, 10, 0), dt.datetime(2023, 1, 1, 9, 0))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(minutes_between("a", "b")).collect()] == [1.0, 120.0, -60.0]
    assert df.select(F.count(F.lit(1))).first()[0] == 3
