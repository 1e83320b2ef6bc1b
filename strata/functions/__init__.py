"""Column expressions shared across layers."""

from strata.functions.columns import (
    count_true,
    is_true,
    month_start,
    not_true,
    percent,
    round_half_away,
    wall_clock_seconds,
    minutes_between,
    ntz_literal,
)

__all__ = [
    "count_true",
    "is_true",
    "minutes_between",
    "month_start",
    "not_true",
    "ntz_literal",
    "percent",
    "round_half_away",
    "wall_clock_seconds",
]
