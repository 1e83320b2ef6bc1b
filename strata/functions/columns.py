"""Built-in column expressions used by every layer.

Everything here is a plain ``pyspark.sql.Column`` built from JVM functions, so it stays inside
whole-stage codegen and is safe to use in filters that Catalyst pushes to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(text: str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, so comparisons with wall-clock columns need no zone and push down."""
    return F.lit(text).cast("timestamp_ntz")


def wall_clock_seconds(ts: ColumnOrName) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock time, fractions cut.

    A time without a zone counts as it stands in any session time zone, so a daylight-saving change
    does not shorten or lengthen a trip.
    """
    return F.unix_timestamp(_col(ts))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """(end - start) in minutes, each end cut to whole seconds first; may be negative or fractional."""
    return (wall_clock_seconds(end) - wall_clock_seconds(start)) / F.lit(60.0)


def month_start(d: ColumnOrName) -> Column:
    """Midnight of the first day of the month of a date, as a timestamp."""
    return F.date_trunc("month", _col(d).cast("date"))


def round_half_away(c: ColumnOrName, digits: int = 2) -> Column:
    """Round half away from zero on the decimal value, returned as double.

    Doubles are first taken to 10 decimals so that binary noise such as 1.00499999999 from a sum
    or mean rounds as the decimal number it stands for. Values a decimal cannot hold (NaN,
    infinities, above 1e28) fall back to the plain double rounding.
    """
    v = _col(c)
    as_decimal = F.round(v.try_cast("decimal(38,10)"), digits).cast("double")
    return F.coalesce(as_decimal, F.round(v, digits))


def is_true(c: ColumnOrName) -> Column:
    """TRUE only where the predicate is TRUE; NULL counts as not true."""
    return F.coalesce(_col(c), F.lit(False))


def not_true(c: ColumnOrName) -> Column:
    """TRUE where the predicate is FALSE or NULL: the rows a keep-if-TRUE filter removes."""
    return ~is_true(c)


def count_true(c: ColumnOrName) -> Column:
    """Aggregate: rows where the predicate is TRUE (0 on empty input, never NULL)."""
    return F.count(F.when(_col(c), F.lit(1)))


def percent(part: ColumnOrName, whole: ColumnOrName, digits: int = 2) -> Column:
    """100 * part / whole, rounded half away from zero; NULL when whole is 0 or NULL."""
    ratio = F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))
    return F.when(_col(whole) != 0, round_half_away(ratio, digits))
