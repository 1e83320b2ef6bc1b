"""Joins against small lookup tables, broadcast only after their size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side with at most this many rows is shipped to every task instead of shuffling the big side.
DEFAULT_BROADCAST_ROWS = 200_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS, size_hint: DataFrame | None = None) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it has at most ``max_rows``.

    The count runs over the small side only (a lookup table such as a file plan), or over
    ``size_hint``, a cheaper table known to have at least as many rows. Above the bound the join
    is left to the planner (a shuffle join, which adaptive execution can still turn into a
    broadcast when the runtime size allows).
    """
    rows = (size_hint if size_hint is not None else small).count()
    side = F.broadcast(small) if rows <= max_rows else small
    return big.join(side, on=on, how=how)
