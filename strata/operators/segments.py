"""Cutting count series into periods of constant level, at the lowest total cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Series worked on at once; memory is this many rows times the series' length, squared only in time.
SERIES_PER_STEP = 512


def cut_series(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Optimal cuts of many series of equal length (one per row) into periods.

    A period of L days with S events costs 3 ln(days) - 2 S ln(S / L). Returns the row and the first
    day of every period. The best cut of the first t days ends with some period that starts at s, after
    the best cut of the first s days; every s is tried, for all series together.
    """
    series, days = counts.shape
    sums = np.zeros((series, days + 1))
    np.cumsum(counts, axis=1, out=sums[:, 1:])
    best = np.zeros((series, days + 1))
    start = np.zeros((series, days + 1), np.int64)
    for t in range(1, days + 1):
        events = sums[:, t:t + 1] - sums[:, :t]
        rate = np.maximum(events, 1) / (t - np.arange(t))
        cost = best[:, :t] + 3 * np.log(days) - 2 * events * np.log(rate)
        start[:, t] = cost.argmin(axis=1)
        best[:, t] = cost[np.arange(series), start[:, t]]
    firsts = np.zeros((series, days), bool)
    at = np.full(series, days)
    while at.any():
        at = start[np.arange(series), at]  # a finished series stays at its first day
        firsts[np.arange(series), at] = True
    return np.nonzero(firsts)


def level_periods(series: DataFrame, key: str, counts: str = "counts") -> DataFrame:
    """Periods of constant level of each series: key, first, length, events.

    ``counts`` is an array column of the same length in all rows; ``first`` is a position from 0. Each
    series is cut by itself, so the work spreads over as many tasks as there are partitions.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SERIES_PER_STEP):
                part = batch.slice(at, SERIES_PER_STEP)
                values = part.column(counts).flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
                row, first = cut_series(values.astype(np.float64))
                ends = np.append(first[1:], 0)
                ends[ends == 0] = values.shape[1]  # the next series begins, or there is none
                sums = np.zeros((len(part), values.shape[1] + 1), np.int64)
                np.cumsum(values, axis=1, out=sums[:, 1:])
                yield pa.RecordBatch.from_arrays(
                    [part.column(key).take(pa.array(row)), pa.array(first, pa.int32()), pa.array(ends - first, pa.int32()),
                     pa.array(sums[row, ends] - sums[row, first], pa.int64())], [key, "first", "length", "events"])

    kind = series.schema[key].dataType.simpleString()
    return series.select(key, counts).mapInArrow(cut, f"`{key}` {kind}, first int, length int, events bigint")
