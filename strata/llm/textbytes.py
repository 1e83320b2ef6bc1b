"""Whole columns of text as byte arrays: slices of bounded size, words and their 64-bit hashes.

The Arrow buffer of a text column holds all its texts end to end, so numpy works on thousands of
documents at once without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

BLANK = np.zeros(256, bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_INVERSES = tuple(np.uint64(pow(int(b), -1, 1 << 64)) for b in _BASES)
_powers: list[np.ndarray] = [np.ones(1, np.uint64) for _ in range(4)]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES, rows: int = 1 << 30) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches into runs of at most ``rows`` rows, with about ``limit`` bytes of text each.

    Yields the rows, their texts as one byte array, and the offset of each text in it (one more
    than rows). A null text counts as empty. A single longer text forms a run of its own.
    """
    for batch in batches:
        text = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        if not len(text):
            continue
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2], np.uint8) if text.buffers()[2] else np.zeros(0, np.uint8)
        first = 0
        while first < len(text):
            last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
            last = min(max(last, first + 1), first + rows, len(text))
            ends = offsets[first:last + 1]
            yield batch.slice(first, last - first), data[ends[0]:ends[-1]], ends - ends[0]
            first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def powers(n: int, which: int) -> np.ndarray:
    """At least the first ``n`` powers of a hash base (0, 1) or of its inverse (2, 3), modulo 2**64."""
    if len(_powers[which]) < n:
        base = (_BASES + _INVERSES)[which]
        steps = np.full(max(n, SLICE_BYTES + 1), base)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return _powers[which]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span ``data[starts:ends]``: equal spans get equal hashes."""
    out = (ends - starts).astype(np.uint64)
    for which in (0, 1):
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data), which)[:len(data)], out=sums[1:])
        out = mix(out + (sums[ends] - sums[starts]) * powers(len(data) + 1, which + 2)[starts])
    return out


def word_spans(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts: start and end of each, and how many each text has.

    ``gap`` marks the bytes that part words. Words never cross from one text to the next.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~gap[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    closes = np.zeros(len(data) + 1, bool)
    closes[1:] = inside[:-1] & (~inside[1:] | begins[1:])
    ends = np.flatnonzero(closes)
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def ragged(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of the given lengths laid end to end: each item's row, and its place in that row."""
    rows = np.repeat(np.arange(len(lengths)), lengths)
    begins = np.cumsum(lengths) - lengths
    return rows, np.arange(len(rows)) - begins[rows]


def binary_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Rows of ``lengths`` items of ``values``, laid end to end, as a binary column of their bytes."""
    width = values.dtype.itemsize
    ends = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths * width, out=ends[1:])
    return pa.Array.from_buffers(pa.large_binary(), len(lengths),
                                 [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())
