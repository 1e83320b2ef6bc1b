"""Periodic runs of words, found with string synchronising sets, and texts with their repeats collapsed.

A run is a stretch of words that repeats with smallest period ``q``: words ``q`` apart are equal, it is at
least ``MIN_LENGTH`` words and four periods long, and no neighbouring word extends it.

For each scale ``t`` = 8, 16, 32, ... a hash picks positions by the ``2t`` words from there on alone, so equal
surroundings are picked alike, and at least one of any ``t`` positions is. A run with a period from ``t`` to
``2t - 1`` therefore holds picked positions one period apart whose next ``2t`` words are equal; each such
neighbour pair proposes its distance as a period. Regions with a period below 8 would fill the sets with
positions. They are detected apart, by comparing the text with itself a few words on, left out of the sets,
and supply the runs of small period.

Texts of all lengths are worked on together: one array holds the words of about 2 MB of text, longest texts
first, so that each scale looks only at texts with room for its runs. Memory follows that, or the one text
that is longer. Time is close to proportional to the words, however repetitive they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.textbytes import mix, slices, span_hashes, word_spans

MIN_LENGTH = 6
REPEATS = 4
# Periods below this are found by direct comparison, others by synchronising sets.
FIRST_SCALE = 8
# Comparisons held at once while runs are extended to their ends.
COMPARED = 1 << 20

_NEVER = np.uint64((1 << 64) - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)

RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
RUN_SCHEMA = T.ArrayType(T.StructType([T.StructField(f.name, T.LongType()) for f in RUN_TYPE.value_type]))


def _regions(symbols: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every region in which symbols ``period`` apart are equal."""
    equal = np.zeros(max(len(symbols) - period, 0) + 2, np.int8)
    equal[1:-1] = symbols[:-period] == symbols[period:]
    edges = np.flatnonzero(np.diff(equal))
    return edges[::2], edges[1::2] + period


def _small_periods(symbols: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Runs with a period below ``FIRST_SCALE``, and all regions with such a period: start, end, period."""
    seen, runs, regions = {}, [], []
    for q in range(1, FIRST_SCALE):
        starts, ends = seen[q] = _regions(symbols, q)
        least = ends - starts >= max(MIN_LENGTH, REPEATS * q)
        for p in range(1, q):
            if q % p == 0 and len(seen[p][0]):  # inside a region of period p, the smallest period is not q
                at = np.maximum(np.searchsorted(seen[p][0], starts, "right") - 1, 0)
                least &= ~((seen[p][0][at] <= starts) & (seen[p][1][at] >= ends))
        runs.append(np.stack([starts[least], ends[least], np.full(least.sum(), q)], axis=1))
        wide = ends - starts >= max(FIRST_SCALE, 3 * q)
        regions.append(np.stack([starts[wide], ends[wide], np.full(wide.sum(), q)], axis=1))
    return runs, np.concatenate(regions)


def _window_minimum(values: np.ndarray, scale: int) -> np.ndarray:
    """The smallest of each ``scale + 1`` neighbouring values; ``scale`` is a power of two."""
    width = 1
    while width < scale:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:-1], values[1:])


def _synchronising(names: np.ndarray, scale: int, regions: np.ndarray) -> np.ndarray:
    """Picked positions: the smallest name among a position and the next ``scale`` is at either end.

    ``names`` stand for the ``scale`` symbols from each position on. Positions inside a region with a
    period of at most a third of the scale have no say.
    """
    hidden = regions[(regions[:, 2] <= scale // 3) & (regions[:, 1] - regions[:, 0] >= scale) & (regions[:, 0] < len(names))]
    inside = np.zeros(len(names) + 1, np.int64)
    np.add.at(inside, hidden[:, 0], 1)
    np.add.at(inside, np.minimum(hidden[:, 1] - scale + 1, len(names)), -1)
    ids = np.where(np.cumsum(inside[:-1]) > 0, _NEVER, names)
    least = _window_minimum(ids, scale)
    return np.flatnonzero((least != _NEVER) & ((least == ids[:len(least)]) | (least == ids[scale:])))


def _extend(symbols: np.ndarray, edge: np.ndarray, other: np.ndarray, step: int, room: int) -> np.ndarray:
    """How many symbols from ``edge`` on (in direction ``step``) equal those from ``other`` on, up to ``room``."""
    out = np.zeros(len(edge), np.int64)
    rows = max(COMPARED // room, 1)
    for at in range(0, len(edge), rows):
        a = edge[at:at + rows, None] + step * np.arange(room)
        b = other[at:at + rows, None] + step * np.arange(room)
        equal = np.zeros((a.shape[0], room + 1), bool)
        valid = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(symbols))
        last = len(symbols) - 1
        equal[:, :-1] = valid & (symbols[a.clip(0, last)] == symbols[b.clip(0, last)])
        out[at:at + rows] = equal.argmin(axis=1)
    return out


def _proposed(symbols: np.ndarray, contexts: np.ndarray, places: np.ndarray, scale: int) -> np.ndarray:
    """Runs with a period from ``scale`` on, below its double: start, end, period."""
    order = np.argsort(contexts[places], kind="stable")
    places, contexts = places[order], contexts[places][order]
    apart = np.diff(places)
    pairs = np.flatnonzero((contexts[1:] == contexts[:-1]) & (apart >= scale) & (apart < 2 * scale))
    if not len(pairs):
        return np.zeros((0, 3), np.int64)
    period = apart[pairs]
    # pairs in a row with the same distance lie in one run; its ends are less than a period away
    head = np.append(True, (np.diff(pairs) != 1) | (np.diff(period) != 0))
    tail = np.append(head[1:], True)
    period = period[head]
    low, high = places[pairs[head]], places[pairs[tail]] + period + 2 * scale
    low = low - _extend(symbols, low - 1, low - 1 + period, -1, 2 * scale)
    high = high + _extend(symbols, high, high - period, 1, 2 * scale)
    long = high - low >= REPEATS * period
    return np.unique(np.stack([low[long], high[long], period[long]], axis=1), axis=0)


def find_runs(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Runs of several sequences: start, end, period, sorted by start and then period.

    ``symbols`` holds the sequences one after the other, longest first, each followed by a symbol that
    occurs nowhere else; ``lengths`` leaves that symbol out.
    """
    runs, regions = _small_periods(symbols)
    closes = np.cumsum(lengths + 1)
    names, scale = symbols, 1
    while True:
        held = int(np.searchsorted(-lengths, -REPEATS * max(scale, FIRST_SCALE), "right"))
        if not held:
            break
        size = int(closes[held - 1])
        names = names[:size - scale + 1]
        longer = mix(names[:-scale] * _ODD + names[scale:])
        if scale >= FIRST_SCALE:
            runs.append(_proposed(symbols[:size], longer, _synchronising(names, scale, regions), scale))
        names, scale = longer, 2 * scale
    found = np.concatenate(runs)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _analysed(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The runs of each text of a slice, and the texts with their repeats collapsed."""
    starts, ends, counts = word_spans(data, offsets)
    first = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    lengths = counts[order]
    at = np.cumsum(lengths + 1) - lengths - 1
    symbols = np.empty(len(starts) + len(counts), np.uint64)
    shift = np.empty(len(counts), np.int64)
    shift[order] = at - first[order]
    symbols[np.arange(len(starts)) + np.repeat(shift, counts)] = span_hashes(data, starts, ends)
    symbols[at + lengths] = mix(np.arange(1, len(counts) + 1).astype(np.uint64) * _ODD)
    runs = find_runs(symbols, lengths)

    row = np.searchsorted(at, runs[:, 0], "right") - 1
    begin = runs[:, 0] - at[row]
    doc = order[row]
    by_doc = np.argsort(doc, kind="stable")
    ends_of = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(np.bincount(doc, minlength=len(counts)), out=ends_of[1:])
    values = [begin, runs[:, 1] - runs[:, 0], runs[:, 2]]
    listed = pa.ListArray.from_arrays(pa.array(ends_of), pa.StructArray.from_arrays(
        [pa.array(v[by_doc]) for v in values], fields=list(RUN_TYPE.value_type)))

    # all of a run but its first period goes
    dropped = np.zeros(len(starts) + 1, np.int64)
    np.add.at(dropped, first[doc] + begin + runs[:, 2], 1)
    np.add.at(dropped, first[doc] + begin + values[1], -1)
    kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
    owner = np.repeat(np.arange(len(counts)), counts)[kept]
    more = np.zeros(len(kept), bool)  # a blank follows, unless it is the text's last word
    more[:-1] = owner[1:] == owner[:-1]
    edges = np.zeros(len(data) + 2, np.int64)
    np.add.at(edges, starts[kept], 1)
    np.add.at(edges, ends[kept] + more, -1)
    taken = np.cumsum(edges[:len(data)]) > 0
    data = data.copy()
    data[ends[kept[more]]] = 32
    sizes = np.zeros(len(data) + 1, np.int64)
    np.cumsum(taken, out=sizes[1:])
    text = pa.Array.from_buffers(pa.large_string(), len(counts), [
        None, pa.py_buffer(np.ascontiguousarray(sizes[offsets])), pa.py_buffer(np.ascontiguousarray(data[taken]))])
    return listed, text.cast(pa.string())


def with_runs(docs: DataFrame, runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with two more columns; those that already have such a name are replaced.

    ``runs`` lists each text's runs by start, then period: ``start`` (number of the first word, from 0),
    ``length`` and ``period`` in words. ``collapsed`` is the text without what runs repeat: each run's first
    period stays, and single blanks part the words. A null or empty text has no run and collapses to an
    empty one. Every row counts for itself, so repeated rows and ids, and texts of any length, are fine.
    """
    others = [c for c in docs.columns if c.lower() not in (runs.lower(), collapsed.lower())]
    rows = docs.select(*[F.col(f"`{c}`") for c in others])

    def analyse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            found = _analysed(data, offsets)
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, runs, collapsed])

    schema = T.StructType([*rows.schema.fields, T.StructField(runs, RUN_SCHEMA), T.StructField(collapsed, T.StringType())])
    return rows.mapInArrow(analyse, schema)


def repetition_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, its most repetitive one, and digests of both results.

    The most repetitive run has the greatest length for its period; of equals, the first, then the one of
    smaller period. Its columns are NULL where a text has no run.
    """
    found = with_runs(docs.select("doc_id", "text"))
    top = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"),
                                                               r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"), F.col("top.length").alias("length"),
        F.col("top.period").alias("period"), F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
