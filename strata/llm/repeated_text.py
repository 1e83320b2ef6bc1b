"""Removal of passages that repeat across documents, found on a Burrows-Wheeler transform.

A byte goes if a string of ``LENGTH`` bytes over it also starts in a document with a smaller id. The work
narrows in steps:

1. Every such string has an anchor, the smallest hash of its short substrings. Anchors that only one
   text has rule out most of the corpus.
2. Each block of neighbouring documents sorts what is left into classes of equal strings: intervals of a
   suffix array are split by extending them to the left on the Burrows-Wheeler transform, one byte in
   each round, so common prefixes come out by increasing length, and the rounds stop at ``LENGTH``.
3. Blocks ask, for each class, whether any other block has it in a document with a smaller id. Strings that
   start side by side are sent as one stretch of text, to the bucket of their anchor.

Copies of a whole text are settled by digest before, so a text with a million copies counts once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import addressed, documents, stored, text_buckets
from strata.llm.textbytes import binary_column, mix, powers, ragged, slices

LENGTH = 50
ANCHOR = 24
WINDOW = LENGTH - ANCHOR + 1
BLOCK_ROWS = 1024
# Odd factors of the eight-byte words of such a substring.
WEIGHTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
# Bytes of a block whose suffixes are sorted at a time: few enough for a core's cache. What repeats across such runs is found as it is across blocks.
RUN_BYTES = 1 << 15
# Bytes of text for each bucket that answers; a task holds one bucket at a time.
BUCKET_BYTES = 4 << 20
# Rows without an id count as the last documents.
NO_ID = (1 << 63) - 1


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each place of ``data`` on."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for which in (0, 1):
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data), which)[:len(data)], out=sums[1:])
        out = mix(out + (sums[size:] - sums[:-size]) * powers(n, which + 2)[:n])
    return out


def _slide(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every run of ``size`` values, by doubling."""
    width = 1
    while 2 * width <= size:
        values, width = pick(values[:-width], values[width:]), 2 * width
    return pick(values[:len(values) - (size - width)], values[size - width:]) if size > width else values


def string_anchors(text: np.ndarray) -> np.ndarray:
    """The anchor of each string of ``LENGTH`` bytes of a text.

    Substrings are hashed as eight-byte words. A collision makes a text look shared, which costs work only.
    """
    if len(text) < LENGTH:
        return np.zeros(0, np.uint64)
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)).astype(np.uint64)
    n = len(text) - ANCHOR + 1
    sums = words[:n] * WEIGHTS[0]
    for at, weight in zip(range(8, ANCHOR, 8), WEIGHTS[1:], strict=True):
        sums += words[at:at + n] * weight
    return _slide(mix(sums), WINDOW, np.minimum) * WEIGHTS[0]  # smallest hashes lie close together; this spreads them over all buckets


def _heads(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    return np.r_[True, values[1:] != values[:-1]][:len(values)]


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all rotations of ``text``, sorted by at least their first ``LENGTH`` bytes, and which differ there from the one before.

    Three ranks are joined to one number in each round, so a text may have up to two million bytes.
    """
    rank, width, n = text.astype(np.uint64), 1, np.uint64(len(text))
    while width < 8:  # eight bytes fit a number as they are
        rank, width = rank << np.uint64(8 * width) | np.roll(rank, -width), 2 * width
    while True:
        order = np.argsort(rank)
        if width >= LENGTH:
            return order, _heads(rank[order])
        rank[order] = np.cumsum(_heads(rank[order])) - 1
        rank, width = (rank * n + np.roll(rank, -width)) * n + np.roll(rank, -2 * width), 3 * width


def string_classes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``text``, read as a ring, and the class of each row's first ``LENGTH`` bytes.

    Neighbouring rows part in the round that is the length of their common prefix. Rows that have not
    parted when the rounds stop are equal. Rows that sorting left tied need no rounds.
    """
    order, differs = suffix_order(text)
    before = text[order - 1]  # the Burrows-Wheeler transform
    came_from = np.argsort(before, kind="stable")  # row j is row came_from[j] extended to the left
    parted = _heads(before[came_from]).astype(np.int32)
    together = np.flatnonzero(differs & (parted == 0))
    here, above, interval = came_from[together], came_from[together - 1], np.empty_like(parted)
    for length in range(1, LENGTH):
        if not len(together):
            break
        # two neighbours part here if what follows their first byte lay in different intervals
        np.cumsum(parted, out=interval)
        parts = interval.take(here) != interval.take(above)
        parted[together[parts]] = 1
        if length % 4 == 0:  # often enough to leave out those that have parted
            stay = parted.take(together) == 0
            together, here, above = together[stay], here[stay], above[stay]
    return order, np.cumsum(parted)


def first_places(text: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each of the sorted ``places`` of a text, the first of them where the same ``LENGTH`` bytes start."""
    wanted, first = np.zeros(len(text), bool), np.empty(len(text), np.int64)
    wanted[places] = True
    order, classes = string_classes(text)
    rows = wanted[order]
    order, starts = order[rows], np.flatnonzero(_heads(classes[rows]))
    first[order] = np.repeat(np.minimum.reduceat(order, starts), np.diff(np.r_[starts, len(order)]))
    return first[places]


MANY = np.uint32(0)
_ASK = "file long, block long, bucket int, asked binary, sizes binary, own binary"
_TOLD = "file long, block long, bucket int, told binary, n long"
# What a block is told: the first id with the text of a row, anchors that other texts have, its own layout, and answers for strings.
COPY, ANCHORS, LAYOUT, STRINGS = range(4)


def _extremes(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts the keys, where each distinct key starts in it, and its least and greatest value."""
    order = np.argsort(keys)
    starts, values = np.flatnonzero(_heads(keys[order])), values[order]
    if not len(starts):
        return order, starts, values, values
    return order, starts, np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)


def _packed(ids: np.ndarray) -> np.ndarray:
    """Ids in four bytes each where they fit."""
    return ids.astype("<u4") if len(ids) and ids.min() >= 0 and ids.max() < 1 << 32 else ids.astype("<i8")


def _bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Which of equal shares of the 64-bit range each hash lies in."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int32)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 2 + [pa.int32()] + [pa.binary()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows, strict=True)) or [()] * 6, kinds, strict=True)],
                                      [c.split()[0] for c in _ASK.split(", ")])


def _told(asked: pa.Table, told: list[bytes], sizes: np.ndarray) -> pa.Table:
    return asked.select(["file", "block", "bucket"]).append_column("told", pa.array(told, pa.binary())).append_column("n", pa.array(sizes, pa.int64()))


def _shared_anchors(asked: pa.Table) -> pa.Table:
    """The anchors of each request that more than one text has. Half of each hash is sent: a false hit costs work, not results."""
    hashes, marks = ([np.frombuffer(v.as_py(), np.uint32) for v in asked[c]] for c in ("asked", "own"))
    sizes = np.array([len(h) for h in hashes])
    order, starts, least, most = _extremes(np.concatenate(hashes), np.concatenate(marks))
    shared = np.empty(len(order), bool)
    shared[order] = np.repeat((least != most) | (least == MANY), np.diff(np.r_[starts, len(order)]))
    found = [h[s] for h, s in zip(hashes, np.split(shared, np.cumsum(sizes)[:-1]), strict=True)]
    return _told(asked, [f.tobytes() for f in found], np.array([len(f) for f in found]))


def _earlier_elsewhere(asked: pa.Table) -> pa.Table:
    """One bit for each string: whether it was also asked for with a smaller id."""
    hashes, owners = [], []
    for text, sizes, own in zip(asked["asked"], asked["sizes"], asked["own"], strict=True):
        sizes, own = np.frombuffer(sizes.as_py(), "<u4").astype(np.int64), own.as_py()
        stretch, nth = ragged(sizes)
        widths = sizes + LENGTH - 1
        hashes.append(string_hashes(np.frombuffer(text.as_py(), np.uint8), LENGTH)[(np.cumsum(widths) - widths)[stretch] + nth])
        owners.append(np.frombuffer(own, "<u4" if len(own) == 4 * len(sizes) else "<i8").astype(np.int64)[stretch])
    sizes, own = np.array([len(h) for h in hashes]), np.concatenate(owners)
    order, starts, least, _ = _extremes(np.concatenate(hashes), own)
    earlier = np.empty(len(order), bool)
    earlier[order] = np.repeat(least, np.diff(np.r_[starts, len(order)])) < own[order]
    return _told(asked, [np.packbits(e).tobytes() for e in np.split(earlier, np.cumsum(sizes)[:-1])], sizes)


def _ask_anchors(n_buckets: int):
    """For every block, its distinct anchors, each with a mark of the text that has it.

    A block that Spark reads in two parts asks twice.
    """
    def requests(key: tuple[int, int], held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, marks = (np.concatenate(h) for h in zip(*held, strict=True))
        order, starts, least, most = _extremes(hashes, marks)
        hashes, marks = hashes[order[starts]], np.where(least == most, least, MANY)
        cuts = np.searchsorted(_bucket(hashes, n_buckets), np.arange(n_buckets + 1))
        short = hashes.astype(np.uint32)
        return _batch([(*key, i, short[a:b].tobytes(), b"", marks[a:b].tobytes())
                       for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch, data, offsets in slices(batches):
            for file, row, a, b in zip(batch.column("file").to_pylist(), batch.column("row").to_pylist(), offsets[:-1], offsets[1:], strict=True):
                if key != (file, row // BLOCK_ROWS):
                    if held:
                        yield requests(key, held)
                    key, held = (file, row // BLOCK_ROWS), []
                found = string_anchors(data[a:b])
                found = found[_heads(found)]
                mark = int.from_bytes(hashlib.blake2b(data[a:b].tobytes(), digest_size=4).digest(), "little") or 1
                held.append((found, np.full(len(found), mark, np.uint32)))
        if held:
            yield requests(key, held)
    return ask


class Block:
    """The texts of a block as one array of bytes, in the order of their rows."""

    def __init__(self, docs: pa.Table, known: pa.Table):
        docs = docs.sort_by("row").combine_chunks()
        [(_, self.data, self.offsets)] = slices(iter(docs.to_batches()), limit=1 << 60)
        self.doc_ids, self.ids = docs["doc_id"], pc.fill_null(docs["doc_id"], NO_ID).to_numpy()
        # the smallest id that has the very same text, for rows whose text is not unique
        copies, first = known.filter(pc.equal(known["kind"], COPY)), self.ids.copy()
        first[np.searchsorted(docs["row"].to_numpy(), copies["bucket"].to_numpy())] = copies["n"].to_numpy()
        self.is_copy = first < self.ids

    def shared_parts(self, anchors: np.ndarray, n_buckets: int) -> Iterator[tuple[int, int, np.ndarray]]:
        """Runs of strings whose anchors other texts have too: text, place of the first string, and their buckets.

        Texts come by ascending id, so the first of equal strings has the smallest.
        """
        mask = (1 << max(len(anchors) * 64, 1).bit_length()) - 1
        known = np.zeros(mask + 1, bool)
        known[anchors & mask] = True
        by_id = np.argsort(self.ids, kind="stable")
        for i in by_id[~self.is_copy[by_id]]:
            own = string_anchors(self.data[self.offsets[i]:self.offsets[i + 1]])
            heads = np.flatnonzero(_heads(own))
            live, bucket = known[own[heads] & np.uint64(mask)], _bucket(own, n_buckets)
            for begin, end in np.r_[heads, len(own)][np.flatnonzero(np.diff(np.r_[False, live, False])).reshape(-1, 2)]:
                for a in range(begin, end, RUN_BYTES):
                    yield i, a, bucket[a:min(a + RUN_BYTES, end)]

    def requests(self, key: tuple[int, int], anchors: np.ndarray, n_buckets: int) -> pa.RecordBatch:
        """Stretches of text whose strings ask, with the smallest id that this block has for them, and the layout.

        Of equal strings of a run only the first asks. Strings are numbered in the order of ``shared_parts``.
        The layout lists the parts (text, place, size), where the distance to the first equal string
        changes, and the stretches that were asked for.
        """
        parts = list(self.shared_parts(anchors, n_buckets))
        texts, places = (np.array([p[k] for p in parts], np.int64) for k in (0, 1))
        sizes = np.array([len(p[2]) for p in parts], np.int64)
        begins = np.cumsum(sizes) - sizes
        back = np.zeros(sizes.sum(), np.int64)  # how many strings before it the first equal one is
        runs = np.flatnonzero(_heads(np.cumsum(sizes + LENGTH - 1) // RUN_BYTES))
        for a, b in zip(runs, [*runs[1:], len(parts)], strict=True):
            text = np.concatenate([self.data[at:at + n + LENGTH - 1] for at, n in zip(self.offsets[texts[a:b]] + places[a:b], sizes[a:b], strict=True)])
            part, nth = ragged(sizes[a:b])
            whole = np.arange(len(part)) + part * (LENGTH - 1)
            number = np.zeros(len(text), np.int64)
            number[whole] = np.arange(len(whole))
            back[begins[a]:begins[a] + len(whole)] = number[whole] - number[first_places(text, whole)]
        part, nth = ragged(sizes)
        asking = np.flatnonzero(back == 0)
        bucket = np.concatenate([np.zeros(0, np.int32), *(p[2] for p in parts)])[asking]
        by_bucket = np.argsort(bucket, kind="stable")
        asking, bucket = asking[by_bucket], bucket[by_bucket]
        first = np.flatnonzero(_heads(asking - np.arange(len(asking))) | _heads(part[asking]) | _heads(bucket))
        lengths, head = np.diff(np.r_[first, len(asking)]), asking[first]
        at, own = (self.offsets[texts] + places)[part[head]] + nth[head], self.ids[texts[part[head]]]
        stretch, step = ragged(lengths + LENGTH - 1)
        sent, ends = self.data[at[stretch] + step], np.r_[0, np.cumsum(lengths + LENGTH - 1)]
        cuts = np.flatnonzero(np.r_[_heads(bucket[first]), True])
        turns = np.flatnonzero(np.diff(back, prepend=0))
        layout = [texts, places, sizes], [turns, back[turns]], [head, lengths]
        return _batch([(*key, -1, *(np.array(rows, "<i4").tobytes() for rows in layout)),
                       *((*key, int(bucket[first[a]]), sent[ends[a]:ends[b]].tobytes(), lengths[a:b].astype("<u4").tobytes(),
                          _packed(own[a:b]).tobytes()) for a, b in zip(cuts[:-1], cuts[1:], strict=True))])

    def removed(self, layout: tuple[bytes, bytes, bytes], earlier: np.ndarray) -> np.ndarray:
        """Which bytes go; ``earlier`` tells, in the order of asking, which strings start earlier elsewhere."""
        (texts, places, sizes), (turns, back), (head, lengths) = (
            np.frombuffer(rows, "<i4").reshape(n, -1).astype(np.int64) for rows, n in zip(layout, (3, 2, 2), strict=True))
        part, nth = ragged(sizes)
        first = np.arange(len(part)) - np.repeat(np.r_[0, back], np.diff(np.r_[0, turns, len(part)]))
        elsewhere = np.zeros(len(part), bool)
        stretch, step = ragged(lengths)
        elsewhere[head[stretch] + step] = earlier
        owner = texts[part]
        gone = np.flatnonzero((self.ids[owner] > self.ids[owner[first]]) | elsewhere[first])
        at = self.offsets[owner[gone]] + places[part[gone]] + nth[gone]
        steps = np.zeros(len(self.data) + 1, np.int8)  # a byte lies in LENGTH strings at most
        steps[at] += 1
        steps[at + LENGTH] -= 1
        covered = np.cumsum(steps[:-1], dtype=np.int8) > 0
        return covered | np.repeat(self.is_copy & (np.diff(self.offsets) >= LENGTH), np.diff(self.offsets))

    def cut(self, gone: np.ndarray) -> pa.Table:
        """What is left of each text without the bytes that are ``gone``."""
        starts = gone & ~np.r_[False, gone[:-1]][:len(gone)]
        edges = self.offsets[:-1][self.offsets[:-1] < len(gone)]
        starts[edges] = gone[edges]
        n_removed, n_spans = (np.diff(np.r_[0, np.cumsum(f)][self.offsets]) for f in (gone, starts))
        n_bytes = np.diff(self.offsets)
        return pa.table([self.doc_ids, *map(pa.array, (n_bytes, n_removed, n_spans)), binary_column(self.data[~gone], n_bytes - n_removed)],
                        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Take out of every text the strings of ``LENGTH`` bytes that also start in a document with a smaller id.

    One row per input row: ``doc_id, n_bytes, n_removed, n_spans, kept`` (the remaining bytes). Equal ids
    do not count against each other, a null id counts as the largest, a null text as empty.
    """
    n_buckets = text_buckets(docs, BUCKET_BYTES)
    rows = addressed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "at").select(
        F.col("at.file").alias("file"), F.col("at.row").alias("row"), "doc_id", "text")
    block = F.floor(F.col("row") / BLOCK_ROWS).alias("block")
    digests = stored(rows.select("file", "row", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.sha2("text", 256).alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    none = F.lit(None).cast("binary")

    def known(told: DataFrame, kind: int, first=none, second=none) -> DataFrame:
        return told.select("file", "block", F.lit(kind).alias("kind"), F.col("bucket").cast("long").alias("bucket"), "n", "told",
                           first.alias("repeats"), second.alias("stretches"))

    def ask_strings(docs: pa.Table, known: pa.Table) -> pa.Table:
        key = docs["file"][0].as_py(), docs["row"][0].as_py() // BLOCK_ROWS
        anchors = b"".join(known.filter(pc.equal(known["kind"], ANCHORS))["told"].to_pylist())
        return pa.Table.from_batches([Block(docs, known).requests(key, np.frombuffer(anchors, np.uint32), n_buckets)])

    def cut(docs: pa.Table, known: pa.Table) -> pa.Table:
        own, layout = Block(docs, known), known.filter(pc.equal(known["kind"], LAYOUT)).to_pylist()[0]
        told = known.filter(pc.equal(known["kind"], STRINGS)).sort_by("bucket")
        bits = [np.unpackbits(np.frombuffer(b.as_py(), np.uint8), count=n.as_py()) for b, n in zip(told["told"], told["n"], strict=True)]
        earlier = np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool)
        return own.cut(own.removed((layout["told"], layout["repeats"], layout["stretches"]), earlier))

    blocks = rows.withColumn("block", block).groupBy("file", "block")
    copies = known(digests.join(groups.drop("n"), "digest").select(
        "file", block, F.col("row").alias("bucket"), F.col("first_id").alias("n"), none.alias("told")), COPY)
    asked = rows.mapInArrow(_ask_anchors(n_buckets), _ASK).groupBy("bucket").applyInArrow(_shared_anchors, _TOLD)
    shared = known(asked.where("n > 0"), ANCHORS)
    asked = stored(blocks.cogroup(copies.union(shared).groupBy("file", "block")).applyInArrow(ask_strings, _ASK), "strings")
    layouts = known(asked.where("bucket < 0").withColumns({"n": F.lit(0).cast("long"), "told": F.col("asked")}), LAYOUT, F.col("sizes"), F.col("own"))
    told = known(asked.where("bucket >= 0").groupBy("bucket").applyInArrow(_earlier_elsewhere, _TOLD), STRINGS)
    return blocks.cogroup(copies.union(layouts).union(told).groupBy("file", "block")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a digest of what is left."""
    return remove_repeats(documents(spark, tables_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
