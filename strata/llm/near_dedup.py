"""Near-duplicate documents by circulant MinHash, banding and exact confirmation.

Two fixed permutations make a whole signature. The first scatters a text's shingles; coordinate
``k`` is the smallest value that the second, shifted round by ``k`` places, gives any of them. Since the
shifts of one shingle lie side by side in memory, a signature is the minimum over a few slices.

Texts with equal shingle sets are one node from the start, so copies cost one signature. Nodes that
agree on a whole band meet in a bucket. Each node is first compared with one leader, which settles most
groups whatever their size. Only nodes of a bucket that no chain of links ties together are then compared
with each other: pair by pair in small buckets, in blocks in large ones. Links are confirmed on the full shingle
sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import addressed, documents, fresh_name, stored, without
from strata.llm.components import components
from strata.llm.textbytes import LOWER, mix, slices, span_hashes, word_spans

WORDS = 5
# Percent of all shingles that two linked documents share at least.
SIMILARITY = 75
# 32 bands of 4: two texts at the limit share no band with a chance of 5 in a million.
BANDS, BAND_ROWS = 32, 4
# Signature places, of 128, where linked texts agree: fewer than 72 has a chance of one in a million.
LEAST_AGREEING = 72
# Places that shingles are hashed to before they are permuted.
UNIVERSE = 1 << 20
# Buckets up to this size compare their unconnected nodes pair by pair.
SMALL_BUCKET = 12
# Places of the longer signatures that tell near misses in large buckets apart, and how many agree at
# least where texts are linked: fewer has a chance of one in a million.
LONG, LEAST_LONG = 512, 336
# Nodes of a large bucket that are compared with as many others at a time.
BLOCK = 1024
# Shingles of a block's full sets, about: 8 MB.
BLOCK_SHINGLES = 1 << 20


@lru_cache(1)
def permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and all shifts of the second: row ``i`` holds its values from place ``i`` on."""
    rng = np.random.Generator(np.random.PCG64(20_11))
    scatter, second = (rng.permutation(UNIVERSE).astype(np.uint32) for _ in range(2))
    ring = np.concatenate([second, second[:LONG]])
    return scatter, np.lib.stride_tricks.sliding_window_view(ring, LONG)


def signature(shingles: np.ndarray, length: int = BANDS * BAND_ROWS) -> np.ndarray:
    """The first ``length`` coordinates of a non-empty set of hashed shingles."""
    scatter, shifts = permutations()
    shifts = shifts[:, :length]
    places = scatter[shingles % np.uint64(UNIVERSE)]
    out = shifts[places[:1024]].min(axis=0)
    for at in range(1024, len(places), 1024):
        np.minimum(out, shifts[places[at:at + 1024]].min(axis=0), out=out)
    return out


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted hashes of the distinct five-word shingles of each text, lower-cased in A-Z.

    A text with fewer words has all of them as its one shingle; one without words has none.
    """
    low = LOWER[data]
    starts, ends, sizes = word_spans(low, offsets)
    words, runs = span_hashes(low, starts, ends), np.zeros(0, np.uint64)
    if len(words) >= WORDS:
        runs = np.zeros(len(words) - WORDS + 1, np.uint64)
        for k in range(WORDS):
            runs = mix(runs + words[k:len(runs) + k])
    out, at = [], 0
    for n in sizes:
        if n >= WORDS:
            out.append(np.unique(runs[at:at + n - WORDS + 1]))
        else:
            short = np.array([n], np.uint64)
            for word in words[at:at + n]:
                short = mix(short + word)
            out.append(short[:min(n, 1)])
        at += n
    return out


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in slices(batches):
        sets = shingle_sets(data, offsets)
        keys, bands, sketches = [], [], []
        for s in sets:
            if len(s):
                own = signature(s)
                band = np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_ROWS):
                    band = mix(band + own[k::BAND_ROWS])
                keys.append(blake2b(s.tobytes(), digest_size=16).digest())
                bands.append(band.view(np.int64))
                sketches.append(own.astype(np.uint8).tobytes())
            else:
                keys.append(None), bands.append(None), sketches.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("at"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            ["doc_id", "at", "n_shingles", "node", "bands", "sketch"])


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree in enough places to be worth reading."""
    for batch in batches:
        if len(batch):
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(len(batch), -1) for c in ("sketch_a", "sketch_b"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(axis=1) >= LEAST_AGREEING))


@lru_cache(64)
def _set_of(text: bytes) -> np.ndarray:
    return shingle_sets(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0]


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for a, b in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
            a, b = _set_of(a.as_py().encode()), _set_of(b.as_py().encode())
            shared = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * shared >= SIMILARITY * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _links(pairs: DataFrame, nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of nodes whose full shingle sets are similar enough."""
    sketch = nodes.select("node", "sketch")
    likely = stored(pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
                    .mapInArrow(_agreeing, "a binary, b binary"), "pairs")
    texts = stored(_texts(likely.select(F.col("a").alias("node")).union(likely.select("b")), nodes, rows), "texts")
    return stored(likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                  .mapInArrow(_confirmed, "a binary, b binary"), "confirmed")


def _texts(wanted: DataFrame, nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """``node, text`` of the nodes in ``wanted``."""
    places = wanted.distinct().join(nodes.select("node", "best.at"), "node")
    return rows.select("at", "text").join(places, "at").select("node", "text")


def _long_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in slices(batches):
        sketches = [signature(s, LONG).astype(np.uint8).tobytes() for s in shingle_sets(data, offsets)]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sketches, pa.binary())], ["node", "sketch"])


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in slices(batches):
        sets = shingle_sets(data, offsets)
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                                         ["node", "size", "shingles"])


def _close(bucket: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
    """Nodes of a block whose longer signature agrees in enough places with one from another component.

    Nodes often meet in many buckets: only the first bucket that compares a pair keeps it, and from one side.
    """
    here = bucket[0].as_py()
    sketches = np.frombuffer(b"".join(block["sketch"].to_pylist()), np.uint8).reshape(len(block), LONG)
    nodes, parts = (np.array(block[c].to_pylist(), object) for c in ("node", "component"))
    all_of, outside_of = ([frozenset(b) for b in block[c].to_pylist()] for c in ("buckets", "outside_in"))
    asking = np.array(block["outside"].to_pylist(), bool)
    others, close = np.flatnonzero(~asking), np.zeros(len(block), bool)
    for i in np.flatnonzero(asking):
        for j in others[(sketches[others] == sketches[i]).sum(axis=1) >= LEAST_LONG]:
            if close[i] and close[j] or parts[i] == parts[j]:
                continue
            both_ask = here in outside_of[j]
            if (nodes[i] < nodes[j] or not both_ask) and here == min(outside_of[i] & all_of[j] | all_of[i] & outside_of[j]):
                close[i] = close[j] = True
    return block.select(["bucket", "node", "component", "outside"]).filter(pa.array(close))


def _tied(block: pa.Table) -> pa.Table:
    """Links of a block, found on the full shingle sets: as many as tie all components together that any link ties."""
    sizes, asking = np.array(block["size"]), np.array(block["outside"].to_pylist(), bool)
    nodes, part = block["node"].to_pylist(), block["component"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    shingles = np.unique(np.frombuffer(b"".join(block["shingles"].to_pylist()), np.uint64), return_inverse=True)[1]
    starts, others, pairs = np.cumsum(sizes) - sizes, np.flatnonzero(~asking), []
    asked = shingles[np.repeat(~asking, sizes)]
    marked = np.zeros(len(shingles), np.uint8)
    for i in np.flatnonzero(asking):
        if (part[others] == part[i]).all():
            continue
        own = shingles[starts[i]:starts[i] + sizes[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[asked], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        marked[own] = 0
        linked = others[(100 * shared >= SIMILARITY * (sizes[i] + sizes[others] - shared)) & (part[others] != part[i])]
        joined, first = np.unique(part[linked], return_index=True)
        pairs += [(nodes[i], nodes[j]) for j in linked[first]]
        part[np.isin(part, joined)] = part[i]
    return pa.table({"a": pa.array([a for a, _ in pairs], pa.binary()), "b": pa.array([b for _, b in pairs], pa.binary())})


def _facing(rows: DataFrame, asking: Column, asked: Column) -> DataFrame:
    """Rows of both sides of each bucket, dealt into so many blocks a side: every block of one side meets every block of the other."""
    own, other = F.when(F.col("outside"), asking).otherwise(asked), F.when(F.col("outside"), asked).otherwise(asking)
    dealt = rows.withColumns({"own": F.pmod(F.xxhash64("node"), own), "met": F.sequence(F.lit(0).cast("long"), other - 1)}).withColumn("met", F.explode("met"))
    return dealt.select("bucket", "node", "component", "outside", F.when(F.col("outside"), F.col("own")).otherwise(F.col("met")).alias("asking"),
                        F.when(F.col("outside"), F.col("met")).otherwise(F.col("own")).alias("asked"))


def _close_links(apart: DataFrame, nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """Links between the nodes outside their bucket's largest component and all nodes of the bucket.

    Longer signatures leave out the nodes that are close to no other component. The full sets of the rest then
    meet in blocks, so that no row is made for a pair that just misses, of which there may be very many.
    """
    met_in = apart.groupBy("node").agg(F.collect_list("bucket").alias("buckets"),
                                       F.collect_list(F.when(F.col("outside"), F.col("bucket"))).alias("outside_in"))
    sketches = _texts(apart.select("node"), nodes, rows).mapInArrow(_long_signatures, "node binary, sketch binary")
    sketches = stored(sketches.join(met_in, "node"), "sketches")
    sides = apart.where("outside").unionByName(apart.withColumn("outside", F.lit(False)))
    met = _facing(sides, F.ceil(F.col("n_outside") / BLOCK), F.ceil(F.col("n") / BLOCK))
    close = stored(met.join(sketches, "node").groupBy("bucket", "asking", "asked").applyInArrow(
        _close, "bucket long, node binary, component binary, outside boolean").distinct(), "close")

    sets = stored(_texts(close.select("node"), nodes, rows).mapInArrow(_set_rows, "node binary, size long, shingles binary"), "sets")
    sized = close.join(sets.select("node", "size"), "node")

    def blocks(side: Column) -> Column:
        return F.ceil(F.greatest(F.count_if(side) / BLOCK, F.sum(F.when(side, F.col("size"))) / BLOCK_SHINGLES))

    dealt = sized.groupBy("bucket").agg(blocks(F.col("outside")).alias("n_asking"), blocks(~F.col("outside")).alias("n_asked"))
    met = _facing(close.join(dealt, "bucket"), F.col("n_asking"), F.col("n_asked"))
    return stored(met.join(sets, "node").groupBy("bucket", "asking", "asked").applyInArrow(_tied, "a binary, b binary"), "tied")


def _led(shared: DataFrame) -> DataFrame:
    """One pair ``a, b`` for each node that shares a bucket: with the likeliest centre of its group.

    Each bucket is led by the node that meets most others in all buckets, and a node goes with the one of
    its leaders that meets most. Copies that were edited apart from each other are often close to their
    original alone, and it shares more buckets with them than they do among themselves.
    """
    met = shared.groupBy("node").agg(F.sum("n").alias("met"))
    leader = shared.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", "node")).alias("leader"))
    pairs = shared.join(leader, "bucket").where(F.col("node") != F.col("leader.node")).groupBy("node").agg(F.max("leader").alias("leader"))
    return pairs.select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")).distinct()


def _unjoined(small: DataFrame, joined: DataFrame) -> DataFrame:
    """All pairs ``a, b`` of nodes that share a small bucket and are not in one component yet."""
    named = small.join(joined, "node", "left").select("bucket", F.struct("node", F.coalesce("component", "node").alias("component")).alias("one"))
    mixed = named.groupBy("bucket").agg(F.array_sort(F.collect_list("one")).alias("all"), F.min("one.component").alias("least"),
                                        F.max("one.component").alias("most")).where("least != most")
    pairs = mixed.select(F.explode("all").alias("x"), "all").select("x", F.explode("all").alias("y"))
    return pairs.where("x.node < y.node AND x.component != y.component").select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def _apart(large: DataFrame, joined: DataFrame) -> DataFrame:
    """The buckets whose nodes are not all in one component, with those ``outside`` their largest one."""
    named = large.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = named.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    largest = parts.groupBy("bucket").agg(F.max_by("component", F.struct("size", "component")).alias("largest"),
                                          (F.sum("size") - F.max("size")).alias("n_outside"))
    return named.join(largest.where("n_outside > 0"), "bucket").select(
        "bucket", "node", "component", "n", "n_outside", (F.col("component") != F.col("largest")).alias("outside"))


def near_groups(docs: DataFrame, address: str | None = None) -> DataFrame:
    """Groups of documents that share ``SIMILARITY`` percent of their shingles, directly or by way of others.

    One row per input row: ``doc_id, address, n_shingles, component_id, kept``. ``component_id`` is the
    smallest ``doc_id`` of the group, null ids last; exactly one row of each group is ``kept``, the
    first by address where rows repeat. Rows without a word form a group each.
    """
    if address is None:
        address = fresh_name(docs, "address")
        docs = addressed(docs, address)
    rows = docs.select("doc_id", F.col(address).alias("at"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(rows.mapInArrow(_signatures, f"doc_id {kind}, at struct<file:long,row:long>, n_shingles long, node binary, "
                                    "bands array<long>, sketch binary"), "signatures")
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "at")
    nodes = stored(signed.where("node is not null").groupBy("node").agg(
        F.min(own).alias("best"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "nodes")

    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    heads = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(buckets.join(heads, "bucket"), "buckets")
    joined = components(_links(_led(shared), nodes, rows))
    small, large = shared.where(F.col("n") <= SMALL_BUCKET), shared.where(F.col("n") > SMALL_BUCKET)
    joined = components(_links(_unjoined(small, joined), nodes, rows).union(joined.toDF("a", "b")))

    ties = _close_links(stored(_apart(large, joined), "apart"), nodes, rows)
    joined = components(ties.union(joined.toDF("a", "b")))

    grouped = joined.join(nodes.select("node", "best"), "node")
    best = grouped.groupBy("component").agg(F.min("best").alias("first"))
    by_node = stored(joined.join(best, "component").select("node", "first").union(
        nodes.join(joined, "node", "left_anti").select("node", "best")), "groups")
    first = F.coalesce("first", own)
    return signed.select("doc_id", "at", "n_shingles", "node").join(by_node, "node", "left").select(
        "doc_id", F.col("at").alias("address"), "n_shingles", first["doc_id"].alias("component_id"), (first["at"] == F.col("at")).alias("kept"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one that stays."""
    groups = near_groups(documents(spark, tables_dir))
    return groups.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), "kept").alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row left of each near-duplicate group; all their columns stay as they are."""
    name = fresh_name(docs, "address")
    rows = addressed(docs, name)
    return without(rows, name, near_groups(rows, name).where(~F.col("kept")).select(F.col("address").alias(name)))
