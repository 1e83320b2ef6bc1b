"""Best-fit packing of tokenized documents into fixed-length sequences by a grouping genetic algorithm.

Texts become token ids; only those longer than a sequence are cut. The pieces are dealt into many
packing problems of a few thousand pieces each. Several islands work on each problem: they breed
packings by handing whole well-filled sequences from one parent to the other, dropping those that
now hold a piece twice and placing the displaced pieces where they fit best. Between epochs each
island sends its best packings to the next.
"""

from __future__ import annotations

import os
import random
import re
import struct
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.common import addressed, documents, stored
from strata.llm.textbytes import slices

SEQUENCE = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

# Pieces in a packing problem, on average; islands, epochs and generations of its search.
PROBLEM_PIECES = 3000
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 6
POPULATION = 4
ELITE = 2

Packing = list[list[int]]


class WordIds:
    """Token ids of white-space separated words, for tokenizers that drop white space.

    Such a tokenizer gives a text the ids of its words one after the other, so each distinct word
    is encoded once and remembered. ``limit`` bounds how many are remembered.
    """

    _PARTS = re.compile(rb"([a-z\x80-\xff]+)([!-&(-/:-@\[-`{-~]*)")
    # Byte-level vocabularies write printable bytes as themselves and the others, in order, from 256 on.
    _PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
    _ALPHABET = {b: 256 + k for k, b in enumerate(sorted(set(range(256)).difference(_PRINTED)))}

    def __init__(self, path: str, limit: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        self.known: dict[bytes, bytes] = {}

    def _plain(self, part: bytes) -> bytes:
        """Ids of a part that is all lower-case letters or all ASCII marks: one word of the model."""
        if (ids := self.known.get(part)) is None:
            found = [t.id for t in self.tokenizer.model.tokenize(part.decode("latin-1").translate(self._ALPHABET))]
            ids = self.known[part] = struct.pack(f"<{len(found)}I", *found)
        return ids

    def _learn(self, words: set[bytes]) -> None:
        other = []
        for word in words:
            m = self._PARTS.fullmatch(word)
            if m and (word.isascii() or ((letters := m[1].decode()).isalpha() and letters.lower() == letters
                                         and unicodedata.is_normalized("NFC", letters))):
                self.known[word] = self._plain(m[1]) + self._plain(m[2]) if m[2] else self._plain(m[1])
            else:
                other.append(word)
        for word, found in zip(other, self.tokenizer.encode_batch_fast([w.decode() for w in other], add_special_tokens=False), strict=True):
            self.known[word] = struct.pack(f"<{len(found.ids)}I", *found.ids)

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text as little-endian 32-bit integers."""
        if b"<|" in text:  # may name a special token, whose letters keep their case
            return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        words = text.lower().split()
        if new := set(words).difference(self.known):
            if len(self.known) > self.limit:
                self.known.clear()
                new = set(words)
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(1)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE) -> DataFrame:
    """Pieces of at most ``size`` tokens of every row: ``doc_id, at, piece, start, length, ids_crc32``.

    A row's tokens are its text's ids and an end token, so a null or empty text is one piece of one
    token. ``at`` tells repeated rows apart.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = _word_ids(tokenizer_path), np.array([END_ID], "<u4").tobytes()
        for batch, data, offsets in slices(batches):
            rows, text = [], data.tobytes()
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                ids = words.encode(text[a:b]) + end
                rows += [(i, k, s // 4, min(len(ids) - s, 4 * size) // 4, zlib.crc32(ids[s:s + 4 * size]))
                         for k, s in enumerate(range(0, len(ids), 4 * size))]
            owner, piece, start, length, crc = zip(*rows, strict=True)
            own = batch.select(["doc_id", "at"]).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, length, crc))],
                ["doc_id", "at", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return addressed(docs.select("doc_id", "text"), "at").select("doc_id", F.xxhash64("at").alias("at"), "text").mapInArrow(
        cut, f"doc_id {kind}, at long, piece int, start long, length long, ids_crc32 long")


def best_fit(pieces: list[int], lengths: list[int], packing: Packing, size: int) -> Packing:
    """Add pieces, longest first, each to the fullest sequence that still has room, or to a new one."""
    room = sorted((size - sum(lengths[p] for p in s), k) for k, s in enumerate(packing))
    for piece in sorted(pieces, key=lambda p: -lengths[p]):
        at = bisect_left(room, (lengths[piece], -1))
        if at < len(room):
            free, k = room.pop(at)
            packing[k].append(piece)
        else:
            free, k = size, len(packing)
            packing.append([piece])
        insort(room, (free - lengths[piece], k))
    return packing


def fitness(packing: Packing, lengths: list[int], size: int) -> tuple[int, float]:
    """Fewer sequences first; among equals the one whose space is left in few places."""
    return -len(packing), sum((sum(lengths[p] for p in s) / size) ** 2 for s in packing)


def crossover(mother: Packing, father: Packing, lengths: list[int], size: int, rng: random.Random) -> Packing:
    """Give a copy of ``mother`` some of the best-filled sequences of ``father``."""
    ranked = sorted(father, key=lambda s: -sum(lengths[p] for p in s))
    gift = rng.sample(ranked[:max(1, len(ranked) // 2)], max(1, len(ranked) // 5))
    given = {p for s in gift for p in s}
    kept = [list(s) for s in mother if given.isdisjoint(s)]
    displaced = [p for s in mother if not given.isdisjoint(s) for p in s if p not in given]
    # the emptiest sequence is dissolved too, so that children can end with fewer
    if kept:
        displaced += kept.pop(min(range(len(kept)), key=lambda k: sum(lengths[p] for p in kept[k])))
    return best_fit(displaced, lengths, kept + [list(s) for s in gift], size)


def evolve(lengths: list[int], elite: list[Packing], seed: int, size: int = SEQUENCE) -> list[Packing]:
    """One epoch of an island: its best packings, best first. No packing can beat the sum of lengths."""
    rng = random.Random(seed)
    least = -(-sum(lengths) // size)
    people = list(elite)
    while len(people) < POPULATION:
        order = list(range(len(lengths)))
        start = rng.sample(order, len(order) // 3) if people else []
        first = best_fit([], lengths, [], size)
        for p in start:  # a random third is packed as it comes, the rest best-fit around it
            if first and sum(lengths[q] for q in first[-1]) + lengths[p] <= size:
                first[-1].append(p)
            else:
                first.append([p])
        people.append(best_fit(list(set(order).difference(start)), lengths, first, size))
    people.sort(key=lambda p: fitness(p, lengths, size), reverse=True)
    for _ in range(GENERATIONS):
        if len(people[0]) == least:
            break
        mother, father = rng.sample(people, 2)
        people[-1] = crossover(mother, father, lengths, size, rng)
        people.sort(key=lambda p: fitness(p, lengths, size), reverse=True)
    return people[:ELITE]


def _numbers(packing: Packing, n: int) -> list[int]:
    """The sequence number of each piece."""
    out = [0] * n
    for k, s in enumerate(packing):
        for p in s:
            out[p] = k
    return out


def _packing(numbers: list[int]) -> Packing:
    out: Packing = [[] for _ in range(max(numbers, default=-1) + 1)]
    for p, k in enumerate(numbers):
        out[k].append(p)
    return out


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``size`` and an ``at``.

    Offsets start at 0 in every sequence and leave no gap. Sequence ids are unique, not dense.
    """
    columns = pieces.columns
    pieces = stored(pieces, "pieces")
    n_problems = max(1, round(pieces.where(F.col("length") < size).count() / PROBLEM_PIECES))
    part = F.pmod(F.xxhash64("at", "piece"), F.lit(n_problems)).alias("problem")
    problems = stored(pieces.where(F.col("length") < size).groupBy(part).agg(
        F.array_sort(F.collect_list(F.struct("length", "at", "piece", *(c for c in columns if c not in ("length", "at", "piece"))))).alias("items")),
        "problems")

    def epoch(number: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    elite = [_packing(e) for e in row["elite"] or []]
                    best = evolve(row["lengths"], elite, zlib.crc32(f"{row['problem']},{row['island']},{number}".encode()), size)
                    yield pa.RecordBatch.from_pylist(
                        [{**row, "elite": [_numbers(p, len(row["lengths"])) for p in best], "used": len(best[0])}], schema=shape)
        return run

    shape = pa.schema([("problem", pa.int64()), ("island", pa.int32()), ("lengths", pa.list_(pa.int64())),
                       ("elite", pa.list_(pa.list_(pa.int32()))), ("used", pa.int32())])
    kind = "problem long, island int, lengths array<long>, elite array<array<int>>, used int"
    lengths = problems.select("problem", F.col("items.length").alias("lengths"))
    islands = lengths.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))).withColumn(
        "elite", F.lit(None).cast("array<array<int>>")).select("problem", "island", "lengths", "elite")
    islands = islands.repartition("problem", "island")
    for number in range(EPOCHS):
        evolved = stored(islands.mapInArrow(epoch(number), kind), "islands")
        # each island keeps its own best packing and receives the best of the island before it
        sent = evolved.select("problem", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("elite")[0].alias("guest"))
        islands = evolved.join(sent, ["problem", "island"]).select(
            "problem", "island", "lengths", F.array(F.col("elite")[0], F.col("guest")).alias("elite"))
    best = evolved.groupBy("problem").agg(F.min_by(F.col("elite")[0], F.struct("used", "island")).alias("numbers"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for problem, numbers, sizes in zip(*(batch.column(c).to_pylist() for c in ("problem", "numbers", "lengths")), strict=True):
                filled = [0] * (max(numbers) + 1)
                offsets = []
                for k, n in zip(numbers, sizes, strict=True):
                    offsets.append(filled[k])
                    filled[k] += n
                yield pa.RecordBatch.from_pydict({"problem": pa.array([problem]), "numbers": pa.array([numbers], pa.list_(pa.int32())),
                                                  "offsets": pa.array([offsets], pa.list_(pa.int64()))})

    placed = best.join(lengths, "problem").mapInArrow(place, "problem long, numbers array<int>, offsets array<long>")
    joined = problems.join(placed, "problem").select("problem", F.explode(F.arrays_zip("items", "numbers", "offsets")).alias("x")).select(
        *(F.col(f"x.items.{c}").alias(c) for c in columns),
        # even ids for packed sequences, odd ones for pieces that fill a sequence alone
        (2 * (F.col("problem") * (1 << 20) + F.col("x.numbers"))).cast("long").alias("sequence_id"), F.col("x.offsets").alias("offset"))
    full = pieces.where(F.col("length") == size).select(
        *columns, (2 * F.monotonically_increasing_id() + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return joined.union(full)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack rows with ``doc_id`` and ``text``: one row per piece, saying where it lies.

    Every row is packed, repeated ones too; an empty table gives no pieces. ``tokenizer_dir`` holds
    the tokenizer's file and defaults to the environment's ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(token_pieces(docs, path)).drop("at")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(documents(spark, tables_dir))
