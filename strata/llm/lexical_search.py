"""Ranked lexical search over a length-stratified index.

A document's score for a query sums, over the query's terms, the term's weight times an impact that depends on
how often the term occurs in the document (``tf``) and on the document's length, as a whole number ``m``. So

* the index groups documents by length: within a stratum one ``m`` holds for all, and postings come by ``tf``;
* an impact is computed once for each ``m`` and ``tf``, not for each posting;
* no document of a stratum can score more than the terms' highest impacts allow. Longer documents score
  less, so a query visits strata from the shortest on and stops where that bound falls below its tenth best.

The index is a table with one row per about 2 MB of text. Searching reads it twice, for the terms'
frequencies and for the scores; each task hands on only its ten best documents per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import documents, stored, table
from strata.llm.textbytes import LOWER, binary_column, ragged, slices, span_hashes, word_spans
from strata.sources.tables import work_root

BEST = 10
# Queries searched together: their texts fit in the driver and in every task.
BLOCK_QUERIES = 1000
BLOCK_CHARS = 4 << 20
# Rows without an id come last among equals.
NO_ID = (1 << 63) - 1

# Bytes that part terms: all of ASCII but digits and letters.
GAP = np.zeros(256, bool)
GAP[:128] = True
for _first, _last in (b"09", b"AZ", b"az"):
    GAP[_first:_last + 1] = False

# A row of the index: documents by length, then postings by term, length and frequency. ``kinds`` are the
# pairs of length and frequency that occur; a posting names its document and its kind.
INDEX = {"ids": np.int64, "terms": np.uint64, "ends": np.int64, "places": np.int32, "kind": np.int32,
         "kind_length": np.int64, "kind_tf": np.int64}


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, in lower case as far as A to Z go, and how many each text has."""
    starts, ends, counts = word_spans(data, offsets, GAP)
    return span_hashes(LOWER[data], starts, ends), counts


def _index_row(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    hashes, counts = _terms(data, offsets)
    order = np.argsort(counts, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    owner = np.repeat(place, counts)
    by = np.lexsort((owner, hashes))
    hashes, owner = hashes[by], owner[by]
    new = np.flatnonzero(np.append(True, (np.diff(hashes) != 0) | (np.diff(owner) != 0))[:len(hashes)])
    tf = np.diff(np.append(new, len(hashes)))
    hashes, owner = hashes[new], owner[new]
    length = counts[order][owner]
    kinds, kind = np.unique(np.stack([length, tf]), axis=1, return_inverse=True)
    by = np.lexsort((kind.ravel(), hashes))
    hashes, owner, kind = hashes[by], owner[by], kind.ravel()[by]
    first = np.flatnonzero(np.append(True, np.diff(hashes) != 0)[:len(hashes)])
    return {"ids": ids[order], "terms": hashes[first], "ends": np.append(first[1:], len(hashes))[:len(first)], "places": owner,
            "kind": kind, "kind_length": kinds[0], "kind_tf": kinds[1]}


def build_index(docs: DataFrame) -> DataFrame:
    """The index of all ``docs`` (columns doc_id and text), a stored table.

    Columns ``documents`` and ``length`` count its texts with a term, and their terms. Null and empty texts
    are in no stratum. Repeated rows are documents of their own.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            ids = batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            row = _index_row(ids, data, offsets)
            sizes = [len(np.unique(row["places"])), int(row["kind_tf"][row["kind"]].sum())]
            yield pa.RecordBatch.from_arrays(
                [*[pa.array([size], pa.int64()) for size in sizes],
                 *[binary_column(row[k].astype(t), np.array([len(row[k])])) for k, t in INDEX.items()]], ["documents", "length", *INDEX])

    schema = "documents bigint, length bigint, " + ", ".join(f"{k} binary" for k in INDEX)
    return stored(docs.select("doc_id", "text").mapInArrow(build, schema), "lexical_index")


def _rows(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for i in range(len(batch)):
            yield {c: np.frombuffer(batch.column(c)[i].as_buffer(), INDEX[c]) for c in columns}


class Queries:
    """A block of queries as arrays: their distinct terms, and which of them each query holds how often."""

    def __init__(self, rows: list[Row]):
        texts = [(r["text"] or "").encode() for r in rows]
        offsets = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) for t in texts], out=offsets[1:])
        hashes, counts = _terms(np.frombuffer(b"".join(texts) or b" ", np.uint8), offsets)
        self.terms, term = np.unique(hashes, return_inverse=True)
        pairs, self.times = np.unique(np.stack([np.repeat(np.arange(len(rows)), counts), term.ravel()]), axis=1, return_counts=True)
        self.term = pairs[1]
        self.first = np.searchsorted(pairs[0], np.arange(len(rows) + 1))

    def ranges(self, row: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Where each term's postings begin and end in a row of the index."""
        if not len(row["terms"]):
            return np.zeros((2, len(self.terms)), np.int64)
        at = np.minimum(np.searchsorted(row["terms"], self.terms), len(row["terms"]) - 1)
        begin = np.where(at > 0, row["ends"][at - 1], 0)
        return begin, np.where(row["terms"][at] == self.terms, row["ends"][at], begin)


def term_frequencies(index: DataFrame, queries: Queries) -> np.ndarray:
    """In how many documents each term of the block occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(queries.terms), np.int64)
        for row in _rows(batches, ["terms", "ends"]):
            begin, end = queries.ranges(row)
            found += end - begin
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["term", "documents"])

    sums = index.select("terms", "ends").mapInArrow(count, "term bigint, documents bigint").groupBy("term").agg(F.sum("documents").alias("n"))
    out = np.zeros(len(queries.terms), np.int64)
    for r in sums.collect():  # at most the terms of one block of queries
        out[r["term"]] = r["n"]
    return out


def _impact(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    return (1_000_000_000 * tf) // (1000 * tf + 8 * m)


def _search_row(row: dict[str, np.ndarray], queries: Queries, weights: np.ndarray, documents: int, length: int,
                best: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Put the documents of one row of the index among each query's best so far (scores, ids)."""
    begin, end = queries.ranges(row)
    if not (end > begin).any():
        return
    impacts = _impact(row["kind_tf"], 25 + 75 * row["kind_length"] * documents // length)
    strata, stratum_starts = np.unique(row["kind_length"], return_index=True)
    m = 25 + 75 * strata * documents // length
    highest = np.zeros(len(begin), np.int64)
    held = np.flatnonzero(end > begin)
    posting_tf = np.append(row["kind_tf"][row["kind"]], 0)
    highest[held] = np.maximum.reduceat(posting_tf, np.stack([begin[held], end[held]], axis=1).ravel())[::2]
    kind_ends = np.append(stratum_starts[1:], len(row["kind_length"]))
    postings = np.repeat(np.arange(len(row["terms"])), np.diff(row["ends"], prepend=0)) * (len(row["kind_length"]) + 1) + row["kind"]
    rank = np.searchsorted(row["terms"], queries.terms)
    for q, (scores, ids) in enumerate(best):
        mine = slice(queries.first[q], queries.first[q + 1])
        terms, times = queries.term[mine], queries.times[mine]
        times, terms = times[end[terms] > begin[terms]], terms[end[terms] > begin[terms]]
        if not len(terms):
            continue
        worth = times * weights[terms]
        least = scores[-1] if len(scores) == BEST else 1
        bounds = (worth[:, None] * _impact(highest[terms][:, None], m[None, :])).sum(axis=0)
        visited = int(np.searchsorted(-bounds, -least, "right"))  # bounds fall from stratum to stratum
        if not visited:
            continue
        stop = np.searchsorted(postings, rank[terms] * (len(row["kind_length"]) + 1) + kind_ends[visited - 1])
        sizes = stop - begin[terms]
        which, step = ragged(sizes)
        at = begin[terms][which] + step
        total = np.zeros(len(row["ids"]), np.int64)
        np.add.at(total, row["places"][at], worth[which] * impacts[row["kind"][at]])
        good = np.flatnonzero(total >= least)
        scores, ids = np.append(scores, total[good]), np.append(ids, row["ids"][good])
        top = np.lexsort((ids, -scores))[:BEST]
        best[q] = scores[top], ids[top]


def _search_block(index: DataFrame, rows: list[Row], documents: int, length: int) -> DataFrame:
    """The best documents of each task for each query of a block: query (its number), doc_id, score."""
    queries = Queries(rows)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in term_frequencies(index, queries)], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(rows)
        for row in _rows(batches, list(INDEX)):
            _search_row(row, queries, weights, documents, length, best)
        ids = np.concatenate([i for _, i in best] or [none])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(s) for s, _ in best])), pa.array(ids, mask=ids == NO_ID),
             pa.array(np.concatenate([s for s, _ in best] or [none]))], ["query", "doc_id", "score"])

    return index.select(*INDEX).mapInArrow(search, "query bigint, doc_id bigint, score bigint")


def _blocks(queries: DataFrame) -> Iterator[list[Row]]:
    """Queries in blocks of bounded size, one at a time."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        if block and (len(block) == BLOCK_QUERIES or size + len(row["text"] or "") > BLOCK_CHARS):
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row["text"] or "")
    if block:
        yield block


def search(index: DataFrame, queries: DataFrame) -> DataFrame:
    """The ``BEST`` documents for each query (columns item_id and text): item_id, rank from 1, doc_id, score.

    Only scores above 0 count; equal ones come by ascending doc_id. A query without terms, or whose terms no
    document has, finds nothing. Repeated queries are answered each for itself.
    """
    spark = index.sparkSession
    sizes = index.agg(F.sum("documents").alias("n"), F.sum("length").alias("l")).first()
    item = queries.schema["item_id"].dataType.simpleString()
    folder, schema = f"{work_root(spark)}/found", f"item_id {item}, rank int, doc_id bigint, score bigint"
    spark.createDataFrame([], schema).write.parquet(folder)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    for rows in _blocks(queries.select("item_id", "text")) if sizes["l"] else ():
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"query bigint, item_id {item}")
        found = _search_block(index, rows, sizes["n"], sizes["l"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
        found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents most like each benchmark item, by their words."""
    return search(build_index(documents(spark, tables_dir)), table(spark, tables_dir, "benchmark"))
