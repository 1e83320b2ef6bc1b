"""Lexical search against scoring every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from strata.llm import lexical_search, textbytes
from strata.llm.lexical_search import build_index, search
from tests.llm import corpus

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_search(docs, queries):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    bags = [(i, b, b.total()) for i, b in bags if b]
    n_docs, length = len(bags), sum(n for *_, n in bags)
    df = Counter(t for _, b, _ in bags for t in b)
    out = []
    for item, text in queries:
        found = []
        for i, bag, n in bags:
            m = 25 + 75 * n * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in terms(text) if bag[t])
            if score > 0:
                found.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(found)[:10], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("slice_rows", [1 << 30, 7])
def test_results_match_scoring_everything(spark, monkeypatch, slice_rows):
    docs = [(r[0], r[1]) for r in corpus.rows()] + [(100 + i, corpus.prose(5 + i % 90, i)) for i in range(300)]
    queries = [(i, corpus.prose(3 + i, 1000 + i)) for i in range(25)] + [(90, "Stone STONE stone"), (90, "été"), (91, ""), (92, None), (None, "unknownword")]
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 11)
    whole = textbytes.slices
    monkeypatch.setattr(lexical_search, "slices", lambda batches: whole(batches, rows=slice_rows))
    index = build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    got = search(index, spark.createDataFrame(queries, "item_id long, text string")).collect()
    assert sorted(map(tuple, got), key=repr) == plain_search(docs, queries)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert search(build_index(none), some.withColumnRenamed("doc_id", "item_id")).collect() == []
    assert search(build_index(some), none.withColumnRenamed("doc_id", "item_id")).collect() == []
