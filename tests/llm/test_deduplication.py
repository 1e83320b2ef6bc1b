"""Exact, near and passage deduplication against plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import near_dedup, repeated_text
from strata.llm.components import components
from strata.llm.exact_dedup import drop_exact_duplicates, exact_groups
from strata.llm.near_dedup import drop_near_duplicates, near_groups, signature
from strata.llm.repeated_text import LENGTH, NO_ID, first_places, remove_repeats, string_classes
from tests.llm import corpus


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus.rows(), corpus.SCHEMA).repartition(5)


def test_exact_groups_keep_the_longest_then_the_smallest_id(docs):
    groups = defaultdict(list)
    for doc_id, text, *_ in corpus.rows():
        groups["".join(corpus.words(text))].append((-len(text or ""), doc_id is None, doc_id or 0))
    want = Counter((min(g)[2], len(g)) for g in groups.values() for _ in g)
    got = exact_groups(docs, fan_in=2).collect()
    assert Counter((r.keep_id or 0, r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def test_dropping_duplicates_leaves_one_row_of_each_group_with_its_columns(docs):
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    texts = ["".join(corpus.words(r.text)) for r in left.collect()]
    assert len(texts) == len(set(texts)) == len({"".join(corpus.words(r[1])) for r in corpus.rows()})


def _shingles(text):
    words = corpus.words((text or "").lower() if (text or "").isascii() else text)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_groups_match_all_pairs(docs):
    rows = [(i, _shingles(t)) for i, t, *_ in corpus.rows()]
    group = list(range(len(rows)))
    for a, (_, x) in enumerate(rows):
        for b, (_, y) in enumerate(rows[:a]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    want = Counter()
    for a, (i, x) in enumerate(rows):
        ids = [rows[k][0] for k in range(len(rows)) if group[k] == group[a]]
        want[i, len(x), min((k for k in ids if k is not None), default=None)] += 1
    got = near_groups(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert sum(r.kept for r in got) == len(set(group)) == drop_near_duplicates(docs).count()


def test_large_groups_of_near_copies_are_one(spark):
    base = corpus.prose(200, 1).split()
    near = [(i, " ".join([*base[:i], f"changed{i}", *base[i + 1:]])) for i in range(60)]
    got = near_groups(spark.createDataFrame(near, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_copies_tied_by_their_original_alone_and_near_misses(spark):
    # made up: 80 edits of one text, each close to it but not to each other, and 40 texts that just miss it
    base = corpus.prose(400, 2).split()

    def edited(i, changes):
        words, rng = list(base), np.random.default_rng(i)
        for at in rng.choice(80, changes, replace=False) * 5:
            words[at] = f"edit{i}x{at}"
        return " ".join(words)

    texts = [(i, edited(i, 11)) for i in range(1, 81)] + [(i, edited(i, 14)) for i in range(81, 121)] + [(0, " ".join(base))]
    sets = {i: _shingles(t) for i, t in texts}
    group = {i: i for i in sets}
    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and 100 * len(x & y) >= 75 * len(x | y):
                group = {k: min(group[a], group[b]) if g in (group[a], group[b]) else g for k, g in group.items()}
    got = near_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == group and 1 < len(set(group.values())) < 60


def test_texts_that_just_miss_each_other_make_no_row_per_pair(spark, monkeypatch):
    # made up: 300 edits of one text that share about 68% of their shingles, and one text close to each of the first 20
    base, rng, kept, sizes = corpus.prose(800, 3).split(), np.random.default_rng(8), near_dedup.stored, {}

    def edited(words, i, changes):
        at = set(rng.choice(160, changes, replace=False) * 5)
        return [f"edit{i}x{k}" if k in at else w for k, w in enumerate(words)]

    def counted(df, name):
        out = kept(df, name)
        sizes[name] = max(out.count(), sizes.get(name, 0))
        return out

    monkeypatch.setattr(near_dedup, "stored", counted)
    texts = [edited(base, i, 16) for i in range(300)]
    texts += [edited(texts[i], 300 + i, 2) for i in range(20)]
    got = near_groups(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 300 for i in range(320)}
    assert max(sizes.values()) <= near_dedup.BANDS * len(texts), sizes


def test_signatures_estimate_the_similarity_of_sets():
    rng = np.random.default_rng(5)
    shared = rng.integers(0, 1 << 63, 3000, np.uint64)
    a, b = (np.r_[shared, rng.integers(0, 1 << 63, 1000, np.uint64)] for _ in range(2))
    assert abs((signature(a) == signature(b)).mean() - 0.6) < 0.15


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(139, 200), (7, 7)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in [*range(100, 140), 200]}


def test_string_classes_are_the_equal_strings_of_a_ring():
    rng = np.random.default_rng(2)
    part = rng.integers(0, 3, 90, np.uint8)
    text = np.r_[part, rng.integers(0, 3, 70, np.uint8), part, np.zeros(130, np.uint8)]
    ring = np.r_[text, text].tobytes()
    found = defaultdict(set)
    for place, number in zip(*string_classes(text), strict=True):
        found[number].add(ring[place:place + LENGTH])
    assert all(len(s) == 1 for s in found.values())
    assert len(found) == len({ring[i:i + LENGTH] for i in range(len(text))})
    places = np.arange(5, len(text), 2)
    first = {}
    assert list(first_places(text, places)) == [first.setdefault(ring[p:p + LENGTH], p) for p in places]


def test_long_texts_are_sorted_in_runs(monkeypatch):
    text = (corpus.prose(100, 1) + " ") * 3
    docs = pa.table({"file": [1, 1], "row": [0, 1], "doc_id": [7, 8], "text": [text, text[300:]]})
    anchors = np.concatenate([repeated_text.string_anchors(np.frombuffer(t.encode(), np.uint8)) for t in docs["text"].to_pylist()])
    known = pa.table({name: pa.array([], kind) for name, kind in (("kind", pa.int32()), ("bucket", pa.int64()), ("n", pa.int64()))})
    strings = [[t[i:i + LENGTH] for i in range(len(t) - LENGTH + 1)] for t in (text.encode(), text[300:].encode())]
    n_asked = []
    for size in (1 << 19, 200):
        monkeypatch.setattr(repeated_text, "RUN_BYTES", size)
        block = repeated_text.Block(docs, known)
        rows = block.requests((1, 0), anchors.astype(np.uint32), 3).to_pylist()
        asked = [s for r in rows[1:] for s in _asked(r["asked"], np.frombuffer(r["sizes"], "<u4"))]
        assert set(asked) == {s for t in strings for s in t}
        n_asked.append(len(asked))
        # the first text has what it asks for nowhere earlier, the second all of it: runs of the block tell each other
        earlier = np.array([s in strings[0] for s in asked]) & np.concatenate(
            [np.repeat(np.frombuffer(r["own"], "<u4") == 8, np.frombuffer(r["sizes"], "<u4")) for r in rows[1:]])
        gone = block.removed((rows[0]["asked"], rows[0]["sizes"], rows[0]["own"]), earlier)
        assert not gone[:len(text.encode())].any() and gone[len(text.encode()):].all()
    assert n_asked[0] == len({s for t in strings for s in t}) < n_asked[1]


def _asked(text, sizes):
    at = 0
    for n in sizes:
        yield from (text[i:i + LENGTH] for i in range(at, at + n))
        at += n + LENGTH - 1


@pytest.mark.parametrize("n_buckets", [1, 7])
def test_repeated_passages_match_a_search_for_every_string(docs, monkeypatch, n_buckets):
    monkeypatch.setattr(repeated_text, "text_buckets", lambda *_: n_buckets)
    texts = [(NO_ID if i is None else i, (t or "").encode()) for i, t, *_ in corpus.rows()]
    first: dict[bytes, int] = {}
    for i, text in texts:
        for p in range(len(text) - LENGTH + 1):
            first[text[p:p + LENGTH]] = min(i, first.get(text[p:p + LENGTH], NO_ID))
    want = Counter()
    for i, text in texts:
        gone = bytearray(len(text))
        for p in range(len(text) - LENGTH + 1):
            if first[text[p:p + LENGTH]] < i:
                gone[p:p + LENGTH] = b"\1" * LENGTH
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        want[i, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g)] += 1
    got = Counter((NO_ID if r[0] is None else r[0], *r[1:4], bytes(r[4])) for r in remove_repeats(docs).collect())
    assert got == want


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates, remove_repeats])
def test_an_empty_table_gives_no_rows(docs, drop):
    assert drop(docs.limit(0)).count() == 0
