"""Periodic runs against a plain search over all periods."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.periodic_runs import repetition_report, with_runs
from tests.llm import corpus


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(6, 4 * q) and not any(words[i:j + q - p] == words[i + p:j + q] for p in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found)


def collapsed(words, runs):
    gone = {k for start, length, q in runs for k in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts():
    rng = random.Random(4)
    out = [t for _, t, *_ in corpus.rows() if len(t or "") < 3000]
    for q in [1, 2, 3, 5, 6, 7, 8, 9, 12, 15, 16, 17, 23, 31, 32, 33, 40, 63, 64]:
        for letters in (2, 60):  # few different words make periods inside the period
            unit = [f"w{rng.randrange(letters)}" for _ in range(q)]
            n = rng.randrange(3 * q, 9 * q + 8)
            out.append(" ".join([*corpus.prose(rng.randrange(9), q).split(), *(unit * 10)[:n], *corpus.prose(rng.randrange(9), q + 1).split()]))
    out.append("\n".join(["a b"] * 40 + ["a"] * 30 + ["a b c"] * 50 + ["a a a b"] * 33 + ["x"] + (["a"] * 40 + ["b"]) * 6))
    return [*out, *(" ".join(rng.choice("ab") for _ in range(rng.randrange(300))) for _ in range(40))]


def test_runs_and_collapsed_texts_match_a_plain_search(spark):
    texts = _texts()
    got = with_runs(spark.createDataFrame([(t, 7) for t in texts], "text string, Runs int").coalesce(2))
    assert got.columns == ["text", "runs", "collapsed"]
    for r in got.collect():
        runs = plain_runs(corpus.words(r.text))
        assert [tuple(x) for x in r.runs] == runs, r.text
        assert r.collapsed == collapsed(corpus.words(r.text), runs)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=24), st.integers(1, 7)), max_size=5))
def test_any_mixture_of_repeats(parts):
    import numpy as np
    import pyarrow as pa

    from strata.llm.periodic_runs import _analysed

    words = [w for unit, times in parts for w in unit * times]
    data = np.frombuffer(" ".join(words).encode() or b" ", np.uint8)
    runs, text = _analysed(data, np.array([0, len(data)]))
    want = plain_runs(words)
    assert [tuple(r.values()) for r in runs.to_pylist()[0]] == want
    assert text.equals(pa.array([collapsed(words, want)]))


def test_the_report_names_the_most_repetitive_run(spark):
    rows = [(1, "x " * 8 + "a b c d " * 9), (2, None), (3, ""), (3, "no run here"), (None, "y " * 6)]
    got = {(r.doc_id, r.n_runs): r for r in repetition_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    first = got[1, 2]
    assert (first.start, first.length, first.period, first.exponent_milli) == (8, 36, 4, 9000)
    assert first.runs_sha256 == sha256(b"0,8,1\n8,36,4\n").hexdigest()
    assert first.collapsed_sha256 == sha256(b"x a b c d").hexdigest()
    assert got[2, 0].start is None and got[2, 0].runs_sha256 == got[2, 0].collapsed_sha256 == sha256(b"").hexdigest()
    assert got[None, 1].exponent_milli == 6000 and len(got) == 4


def test_an_empty_table_gives_no_rows(spark):
    assert repetition_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("words", [["a"] * 400_000, ["a", "b", "a", "a", "b"] * 80_000, [f"w{i % 9973}" for i in range(400_000)]])
def test_long_repetitive_texts_stay_quick(spark, words):
    row = with_runs(spark.createDataFrame([(" ".join(words),)], "text string")).select("runs").first()
    assert len(row.runs) >= 1 and max(r.length for r in row.runs) == len(words)
