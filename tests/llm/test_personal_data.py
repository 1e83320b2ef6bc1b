"""Personal data against plain regular expressions. All names, numbers and addresses here are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from strata.llm.personal_data import find_personal_data, personal_data_report
from tests.llm import corpus

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, hit):
    digits = [int(c) for c in hit if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in hit.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain(text):
    return [(kind, m.start(), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text or "") if _valid(kind, m[0])]


def _texts():
    rng = random.Random(8)
    pieces = ["ann@site.example", "a.b+c@x-y.co.uk", "_d@e.f", "@", ".", "+", "-", " ", "\n", "é", "😀", "1.2.3.4", "999.1.1.1", "10.0.0.255.7",
              "4111 1111 1111 1111", "4111-1111-1111-1112", "5500005555555559", "+1 (555) 010-9999", "+44 20 7946 0958", "12", "7", "(", ")", "word"]
    out = ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 14))) for _ in range(1500)]
    return [*out, *(t for _, t, *_ in corpus.rows()), "a@b.cc_x@y.zz", "a@b.c..x@d.e@f.g"]


def test_fixed_kinds_match_plain_expressions(spark):
    texts = _texts()
    rows = personal_data_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain(texts[r.doc_id])
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, *_ in want) for kind in PATTERNS], texts[r.doc_id]
        assert r.base_sha256 == sha256(listed.encode()).hexdigest(), (texts[r.doc_id], listed, r.spans)
        assert r.spans.startswith(listed)


def test_checksums_and_nearby_words_decide_on_the_other_kinds(spark):
    cases = {"pay to GB82 WEST 1234 5698 7654 32 now": ["account"], "pay to GB83 WEST 1234 5698 7654 32 now": [],
             "Call (555) 010-9999 today": ["local_phone"], "part (555) 010-9999 today": [], "phone +1 555 010 9999": ["phone"],
             "her social security number 078-05-1120": ["national_id"], "item 078-05-1120": []}
    docs = spark.createDataFrame([(t, 1) for t in cases], "text string, personal_data int")
    got = {r.text: [s.kind for s in r.personal_data] for r in find_personal_data(docs).collect()}
    assert got == cases


def test_long_texts_and_empty_tables(spark):
    many = " ".join(f"user{i}@mail.example" for i in range(30_000))
    rows = [(1, many), (2, "a" * 2_000_000), (3, "1.2" * 300_000), (4, "+1" + " 2" * 300_000), (5, "1 " * 500_000)]
    got = {r.doc_id: r for r in personal_data_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].n_email == 30_000 and got[1].spans.endswith(f"email:{len(many) - 22}:{len(many)}")
    assert got[2].n_email == 0 and [got[i].spans for i in (2, 4, 5)] == [""] * 3
    assert personal_data_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
