"""Secrets, quality, language, toxicity, scores, pieces and packing on small made-up corpora."""

from __future__ import annotations

import math
import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm import language_id, lm_score, packing, pieces, quality_rules, secret_scan, toxicity
from tests.llm import corpus


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus.rows(), corpus.SCHEMA).repartition(4)


# Made-up credentials for the tests.
KEY = "9f86d081884c7d659a2feaa0c55ad015"


def test_fixed_forms_of_secrets():
    text = f'password = "hunter2" Token: {KEY}x AKIA{"Q" * 14} passwd=secret: abcdefghijklmn'
    found = [(text[a:b], kind) for a, b, kind in secret_scan.pattern_spans(text)]
    assert found == [(f"Token: {KEY}x", "assign"), (KEY, "hex"), ("AKIA" + "Q" * 14, "access")]


def test_the_tag_model_finds_secrets_without_a_known_form(spark):
    # made-up lines: half hold a credential, half an address or a number
    lines = [(i, f'{corpus.prose(20, i)} {f"""token = "{i:04x}{KEY}" """ if i % 2 else f"mail a.{i}@host{i}.example.com 10.20.30.{i}"} {corpus.prose(9, -i)}')
             for i in range(300)]
    model = secret_scan.learn_secrets(spark.createDataFrame(lines, "doc_id long, text string"))
    secret = "Z".join((KEY[:9], KEY[9:20], KEY[20:32]))
    text = f'the credential = "{secret}" was sent by a.77@host9.example.com from 10.20.30.40'
    assert [(kind, text[a:b]) for a, b, kind in secret_scan.all_spans(text, model)] == [("learned", secret)]


def test_secrets_without_digits_short_ones_and_broken_ones_are_found(spark):
    # made-up credentials of five forms, and addresses and numbers that are none
    def line(i: int) -> str:
        a, b, c, d = (w.lower() for w in random.Random(i).choices(corpus.WORDS[:20], k=4))
        value = [f"{a}-{b}-{c}-{d}", f"{a}{b}!{c[:3]}#{i % 90}", f"{i:04x}{KEY}", f"{a}{i % 90}", f"{a[0].upper()}@{b[:2]}!{c[:3]}#{i % 90}"][i // 2 % 5]
        named = ["password", "secret", "token", "api_key"][i // 2 % 4] + (f' = "{value}"' if i % 3 else f": {value}")
        return f"{corpus.prose(20, i)} {named if i % 2 else f'mail a.{i}@host{i}.example.com 10.20.30.{i} well-known'} {corpus.prose(9, -i - 1)}"

    model = secret_scan.learn_secrets(spark.createDataFrame([(i, line(i)) for i in range(600)], "doc_id long, text string"))
    for name, secret in (("passphrase = ", "correct-horse-battery-staple"), ("pwd: ", "hunter22"), ("pwd = ", "P@ss!w0rd#24")):
        text = f"stone river {name}{secret} glass winter" if ":" in name else f'stone river {name}"{secret}" glass winter'
        assert [text[a:b] for a, b, _ in secret_scan.all_spans(text, model)] == [secret]
    assert not secret_scan.all_spans("stone river mail a.77@host9.example.com from 10.20.30.40 well-known", model)


def test_key_lists_are_learned_from_whatever_the_partitions(spark, monkeypatch):
    # made-up lists of keys, all close together
    lists = [(i, "\n".join(f'token = "{i * 40 + k:06x}{KEY}"' for k in range(40))) for i in range(30)]
    learned = []
    monkeypatch.setattr(secret_scan, "fit_tags", learned.append)
    for n in (1, 7):
        secret_scan.learn_secrets(spark.createDataFrame(lists, "doc_id long, text string").repartition(n), 50)
    assert learned[0] == learned[1] and len(learned[0]) == 50
    assert all(any(w.tags) and len(w.tags) <= secret_scan.LONGEST_WINDOW for w in learned[0])


def test_decoding_by_stretches_equals_decoding_whole_texts():
    rng = np.random.default_rng(3)
    for _ in range(300):
        step = rng.normal(size=(3, 3))
        step[0, 2] = secret_scan.BARRED
        scores = rng.normal(size=(rng.integers(1, 60), 3)) + [rng.uniform(0, 5), 0, 0]
        model = secret_scan.TagModel(np.zeros((secret_scan.N_FEATURES + 1, 3)), step)
        assert model.tags(scores).tolist() == secret_scan.best_tags(scores, step)


def test_masking_changes_only_rows_with_secrets(spark, docs):
    made_up = spark.createDataFrame([(900, f"my token={KEY} here", "en", None, 48, None, None, None)], corpus.SCHEMA)
    before = {r.doc_id: r for r in docs.union(made_up).collect()}
    after = {r.doc_id: r for r in secret_scan.mask_secrets(docs.union(made_up)).collect()}
    assert after.pop(900).text == "my <secret> here" and before.pop(900)
    assert {i for i in before if after[i] != before[i]} == {i for i, r in before.items() if secret_scan.pattern_spans(r.text or "")}


def test_text_statistics_match_a_plain_count(docs):
    rows = docs.select("text", quality_rules.text_statistics(F.col("text")).alias("s")).collect()
    for text, s in rows:
        words = corpus.words(text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if corpus.words(line)]
        assert (s.n_words, s.word_chars, s.n_dup_lines, s.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_learned_rules_reject_noise_and_keep_clean_texts(spark):
    texts = [(i, corpus.prose(80, i).replace(" ", "### " if i % 4 == 0 else " "), i % 4 != 0) for i in range(400)]
    labelled = spark.createDataFrame([(i, int(good)) for i, _, good in texts if i < 300], "doc_id long, quality int")
    docs = spark.createDataFrame([t[:2] for t in texts], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in quality_rules.rate_quality(docs, labelled).collect()}
    assert kept == {i: good for i, _, good in texts}
    # nothing to learn from: only the base rules apply
    assert quality_rules.drop_poor_documents(docs, labelled.limit(0)).count() == 400


def test_languages_of_held_out_texts(spark):
    stems = {"aa": ["kato", "milu", "sera"], "bb": ["grund", "schlo", "wecht"], "cc": ["ñaque", "illo", "uez"]}
    rows = [(i, " ".join(stems[lang][(i * k) % 3] + stems[lang][k % 3] for k in range(30)), lang)
            for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    docs = spark.createDataFrame([*rows, (998, None, "aa"), (999, "123 !", "bb")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify(docs, language_id.learn_languages(docs.where("doc_id < 90"))).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows)
    assert found[998].lang_pred == found[999].lang_pred == "und"
    assert language_id.learn_languages(docs.limit(0)) is None


def test_toxicity_of_held_out_texts(spark):
    # made-up insults stand in for hostile words
    rows = [(i, corpus.prose(60, i) + " blarg snorp" * (i % 5) * (i % 3 == 0)) for i in range(600)]
    toxic = {i: int("blarg" in t) for i, t in rows}
    docs = spark.createDataFrame([*rows, (997, None), (998, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic[i]) for i in range(400)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.rate_toxicity(docs, toxicity.learn_severity(docs, labels)).collect()}
    assert {i: int(found[i].toxic) for i in toxic} == toxic
    assert not found[997].toxic and found[998].severity == 0
    held = [found[i].severity for i in range(400, 600) if toxic[i] and i % 5 == 4], [found[i].severity for i in range(400, 600) if not toxic[i]]
    assert min(held[0]) > max(held[1])


def test_toxicity_keeps_its_cut_when_few_of_the_clean_texts_are_learned_from(spark, monkeypatch):
    # a made-up insult that all 100 toxic texts hold, and 300 of the 900 others: a quarter of its texts are toxic
    rows = [(i, corpus.prose(30, i) + " blarg" * (i % 10 < 4), int(i % 10 == 0)) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for most in (1000, 100):
        monkeypatch.setattr(toxicity, "MAX_PER_LABEL", most)
        found = toxicity.rate_toxicity(docs, toxicity.learn_severity(docs, docs.select("doc_id", "toxic")))
        chance = found.where("doc_id % 10 < 4").agg(F.avg("probability")).first()[0]
        assert 0.15 < chance < 0.35
        assert found.where("toxic").count() == 0


def test_scores_match_a_plain_automaton(docs):
    low = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    texts = {i: [*corpus.words((t or "").translate(low)), None] for i, t, *_ in corpus.rows() if i is not None and i != 5}
    rows = docs.where("doc_id is not null and doc_id != 5")
    # arcs of every state: how often each token came next
    arcs = defaultdict(Counter)
    for i, tokens in texts.items():
        if i % 3:
            for k, token in enumerate(tokens):
                before = (None, *tokens)[max(k - 1, 0):k + 1]
                for n in range(len(before) + 1):
                    arcs[tuple(before[len(before) - n:])][token] += 1
    total, known = sum(arcs[()].values()), len(arcs[()])

    def chance(state, token):
        if not state:
            return (arcs[()][token] + 0.5) / (total + 0.5 * (known + 1))
        prior = lm_score.PRIORS[len(state) - 1]
        return (arcs[state][token] + prior * chance(state[1:], token)) / (sum(arcs[state].values()) + prior)

    scored = lm_score.score_texts(rows, F.col("doc_id") % 3 != 0).collect()
    assert len(scored) == rows.count()
    for r in scored:
        score, state = 0.0, (None,)
        for token in texts[r.doc_id]:
            while state and not arcs[state][token]:
                prior = lm_score.PRIORS[len(state) - 1]
                score += math.log10(prior / (sum(arcs[state].values()) + prior))
                state = state[1:]
            score += math.log10(chance(state, token))
            state = (*state, token)[-2:]
            while state and not arcs[state]:
                state = state[1:]
        base = sum(math.log10(chance((), token)) for token in texts[r.doc_id])
        assert (r.train_tokens, r.n_tokens, r.n_known) == (total, len(texts[r.doc_id]), sum(arcs[()][t] > 0 for t in texts[r.doc_id]))
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isclose(r.score, score, rel_tol=1e-9)


def test_scores_do_not_depend_on_how_a_block_is_parted(docs, monkeypatch):
    def scores():
        return sorted((r.doc_id or -1, r.n_tokens, round(r.score, 6)) for r in lm_score.score_texts(docs, F.lit(True)).collect())
    whole = scores()
    monkeypatch.setattr(lm_score, "PART_TOKENS", 100)
    monkeypatch.setattr(lm_score, "text_buckets", lambda _: 7)
    assert scores() == whole


def test_pieces_equal_the_library_and_decode_to_the_text(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    library = SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_texts(docs, path)
    texts = Counter((i, t or "") for i, t, *_ in corpus.rows())
    assert Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect()) == Counter(
        {(i, tuple(library.encode(t))): n for (i, t), n in texts.items()})
    assert Counter(map(tuple, pieces.decode_ids(encoded, path).collect())) == texts


def test_long_words_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    library, vocabulary = SentencePieceProcessor(model_file=path), pieces.Vocabulary(path)
    rng = random.Random(1)
    joined = "".join(rng.choice(corpus.WORDS) for _ in range(15_000))
    texts = ["a" * 100_000, "a" * 77, joined, joined.lower()[:301], "\u4e2d\u6587\u5b57" * 7000, "=" * 5000 + " " * 3000 + "x", "ab" * 4000 + "\n" * 50 + "\t x", " ", "\n"]
    for text in texts:
        begun = time.perf_counter()
        ids = vocabulary.encode([text])[0]
        assert time.perf_counter() - begun < 5
        assert ids.tolist() == library.encode(text)
    # the bounded store of words starts anew without a change of results
    vocabulary.limit = 10
    assert [i.tolist() for i in vocabulary.encode(texts[1:4])] == library.encode(texts[1:4])


def test_packing_places_every_token_once(docs):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    want = Counter()
    for i, text, *_ in corpus.rows():
        n = len(model.encode(text or "", add_special_tokens=False).ids) + 1
        want.update((i, k, start, min(4096, n - start)) for k, start in enumerate(range(0, n, 4096)))
    got = packing.pack_documents(docs).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length) for r in got) == want
    filled: dict[int, int] = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 4096 and len(filled) <= 1 + -(-sum(filled.values()) // 4096)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert packing.pack_documents(none).count() == lm_score.score_texts(none, F.lit(True)).count() == 0
    assert secret_scan.mask_secrets(none).count() == 0


def test_a_secret_is_masked_beyond_the_end_of_its_pattern():
    text = "password = abcdefghijkl!Zx9#Qr77 end"  # made up for this test

    class Whole:
        def spans(self, _):
            return [(11, 32, "learned"), (11, 20, "learned")]

    assert [text[a:b] for a, b, _ in secret_scan.all_spans(text, Whole())] == ["password = abcdefghijkl", "abcdefghijkl!Zx9#Qr77"]
