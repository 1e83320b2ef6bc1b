"""Secret scans: fixed patterns, and a conditional random field for secrets without a known form.

A linear-chain conditional random field tags every token of a text: B where a secret begins, I inside
one, O elsewhere. Features are a token's shape and mixture of characters, its neighbours and traits of
the whole file. Each feature belongs to one token, so the scores of a token and of its effect on its
neighbours are worked out once per distinct token. The best tag sequence is found by Viterbi, which
only has to look at stretches where a secret could score above none at all.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, fresh_name
from strata.llm.textbytes import mix

# Forms of secrets that are always reported: kind, pattern, group to measure, least length.
PATTERNS = (
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
ASSIGN_NAMES = ("passw", "secret", "token", "api")
LEARNED = "learned"

# The model learns from at most so many windows, out of at most so many documents.
MAX_WINDOWS = 3_000
MAX_DOCUMENTS = 10_000
LONGEST_WINDOW = 24
OVERLAP = 8
# How much likelier than others windows are drawn that hold a digit, or a secret of fixed form.
DIGIT_ODDS, SECRET_ODDS = 30, 1000
LONG_RUN = 12
N_FEATURES = 1 << 13
BESIDE = (-3, -2, -1, 1, 2)
# Characters of distinct tokens, each with some for its scores, that a process remembers.
REMEMBERED = 6 << 20
# Scores of what cannot be, and of the tags O, B and I at a text's start.
BARRED = -1e9
FIRST = np.array([0.0, 0.0, BARRED])

_DIGIT = re.compile(r"[0-9]")
_VALUE = re.compile(r"[A-Za-z0-9+/_.=-]+")
_TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]+|[^\sA-Za-z0-9+/_.=-]")
_VALUE_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")
_FORM = str.maketrans(ascii_letters + digits, "a" * 26 + "A" * 26 + "0" * 10)
_REPEATED = re.compile(r"a+|A+|0+")
_KINDS = (("d", frozenset(digits)), ("x", frozenset(ascii_letters) - frozenset("abcdefABCDEF")), ("u", frozenset(ascii_uppercase)),
          ("p", frozenset(".")), ("s", frozenset("-+/_=")))
_PLACES = [zlib.crc32(f"{place}:".encode()) for place in BESIDE]
# What may follow a value of fixed form without a gap and still belong to the secret.
_JOINED = re.compile(r"(?:[!@#$%^*~]+[A-Za-z0-9+/_.=-]+)*")

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """Start, end and kind of every secret of a fixed form, by start and then kind.

    Matches are leftmost and do not overlap within a kind; a match with too short a value is dropped.
    """
    low = text.lower()
    found = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        if kind == "assign" and not any(name in low for name in ASSIGN_NAMES):
            continue
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def digit_runs(text: str) -> list[tuple[int, int]]:
    """Runs of value characters with a digit and at least ``LONG_RUN`` characters."""
    runs, at = [], 0
    while m := _DIGIT.search(text, at):
        start = m.start()
        while start > at and text[start - 1] in _VALUE_CHARS:
            start -= 1
        at = _VALUE.match(text, start).end()
        if at - start >= LONG_RUN:
            runs.append((start, at))
    return runs


def _slot(feature: str) -> int:
    return zlib.crc32(feature.encode()) % N_FEATURES


@lru_cache(1 << 14)
def _form_slots(shape: str, length: int) -> tuple[list[int], list[int]]:
    """Features of a token's shape and length for itself, and of its shape for each place of ``BESIDE``."""
    return [_slot(f"shape={shape}"), _slot(f"length={length}")], [_slot(f"{place}:shape={shape}") for place in BESIDE]


def _shape(token: str) -> str:
    """Kinds of characters in a token, a run as one; of a long shape its beginning and how often the kind changes."""
    short = _REPEATED.sub(lambda m: m[0][0], token.translate(_FORM))
    return short if len(short) <= 6 else short[:3] + "~" + str(min(len(short) // 8, 6))


def _mixture(token: str) -> str:
    """How evenly the characters of a token are spread, and which kinds it holds."""
    held, n = set(token), len(token)
    spread = math.log2(n) - (sum(c * math.log2(c) for c in map(token.count, held)) / n if len(held) < n else 0)
    return f"{int(spread * 2 + 1e-9)}{''.join(kind for kind, chars in _KINDS if not chars.isdisjoint(held))}"


def token_features(token: str) -> list[int]:
    """Features that a token gives to itself (3), and then to the token for which it is at each place of ``BESIDE`` (2 each)."""
    own, beside = _form_slots(_shape(token), min(len(token), 64) // 4)
    word = token.lower().encode()
    out = [*own, _slot(f"mixture={_mixture(token)}")]
    for start, shape in zip(_PLACES, beside, strict=True):
        out += (zlib.crc32(word, start) % N_FEATURES, shape)
    return out


def text_features(text: str) -> list[int]:
    """Features that all tokens of a text share."""
    return [_slot(f"runs{min(len(digit_runs(text)).bit_length(), 6)}"), _slot(f"size{min(len(text).bit_length(), 20)}"), _slot("bias")]


def named_values(text: str) -> list[int]:
    """Where values end that a name calls secret, also shorter ones than are always reported.

    With all that is joined to it, such a value has the least length of the fixed form, or half of it and a digit.
    """
    low = text.lower()
    if not any(name in low for name in ASSIGN_NAMES):
        return []
    _, pattern, group, least = PATTERNS[0]
    values = [(m.start(group), _JOINED.match(text, m.end(group)).end(), m.end(group)) for m in pattern.finditer(text)]
    return [value for start, end, value in values if end - start >= (least // 2 if _DIGIT.search(text, start, end) else least)]


def pattern_tags(text: str, spans: list[tuple[int, int]]) -> list[int]:
    """Tags of a text's tokens according to the fixed patterns, used to learn from.

    A secret begins at the token that holds the value, not at its name, and goes on over what is joined to it.
    """
    tags, starts = [0] * len(spans), [start for start, _ in spans]
    for end in sorted({end for _, end, _ in pattern_spans(text)} | set(named_values(text))):
        first = bisect_left(starts, end) - 1
        last = bisect_left(starts, _JOINED.match(text, spans[first][1]).end())
        tags[first:last] = [1] + [2] * (last - first - 1)
    return tags


def best_tags(scores: np.ndarray, step: np.ndarray, start: np.ndarray = FIRST) -> list[int]:
    """The best tag sequence for the scores of each token's tags, by Viterbi."""
    best, back = scores[0] + start, []
    for row in scores[1:]:
        paths = best[:, None] + step
        back.append(paths.argmax(axis=0))
        best = paths.max(axis=0) + row
    out = [int(best.argmax())]
    for pointers in reversed(back):
        out.append(int(pointers[out[-1]]))
    return out[::-1]


class _Lexicon(dict):
    """Numbers of distinct tokens, and the scores of the features that each gives to itself and its neighbours."""

    def __init__(self, emit: np.ndarray) -> None:
        self.emit, self.fresh, self.held = emit, [], 0
        self.scores = np.zeros((1 << 12, 1 + len(BESIDE), 3))

    def __missing__(self, token: str) -> int:
        self[token] = number = len(self)
        self.fresh.append(token)
        self.held += len(token) + 50
        return number

    def look_up(self, tokens: list[str]) -> np.ndarray:
        if self.held > REMEMBERED:
            self.clear()
            self.held = 0
        numbers = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        if self.fresh:
            while len(self) > len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            slots = np.array([token_features(t) for t in self.fresh])
            self.scores[len(self) - len(self.fresh):len(self)] = np.add.reduceat(
                self.emit[slots], [0, *range(3, slots.shape[1], 2)], axis=1)
            self.fresh = []
        return self.scores[numbers]


@dataclass
class TagModel:
    """Weights of features by tag (``emit``) and of tag pairs (``step``)."""

    emit: np.ndarray
    step: np.ndarray

    def __post_init__(self) -> None:
        self._lexicon = _Lexicon(self.emit)

    def __reduce__(self) -> tuple:
        return TagModel, (self.emit, self.step)

    def scores(self, text: str, tokens: list[str]) -> np.ndarray:
        """Scores of the tags O, B and I for every token of a text."""
        given = self._lexicon.look_up(tokens)
        out = given[:, 0] + self.emit[text_features(text)].sum(axis=0)
        for k, place in enumerate(BESIDE, 1):
            if place < 0:
                out[-place:] += given[:place, k]
            else:
                out[:-place] += given[place:, k]
        return out

    def tags(self, scores: np.ndarray) -> np.ndarray:
        """The best tag sequence of a text.

        A stretch of B and I can only beat O throughout if the most that its tokens can gain adds up to
        more than nothing. All tokens outside such stretches are O, and each stretch is decoded by itself.
        """
        out = np.zeros(len(scores), np.int8)
        step = self.step - self.step[0, 0]
        gain = scores[:, 1:].max(axis=1) - scores[:, 0] + step[:, 1:].max()
        gain[0] += max(0.0, -step[:, 1:].max())
        leave = max(0.0, step[1:, 0].max()) + 1e-6
        if len(gain) * max(gain.max(), 0.0) + min(gain.max(), 0.0) + leave <= 0:
            return out
        sums = np.concatenate([[0.0], np.cumsum(gain)])
        most = np.maximum.accumulate(sums[:0:-1])[::-1] - np.minimum.accumulate(sums[:-1])
        edges = np.flatnonzero(np.diff(np.concatenate([[False], most + leave > 0, [False]])))
        for first, last in edges.reshape(-1, 2):
            begin, end = max(first - 1, 0), min(last + 1, len(scores))
            part = scores[begin:end].copy()
            part[:first - begin, 1:] = part[last - begin:, 1:] = BARRED
            out[begin:end] = best_tags(part, self.step)
        return out

    def spans(self, text: str) -> list[Span]:
        """Secrets that the model finds in a text."""
        tokens = _TOKEN.findall(text)
        if not tokens:
            return []
        tags = self.tags(self.scores(text, tokens))
        if not tags.any():
            return []
        out: list[Span] = []
        for m, tag in zip(_TOKEN.finditer(text), tags, strict=True):
            if tag == 1:
                out.append((*m.span(), LEARNED))
            elif tag == 2:
                out[-1] = (out[-1][0], m.end(), LEARNED)
        return out


@dataclass
class Window:
    """Some tokens of a text to learn from: features and tag of each, and how many windows it was drawn from."""

    features: list[list[int]]
    tags: list[int]
    stands_for: float = 1.0


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def fit_tags(examples: list[Window], passes: int = 60, rate: float = 0.3, shrink: float = 1e-5) -> TagModel:
    """Fit the random field by gradient ascent on the likelihood of the tags, all windows at once.

    A window may begin inside a secret.
    """
    emit, step = np.zeros((N_FEATURES + 1, 3)), np.zeros((3, 3))
    step[0, 2] = BARRED
    if not any(any(w.tags) for w in examples):
        emit[:, 1:] = BARRED  # no secret to learn from: none is ever found
        return TagModel(emit, step)
    n, length = len(examples), max(len(w.tags) for w in examples)
    width = max(len(f) for w in examples for f in w.features)
    index = np.full((n, length, width), N_FEATURES, np.int32)
    gold, real = np.zeros((n, length), int), np.zeros((n, length), bool)
    for i, window in enumerate(examples):
        for k, f in enumerate(window.features):
            index[i, k, :len(f)] = f
        gold[i, :len(window.tags)], real[i, :len(window.tags)] = window.tags, True
    part = np.array([w.stands_for for w in examples])
    part /= part.sum()
    target = np.eye(3)[gold] * real[..., None]
    pairs = np.einsum("n,nta,ntb->ab", part, target[:, :-1], target[:, 1:])
    seen_emit, seen_step = np.full_like(emit, 1e-8), np.full_like(step, 1e-8)
    for _ in range(passes):
        scores = emit.astype(np.float32)[index].sum(axis=2).astype(float)
        scores[~real, 1:] = BARRED
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + step, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            behind[:, t] = _log_sum(step + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        whole = _log_sum(ahead[:, -1], 1)
        expected = np.exp(ahead + behind - whole[:, None, None]) * real[..., None]
        both = np.exp(ahead[:, :-1, :, None] + step + (scores + behind)[:, 1:, None, :] - whole[:, None, None, None])
        up_step = pairs - np.einsum("n,ntab->ab", part, both * real[:, 1:, None, None])
        error = (target - expected) * part[:, None, None]
        up = np.stack([np.bincount(index.ravel(), np.repeat(error[..., k].ravel(), width), N_FEATURES + 1) for k in range(3)], 1)
        up -= shrink * emit
        up[-1] = up_step[0, 2] = 0
        seen_emit += up * up
        seen_step += up_step * up_step
        emit += rate * up / np.sqrt(seen_emit)
        step += rate * up_step / np.sqrt(seen_step)
    return TagModel(emit, step)


def draw_windows(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Overlapping windows of whole texts, each with the tokens beside it: the first ``most`` in the order of drawing."""
    rows, bound = [], math.inf
    for batch in batches:
        for text, key in zip(batch.column("text").to_pylist(), batch.column("key").to_pylist(), strict=True):
            spans = [m.span() for m in _TOKEN.finditer(text)]
            tags, shared = pattern_tags(text, spans), text_features(text)
            firsts = range(0, max(len(spans) - OVERLAP, 1) if spans else 0, LONGEST_WINDOW - OVERLAP)
            chances = mix(np.uint64(key % (1 << 64)) + mix(np.array(firsts, np.uint64) + np.uint64(1))) / 2.0 ** 64
            for first, chance in zip(firsts, chances.tolist(), strict=True):
                last = min(first + LONGEST_WINDOW, len(spans))
                own = tags[first:last]
                odds = SECRET_ODDS if any(own) else DIGIT_ODDS if _DIGIT.search(text, spans[first][0], spans[last - 1][1]) else 1
                if chance / odds <= bound:
                    begin = max(first + BESIDE[0], 0)
                    tokens = [text[a:b] for a, b in spans[begin:last + BESIDE[-1]]]
                    rows.append((chance / odds, key, first, odds, own, tokens, first - begin, shared))
            if len(rows) > 2 * most:
                rows.sort()
                del rows[most:]
                bound = rows[-1][0]
    rows.sort()
    # features are small however long the tokens are
    drawn = [(*r[:5], window_features(r[5], r[6], len(r[4]), r[7])) for r in rows[:most]]
    yield pa.RecordBatch.from_arrays(
        [pa.array([r[k] for r in drawn], kind) for k, kind in enumerate(
            (pa.float64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.list_(pa.int32()))))],
        ["place", "key", "first", "odds", "tags", "features"])


def window_features(tokens: list[str], skip: int, n: int, shared: list[int]) -> list[list[int]]:
    """Features of ``n`` tokens after the first ``skip``."""
    given = [token_features(t) for t in tokens]
    return [given[k][:3] + shared + [f for i, place in enumerate(BESIDE) if 0 <= k + place < len(given)
                                     for f in given[k + place][3 + 2 * i:5 + 2 * i]]
            for k in range(skip, skip + n)]


def learn_secrets(docs: DataFrame, max_windows: int = MAX_WINDOWS) -> TagModel:
    """Learn the random field from token windows of documents, tagged by the fixed patterns.

    The ``MAX_DOCUMENTS`` documents with the smallest hashes are cut into overlapping windows, and
    ``max_windows`` of these are drawn: those with the smallest hashes, divided by their odds. Each
    counts for as many windows as it was drawn from, so the odds shift no probability.
    """
    rows = docs.select("text", F.xxhash64("text", "doc_id").alias("key")).where(F.length("text") > 0)
    last = rows.select("key").orderBy("key").limit(MAX_DOCUMENTS).agg(F.max("key")).first()[0]
    if last is None:
        return fit_tags([])
    drawn = (rows.where(F.col("key") <= F.lit(last))
             .mapInArrow(lambda batches: draw_windows(batches, max_windows + 1), "place double, key long, first long, odds int, "
                         "tags array<int>, features array<array<int>>")
             .orderBy("place", "key", "first").limit(max_windows + 1).collect())
    # the first window left out tells how likely each of the others was to be drawn
    bound = drawn.pop()["place"] if len(drawn) > max_windows else math.inf
    return fit_tags([Window(r["features"], r["tags"], max(1.0, 1 / (bound * r["odds"]))) for r in drawn])


def all_spans(text: str | None, model: TagModel) -> list[Span]:
    """Secrets of fixed form in a text, and those that the model adds.

    An added span may hold a fixed one and go on where its pattern ends; only those inside a fixed one add
    nothing and are left out.
    """
    if not text:
        return []
    fixed = pattern_spans(text)
    added = [s for s in model.spans(text) if not any(f[0] <= s[0] and s[1] <= f[1] for f in fixed)]
    return sorted(fixed + added, key=lambda s: s[0])


def secret_spans(text: Column, model: TagModel) -> Column:
    """Secrets of a text column: an array of ``start, end, kind`` in code points, end exclusive."""
    @F.pandas_udf("array<struct<start:long,end:long,kind:string>>")
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("start", "end", "kind"), s, strict=True)) for s in all_spans(t, model)])
    return scan(text)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each fixed form, and where all of them are.

    ``base_sha256`` is a digest of the spans of fixed form alone. A null text has no secrets.
    """
    docs = documents(spark, tables_dir)
    found = docs.select("doc_id", secret_spans(F.col("text"), learn_secrets(docs)).alias("found"))
    fixed = F.filter("found", lambda s: s["kind"] != LEARNED)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(count(kind) for kind, *_ in PATTERNS), F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced by ``<secret>``; ``n_chars``, if present, follows the text.

    Rows without secrets, null texts included, and all other columns stay as they are.
    """
    model = learn_secrets(docs)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        def mask(text: str | None) -> str | None:
            at, parts = 0, []
            for start, end, _ in all_spans(text, model):
                if end > at:
                    parts += [text[at:start], "<secret>"] if start >= at else []
                    at = end
            return text if not parts else "".join(parts) + text[at:]
        return texts.map(mask)

    name = fresh_name(docs, "masked")
    out = docs.withColumn(name, masked("text"))
    changed = {"text": F.col(name)}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.equal_null(F.col(name), F.col("text")), F.col("n_chars")).otherwise(
            F.char_length(name).cast(kind))
    return out.withColumns(changed).select(docs.columns)
