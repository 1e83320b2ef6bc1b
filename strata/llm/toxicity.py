"""Toxicity: severity grades by cumulative-link ordinal regression on sparse word features.

All grades share one weight per word; ordered thresholds part the grades on that common scale. The
model gives the probability of every grade, and their mean as the expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents, table
from strata.llm.textbytes import LOWER, slices, span_hashes, word_spans

N_WORDS = 1 << 17
GRADES = 4
# Labelled documents learned from, at most, of each label: those with the smallest hashed ids.
MAX_PER_LABEL = 6_000

# Words are runs of letters, so that marks stuck to a word do not hide it.
_GAP = np.ones(256, bool)
_GAP[65:91] = _GAP[97:123] = _GAP[128:] = False


def word_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed words of each text and their counts: text number, word slot, count."""
    low = LOWER[data]
    starts, ends, sizes = word_spans(low, offsets, _GAP)
    slots = (span_hashes(low, starts, ends) % np.uint64(N_WORDS)).astype(np.int64)
    keys, counts = np.unique(np.repeat(np.arange(len(sizes)), sizes) * N_WORDS + slots, return_counts=True)
    return keys // N_WORDS, keys % N_WORDS, counts


@dataclass
class SeverityModel:
    """Word weights shared by all grades, and the thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, rows: np.ndarray, slots: np.ndarray, n: int) -> np.ndarray:
        """Probability that each of ``n`` texts has grade 1 or more, 2 or more, and so on."""
        common = np.bincount(rows, self.weights[slots], n)
        return 1 / (1 + np.exp(np.clip(self.thresholds - common[:, None], -40, 40)))


def severity_grades(rows: np.ndarray, slots: np.ndarray, counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades of labelled texts: 0 if not toxic, else 1 to 3 by how many hostile words they hold.

    Hostile words are those that toxic texts use far more often than others: with ten times the
    share, in at least a hundredth of the toxic texts. The thirds of the toxic texts by number of
    such words get grades 1, 2 and 3.
    """
    bad = np.bincount(slots[toxic[rows]], minlength=N_WORDS)
    good = np.bincount(slots[~toxic[rows]], minlength=N_WORDS)
    hostile = (bad >= max(3, 0.01 * toxic.sum())) & ((bad + 0.5) / (toxic.sum() + 1) > 10 * (good + 0.5) / ((~toxic).sum() + 1))
    held = np.bincount(rows, counts * hostile[slots], len(toxic))
    if not toxic.any():
        return np.zeros(len(toxic), int)
    return np.where(toxic, 1 + (held[:, None] > np.quantile(held[toxic], [1 / 3, 2 / 3])).sum(axis=1), 0)


def telling_words(rows: np.ndarray, slots: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which word slots toxic and other texts use at rates that differ by over five standard errors."""
    n_bad, n_good = toxic.sum(), (~toxic).sum()
    bad, good = (np.bincount(slots[own[rows]], minlength=N_WORDS) for own in (toxic, ~toxic))
    share = (bad + good) / len(toxic)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / max(n_bad, 1) + 1 / max(n_good, 1)))
    return np.abs(bad / max(n_bad, 1) - good / max(n_good, 1)) > 5 * error


def fit_severity(rows: np.ndarray, slots: np.ndarray, grades: np.ndarray, stands_for: np.ndarray, passes: int = 300,
                 rate: float = 0.2, shrink: float = 1e-5) -> SeverityModel:
    """Maximum likelihood of the grades under a logistic cumulative link, by scaled gradient steps.

    Each text counts as the ``stands_for`` labelled texts that it was drawn from.
    """
    n, part = len(grades), stands_for / stands_for.sum()
    weights, first, gaps = np.zeros(N_WORDS), 2.0, np.zeros(GRADES - 2)
    seen_w, seen_t = np.full(N_WORDS, 1e-8), np.full(GRADES - 1, 1e-8)
    for _ in range(passes):
        # gaps between thresholds are exponentials, so the thresholds stay in order
        thresholds = first + np.r_[0.0, np.cumsum(np.exp(gaps))]
        above = np.c_[np.ones(n), SeverityModel(weights, thresholds).at_least(rows, slots, n), np.zeros(n)]
        slope = above * (1 - above)
        every = np.arange(n)
        chance = np.maximum(above[every, grades] - above[every, grades + 1], 1e-9)
        upper, lower = part * slope[every, grades] / chance, part * slope[every, grades + 1] / chance
        up_w = np.bincount(slots, (upper - lower)[rows], N_WORDS) - shrink * weights
        per_threshold = np.array([lower[grades == k].sum() - upper[grades == k + 1].sum() for k in range(GRADES - 1)])
        up_t = np.r_[per_threshold.sum(), np.exp(gaps) * np.cumsum(per_threshold[::-1])[::-1][1:]]
        seen_w += up_w ** 2
        seen_t += up_t ** 2
        weights += rate * up_w / np.sqrt(seen_w)
        step = rate * up_t / np.sqrt(seen_t)
        first, gaps = first + step[0], np.clip(gaps + step[1:], -6, 3)
    return SeverityModel(weights, first + np.r_[0.0, np.cumsum(np.exp(gaps))])


def learn_severity(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Learn from ``labels`` (``doc_id, toxic``: 1 toxic, 0 not, null no label) of the documents.

    Each label counts as often as it was given, however few of its documents are learned from, so
    that probabilities fit the labels' own shares. Without any toxic label nothing is ever toxic.
    """
    flags = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id")
             .agg((F.max("toxic") == 1).alias("toxic")))
    given = {r["toxic"]: r["count"] for r in flags.groupBy("toxic").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = flags.where("toxic").orderBy(*order).limit(MAX_PER_LABEL).union(
        flags.where("not toxic").orderBy(*order).limit(MAX_PER_LABEL))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            rows, slots, counts = word_slots(data, offsets)
            ends = np.searchsorted(rows, np.arange(1, len(offsets) - 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"),
                 pa.array([x.astype(np.int32).tobytes() for x in np.split(slots, ends)], pa.binary()),
                 pa.array([x.astype(np.int32).tobytes() for x in np.split(counts, ends)], pa.binary())],
                ["doc_id", "toxic", "slots", "counts"])

    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .mapInArrow(words, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, toxic boolean, slots binary, counts binary")
             .toPandas().sort_values("doc_id", kind="stable"))
    toxic = found["toxic"].to_numpy(bool)
    if not toxic.any():
        return SeverityModel(np.zeros(N_WORDS), np.full(GRADES - 1, np.inf))
    sizes = found["slots"].map(len).to_numpy() // 4
    rows = np.repeat(np.arange(len(found)), sizes)
    slots, counts = (np.frombuffer(b"".join(found[c]), np.int32) for c in ("slots", "counts"))
    grades, telling = severity_grades(rows, slots, counts, toxic), telling_words(rows, slots, toxic)[slots]
    one_of = [max(given.get(label, 0) / MAX_PER_LABEL, 1.0) for label in (False, True)]
    return fit_severity(rows[telling], slots[telling], grades, np.where(toxic, one_of[1], one_of[0]))


def rate_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Severity of every row: ``doc_id, toxic, grade, severity, probability``.

    ``grade`` is the likeliest of 0 (not toxic) to 3, ``severity`` the expected grade and ``probability``
    that of any toxicity; ``toxic`` if it is over a half. Null and empty texts are never toxic.
    """
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            rows, slots, _ = word_slots(data, offsets)
            above = model.at_least(rows, slots, len(batch))
            above[~np.isin(np.arange(len(batch)), rows)] = 0
            chances = -np.diff(np.c_[np.ones(len(batch)), above, np.zeros(len(batch))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(above[:, 0] > 0.5), pa.array(chances.argmax(axis=1), pa.int32()),
                 pa.array(above.sum(axis=1)), pa.array(above[:, 0])], ["doc_id", "toxic", "grade", "severity", "probability"])

    return docs.select("doc_id", "text").mapInArrow(
        rate, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, toxic boolean, grade int, severity double, probability double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from ``labels``."""
    docs = documents(spark, tables_dir)
    return rate_toxicity(docs, learn_severity(docs, table(spark, tables_dir, "labels")))
