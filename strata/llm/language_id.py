"""Language identification: the nearest of several centroids per language.

A text becomes a vector of letter n-grams weighted by TF-IDF, of length one. Each language has a few
centroids, found by clustering labelled texts, so that one language may hold different kinds of
text. The nearest centroid by cosine names the language; a text far from every centroid is
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import documents
from strata.llm.textbytes import LOWER, slices

N_GRAMS = 1 << 12
CENTROIDS = 4
# Texts counted at once: each takes a dense row of ``N_GRAMS`` counts.
MATRIX_ROWS = 512
# Labelled texts per language that centroids are clustered from, at most: those with the smallest hashes.
MAX_PER_LANGUAGE = 400
# Texts less like their centroid than all but this share of the labelled texts are rejected.
REJECTED_SHARE = 0.002
UNKNOWN = "und"

# Letters: A-Z, a-z and every byte of a character outside ASCII. Others part words.
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


def count_ngrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed one- to three-byte pieces of words, a row for each text."""
    n = len(offsets) - 1
    counts = np.zeros(n * N_GRAMS, np.float32)
    if not len(data):
        return counts.reshape(n, N_GRAMS)
    low = np.where(_LETTER[data], LOWER[data], 32).astype(np.uint32)
    first = np.repeat(np.arange(n, dtype=np.int64) * N_GRAMS, np.diff(offsets))
    ends = np.repeat(offsets[1:], np.diff(offsets))
    at, code = np.arange(len(low)), np.zeros(len(low), np.uint32)
    for size in (1, 2, 3):
        code = code[:len(low) - size + 1] * np.uint32(257) + low[size - 1:]
        whole = (at[:len(code)] + size <= ends[:len(code)]) & ((low[:len(code)] != 32) | (size == 3))
        slot = ((code * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
        counts += np.bincount((first[:len(code)] + slot)[whole], minlength=len(counts)).astype(np.float32)
    return counts.reshape(n, N_GRAMS)


def unit_vectors(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; an empty text stays all zeros."""
    out = np.log1p(counts) * rarity
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    """IDF weights, and for each language its centroids and the cosine below which it is rejected."""

    rarity: np.ndarray
    names: list[str]
    centroids: np.ndarray
    least: np.ndarray

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each row of counts: place of the language in ``names``, cosine, and whether it is rejected."""
        near = unit_vectors(counts, self.rarity) @ self.centroids.T
        best = near.argmax(axis=1)
        score = np.clip(near[np.arange(len(near)), best], 0, 1)
        return best // CENTROIDS, score, score < self.least[best // CENTROIDS]


def cluster(vectors: np.ndarray, k: int = CENTROIDS, passes: int = 12) -> np.ndarray:
    """``k`` centroids of length one by spherical k-means, started from texts far from each other."""
    centres = vectors[:1]
    while len(centres) < k:
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(passes):
        own = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[own == c].sum(axis=0) if (own == c).any() else centres[c] for c in range(k)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of this task hold each n-gram, and how many texts there are (slot -1)."""
    held, n = np.zeros(N_GRAMS, np.int64), 0
    for _, data, offsets in slices(batches, rows=MATRIX_ROWS):
        held += (count_ngrams(data, offsets) > 0).sum(axis=0)
        n += len(offsets) - 1
    yield pa.RecordBatch.from_pydict({"slot": np.arange(-1, N_GRAMS, dtype=np.int32), "n": np.r_[n, held]})


def learn_languages(labelled: DataFrame) -> LanguageModel | None:
    """Learn from ``text, lang`` rows; rows where either is null teach nothing.

    IDF weights count all labelled texts. Centroids come from at most ``MAX_PER_LANGUAGE`` texts of
    each language. None if there is no labelled text.
    """
    rows = labelled.select("text", "lang").where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    held = np.zeros(N_GRAMS + 1)
    for slot, n in rows.select("text").mapInArrow(_document_counts, "slot int, n long").groupBy("slot").agg(F.sum("n")).collect():
        held[slot + 1] = n
    if not held[0]:
        return None
    order = F.xxhash64("text")
    # the smallest hashes of each language, kept by every task before any row moves
    last = (rows.select("lang", order.alias("h")).distinct()
            .selectExpr("lang", "h", "row_number() over (partition by lang order by h) place")
            .where(F.col("place") <= MAX_PER_LANGUAGE).groupBy("lang").agg(F.max("h").alias("last")).collect())
    chosen = F.lit(False)
    for lang, h in last:
        chosen |= (F.col("lang") == lang) & (order <= F.lit(h))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches, rows=MATRIX_ROWS):
            counts = np.minimum(count_ngrams(data, offsets), 65535).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([c.tobytes() for c in counts], pa.binary())], ["lang", "counts"])

    sample = (rows.where(chosen).dropDuplicates(["lang", "text"]).mapInArrow(counted, "lang string, counts binary")
              .orderBy("lang", F.xxhash64("counts")).toPandas())
    rarity = np.log((held[0] + 1) / (held[1:] + 0.5)).astype(np.float32)
    names, centroids, least = sorted(sample["lang"].unique()), [], []
    for name in names:
        counts = np.stack([np.frombuffer(c, np.uint16) for c in sample["counts"][sample["lang"] == name]]).astype(np.float32)
        vectors = unit_vectors(counts, rarity)
        centroids.append(cluster(vectors))
        least.append(np.quantile((vectors @ centroids[-1].T).max(axis=1), REJECTED_SHARE))
    return LanguageModel(rarity, names, np.vstack(centroids).astype(np.float32), np.array(least))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of every row: ``doc_id, lang_pred, score, rejected``, from the text alone.

    A null text, or one without a letter, is ``und`` with score 0. A rejected text still names its
    nearest language, with ``rejected`` true, so that callers choose what to do with it.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    names = np.array([*model.names, UNKNOWN], object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches, rows=MATRIX_ROWS):
            best, score, far = model.predict(count_ngrams(data, offsets))
            letters = batch.column("has_letter").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[np.where(letters, best, len(names) - 1)], pa.string()),
                 pa.array(np.where(letters, score, 0.0), pa.float64()), pa.array(far | ~letters)],
                ["doc_id", "lang_pred", "score", "rejected"])

    return rows.mapInArrow(label, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of them, picked by id, is held out from learning."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
