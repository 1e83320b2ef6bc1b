"""Language-model scores from a weighted backoff automaton of one to three words.

States are the root, the words and the word pairs seen in training. Each has an arc for every word seen
after it, and a failure arc to the state that forgets its first word. A text is scored in one pass from
left to right: while the current state has no arc for the next word, its failure arc is paid and followed;
the arc then taken leads to the longest state that ends in that word. Weights are smoothed with a
Dirichlet prior, so every state's chances sum to one.

The automaton grows with the corpus, so no task holds all of it. Documents are taken in blocks of
neighbours. A block asks for the counts of its own distinct words, pairs and triples; the requests meet in
buckets of hashes, which add up all blocks' training counts and answer with the totals; a block then
holds the part of the automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import addressed, documents, stored, text_buckets
from strata.llm.textbytes import LOWER, mix, slices, span_hashes, word_spans

# Neighbouring rows that form a block. A block with more tokens than this asks, and is scored, in parts.
BLOCK_ROWS = 1024
PART_TOKENS = 500_000
# Weight of the next shorter state's chances against a state's own counts, for states of one and two words.
PRIORS = (500.0, 10.0)
# The token that ends a text; it is also the state in which the next text starts.
END = np.uint64(0x5851F42D4C957F2D)
# Bytes of a pair's or triple's hash sent within a bucket; the bucket itself holds its leading bits.
GRAM_BYTES = 5
# Tokens that are Python objects at a time during the traversal.
STRETCH = 1 << 16


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed lower-case words of all texts, an end token after each text, and tokens per text."""
    low = LOWER[data]
    starts, ends, sizes = word_spans(low, offsets)
    tokens = np.full(len(starts) + len(sizes), END)
    is_word = np.ones(len(tokens), bool)
    is_word[np.cumsum(sizes + 1) - 1] = False
    tokens[is_word] = span_hashes(low, starts, ends)
    return tokens, sizes + 1


def grams_of(tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each token alone, with the one before it, and with the two before it; an end comes before each text."""
    before = np.r_[END, tokens[:-1]]
    earlier = np.r_[END, before[:-1]]
    earlier[np.cumsum(sizes) - sizes] = END
    pairs = mix(mix(before) + tokens)
    return tokens, pairs, mix(mix(~earlier) + pairs)


def _bucket_bounds(n_buckets: int) -> np.ndarray:
    """First hash of every bucket but the first: equal shares of the 64-bit range."""
    return np.array([(i << 64) // n_buckets for i in range(1, n_buckets)], np.uint64)


def _packed(kind: int, hashes: np.ndarray) -> bytes:
    return hashes.tobytes() if kind == 1 else hashes.view(np.uint8).reshape(-1, 8)[:, :GRAM_BYTES].tobytes()


def _unpacked(kind: int, packed: bytes) -> np.ndarray:
    if kind == 1:
        return np.frombuffer(packed, np.uint64)
    out = np.zeros((len(packed) // GRAM_BYTES, 8), np.uint8)
    out[:, :GRAM_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, GRAM_BYTES)
    return out.view(np.uint64).ravel()


def _smallest(counts: np.ndarray) -> bytes:
    """Counts in the narrowest unsigned type that holds them; the reader knows how many there are."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def _counts(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(packed, f"<u{len(packed) // n}" if n else "u1").astype(np.int64)


_REQUEST = "file long, block long, first long, last long, bucket int, kind int, hashes binary, counts binary, n int"
_REPLY = "file long, block long, first long, last long, bucket int, kind int, counts binary, n int, known long, total long"


def _requests(n_buckets: int):
    bounds = _bucket_bounds(n_buckets)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch, data, offsets in slices(batches):
            tokens, sizes = tokens_of(data, offsets)
            places = np.cumsum(sizes)
            train = np.repeat(batch.column("train").to_numpy(zero_copy_only=False), sizes)
            files, rows = batch.column("file").to_numpy(), batch.column("row").to_numpy()
            keys = np.stack([files, rows // BLOCK_ROWS], 1)
            cuts = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if held and key != tuple(keys[a]):
                    yield answerable(key, held)
                    held = []
                key = tuple(keys[a])
                span = slice(places[a] - sizes[a], places[b - 1])
                held.append((tokens[span], train[span], sizes[a:b], rows[a], rows[b - 1]))
                if sum(len(h[0]) for h in held) >= PART_TOKENS:
                    yield answerable(key, held)
                    held = []
        if held:
            yield answerable(key, held)

    def answerable(key: tuple, held: list) -> pa.RecordBatch:
        tokens, train, sizes = (np.concatenate([h[k] for h in held]) for k in range(3))
        out = []
        for kind, grams in enumerate(grams_of(tokens, sizes), 1):
            hashes, places = np.unique(grams, return_inverse=True)
            counts = np.bincount(places, train, len(hashes)).astype(np.int64)
            cuts = np.r_[0, np.searchsorted(hashes, bounds), len(hashes)]
            out += [(*map(int, key), int(held[0][3]), int(held[-1][4]), i, kind, _packed(kind, hashes[a:b]), _smallest(counts[a:b]), b - a)
                    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        names = [c.split()[0] for c in _REQUEST.split(", ")]
        kinds = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.binary()] * 2 + [pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """Add up the counts of one bucket and kind over all blocks, and tell each block its totals."""
    kind, sizes = asked["kind"][0].as_py(), asked["n"].to_numpy()
    hashes = np.concatenate([_unpacked(kind, h.as_py()) for h in asked["hashes"]])
    counts = np.concatenate([_counts(c.as_py(), n) for c, n in zip(asked["counts"], sizes, strict=True)])
    distinct, places = np.unique(hashes, return_inverse=True)
    totals = np.bincount(places, counts, len(distinct)).astype(np.int64)
    replies = np.split(totals[places], np.cumsum(sizes)[:-1])
    # what the bucket holds in all stands on its first reply only, so that it can be summed
    once = np.zeros(len(sizes), np.int64)
    once[0] = kind == 1
    return (asked.drop_columns(["hashes", "counts", "n"]).append_column("counts", pa.array([_smallest(r) for r in replies], pa.binary()))
            .append_column("n", asked["n"]).append_column("known", pa.array(once * (totals > 0).sum()))
            .append_column("total", pa.array(once * totals.sum())))


def traverse(known: np.ndarray, arcs: list[np.ndarray], fails: list[np.ndarray], sizes: np.ndarray) -> list[float]:
    """Log10 probability of each text: one pass that carries the state, told by its number of words.

    For each token, ``known`` is the length of the longest sequence seen in training that ends there,
    ``arcs`` are the weights of its arcs from states of 0, 1 and 2 words, and ``fails`` those of the
    failure arcs of states of 1 and 2 words. A text starts in the state of the end token.
    """
    last = np.zeros(len(known), bool)
    last[np.cumsum(sizes) - 1] = True
    out, state, total = [], 1, 0.0
    for at in range(0, len(known), STRETCH):
        part = slice(at, at + STRETCH)
        steps = (known[part].tolist(), last[part].tolist(), zip(*(a[part].tolist() for a in arcs), strict=True),
                 zip(*(f[part].tolist() for f in fails), strict=True))
        for longest, is_last, arc, fail in zip(*steps, strict=True):
            while state and longest <= state:
                state -= 1
                total += fail[state]
            total += arc[state]
            state = min(longest, 2)
            if is_last:
                out.append(total)
                state, total = 1, 0.0
    return out


def automaton(counts: list[np.ndarray], sizes: np.ndarray, n_total: int, n_known: int,
              priors: tuple[float, float]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """What ``traverse`` needs, from the training counts of each token's single, pair and triple."""
    single, pair, triple = counts
    begins = np.cumsum(sizes) - sizes
    chance = (single + 0.5) / (n_total + 0.5 * (n_known + 1))
    known = np.where(triple > 0, 3, np.where(pair > 0, 2, single > 0))
    known[begins] = np.minimum(known[begins], 2)
    arcs, fails = [np.log10(chance)], []
    for shorter, longer, prior in ((single, pair, priors[0]), (pair, triple, priors[1])):
        left = np.r_[0, shorter[:-1]]  # how often training texts left the state before each token
        left[begins] = single[-1]  # a text starts after an end, the token that all end in
        chance = (longer + prior * chance) / (left + prior)
        arcs.append(np.log10(chance))
        fails.append(np.log10(prior / (left + prior)))
    return known, arcs, fails


def _score(n_total: int, n_known: int, priors: tuple[float, float], doc_id: pa.DataType):
    def score(docs: pa.Table, replies: pa.Table) -> pa.Table:
        docs = docs.sort_by("row").combine_chunks()
        rows = docs["row"].to_numpy()
        replies = replies.sort_by([("first", "ascending"), ("kind", "ascending"), ("bucket", "ascending")])
        out, firsts = [], replies["first"].to_numpy()
        for first in np.unique(firsts):
            piece = replies.filter(pa.array(firsts == first))
            own = docs.slice(np.searchsorted(rows, first), np.searchsorted(rows, piece["last"][0].as_py(), "right") - np.searchsorted(rows, first))
            parts = [tokens_of(data, offsets) for _, data, offsets in slices(own.combine_chunks().to_batches())]
            tokens, sizes = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
            counts = []
            for kind, grams in enumerate(grams_of(tokens, sizes), 1):
                mine = piece.filter(pa.array(piece["kind"].to_numpy() == kind))
                totals = np.concatenate([_counts(c.as_py(), n.as_py()) for c, n in zip(mine["counts"], mine["n"], strict=True)])
                counts.append(totals[np.unique(grams, return_inverse=True)[1]])
            known, arcs, fails = automaton(counts, sizes, n_total, n_known, priors)
            begins = np.cumsum(sizes) - sizes
            out.append(pa.table({"doc_id": own["doc_id"].cast(doc_id), "train": own["train"], "n_tokens": sizes,
                                 "n_known": np.add.reduceat((known > 0).astype(np.int64), begins),
                                 "base_score": np.add.reduceat(arcs[0], begins), "score": traverse(known, arcs, fails, sizes)}))
        return pa.concat_tables(out)
    return score


def score_texts(docs: DataFrame, train: F.Column, priors: tuple[float, float] = PRIORS) -> DataFrame:
    """Log10 probability of every row's text under the automaton learned from the rows where ``train`` holds.

    Returns ``doc_id, train, n_tokens, n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (single words with half a count added) and ``score``. Null and empty texts consist
    of the end token alone. Every row is scored by itself, repeated rows too.
    """
    rows = addressed(docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train")), "at").select(
        F.col("at.file").alias("file"), F.col("at.row").alias("row"), "doc_id", "train", "text")
    n_buckets = text_buckets(docs)
    asked = rows.select("file", "row", "train", "text").mapInArrow(_requests(n_buckets), _REQUEST)
    replies = stored(asked.groupBy("bucket", "kind").applyInArrow(_answer, _REPLY), "counts")
    found = replies.agg(F.sum("known"), F.sum("total")).first()
    n_known, n_total = found[0] or 0, found[1] or 0
    kind = docs.schema["doc_id"].dataType
    schema = f"doc_id {kind.simpleString()}, train boolean, n_tokens long, n_known long, base_score double, score double"
    arrow_kind = pa.string() if kind.simpleString() == "string" else pa.int64() if kind.simpleString() == "bigint" else pa.int32()
    scored = (rows.withColumn("block", F.floor(F.col("row") / BLOCK_ROWS)).groupBy("file", "block")
              .cogroup(replies.drop("known", "total").groupBy("file", "block"))
              .applyInArrow(_score(n_total, n_known, priors, arrow_kind), schema))
    return scored.withColumn("train_tokens", F.lit(n_total).cast("long"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document; a fifth of them, picked by id, is held out from learning."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score_texts(docs, ~held_out).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
