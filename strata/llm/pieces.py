"""SentencePiece encoding and decoding of whole batches by a numpy Viterbi search.

Texts are cut into words, and each distinct word is segmented once and remembered. Words of equal length advance together: at every start, substrings of growing length are hashed and
looked up in the vocabulary's sorted hashes, and the best path and its backpointer are kept for every
end. The vocabulary merges neighbours by priority, and the pieces it gives a word are the one path on
which no two neighbours would have merged across their border first. So a step is open only between
such neighbours, and the best path is the one that merging finds. A long word has no others of its
length beside it; there the substrings at all starts are looked up together. Characters outside the
vocabulary become byte pieces, so decoding gives back the text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strata.llm.common import documents
from strata.llm.textbytes import mix, ragged, slices

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
_SPACE = ord(SPACE)
_BASE = np.uint64(0x9E3779B97F4A7C15)
# Words of more characters are segmented one by one, this many starts at a time.
LONG = 48
STRETCH = 1 << 16


def _neighbours(chars: np.ndarray) -> np.ndarray:
    """Each character, from the second on, together with the one before it."""
    return chars[:-1].astype(np.int64) << 32 | chars[1:]


class Vocabulary:
    """Pieces of a SentencePiece model: their sorted hashes, scores and bytes.

    ``limit`` bounds the memory for words and their pieces, in bytes.
    """

    def __init__(self, path: str, limit: int = 150 << 20):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else
                       b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self.byte_ids = np.zeros(256, np.int64)
        plain = []
        for i in ids:
            if model.is_byte(i):
                self.byte_ids[self.pieces[i][0]] = i
            elif self.pieces[i]:
                plain.append(i)
        chars = [np.frombuffer(model.id_to_piece(i).encode("utf-32-le"), np.uint32) for i in plain]
        # the earlier a piece is merged, the lower its rank; single characters are there from the start
        self.rank = np.full(len(ids), -1, np.int64)
        self.rank[plain] = [-1 if len(c) == 1 else round(-model.get_score(i)) for i, c in zip(plain, chars, strict=True)]
        known: dict[int, int] = {}
        for i, c in zip(plain, chars, strict=True):
            h = np.uint64(0)
            with np.errstate(over="ignore"):
                for char in c:
                    h = h * _BASE + np.uint64(char)
                    known.setdefault(int(h), -1)
            known[int(h)] = i
        # hashes of all pieces and, with id -1, of their beginnings
        self.hashes = np.array(sorted(known), np.uint64)
        self.ids = np.array([known[int(h)] for h in self.hashes])
        self.longest = max(map(len, chars))
        # neighbouring characters that some piece holds; a text can be cut between any others
        self.joined = np.unique(np.concatenate([_neighbours(c) for c in chars]))
        held = set(np.concatenate([c for c in chars if len(c) > 1]).tolist())
        alone = re.escape("".join(chr(c) for c in range(128) if c not in held and c != 32))
        self.words = re.compile(f" *[^ {alone}]+| +|[{alone}]")
        self.limit, self.held = limit, 0
        self.known: dict[str, bytes] = {}
        self._find_merges({model.id_to_piece(i): i for i in plain})
        self.lengths = np.array([len(p) for p in self.pieces])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(self.pieces), np.uint8)

    def _find_merges(self, by_text: dict[str, int]) -> None:
        """The last merge that makes each piece, shorter pieces first, and all pairs that form a piece."""
        splits = sorted((len(t), by_text[t[:k]], by_text[t[k:]], i) for t, i in by_text.items() for k in range(1, len(t))
                        if t[:k] in by_text and t[k:] in by_text)
        size, left, right, whole = np.array(splits).T
        pair = left * len(self.pieces) + right
        order = np.argsort(pair)
        self.pairs, self.pair_rank = pair[order], self.rank[whole[order]]
        self.left, self.right = np.full(len(self.pieces), -1), np.full(len(self.pieces), -1)
        for length in np.unique(size):
            own = np.flatnonzero(size == length)
            own = own[self.parted(left[own], right[own], self.rank[whole[own]])]
            self.left[whole[own]], self.right[whole[own]] = left[own], right[own]
        made = (self.rank < 0) | (self.left >= 0)
        self.ids = np.where((self.ids >= 0) & made[self.ids], self.ids, -1)  # no merge makes the others

    def parted(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether neighbours ``a`` and ``b`` both form before anything merges across their border.

        Undoes the merges of both, latest first. In each state the two pieces at the border must not
        merge before the merge that was undone; of equals the one further left comes first.
        """
        out, row = np.ones(len(a), bool), np.flatnonzero((a >= 0) & (b >= 0))
        a, b = a[row], b[row]
        limit = np.full(len(row), np.iinfo(np.int64).max) if before is None else before[row]
        while len(row):
            pair = a * len(self.pieces) + b
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            crossed = (self.pairs[at] == pair) & (self.pair_rank[at] < limit)
            out[row[crossed]] = False
            on = ~crossed & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            row, a, b = row[on], a[on], b[on]
            undo_a = self.rank[a] > self.rank[b]
            limit = np.where(undo_a, self.rank[a], self.rank[b] + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return out

    def segment(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of equally long words, a row of code points each: word, start and piece id, in order.

        A character outside the vocabulary has -1 less its code point as its id.
        """
        n, length = words.shape
        best = np.full((length + 1, n), -1)  # length of the longest open step to each end
        back, piece = np.zeros((length + 1, n), np.int32), np.full((length + 1, n), -1)
        for start in range(length):
            row, h = np.arange(n), np.zeros(n, np.uint64)
            for end in range(start + 1, length + 1):
                h = h * _BASE + words[row, end - 1]
                at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
                begun = self.hashes[at] == h
                found = np.where(begun, self.ids[at], -1)
                if end == start + 1:
                    odd = found < 0
                    found[odd] = -1 - words[odd, start].astype(np.int64)
                    hit = np.arange(n)
                else:
                    hit = np.flatnonzero(found >= 0)
                hit = hit[(end - start > best[end, row[hit]])]
                hit = hit[self.parted(piece[start, row[hit]], found[hit])] if start else hit
                best[end, row[hit]], back[end, row[hit]], piece[end, row[hit]] = end - start, start, found[hit]
                row, h = row[begun], h[begun]
                if not len(row):
                    break
        rows, starts, ids = [], [], []
        place, row = np.full(n, length), np.arange(n)
        while len(row):
            ids.append(piece[place, row])
            place = back[place, row]
            rows.append(row), starts.append(place)
            row, place = row[place > 0], place[place > 0]
        row, start, found = (np.concatenate(x) for x in (rows, starts, ids))
        order = np.lexsort((start, row))
        return row[order], start[order], found[order]

    def segment_long(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ids of the pieces of one word: the same search, with only the choice of steps one by one."""
        piece, length = (array("q", bytes(8 * (len(word) + 1))) for _ in range(2))
        for first in range(0, len(word), STRETCH):
            start = np.arange(max(first - self.longest, 0), min(first + STRETCH, len(word)))
            h, size, steps = np.zeros(len(start), np.uint64), 0, []
            while len(start):
                h = h * _BASE + word[start + size]
                size += 1
                at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
                begun = self.hashes[at] == h
                hit = begun & (self.ids[at] >= 0)
                steps.append((start[hit], start[hit] + size, self.ids[at[hit]]))
                begun &= start + size < len(word)
                start, h = start[begun], h[begun]
            start, end, found = (np.concatenate(x) for x in zip(*steps, strict=True))
            order = np.argsort(start, kind="stable")
            start, end, found = start[order], end[order], found[order]
            # steps that meet, and which of their pieces would have merged across the border
            begins = np.searchsorted(start, end)
            left, nth = ragged(np.searchsorted(start, end, "right") - begins)
            pairs = np.unique(found[left] * len(self.pieces) + found[begins[left] + nth])
            crossed = set(pairs[~self.parted(*np.divmod(pairs, len(self.pieces)))].tolist())
            own = slice(np.searchsorted(start, first), None)
            for a, b, i in zip(start[own].tolist(), end[own].tolist(), found[own].tolist(), strict=True):
                if b - a > length[b] and not (a and piece[a] * len(self.pieces) + i in crossed):
                    piece[b], length[b] = i, b - a
        starts, ids, at = [], [], len(word)
        while at:
            ids.append(piece[at])
            at -= length[at]
            starts.append(at)
        return np.array(starts[::-1]), np.array(ids[::-1])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of every text; a leading blank is added, as the model expects. Empty texts have none."""
        split = [self.words.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if self.held > self.limit:
            self.known.clear()
            self.held = 0
        new = list(set(chain.from_iterable(split)).difference(self.known))
        for word, ids in zip(new, self.encode_words(new), strict=True):
            self.known[word] = ids.tobytes()
            self.held += 150 + len(word) + 4 * len(ids)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Piece ids of every word; blanks are part of words."""
        chars = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        if not len(chars):
            return []
        first = np.cumsum([0, *map(len, words)])
        pairs = _neighbours(chars)
        begins = np.union1d(first[:-1], 1 + np.flatnonzero(
            self.joined[np.minimum(np.searchsorted(self.joined, pairs), len(self.joined) - 1)] != pairs))
        sizes = np.diff(np.r_[begins, len(chars)])
        word, place, found = [], [], []
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            if size > LONG:
                for k in own:
                    start, ids = self.segment_long(chars[begins[k]:begins[k] + size])
                    word.append(np.full(len(ids), k)), place.append(start), found.append(ids)
                continue
            equal = chars[begins[own][:, None] + np.arange(size)]
            h = np.zeros(len(own), np.uint64)
            for k in range(size):
                h = mix(h + equal[:, k])
            _, one, which = np.unique(h, return_index=True, return_inverse=True)
            row, start, ids = self.segment(equal[one])
            counts = np.bincount(row, minlength=len(one))
            heads = np.cumsum(counts) - counts
            user, nth = ragged(counts[which])
            at = heads[which][user] + nth
            word.append(own[user]), place.append(start[at]), found.append(ids[at])
        word, place, found = (np.concatenate(x) for x in (word, place, found))
        at = begins[word] + place
        order = np.argsort(at)
        at, found = at[order], found[order]
        # spell unknown characters in UTF-8 bytes
        odd = np.flatnonzero(found < 0)
        spelled = [chr(-1 - c).encode() for c in found[odd]]
        widths = np.ones(len(found), np.int64)
        widths[odd] = [len(s) for s in spelled]
        out, at = np.repeat(found, widths), np.repeat(at, widths)
        out[np.repeat(found < 0, widths)] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return np.split(out.astype(np.int32), np.searchsorted(at, first[1:-1]))

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of piece ids, without the leading blank that encoding adds."""
        row, nth = ragged(self.lengths[ids])
        return self.bytes[self.starts[ids][row] + nth].tobytes()[1:]


@lru_cache(1)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Piece ids of every row's text: ``doc_id, ids, n_pieces, round_trip``.

    ``round_trip`` tells whether decoding gives back the text; it fails only for texts that hold the
    vocabulary's own mark for a blank. Null and empty texts have no pieces.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model_path)
        for batch, data, offsets in slices(batches):
            texts = [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            ids = vocabulary.encode([t.decode() for t in texts])
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))), pa.array(np.diff(ends)),
                 pa.array([vocabulary.decode(i) == t for i, t in zip(ids, texts, strict=True)])], ["doc_id", "ids", "n_pieces", "round_trip"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, n_pieces int, round_trip boolean")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Texts of rows of piece ids: ``doc_id, text``; no ids give an empty text."""
    @F.pandas_udf("string")
    def decode(ids):
        vocabulary = _vocabulary(model_path)
        return ids.map(lambda i: "" if i is None else vocabulary.decode(np.asarray(i, np.int64)).decode(errors="replace"))
    return encoded.select("doc_id", decode("ids").alias("text"))


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document. ``tokenizer_dir`` defaults to the environment's ``TOKENIZER_DIR``."""
    return encode_texts(documents(spark, tables_dir), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))
