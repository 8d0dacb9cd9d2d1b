"""Language-model scores: the marginal probability of a text over all its segmentations into subwords.

A word is a path through a lattice whose arcs are the pieces of an existing subword
vocabulary, or one arc for the whole word if the corpus has it. Forward recursion in
log space adds up all paths. The pieces start from the vocabulary's own ranks as
scores, which a few passes of expected counts adjust to the training words. Each
distinct word counts once there, however the texts are stored.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm.blocks import WORD_BYTE, Distinct, Words, answered, ask, dealt, mix, ranges, text_blocks
from airloom.llm.common import hash_remainder, read, saved
from airloom.llm.tokens import byte_ranks, vocabulary_path

#: Pieces of up to this many bytes are found by the bytes themselves, longer ones by a 64-bit name.
PACKED_BYTES = 7
END = np.uint64(0x5851F42D4C957F2D)  # the name of the token that ends a text
FIRST = np.uint64(1 << 63)
SLOTS = 1 << 19
#: Times that the vocabulary's scores are adjusted to the training words.
PASSES = 2


def vocabulary_scores(path: str) -> tuple[list[bytes], np.ndarray]:
    """All lower-case pieces, the short ones first, and log probabilities that fall with their rank; the last is the word's end."""
    with open(path, encoding="utf-8") as file:
        ranks = byte_ranks(json.load(file))
    if ranks is None:
        raise ValueError("a byte-level vocabulary is needed")
    pieces = {bytes([b]): 50_000 for b in np.flatnonzero(WORD_BYTE).tolist()}
    for token, rank in ranks.items():
        piece = token.strip(b" ")
        if piece and piece == piece.lower() and WORD_BYTE[list(piece)].all():
            pieces[piece] = min(rank, pieces.get(piece, rank))
    ordered = sorted(pieces, key=lambda p: len(p) > PACKED_BYTES)
    weight = 1 / (np.array([pieces[p] for p in ordered]) + 100.0)
    return ordered, np.log(np.append(weight / weight.sum() * 0.75, 0.25))


class Lattice:
    """Piece scores, found by the bytes at a position."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray) -> None:
        """``pieces`` has those of up to PACKED_BYTES bytes first."""
        self.count, self.scores = len(pieces), scores
        packed = np.array([int.from_bytes(p, "little") | len(p) << 56 for p in pieces if len(p) <= PACKED_BYTES], np.uint64)
        self.long: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # names in order and their pieces, by length
        for size in sorted({len(p) for p in pieces if len(p) > PACKED_BYTES}):
            own = np.array([k for k, p in enumerate(pieces) if len(p) == size])
            chars = np.frombuffer(b"".join(pieces[k] for k in own), np.uint8).reshape(-1, size)
            names = np.zeros(len(own), np.uint64)
            for k in range(size):
                names = self._longer(names, chars[:, k])
            order = np.argsort(names)
            self.long[size] = names[order], own[order]
        self.starts = np.unique([int.from_bytes(p[:PACKED_BYTES], "little") for p in pieces if len(p) > PACKED_BYTES]).astype(np.uint64)
        self.table = np.full((2, SLOTS), len(packed))  # two places for each hash; the seed is one that needs no third
        for self.seed in range(1000):
            slot = self._slot(packed)
            order = np.argsort(slot, kind="stable")
            again = np.diff(slot[order], prepend=-1) == 0
            if not (again[1:] & again[:-1]).any():
                break
        self.table[0, slot[order][~again]] = order[~again]
        self.table[1, slot[order][again]] = order[again]
        self.known = np.append(packed, np.uint64(0))

    @staticmethod
    def _longer(names: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Names of strings that have one more byte each."""
        return mix(names * np.uint64(0x9E3779B97F4A7C15) + chars.astype(np.uint64) + np.uint64(1))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys + np.uint64(self.seed)) & np.uint64(SLOTS - 1)).astype(np.int64)

    def pieces(self, chars: np.ndarray, left: np.ndarray) -> np.ndarray:
        """For each position and length the piece that starts there, or the number of pieces if there is none.

        ``left`` is how many bytes each position's word still has; there are as many columns as the longest piece found needs.
        """
        padded = np.append(chars, np.zeros(PACKED_BYTES, np.uint8)).astype(np.uint64)
        out, key = np.empty((len(chars), PACKED_BYTES), np.int32), np.zeros(len(chars), np.uint64)
        for k in range(PACKED_BYTES):
            key = key | padded[k : k + len(chars)] << np.uint64(8 * k)
            full = key | np.uint64((k + 1) << 56)
            one, two = self.table[:, self._slot(full)]
            out[:, k] = np.where(self.known[one] == full, one, np.where(self.known[two] == full, two, self.count))
        if not self.long:
            return out
        at = np.flatnonzero(left > PACKED_BYTES)
        at = at[self.starts[np.minimum(np.searchsorted(self.starts, key[at]), len(self.starts) - 1)] == key[at]]
        names, found = np.zeros(len(at), np.uint64), {}
        for size in range(1, max(self.long) + 1):
            if not (inside := left[at] >= size).all():
                at, names = at[inside], names[inside]
            if not len(at):
                break
            names = self._longer(names, chars[at + size - 1])
            if size in self.long:
                known, piece = self.long[size]
                place = np.minimum(np.searchsorted(known, names), len(known) - 1)
                if (same := known[place] == names).any():
                    found[size] = at[same], piece[place[same]]
        if found:
            out = np.concatenate([out, np.full((len(chars), max(found) - PACKED_BYTES), self.count, np.int32)], axis=1)
            for size, (where, piece) in found.items():
                out[where, size - 1] = piece
        return out

    def words(self, chars: np.ndarray, lengths: np.ndarray, expected: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each word, and the expected uses of each piece in all of them."""
        pieces = self.pieces(chars, np.repeat(np.cumsum(lengths), lengths) - np.arange(len(chars)))
        scores, longest = np.append(self.scores[:-1], -np.inf)[pieces], pieces.shape[1]
        starts, total, uses = np.cumsum(lengths) - lengths, np.empty(len(lengths)), np.zeros(self.count + 1)
        order = np.argsort(lengths, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
            size, at = int(lengths[group[0]]), starts[group]
            forward = np.full((size + 1, len(group)), -np.inf)
            forward[0] = 0
            for j in range(1, size + 1):
                forward[j] = np.logaddexp.reduce([forward[j - k] + scores[at + j - k, k - 1] for k in range(1, min(j, longest) + 1)])
            total[group] = forward[size] + self.scores[-1]
            if expected:
                backward = np.full((size + 1, len(group)), -np.inf)
                backward[size] = -forward[size]
                for i in range(size - 1, -1, -1):
                    arcs = [scores[at + i, k - 1] + backward[i + k] for k in range(1, min(size - i, longest) + 1)]
                    backward[i] = np.logaddexp.reduce(arcs)
                    for k, arc in enumerate(arcs):
                        uses += np.bincount(pieces[at + i, k], np.exp(forward[i] + arc), len(uses))
        return total, uses[:-1]


class Tokens:
    """A block's tokens: its words and an end for each document, with their distinct names."""

    def __init__(self, row, count: int) -> None:
        self.words, docs = Words(row), len(row.starts)
        names = np.append(self.words.keys(), np.full(docs, END))
        self.doc = np.append(np.repeat(np.arange(docs), self.words.counts), np.arange(docs))
        self.training = (np.asarray(row.marks) == 0)[self.doc]
        self.distinct = Distinct(dealt(names, count), names)
        self.training_counts = np.bincount(self.distinct.inverse, self.training, len(self.distinct.keys)).astype(np.uint64)

    def texts(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of chosen distinct tokens one after another, and their lengths; an end has none."""
        place = np.empty(len(self.distinct.keys), np.int64)
        place[self.distinct.inverse] = np.arange(len(self.doc))
        starts, stops = (np.append(x, np.zeros(len(self.doc) - len(x), np.int64))[place[chosen]] for x in (self.words.starts, self.words.stops))
        lengths = stops - starts
        at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return self.words.data[at], lengths


def corpus_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each key occurs in training texts; the first sender's answer is marked, so that sums take each key once."""
    _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
    total = np.zeros(len(first), np.uint64)
    np.add.at(total, inverse, counts)
    out = total[inverse]
    out[first] |= FIRST
    return out


def score_texts(docs: DataFrame, held_out: Column, vocabulary: str, passes: int = PASSES) -> DataFrame:
    """Score every text with a model of those that are not held out.

    Gives doc_id, held_out, n_tokens, n_known, train_tokens, base_score (add-one
    unigram) and score, both as log10 probabilities. Null texts are empty and have an
    end token alone. Without training texts only the vocabulary's own scores count.
    """
    blocks = text_blocks(docs, mark=held_out.cast("long"))
    count = ranges(blocks)
    pieces, prior = vocabulary_scores(vocabulary)

    def question(row):
        tokens = Tokens(row, count)
        return tokens.distinct, tokens.training_counts

    known = ask(blocks, count, question, corpus_counts, "answers")

    def training_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each distinct token of the training texts once in the whole corpus, in the first block that has it."""
        for batch in batches:
            for row in batch.itertuples(index=False):
                own = answered(row.answers, "u8")
                chosen = np.flatnonzero((own & FIRST > 0) & (own & ~FIRST > 0))
                chars, lengths = Tokens(row, count).texts(chosen)
                yield pd.DataFrame({"n": [int((own[chosen] ^ FIRST).sum())], "v": [len(chosen)], "chars": [chars.tobytes()], "lengths": [lengths.astype(np.int64).tobytes()]})

    distinct = saved(known.mapInPandas(training_words, "n long, v long, chars binary, lengths binary"), "training_words")
    n, v = distinct.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("v"), F.lit(0))).first()

    def expect(batches: Iterator[pd.DataFrame], scores: np.ndarray) -> Iterator[pd.DataFrame]:
        lattice, uses = Lattice(pieces, scores), np.zeros(len(pieces) + 1)
        for batch in batches:
            for row in batch.itertuples(index=False):
                uses[:-1] += lattice.words(np.frombuffer(row.chars, np.uint8), np.frombuffer(row.lengths, np.int64), expected=True)[1]
                uses[-1] += row.v
        yield pd.DataFrame({"piece": np.arange(len(uses)), "uses": uses})

    scores = prior
    for _ in range(passes):
        uses = distinct.mapInPandas(partial(expect, scores=scores), "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas()
        weight = np.exp(prior) + (np.bincount(uses["piece"], uses["uses"], len(prior)) if len(uses) else 0)
        scores = np.log(weight / weight.sum())

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(pieces, scores)
        for batch in batches:
            for row in batch.itertuples(index=False):
                tokens, docs = Tokens(row, count), len(row.starts)
                seen = (answered(row.answers, "u8") & ~FIRST).astype(float)
                subwords = lattice.words(*tokens.texts(np.arange(len(seen))))[0] + np.log((v + 1) / (n + v + 1))
                with np.errstate(divide="ignore"):
                    whole = np.log(seen / (n + v + 1))  # a share n / (n + v + 1) of the probability goes to known tokens
                total = lambda x: np.bincount(tokens.doc, x[tokens.distinct.inverse], docs)
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, "Int64"), "held_out": np.asarray(row.marks) == 1, "n_tokens": np.bincount(tokens.doc, minlength=docs),
                    "n_known": total((seen > 0).astype(float)).astype(np.int64), "train_tokens": n,
                    "base_score": total(np.log10((seen + 1) / (n + v + 1))), "score": total(np.logaddexp(whole, subwords)) / np.log(10)})

    return known.mapInPandas(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model of six sevenths of them."""
    return score_texts(read(spark, data_dir, "documents").select("doc_id", "text"), hash_remainder("doc_id", 7) == 2, vocabulary_path())
