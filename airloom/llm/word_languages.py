"""Language of every word in a text, which may switch languages, by a linear-chain conditional random field.

A word's features are the byte pairs, triples and quadruples in it, those at its ends marked
by a blank (its affixes), and its entry in a lexicon of frequent words. Weights of features
and of transitions between neighbouring words are learnt together. Forward-backward
then gives each word's probability for each language.

All words of a batch of texts are labelled at once: they form one long row in which every text starts
afresh, cut into chunks of equal length. What a chunk does to the probabilities that enter
it is a small matrix, so the chunks are computed side by side and joined exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airloom.llm.common import hash_remainder, read

#: Texts of each language that the model is fitted to, at most: a fixed pseudo-random choice.
FIT_TEXTS = 150
LEXICON_WORDS = 20_000
#: Mean length, in words, of a stretch in one language in the spliced rows that the model is fitted to.
STRETCH = 12
FEATURE_BITS = 18
#: Characters labelled at once. Longer texts are cut between words into parts that are labelled apart and counted together.
PART = 1 << 19
UNKNOWN = "und"
NOT_WORDS = re.compile(r"[^\w\x00-\x7f]+")
LETTERS = bytes(b if b == 10 or b > 127 or chr(b).isalpha() else 32 for b in range(256))
BETWEEN = re.compile(r"[\W\d_]")
#: By size of the n-grams, for their hashes.
MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA6B, 4: 0xC2B2AE35}


class Words(NamedTuple):
    features: np.ndarray  # by n-gram size and byte
    first: np.ndarray  # each word's first byte
    names: np.ndarray  # hash of each whole word
    text: np.ndarray  # number of the text that the word is in


def plain(text: str) -> bytes:
    """Lower case, with blanks for everything but letters and line breaks."""
    return NOT_WORDS.sub(" ", text.lower()).encode().translate(LETTERS)


def split_words(texts: list[str]) -> Words:
    """Runs of letters in lower case, with the features of the bytes from each word's first to the blank after it."""
    data = np.frombuffer(plain("\n" + "\n".join(t.replace("\n", " ") for t in texts) + "\n"), np.uint8)
    text = np.cumsum(data == 10, dtype=np.int32)
    blank = (data == 32) | (data == 10)
    codes = np.where(blank, np.uint8(32), data).astype(np.uint32)
    first = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    if not len(first):
        return Words(np.zeros((3, 0), np.int32), first, np.zeros(0, np.uint64), first)
    text, codes, blank = text[first] - 1, codes[first[0] - 1 :], blank[first[0] - 1 :]
    first -= first[0] - 1
    within = np.arange(len(codes), dtype=np.int32)
    within -= np.repeat(np.insert(first, 0, 0), np.diff(first, prepend=0, append=len(codes))).astype(np.int32)
    inside = ~blank
    inside[1:] |= ~blank[:-1]  # the letters of a word and one blank
    features, gram = np.zeros((3, len(codes)), np.int32), codes.copy()
    for k, size in enumerate(MULTIPLIERS):
        gram[size - 1 :] |= codes[: 1 - size] << np.uint32(8 * (size - 1))
        # 0 where the n-gram would reach into the word before
        features[k] = ((gram * np.uint32(MULTIPLIERS[size]) >> np.uint32(32 - FEATURE_BITS)) + 1) * (inside & (within >= size - 2))
    powers = np.cumprod(np.full(within.max() + 1, 0x9E3779B97F4A7C15, np.uint64))
    names = np.add.reduceat(powers[within] * (codes * ~blank), first)
    return Words(features[:, 1:], first - 1, names, text)


class Model(NamedTuple):
    languages: tuple[str, ...]
    grams: np.ndarray  # weight of each n-gram feature for each language; row 0 stays 0
    lexicon: np.ndarray  # sorted hashes of the frequent words
    words: np.ndarray  # their weights; the last row, for all other words, stays 0
    moves: np.ndarray  # weight of a language after another
    start: np.ndarray

    def entries(self, names: np.ndarray) -> np.ndarray:
        if not len(self.lexicon):
            return np.zeros(len(names), np.int64)
        at = np.minimum(np.searchsorted(self.lexicon, names), len(self.lexicon) - 1)
        return np.where(self.lexicon[at] == names, at, len(self.lexicon))

    def scores(self, words: Words) -> np.ndarray:
        grams = np.take(self.grams, words.features[0], axis=0)
        for features in words.features[1:]:
            grams += np.take(self.grams, features, axis=0)
        return np.add.reduceat(grams, words.first, axis=0) + self.words[self.entries(words.names)]


def forward_backward(scores: np.ndarray, starts: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Each word's language probabilities, and the expected number of moves between languages.

    ``starts`` marks the words at which a new row of words begins.
    """
    n, size = scores.shape
    length = max(1, int(np.sqrt(n / 5)))
    chunks = -(-n // length)
    by_step = lambda a: np.ascontiguousarray(a.reshape(chunks, length, *a.shape[1:]).swapaxes(0, 1))
    by_word = lambda a: a.swapaxes(0, 1).reshape(-1, size)[:n]
    fits, fresh = np.ones((chunks * length, size)), np.zeros(chunks * length, bool)
    fits[:n], fresh[:n] = np.exp(scores - scores.max(axis=1, keepdims=True)), starts
    fits, fresh = by_step(fits), [np.flatnonzero(f) for f in by_step(fresh)]
    moves, start = np.exp(model.moves - model.moves.max()), np.exp(model.start - model.start.max())

    def scaled(weights: np.ndarray, k: int) -> np.ndarray:
        return weights if k % 16 else weights / weights.reshape(chunks, -1).max(axis=1).reshape(-1, *[1] * (weights.ndim - 1))

    def step(before: np.ndarray, k: int) -> np.ndarray:
        after = (before.reshape(-1, size) @ moves).reshape(before.shape)
        if len(fresh[k]):
            after[fresh[k]] = before[fresh[k]].sum(-1, keepdims=True) * start
        after *= fits[k][:, None]
        return scaled(after, k)

    effect = np.broadcast_to(np.eye(size), (chunks, size, size))
    for k in range(length):
        effect = step(effect, k)
    enter, leave = np.ones((chunks, 1, size)), np.ones((chunks, size))
    for c in range(1, chunks):
        into = enter[c - 1] @ effect[c - 1]
        enter[c] = into / into.sum()
    for c in range(chunks - 2, -1, -1):
        out = effect[c + 1] @ leave[c + 1]
        leave[c] = out / out.sum()
    ahead, behind = np.empty_like(fits), np.empty_like(fits)
    for k in range(length):
        enter = step(enter, k)
        ahead[k] = enter[:, 0]
    for k in range(length - 1, -1, -1):
        behind[k] = leave
        seen = leave * fits[k]
        leave = seen @ moves.T
        if len(fresh[k]):
            leave[fresh[k]] = (seen[fresh[k]] * start).sum(1, keepdims=True)
        leave = scaled(leave, k)
    ahead, behind, fits = by_word(ahead), by_word(behind), by_word(fits)
    both = ahead * behind
    inner = np.flatnonzero(~starts[1:])
    right = (fits * behind)[inner + 1]
    left = ahead[inner]
    left /= ((left @ moves) * right).sum(1, keepdims=True)
    return both / both.sum(1, keepdims=True), moves * (left.T @ right)


def spliced(words: Words, labels: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """An order of all words in which stretches of the texts take turns at random, and where rows start in it."""
    cuts = np.flatnonzero((random.random(len(labels)) < 1 / STRETCH) | (np.diff(words.text, prepend=-1) > 0))
    lengths = np.diff(cuts, append=len(labels))
    turn = random.permutation(len(cuts))
    ends = np.cumsum(lengths[turn])
    order = np.arange(len(labels)) + np.repeat(cuts[turn] - (ends - lengths[turn]), lengths[turn])
    starts = np.zeros(len(labels), bool)
    starts[(ends - lengths[turn])[::8]] = True
    return order, starts


def fit(texts: list[str], languages: list[str], epochs: int = 4, batch: int = 8000, rate: float = 0.3, shrink: float = 1e-5) -> Model:
    """Fit to texts of one language each, spliced so that the model sees languages change. By gradient steps on the log-likelihood."""
    names = tuple(sorted(set(languages)))
    size, words = len(names), split_words(texts)
    labels = np.searchsorted(names, np.array(languages, object))[words.text] if len(words.text) else np.zeros(0, int)
    found, counts = np.unique(words.names, return_counts=True)
    lexicon = np.sort(found[np.argsort(-counts, kind="stable")[:LEXICON_WORDS]][: max((counts > 1).sum(), 0)])
    model = Model(names, np.zeros(((1 << FEATURE_BITS) + 1, size)), lexicon, np.zeros((len(lexicon) + 1, size)), np.zeros((size, size)), np.zeros(size))
    if size < 2 or not len(labels):
        return model
    squares = [np.full(w.shape, 1e-8) for w in model[1:2] + model[3:]]
    ends, random = np.append(words.first[1:], words.features.shape[1]), np.random.default_rng(0)
    for _ in range(epochs):
        order, starts = spliced(words, labels, random)
        for low in range(0, len(order), batch):
            part, begins = order[low : low + batch], starts[low : low + batch].copy()
            begins[0] = True
            lengths = (ends - words.first)[part]
            first = np.cumsum(lengths) - lengths
            place = np.arange(lengths.sum()) + np.repeat(words.first[part] - first, lengths)
            chosen = Words(words.features[:, place], first, words.names[part], words.text[part])
            shares, moved = forward_backward(model.scores(chosen), begins, model)
            truth = np.eye(size)[labels[part]]
            error = (truth - shares) / len(part)
            inner = np.flatnonzero(~begins[1:])
            seen = truth[inner].T @ truth[inner + 1]
            steps = np.repeat(error, lengths, axis=0)
            total = lambda at, values, rows: np.stack([np.bincount(at, values[:, k], rows) for k in range(size)], 1)
            grams = total(chosen.features.ravel(), np.tile(steps, (3, 1)), len(model.grams))
            gradients = grams, total(model.entries(chosen.names), error, len(model.words)), (seen - moved) / len(part), error[begins].sum(0)
            for weights, square, gradient in zip(model[1:2] + model[3:], squares, gradients):
                gradient = gradient - shrink * weights
                square += gradient**2
                weights += rate * gradient / np.sqrt(square)
            model.grams[0] = model.words[-1] = 0
    return model._replace(grams=model.grams.astype(np.float32), words=model.words.astype(np.float32))


def fit_languages(docs: DataFrame, per_language: int = FIT_TEXTS) -> Model:
    """Learn from text and lang of at most ``per_language`` documents of each language. Rows without either teach nothing.

    A doc_id with several rows counts once. Any number of languages is possible, but time grows with its square.
    """
    known = docs.where("lang is not null and text is not null and doc_id is not null").groupBy("doc_id").agg(F.min("lang").alias("lang"))
    # about three times the rows needed go on to the exact choice, so that a frequent language's rows do not meet in one task
    counts = known.groupBy("lang").agg(F.count("*").alias("rows"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    few = known.withColumn("place", place).join(F.broadcast(counts), "lang").where(F.col("place") * F.col("rows") <= 3 * per_language)
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id"))
    chosen = few.withColumn("turn", turn).where(F.col("turn") <= per_language).select("doc_id", "lang")
    rows = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    return fit(rows["text"].tolist(), rows["lang"].tolist())


def parts_of(text: str) -> Iterator[str]:
    """The whole text in parts of about PART characters that end between words, if there is a place."""
    start = 0
    while len(text) - start > PART:
        between = BETWEEN.search(text, start + PART)
        stop = between.end() if between else len(text)
        yield text[start:stop]
        start = stop
    yield text[start:]


def language_shares(texts: list[str], model: Model) -> np.ndarray:
    """For each text, the expected share of its letters in each language; all zeros without words."""
    shares, waiting, places, size = np.zeros((len(texts), len(model.languages))), [], [], 0

    def count() -> None:
        words = split_words(waiting)
        if len(words.text):
            found, _ = forward_backward(model.scores(words), np.diff(words.text, prepend=-1) > 0, model)
            found *= np.diff(words.first, append=words.features.shape[1])[:, None]
            at = np.array(places)[words.text]
            for k in range(found.shape[1]):
                shares[:, k] += np.bincount(at, found[:, k], len(texts))

    for place, text in enumerate(texts):
        for part in parts_of(text):
            waiting.append(part)
            places.append(place)
            size += len(part)
            if size >= PART:
                count()
                waiting, places, size = [], [], 0
    count()
    return shares / np.maximum(shares.sum(1, keepdims=True), 1e-300)


def label_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Add lang_pred, the language of most letters, and score, their share. From the text alone.

    ``und`` and 0 for a null text, one without letters, and a model that knows no language. Ties go to the name that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def label(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        if not model.languages:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        lettered = np.array([any(map(str.isalpha, t)) for t in texts], bool)
        shares = language_shares(texts.tolist(), model)
        best = np.array(model.languages, object)[shares.argmax(1)]
        return pd.DataFrame({"lang_pred": np.where(lettered, best, UNKNOWN), "score": np.where(lettered, np.clip(shares.max(1), 0, 1), 0.0)})

    return docs.withColumn("_label", label(F.coalesce("text", F.lit("")))).select(*docs.columns, "_label.lang_pred", "_label.score")


def word_languages(text: str, model: Model) -> list[tuple[str, str]]:
    """The words of one text, in lower case, each with its likeliest language."""
    words = plain(text).decode().split()
    if not words or not model.languages:
        return [(w, UNKNOWN) for w in words]
    given = split_words([text])
    found, _ = forward_backward(model.scores(given), np.diff(given.text, prepend=-1) > 0, model)
    return [(w, model.languages[k]) for w, k in zip(words, found.argmax(1))]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", hash_remainder("doc_id", 4) == 2)
    model = fit_languages(docs.where("not held_out").drop("held_out"))
    return label_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")
