"""Removal of repeated passages by difference-cover sampling of text suffixes.

The positions of a text that lie in a difference cover are sampled: any two places of
the corpus have a common distance, shorter than the cover's period, after which both
are sampled. Suffixes are named by hashing triples of bytes, then triples of names,
so that a name stands for a long prefix and needs no global sort of its own. Sorting
the sampled names side by side shows which suffixes share a prefix with a neighbour.
The remaining suffixes are then merged in: those that a repeated sample leaves in
doubt are named by their whole prefix and compared with their neighbours likewise.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from airloom.llm.blocks import Distinct, answered, ask, dealt, mix, ranges, restored, text_blocks
from airloom.llm.common import read

LENGTH = 200
PERIOD = 133
#: Every distance modulo 133 is the difference of exactly one pair of these.
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
#: Prefixes of this length at the sampled positions decide which suffixes are in doubt.
SHORT = LENGTH - PERIOD + 1
#: A repeated prefix of this length proves all LENGTH-byte strings that start within a period.
LONG = LENGTH + PERIOD - 1
STRETCH = 1 << 16
REPEATED, PROVEN, FIRST = 1, 2, 4


def join_names(*names: np.ndarray) -> np.ndarray:
    """One name for each row of names."""
    total = np.zeros(len(names[0]), np.uint64)
    for k, name in enumerate(names):
        total = (total ^ name) * np.uint64((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)[k % 3])
        total ^= total >> np.uint64(32)
    return total


def short_names(data: np.ndarray) -> np.ndarray:
    """Names of the 27 bytes that follow each position: triples of bytes, of those names, and of those again."""
    out = np.empty(max(len(data) - 26, 0), np.uint64)
    for at in range(0, len(out), STRETCH):  # stretches stay in the processor's cache
        names = data[at : at + STRETCH + 26].astype(np.uint64) + np.uint64(1)
        for step in (1, 3, 9):
            n = len(names) - 2 * step
            names = join_names(names[:n], names[step : step + n], names[2 * step : 2 * step + n])
        out[at : at + STRETCH] = names[:STRETCH]
    return out


def prefix_names(names: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Names of ``length`` bytes (27 or more) at given positions."""
    steps = [*range(0, length - 27, 27), length - 27]
    return mix(join_names(*(names[at + s] for s in steps)))


def samples(row, names: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, Distinct, np.ndarray]:
    """Sampled positions with SHORT bytes left in their document, whether LONG bytes are left, their keys, and each key's short prefix.

    A key is the whole 64-bit name of the long prefix, or of the short one where the document ends before.
    Keys are dealt by the upper half of the short prefix's name; its lower half goes along with each key.
    """
    starts, stops = np.asarray(row.starts), np.asarray(row.stops)
    turns = np.maximum(stops - starts - SHORT, -1) // PERIOD + 1
    turn = np.arange(turns.sum()) - np.repeat(np.cumsum(turns) - turns, turns)
    at = ((np.repeat(starts, turns) + PERIOD * turn)[:, None] + np.array(COVER)).ravel()
    end = np.repeat(np.repeat(stops, turns), len(COVER))
    at, end = at[at + SHORT <= end], end[at + SHORT <= end]
    whole, short = at + LONG <= end, prefix_names(names, at, SHORT)
    long = short.copy()
    long[whole] = prefix_names(names, at[whole], LONG)
    keys = Distinct(dealt(short, count), long)
    shorts = np.empty(len(keys.keys), np.uint32)
    shorts[keys.inverse] = short.astype(np.uint32)
    return at, whole, keys, shorts


def neighbours_equal(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in the given order, and one past its end: does it hold the same value as the place before?"""
    same = np.zeros(len(values) + 1, bool)
    same[1:-1] = values[order][1:] == values[order][:-1]
    return same


def compare_samples(keys: np.ndarray, given: np.ndarray) -> np.ndarray:
    """For each key: is its short prefix repeated, its long one, and is this the first sender of it?

    ``given`` names the short prefix; its lowest bit tells whether the sender has the key several times.
    """
    several, shorts, out = given & np.uint32(1) > 0, given >> np.uint32(1), np.empty(len(keys), np.uint8)
    order = np.argsort(keys, kind="stable")  # the first sender comes first
    same = neighbours_equal(keys, order)
    out[order] = (same[1:] | same[:-1] | several[order]) * PROVEN + ~same[:-1] * FIRST
    order = np.argsort(shorts)
    same = neighbours_equal(shorts, order)
    out[order] |= ((same[1:] | same[:-1] | several[order]) * REPEATED).astype(np.uint8)
    return out


def compare_whole(keys: np.ndarray, several: np.ndarray) -> np.ndarray:
    """Is each key repeated, by its sender or by a neighbour in sorted order?"""
    order = np.argsort(keys)
    same, out = neighbours_equal(keys, order), np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1] | several[order]
    return out


def spread(size: int, at: np.ndarray, back: int, ahead: int) -> np.ndarray:
    """Marks the positions from ``back`` before to ``ahead`` after any of ``at``."""
    change = np.bincount(np.maximum(at - back, 0), minlength=size + 1) - np.bincount(np.minimum(at + ahead + 1, size), minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def doubtful(row, names: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, Distinct]:
    """What the samples leave open: proven starts of repeated strings, and the starts that must be compared whole.

    Proven starts are compared too where they are the first of their kind: they stand for all others.
    """
    at, whole, keys, _ = samples(row, names, count)
    code = answered(row.sample_answers, "u1")[keys.inverse]
    size, proof = len(row.data), whole & (code & PROVEN > 0)
    room = np.zeros(size, bool)  # starts with LENGTH bytes left in their document
    for start, stop in zip(row.starts, row.stops):
        room[start : max(start, stop - LENGTH + 1)] = True
    possible, proven = spread(size, at[code & REPEATED > 0], PERIOD - 1, 0), spread(size, at[proof], 0, PERIOD - 1)
    witness = spread(size, at[proof & (code & FIRST > 0)], 0, PERIOD - 1)
    asked = np.flatnonzero(room & possible & (witness | ~proven))
    part = dealt(mix(names[asked] + names[asked + 100]), count)
    return proven & room, asked, Distinct(part, prefix_names(names, asked, LENGTH))


def remove_repeats(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Remove every byte covered by a 200-byte string that also starts anywhere else in the corpus.

    Strings are judged on the input and never cross documents; a null text is empty.
    Gives doc_id, n_bytes, n_removed, n_spans and kept_sha256 for each row, or with
    ``keep_text`` the row's own columns, its text shortened (rests of cut characters go too).
    Strings are compared by 64-bit names within key ranges that further bits choose.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")] if keep_text else []
    blocks = text_blocks(docs, others=others)
    count = ranges(blocks)

    def ask_samples(row):
        _, _, keys, shorts = samples(row, short_names(np.frombuffer(row.data, np.uint8)), count)
        return keys, shorts & ~np.uint32(1) | (keys.counts > 1).astype(np.uint32)

    def ask_whole(row):
        keys = doubtful(row, short_names(np.frombuffer(row.data, np.uint8)), count)[2]
        return keys, keys.counts > 1

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                starts, asked, keys = doubtful(row, short_names(np.frombuffer(row.data, np.uint8)), count)
                starts[asked[answered(row.whole_answers, "?")[keys.inverse]]] = True
                gone = spread(len(row.data), np.flatnonzero(starts), 0, LENGTH - 1)
                found = []
                for doc_id, other, start, stop in zip(row.doc_ids, row.others, row.starts, row.stops):
                    own = gone[start:stop]
                    text, removed = row.data[start:stop], int(own.sum())
                    if removed:
                        text = np.frombuffer(text, np.uint8)[~own].tobytes()
                    spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
                    found.append((doc_id, text.decode(errors="ignore"), other) if keep_text else (doc_id, stop - start, removed, spans, hashlib.sha256(text).hexdigest()))
                out = pd.DataFrame(found, columns=["doc_id", *(["text", "other"] if keep_text else ["n_bytes", "n_removed", "n_spans", "kept_sha256"])])
                yield out.astype({"doc_id": "Int64"})

    compared = ask(ask(blocks, count, ask_samples, compare_samples, "sample_answers"), count, ask_whole, compare_whole, "whole_answers")
    if not keep_text:
        return compared.mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return restored(compared.mapInPandas(cut, "doc_id long, text string, other string"), docs, others)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages of 200 bytes or more that occur elsewhere too."""
    return remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
