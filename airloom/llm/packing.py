"""Packing of tokenised documents into fixed-length training sequences by cutting-stock column generation.

Documents are cut into full sequences and one remainder each. The remainders'
length histogram, which has at most one entry for each length class, is all that
reaches the Spark driver: a linear program over packing patterns is solved there,
each new pattern priced by a knapsack dynamic program. The rounded patterns are
dealt to the ranked pieces on the executors.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airloom.llm.common import ranked, read, saved, stored_place
from airloom.llm.tokens import encoder, vocabulary_path

SEQUENCE_TOKENS = 2048
#: Lengths are rounded up to this many tokens in the linear program; offsets use true lengths.
LENGTH_STEP = 16
END_OF_TEXT = 1
#: The column generation stops when no pattern could save more than this share of the sequences.
GAP = 1e-2
#: Documents that are ranked together when sequences follow the stored order.
STRETCH_DOCS = 4096


def best_pattern(value: np.ndarray, size: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size fill the capacity at the greatest total value (unbounded knapsack)."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    worth = np.flatnonzero(value > 0)
    value, fits = value[worth], np.searchsorted(size[worth], np.arange(capacity + 1), "right").tolist()
    back = capacity - size[worth]  # where the rest's value stands, from the end of what is filled so far
    ends = np.zeros(2 * capacity + 1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := fits[room]:
            total = value[:n] + ends[back[:n] + room]
            if total[k := int(total.argmax())] > best[room] + 1e-12:
                best[room], choice[room] = total[k], worth[k]
        ends[capacity + room] = best[room]
    pattern, room = np.zeros(len(size)), capacity
    while room > 0:
        if (k := choice[room]) < 0:
            room -= 1
        else:
            pattern[k] += 1
            room -= size[k]
    return pattern


def packing_patterns(size: np.ndarray, demand: np.ndarray, capacity: int, max_columns: int = 5000) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that every piece is packed exactly once.

    ``size`` ascends. The column generation stops when no pattern can lower the number
    of sequences by more than GAP; ``max_columns`` only bounds the search, the packing is whole in any case.
    """
    basis = np.diag(capacity // size).astype(float)
    inverse, used = np.diag(1 / (capacity // size)), demand / (capacity // size)
    for _ in range(max_columns):
        column = best_pattern(price := inverse.sum(0), size, capacity)
        if price @ column <= 1 + GAP:
            break
        change = inverse @ column
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.where(change > 1e-9, change, 1), np.inf)
        k = int(ratio.argmin())
        basis[:, k] = column
        row = inverse[k] / change[k]
        inverse -= np.outer(change, row)
        inverse[k] = row
        used = inverse @ demand
    used = np.floor(np.maximum(used, 0) + 1e-9).astype(int)
    patterns, left = [], demand.astype(int).copy()
    for column, times in zip(basis.T.astype(int), used):
        held = column > 0
        if held.any() and (times := min(times, int((left[held] // column[held]).min()))) > 0:
            patterns.append((column, times))
            left -= column * times
    while left.any():  # what rounding left over: fill sequences with the largest pieces that fit
        column, room = np.zeros(len(size), int), capacity
        for k in np.flatnonzero(left)[::-1]:
            column[k] = min(left[k], room // size[k])
            room -= column[k] * size[k]
        held = column > 0
        times = int((left[held] // column[held]).min())
        patterns.append((column, times))
        left -= column * times
    return patterns


def cut_documents(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS, text: str = "text") -> DataFrame:
    """One row for each piece: start, length, ids_crc32 and doc_tokens beside the document's other columns.

    The ids are the text's, then the end id; a null text has the end id alone.
    """

    @F.pandas_udf("array<struct<start:long,length:long,ids_crc32:long,doc_tokens:long>>")
    def cut(texts: pd.Series) -> pd.Series:
        pieces = encoder(vocabulary).pieces
        out = []
        for t in texts:
            ids = np.concatenate([*pieces(t), [END_OF_TEXT]]).astype("<u4")
            out.append([
                {"start": s, "length": min(length, len(ids) - s), "ids_crc32": zlib.crc32(ids[s : s + length]), "doc_tokens": len(ids)}
                for s in range(0, len(ids), length)
            ])
        return pd.Series(out)

    return docs.select("*", F.explode(cut(F.coalesce(F.col(text), F.lit("")))).alias("_piece")).select(
        *[c for c in docs.columns if c != text], "_piece.*")


class Deal:
    """Which sequence and slot each piece gets, by its length class and its rank in it.

    The patterns take turns: in each of ``rounds`` rounds every pattern has at most one
    sequence, the most frequent one always. Pieces are dealt round by round, so sequences
    follow the order of the ranks in all length classes at once.
    """

    def __init__(self, patterns: list[tuple[np.ndarray, int]]) -> None:
        self.columns = np.array([c for c, _ in patterns], np.int64)
        self.times = np.array([n for _, n in patterns], np.int64)
        self.rounds = int(self.times.max(initial=1))
        self.slots = np.cumsum(self.columns, axis=1) - self.columns if patterns else self.columns  # before those of each class

    def place(self, size: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequences and slots for ranks in the length class at index ``size``."""
        own = np.flatnonzero(self.columns[:, size])
        each, times = self.columns[own, size], self.times[own]
        dealt = lambda turn: (turn[:, None] * times // self.rounds) @ each
        low, high = np.zeros(len(ranks), np.int64), np.full(len(ranks), self.rounds)
        while (high - low > 1).any():  # the last round before which no more than ``rank`` pieces are dealt
            middle = (low + high) // 2
            early = dealt(middle) <= ranks
            low, high = np.where(early, middle, low), np.where(early, high, middle)
        before = low[:, None] * self.times // self.rounds
        runs = (low[:, None] + 1) * self.times // self.rounds - before
        ends = np.cumsum(runs[:, own] * each, axis=1)
        left = ranks - dealt(low)
        k = (ends <= left[:, None]).sum(1)
        row, pattern = np.arange(len(ranks)), own[k]
        sequence = before.sum(1) + (np.cumsum(runs, axis=1) - runs)[row, pattern]
        return sequence, self.slots[pattern, size] + left - ends[row, k] + each[k]


def pack(pieces: DataFrame, order: list[str], length: int = SEQUENCE_TOKENS, step: int = LENGTH_STEP, stretch: Column | None = None) -> DataFrame:
    """Give each piece its sequence_id and offset. Pieces have a ``length`` of 1 to ``length`` tokens.

    Sequences are gapless from offset 0, and ids count from 0. An empty table stays empty.
    Sequences follow a fixed pseudo-random order of the pieces, or with ``stretch`` (see ``ranked``) ``order`` itself.
    """
    pieces = pieces.withColumn("_size", F.ceil(F.col("length") / step).cast("int"))
    histogram = np.array(sorted(map(tuple, pieces.groupBy("_size").count().collect())), dtype=np.int64).reshape(-1, 2)
    size, demand = histogram[:, 0], histogram[:, 1]
    deal = Deal(packing_patterns(size, demand, length // step) if len(size) else [])

    @F.pandas_udf("struct<sequence_id:long,slot:long>")
    def place(sizes: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        sizes, ranks, out = sizes.to_numpy(np.int64), ranks.to_numpy(np.int64), np.empty((2, len(ranks)), np.int64)
        for k in np.unique(sizes):
            out[:, sizes == k] = deal.place(int(np.searchsorted(size, k)), ranks[sizes == k])
        return pd.DataFrame({"sequence_id": out[0], "slot": out[1]})

    placed = ranked(pieces, "_size", order, "_rank", stretch).withColumn("_place", place("_size", "_rank"))
    before = Window.partitionBy("sequence_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select(*[c for c in pieces.columns if c != "_size"], F.col("_place.sequence_id").alias("sequence_id"), F.col("_place.slot").alias("_slot"))
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long")).drop("_slot")


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Tokenise, cut and pack documents; other columns than doc_id are not carried."""
    pieces = saved(cut_documents(docs.select("doc_id", "text"), vocabulary), "pieces")
    return pack(pieces, ["doc_id", "start", "ids_crc32"])


def pack_in_stored_order(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Like ``pack_documents``, but the sequences follow the order in which the documents are stored."""
    if (place := stored_place(docs)) is None:
        docs = saved(docs, "documents")
        place = stored_place(docs)
    pieces = saved(cut_documents(docs.select("doc_id", "text", place.alias("_stored")), vocabulary), "pieces")
    stretch = F.struct("_stored.file", "_stored.part", F.floor(F.col("_stored.row") / STRETCH_DOCS).alias("rows"))
    return pack(pieces, ["_stored", "start"], stretch=stretch).drop("_stored")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), vocabulary_path())
