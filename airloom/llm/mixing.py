"""Mixing of sources to target weights by proportionate-fair scheduling.

Every source's documents form blocks. Block i of a source with weight w may not
run before floor(i / w) and must run by ceil((i + 1) / w); the earliest deadline
among the released blocks goes first. Each source then stays within one block of
its exact share at every point.

The schedule is cut into periods that can be computed apart from each other. A period
starts from the counts that the exact weights give there, so no error builds up. Which
sources are a block ahead at that point is found by scheduling the period before it, from a
start where those with the earliest deadlines are ahead: no later deadline is missed
from such a start. A period gives every source two blocks or more, so that each source
can go from its count at the start to its count at the end.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm.common import partitions, ranked, read, saved, stored_place

#: The least number of slots in a period.
PERIOD = 1000
BLOCK_DOCS = 8
#: Weights are whole numbers with about this sum; what that rounds off is far below a block for any corpus.
WHOLE = 1 << 60
#: Sources of weight 0 have no share; they come after this slot, when all others have ended.
LAST = 1 << 61


def whole_weights(weights: dict[str, float]) -> dict[str, int]:
    """The positive weights in whole numbers."""
    w = {n: max(float(x), 0.0) for n, x in sorted(weights.items())}
    total = sum(w.values())
    if w and not 0 < total < float("inf"):
        raise ValueError("weights must be finite with a positive sum")
    return {n: max(1, round(x / total * WHOLE)) for n, x in w.items() if x > 0}


def period_length(weights: tuple[int, ...], least: int = PERIOD) -> int:
    """Slots of a period: every source has two blocks or more in it."""
    return max(least, -(-2 * sum(weights) // min(weights)))


def scheduled(weights: tuple[int, ...], done: list[int], start: int, stop: int, until: list[int] | None = None) -> list[int]:
    """The source of each slot from ``start`` to ``stop``, by earliest deadline among released blocks.

    ``done`` counts each source's blocks before ``start``, ``until`` those before ``stop`` if they are given.
    """
    total, done, out = sum(weights), list(done), []
    entry = lambda k: (done[k] * total // weights[k], -(-(done[k] + 1) * total // weights[k]), k)
    waiting = [entry(k) for k in range(len(weights)) if until is None or done[k] < until[k]]
    heapq.heapify(waiting)
    ready: list[tuple[int, int]] = []
    for now in range(start, stop):
        while waiting and waiting[0][0] <= now:
            heapq.heappush(ready, heapq.heappop(waiting)[1:])
        k = heapq.heappop(ready)[1]
        out.append(k)
        done[k] += 1
        if until is None or done[k] < until[k]:
            heapq.heappush(waiting, entry(k))
    return out


@lru_cache(maxsize=64)
def blocks_before(weights: tuple[int, ...], period: int, turn: int) -> tuple[int, ...]:
    """How many blocks each source has had when a period starts."""
    if turn == 0:
        return (0,) * len(weights)
    total, start = sum(weights), (turn - 1) * period
    done = [w * start // total for w in weights]
    between = [k for k, w in enumerate(weights) if w * start % total]
    between.sort(key=lambda k: (-(-(done[k] + 1) * total // weights[k]), k))
    for k in between[: start - sum(done)]:
        done[k] += 1
    return tuple(np.add(done, np.bincount(scheduled(weights, done, start, start + period), minlength=len(weights))).tolist())


@lru_cache(maxsize=64)
def period_slots(weights: tuple[int, ...], period: int, turn: int) -> tuple[np.ndarray, ...]:
    """The slots that each source's blocks take in one period."""
    before, after = (blocks_before(weights, period, t) for t in (turn, turn + 1))
    order = np.array(scheduled(weights, before, turn * period, (turn + 1) * period, after))
    return tuple(turn * period + np.flatnonzero(order == k) for k in range(len(weights)))


def block_slots(weights: tuple[int, ...], period: int, source: int, blocks: np.ndarray) -> np.ndarray:
    """The slot of each of a source's blocks, given by number."""
    out, left = np.empty(len(blocks), np.int64), np.ones(len(blocks), bool)
    while left.any():
        # the period by exact share, or the one beside it when the block runs early or late
        turn = int(blocks[left.argmax()]) * sum(weights) // weights[source] // period
        while blocks_before(weights, period, turn)[source] > blocks[left.argmax()]:
            turn -= 1
        while blocks_before(weights, period, turn + 1)[source] <= blocks[left.argmax()]:
            turn += 1
        first, end = (blocks_before(weights, period, t)[source] for t in (turn, turn + 1))
        here = (blocks >= first) & (blocks < end)
        out[here] = period_slots(weights, period, turn)[source][blocks[here] - first]
        left &= ~here
    return out


def mix(docs: DataFrame, weights: dict[str, float], source: str = "source", order: tuple[str, ...] = ("doc_id",),
        block: int = BLOCK_DOCS, period: int = PERIOD) -> DataFrame:
    """Add mix_slot (long) and mix_index (int): read in this order, the rows follow the target weights.

    Every row is kept. A source that runs out leaves its later slots empty, so the
    bound of one block holds until then. Null sources count as the source "". Sources
    of weight 0 come last. A source without a weight is an error, found when the rows are read.
    """
    whole = whole_weights(weights)
    parts, place = tuple(whole.values()), {n: k for k, n in enumerate(whole)}
    unweighted = {n: k for k, n in enumerate(sorted(set(weights) - set(whole)))}
    length = period_length(parts, period) if parts else period

    @F.pandas_udf("long")
    def slot(sources: pd.Series, ranks: pd.Series) -> pd.Series:
        out = np.zeros(len(ranks), np.int64)
        number = ranks.to_numpy(np.int64) // block
        for name, rows in sources.groupby(sources).groups.items():
            at = sources.index.get_indexer(rows)
            if name in unweighted:
                out[at] = LAST + number[at] * len(unweighted) + unweighted[name]
            else:
                blocks, inverse = np.unique(number[at], return_inverse=True)
                out[at] = block_slots(parts, length, place[name], blocks)[inverse]
        return pd.Series(out)

    named = docs.withColumn("_source", F.coalesce(F.col(source).cast("string"), F.lit("")))
    placed = ranked(named, "_source", list(order), "_rank")
    return placed.withColumns({"mix_slot": slot("_source", "_rank"), "mix_index": (F.col("_rank") % block).cast("int")}).drop("_source", "_rank")


def flattened_weights(docs: DataFrame, source: str = "source", power: float = 0.5) -> dict[str, float]:
    """Weights by a power of each source's document count, which lift small sources. One number a source reaches the driver."""
    counts = docs.groupBy(F.coalesce(F.col(source).cast("string"), F.lit("")).alias("s")).count()
    return {r["s"]: r["count"] ** power for r in counts.collect()}


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """The same rows, laid out so that reading their files in order gives the mix of ``mixed_documents``.

    Slots are found from each row's place, doc_id and source alone, so the texts move only to meet them and to their new place.
    """
    if stored_place(docs) is None:
        docs = saved(docs, "unmixed")
    place = stored_place(docs).alias("place")
    slots = mix(docs.select("doc_id", "source", place), flattened_weights(docs)).select("place", "mix_slot", "mix_index")
    placed = docs.select(F.struct(*docs.columns).alias("row"), place).join(slots, "place")
    order = ["mix_slot", "mix_index"]
    return placed.select("row", *order).repartitionByRange(partitions(docs.sparkSession), *order).sortWithinPartitions(*order).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading order of all documents, their sources mixed by the square roots of their sizes."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source")
    return mix(docs, flattened_weights(docs))
