"""Blocks of whole texts, and questions that all blocks ask of the whole corpus.

Statistics about hundreds of strings in every document would be billions of rows. A
block of texts instead sends its distinct hashed keys as packed arrays, one for each
range of keys. Whoever holds a range sees every block's keys in it and sends an array
of answers back. A key that millions of texts share is sent once by each block, so no
range grows hot. Blocks lie in a bucketed table: answers travel to them, not the texts.

In a large corpus, a message from each block to each range would be too many and too
small. There, groups of blocks first gather their keys for groups of ranges, and each
of these bundles goes on as one message to each of its ranges. Answers come back the same way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.llm.common import bucketed, partitions, saved

BLOCK_BYTES = 4 << 20
#: Text whose keys one range takes, about.
RANGE_BYTES = 16 << 20
#: Up to this many ranges get their keys straight from each block.
DIRECT_RANGES = 1024
ROW_BITS = 20
BLOCK_SCHEMA = "block long, doc_ids array<long>, marks array<long>, others array<string>, starts array<long>, stops array<long>, size long, data binary"
#: JSON options that keep microseconds.
EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of a splittable generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbered(count: int, seed: int) -> np.ndarray:
    """The first ``count`` numbers of a fixed pseudo-random sequence."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


def text_blocks(docs: DataFrame, mark: Column | None = None, others: list[str] | None = None) -> DataFrame:
    """Store documents in blocks of about BLOCK_BYTES; a longer text has a block of its own.

    Texts lie one after another with a line feed between them; a null text is empty.
    ``mark`` is a number kept for each document, ``others`` columns kept as JSON.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        (F.lit(0) if mark is None else mark).cast("long").alias("mark"),
        (F.to_json(F.struct(*others), EXACT_TIMES) if others else F.lit(None).cast("string")).alias("other"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, number = [], 0, TaskContext.get().partitionId() << 16

        def block() -> pd.DataFrame:
            ids, texts, marks, rest = zip(*held)
            stops = np.cumsum([len(t) + 1 for t in texts]) - 1
            starts = stops - [len(t) for t in texts]
            return pd.DataFrame([(number, [None if pd.isna(i) else int(i) for i in ids], marks, rest, starts, stops, size, b"\n".join(texts) + b"\n")],
                                columns=["block", "doc_ids", "marks", "others", "starts", "stops", "size", "data"])

        for batch in batches:
            for doc_id, text, own, other in zip(batch["doc_id"].astype(object), batch["text"], batch["mark"], batch["other"]):
                held.append((doc_id, text.encode(), own, other))
                size += len(held[-1][1]) + 16  # an empty text takes room too, so that a block has under 2 ** ROW_BITS
                if size >= BLOCK_BYTES:
                    yield block()
                    held, size, number = [], 0, number + 1
        if held:
            yield block()

    return bucketed(rows.mapInPandas(pack, BLOCK_SCHEMA), "block", "text_blocks")


def restored(found: DataFrame, docs: DataFrame, others: list[str]) -> DataFrame:
    """The documents' own columns from doc_id, text and the JSON of the others in column ``other``."""
    rest = F.from_json("other", docs.select(*others).schema, EXACT_TIMES)
    return found.withColumn("other", rest).select(*[F.col("other")[c].alias(c) if c in others else F.col(c) for c in docs.columns])


def ranges(blocks: DataFrame) -> int:
    """How many key ranges the blocks' keys are dealt to."""
    size = blocks.agg(F.sum("size")).first()[0] or 0
    return max(partitions(blocks.sparkSession), math.ceil(size / RANGE_BYTES))


def dealt(names: np.ndarray, count: int) -> np.ndarray:
    """The range, from 0 to count - 1, that each 64-bit name falls into."""
    return ((names >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.uint32)


class Distinct:
    """Distinct (range, key) pairs in order, how often each occurs, and where each given pair went."""

    def __init__(self, parts: np.ndarray, keys: np.ndarray) -> None:
        order = np.argsort(keys)
        order = order[np.argsort(parts[order], kind="stable")]
        parts, keys = parts[order], keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = (parts[1:] != parts[:-1]) | (keys[1:] != keys[:-1])
        self.parts, self.keys, self.inverse = parts[new], keys[new], np.empty(len(keys), np.int64)
        self.inverse[order] = np.cumsum(new) - 1
        self.counts = np.diff(np.append(np.flatnonzero(new), len(keys)))


def in_range_order(bundle: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """The messages of a bundle by block, the range of each of their keys within the group, and the keys' order by range."""
    bundle = bundle.sort_values("block", kind="stable")
    within = np.frombuffer(b"".join(bundle["within"]), np.uint16)
    return bundle, within, np.argsort(within, kind="stable")


def ask(blocks: DataFrame, count: int, question: Callable, answer: Callable, name: str) -> DataFrame:
    """Add the corpus's answers to each block, as column ``name``.

    ``question(block row)`` gives Distinct keys, dealt to ``count`` ranges, and an array with a value for each.
    ``answer(keys, values)`` gets all blocks' keys of one range, the keys of one sender
    after those of another; it gives an array with an element for each key.
    ``answered`` puts a block's answers back in the order of its distinct keys.
    """
    wide = 1 if count <= DIRECT_RANGES else math.isqrt(count - 1) + 1  # ranges in a group, and about as many blocks
    bundles = wide * math.ceil(RANGE_BYTES / BLOCK_BYTES)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                asked, values = question(row)
                group, within = np.divmod(asked.parts.astype(np.int64), wide)
                at = np.flatnonzero(np.diff(group, prepend=-1))
                spans = list(zip(at, [*at[1:], len(group)]))
                yield pd.DataFrame({
                    "block": row.block, "part": group[at].astype(np.int32), "keys": [asked.keys[a:b].tobytes() for a, b in spans],
                    "given": [values[a:b].tobytes() for a, b in spans], "kinds": f"{asked.keys.dtype.str} {values.dtype.str}",
                    "within": [within[a:b].astype(np.uint16).tobytes() if wide > 1 else b"" for a, b in spans]})

    def forward(bundle: pd.DataFrame) -> pd.DataFrame:
        bundle, within, order = in_range_order(bundle)
        keys, given = (np.frombuffer(b"".join(bundle[c]), kind)[order] for c, kind in zip(("keys", "given"), bundle["kinds"].iloc[0].split()))
        at = np.flatnonzero(np.diff(within[order].astype(np.int64), prepend=-1))
        spans = list(zip(at, [*at[1:], len(order)]))
        return pd.DataFrame({
            "block": bundle["bundle"].iloc[0], "part": bundle["part"].iloc[0] * wide + within[order][at].astype(np.int32),
            "keys": [keys[a:b].tobytes() for a, b in spans], "given": [given[a:b].tobytes() for a, b in spans], "kinds": bundle["kinds"].iloc[0]})

    def reply(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("block", kind="stable")
        key_kind, value_kind = part["kinds"].iloc[0].split()
        keys = np.frombuffer(b"".join(part["keys"]), key_kind)
        lengths = part["keys"].map(len).to_numpy() // keys.itemsize
        found = answer(keys, np.frombuffer(b"".join(part["given"]), value_kind))
        ends = np.cumsum(lengths)
        return pd.DataFrame({"block": part["block"], "part": part["part"], "reply": [found[e - n : e].tobytes() for e, n in zip(ends, lengths)]})

    def bring_back(bundle: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        bundle, within, order = in_range_order(bundle)
        data = b"".join(replies.sort_values("part")["reply"])
        kind = f"V{len(data) // len(within)}"
        found = np.empty(len(within), kind)
        found[order] = np.frombuffer(data, kind)
        lengths = bundle["within"].map(len).to_numpy() // within.itemsize
        ends = np.cumsum(lengths)
        return pd.DataFrame({"block": bundle["block"], "part": bundle["part"], "reply": [found[e - n : e].tobytes() for e, n in zip(ends, lengths)]})

    message, replied = "block long, part int, keys binary, given binary, kinds string", "block long, part int, reply binary"
    sent = blocks.mapInPandas(send, f"{message}, within binary")
    if wide > 1:
        sent = saved(sent.withColumn("bundle", F.pmod(F.xxhash64("block"), F.lit(bundles))), "questions")
        forwarded = sent.groupBy("bundle", "part").applyInPandas(forward, message)
        replies = saved(forwarded.groupBy("part").applyInPandas(reply, replied), "range_answers")
        returned = replies.groupBy(F.col("block").alias("bundle"), F.floor(F.col("part") / wide).cast("int").alias("of"))
        replies = saved(sent.select("bundle", "part", "block", "within").groupBy("bundle", "part").cogroup(returned).applyInPandas(bring_back, replied), "answers")
    else:
        replies = saved(sent.drop("within").groupBy("part").applyInPandas(reply, replied), "answers")
    gathered = replies.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "reply"))).alias(name))
    return blocks.join(gathered, "block", "left")


def answered(answers, kind: str) -> np.ndarray:
    """A block's answers in the order of its distinct keys."""
    return np.frombuffer(b"".join(a["reply"] for a in answers) if answers is not None else b"", kind)


WORD_BYTE = np.ones(256, bool)
WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words:
    """The words of a block: runs of bytes other than ASCII white space, A-Z in lower case."""

    def __init__(self, row) -> None:
        self.data = LOWER[np.frombuffer(row.data, np.uint8)]
        inside = np.concatenate([[False], WORD_BYTE[self.data]])
        turns = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.stops = turns[::2], turns[1::2]  # the last byte is a line feed
        self.counts = np.diff(np.searchsorted(self.starts, np.append(row.starts, len(self.data))))  # of each document
        self.first = np.concatenate([[0], np.cumsum(self.counts)])

    def keys(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.stops - self.starts
        chars = np.flatnonzero(WORD_BYTE[self.data])
        place = np.arange(len(chars)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        terms = numbered(256, 1)[self.data[chars]] * (numbered(int(lengths.max()), 2) | np.uint64(1))[place]
        return mix(np.add.reduceat(terms, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))
