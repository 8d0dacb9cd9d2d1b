"""Merkle manifest of a dataset: one root digest for all rows, and for each row the proof that it belongs to it.

The rows of each group, in order of their key, are the leaves of a tree in which up to
eight neighbours share a parent; the groups' tops are the leaves of a last tree. A row's
witness lists, from level to level, the digests before and after it.

Trees are built by appending. A node's witness is partial while the subtrees above it are
open, and each later sibling that completes a subtree extends it. Blocks of leaves that
begin at multiples of a power of eight are appended apart from each other. Their roots
are then appended in the same way, which extends the witnesses of whole blocks at once.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airloom.llm.common import partitions, ranked, saved

ARITY = 8
#: Levels of a block of leaves that one task appends.
LEVELS = 4
BLOCK = ARITY**LEVELS
ROOTS = "tree string, block long, size long, node string"
PROOFS = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def arrow(columns: str | StructType) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns) if isinstance(columns, str) else columns)


def sha256(data: bytes) -> bytes:
    return hashlib.sha256(data).hexdigest().encode()


def leaf_digest(*columns: str | Column) -> Column:
    """Digest of a row's values: each as its length in bytes, a colon and its text, or a dash if it is null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Appender:
    """A tree that grows by appended nodes; ``witnesses`` holds each one's steps so far: the digests before it and after it."""

    def __init__(self):
        self.witnesses: list[list[bytes]] = []
        self.open: list[list[tuple[bytes, int, int]]] = [[]]  # by level: nodes of the unfinished run, with the leaves below them
        self.sizes = [0]

    def append(self, leaf: bytes) -> None:
        self.witnesses.append([])
        self._add(0, (leaf, len(self.witnesses) - 1, len(self.witnesses)))

    def _add(self, level: int, node: tuple[bytes, int, int]) -> None:
        if level == len(self.open):
            self.open.append([])
            self.sizes.append(0)
        self.open[level].append(node)
        self.sizes[level] += 1
        if len(self.open[level]) == ARITY:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [node for node, _, _ in run]
        for k, (_, first, end) in enumerate(run):
            step = b"".join(digests[:k]), b"".join(digests[k + 1 :])
            for witness in self.witnesses[first:end]:
                witness.extend(step)
        self._add(level + 1, (sha256(b"".join(digests)), run[0][1], run[-1][2]))

    def finish(self, levels: int = 0) -> bytes:
        """Close what is open until one node is left, after ``levels`` levels at least; returns it."""
        level = 0
        while self.sizes[level] > 1 or level < levels:
            if self.open[level]:
                self._close(level)
            level += 1
        return self.open[level][0][0]


def appended(nodes: pa.Table) -> tuple[Appender, bytes]:
    """The tree of one block. A tree of one block stops where one node is left; others have full height, for the blocks to meet."""
    tree = Appender()
    for node in nodes.sort_by("place").column("node").to_pylist():
        tree.append(node.encode())
    return tree, tree.finish(LEVELS if nodes.column("size")[0].as_py() > BLOCK else 0)


def placed(nodes: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add each node's place in its tree, its block and the tree's size. No tree is sorted in one task."""
    dealt = nodes.repartitionByRange(partitions(nodes.sparkSession), "tree", *order).withColumn("_part", F.spark_partition_id())
    dealt = saved(dealt, name)
    sizes = dealt.groupBy("tree").agg(F.count("*").alias("size"))
    with_place = ranked(dealt, "tree", order, "place", F.col("_part")).drop("_part").join(sizes, "tree")
    return with_place.withColumn("block", F.floor(F.col("place") / BLOCK))


def above_blocks(nodes: DataFrame) -> DataFrame:
    """For each block of placed nodes: the steps from its root to the top of its tree, and that top."""

    types = arrow(ROOTS)

    def root(block: pa.Table) -> pa.Table:
        size = -(-block.column("size")[0].as_py() // BLOCK)
        return pa.table([block.column("tree")[:1], block.column("block")[:1], [size], [appended(block)[1].decode()]], schema=types)

    roots = saved(nodes.select("tree", "place", "block", "size", "node").groupBy("tree", "block").applyInArrow(root, ROOTS), "block-roots")
    if roots.where("size > 1").isEmpty():
        return roots.select("tree", "block", F.array().cast("array<string>").alias("steps"), F.col("node").alias("top"))
    upper = roots.select("tree", F.col("block").alias("place"), F.floor(F.col("block") / BLOCK).alias("block"), "size", "node")
    return with_steps(upper).select("tree", F.col("place").alias("block"), "steps", "top")


def with_steps(nodes: DataFrame) -> DataFrame:
    """Each placed node with its steps to the top of its tree, and that top. For few nodes: the steps take some kilobytes each."""
    schema = "tree string, place long, steps array<string>, top string"
    types = arrow(schema)

    def extend(block: pa.Table, upper: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        rest, top = upper.column("steps")[0].as_py(), upper.column("top")[0].as_py()
        steps = [[s.decode() for s in witness] + rest for witness in appended(block)[0].witnesses]
        return pa.table([block.column("tree"), block.column("place"), steps, [top] * len(steps)], schema=types)

    return nodes.groupBy("tree", "block").cogroup(above_blocks(nodes).groupBy("tree", "block")).applyInArrow(extend, schema)


def manifest(rows: DataFrame, key: str, group: str, leaf: str, copy: str | None = None) -> DataFrame:
    """The manifest of a table whose rows have the digests ``leaf``: key, leaf, subroot, root and proof_sha256.

    Each group's rows are ordered by key (nulls first), then leaf; groups are ordered by name, the null group first.
    ``proof_sha256`` is the digest of all siblings on the way to the root. To check a copy of the data, give the digests of its
    rows as ``copy``: they are folded with the original's siblings, and ``verified`` tells whether the root comes out.
    Without it the leaves themselves are folded. Every row is kept, repeated ones too. An empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("node"), F.col(copy or leaf).alias("copy"))
    leaves = saved(placed(saved(leaves, "leaves"), ["key", "node"], "leaves-in-order"), "placed-leaves")
    blocks = saved(above_blocks(leaves), "above-leaves")
    tops = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("top").alias("node"))
    tops = saved(placed(tops, ["group"], "tops-in-order"), "placed-tops")
    roots = tops.select("group", "place").join(with_steps(tops), "place").select(F.col("group").alias("tree"), F.col("steps").alias("last_steps"), F.col("top").alias("root"))
    schema = StructType([rows.schema[key], *StructType.fromDDL(PROOFS)])
    types = arrow(schema)

    def prove(block: pa.Table, upper: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        way = upper.select(["steps", "last_steps", "top", "root"]).to_pylist()[0]
        shared = [s.encode() for s in way["steps"] + way["last_steps"]]
        proofs, folded = [], []
        for witness, node in zip(appended(block)[0].witnesses, block.column("copy").to_pylist()):
            steps, node = witness + shared, node.encode()
            proofs.append(hashlib.sha256(b"".join(steps)).hexdigest())
            for before, after in zip(steps[::2], steps[1::2]):
                node = sha256(before + node + after)
            folded.append(node.decode())
        same = pc.equal(pa.array(folded, pa.string()), way["root"])
        constant = lambda name: pa.array([way[name]] * len(folded), pa.string())
        return pa.table([block.column("key"), block.column("node"), constant("top"), constant("root"), proofs, folded, same], schema=types)

    upper = blocks.join(roots, "tree")
    return leaves.groupBy("tree", "block").cogroup(upper.groupBy("tree", "block")).applyInArrow(prove, schema)
