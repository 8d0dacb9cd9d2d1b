"""Exact top-k inner-product search by the threshold algorithm over sorted per-dimension lists.

Vectors are searched in blocks. In each block every dimension has a sorted list; a
query walks its lists from the end that its component's sign prefers and scores what
it meets. No unseen vector can score above the sum of the products at the current
depth, so the walk stops when that bound falls below the kth score.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airloom.llm.common import read, saved

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024
FIRST_DEPTH = 8


def block_top_k(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, falling: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The k best (score, id) of one block for one query. ``falling`` lists rows by falling component, one column a dimension."""
    n, up, down = len(ids), np.flatnonzero(query > 0), np.flatnonzero(query < 0)
    seen = ids == query_id
    rows, scores = np.zeros(0, np.int64), np.zeros(0, vectors.dtype)
    start, stop = 0, min(n, FIRST_DEPTH) if len(up) + len(down) else 0
    while start < stop:
        met = np.zeros(n, bool)
        met[falling[start:stop, up]] = True
        met[falling[n - stop:n - start, down]] = True
        fresh = np.flatnonzero(met & ~seen)
        seen |= met
        rows, scores = np.append(rows, fresh), np.append(scores, vectors[fresh] @ query)
        if len(rows) > k:  # all that tie with the kth stay for the sort
            high = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[high], scores[high]
        best = np.lexsort((ids[rows], -scores))[:k]
        rows, scores = rows[best], scores[best]
        if seen.all():
            break
        bound = vectors[falling[stop - 1, up], up] @ query[up] + vectors[falling[n - stop, down], down] @ query[down]
        if len(rows) == k and scores[-1] > bound:  # at equality an unseen vector could still win the tie
            break
        start, stop = stop, min(n, 2 * stop)
    if not len(up) + len(down):  # every score is 0
        rows = np.flatnonzero(~seen)
        rows = rows[np.argsort(ids[rows], kind="stable")[:k]]
        scores = np.zeros(len(rows), np.int64)
    return list(zip(scores.astype(np.int64).tolist(), ids[rows].tolist()))


def exact_type(*matrices: np.ndarray) -> type:
    """Doubles, whose products are far faster, where they hold every inner product of the rows exactly; else integers."""
    most = [int(np.abs(m).max(initial=0)) for m in matrices]
    return np.float64 if matrices[0].shape[1] * max(most) ** 2 < 2 ** 53 else np.int64


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and ``components`` (array<long>, below 2^28 in size, so
    that scores fit a long). A query's own vec_id is no candidate; ties go to the
    smaller vec_id; vectors of another length than the query's are not compared.
    Repeated rows, of queries or vectors, count once. Rows that share a vec_id but not
    their components stay apart: each such query has its own k rows, each such vector its own score.
    Queries and vectors meet block by block; each block keeps k rows for a query.
    """
    blocks = {}
    for name, table, size in (("query", queries, BLOCK_QUERIES), ("data", vectors, BLOCK_VECTORS)):
        blocks[name] = max(1, math.ceil(table.count() / size))
    name = F.xxhash64("components").alias("name")
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    data = vectors.select("vec_id", "components", name, F.size("components").alias("d"), block(blocks["data"]).alias("b"), every(blocks["query"]).alias("q"))
    asked = queries.select("vec_id", "components", name, F.size("components").alias("d"), block(blocks["query"]).alias("q"), every(blocks["data"]).alias("b"))

    def once(rows: pd.DataFrame) -> pd.DataFrame:
        return rows[~rows[["vec_id", "name"]].duplicated()]  # equal rows are in the same block

    def search(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found, data, asked = [], once(data), once(asked)
        if len(data) and len(asked):
            ids, matrix = data["vec_id"].to_numpy(np.int64), np.stack(data["components"].to_numpy()).astype(np.int64)
            falling = np.argsort(-matrix, axis=0, kind="stable")
            wanted = np.stack(asked["components"].to_numpy()).astype(np.int64)
            exact = exact_type(matrix, wanted)
            matrix, wanted = matrix.astype(exact), wanted.astype(exact)
            for query_id, name, query in zip(asked["vec_id"], asked["name"], wanted):
                best = block_top_k(ids, matrix, query_id, query, falling, k)
                found += [(query_id, name, vec_id, score) for score, vec_id in best]
        return pd.DataFrame(found, columns=["query_id", "name", "vec_id", "score"]).astype("int64")

    keys = ["q", "b", "d"]
    found = asked.groupBy(*keys)
    found = data.groupBy(*keys).cogroup(found).applyInPandas(search, "query_id long, name long, vec_id long, score long")
    best = Window.partitionBy("query_id", "name").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def finite(vector: str = "embedding") -> Column:
    """Whether a vector is given and holds finite numbers only."""
    x = F.col(vector)
    return x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings, by inner product in steps of 1/256, of every fiftieth one."""
    whole = read(spark, data_dir, "embeddings").where(finite() & F.col("vec_id").isNotNull())
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256).cast("long"))
    vectors = saved(whole.select(F.col("vec_id").cast("long").alias("vec_id"), steps.alias("components")), "vectors")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
