"""Near-duplicate embeddings by randomised-rotation binary codes with correction factors.

A vector is rotated at random and kept as its signs, with the factor that makes the
inner product of signs and another rotated vector an unbiased estimate of the cosine.
The estimate's confidence bound decides which pairs are recomputed exactly. Groups of
sign bits from further rotations choose the pairs to estimate: their number follows
from the table's size and the recall wanted at the threshold.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm.common import partitions, read, saved
from airloom.llm.topk import finite
from airloom.operators.components import connected_components

#: Standard deviations of the estimate's error that a pair may be below the threshold.
CONFIDENCE = 3.5
#: Chance to meet a pair whose cosine is exactly the threshold; closer pairs are met more surely.
RECALL = 0.98
#: Rows of one key that are compared in one task; more are split into blocks that meet pairwise.
BLOCK_ROWS = 4096


def rotations(dimensions: int, count: int, seed: int = 7) -> np.ndarray:
    """``count`` random orthogonal matrices side by side."""
    random = np.random.default_rng(seed)
    return np.hstack([np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0] for _ in range(count)])


def band_plan(rows: int, threshold: float) -> tuple[int, int]:
    """Bits in a key and number of keys: a few unrelated rows share a key, and close pairs are met with RECALL."""
    bits = min(62, max(6, math.ceil(math.log2(max(rows, 2))) - 2))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - RECALL) / math.log(1 - agree))


def linked_pairs(unit: np.ndarray, keys: np.ndarray, band: np.ndarray, salt: np.ndarray, cross: np.ndarray, threshold: float):
    """Pairs of rows at or above the threshold that share the key of their band and of no earlier one; rows are sorted by key."""
    n, d = unit.shape
    rotated = unit @ rotations(d, 1, seed=11)
    signs = np.where(rotated >= 0, 1.0, -1.0) / math.sqrt(d)
    factor = np.maximum((signs * rotated).sum(1), 1e-9)  # the signs' own inner product with the vector
    margin = CONFIDENCE * np.sqrt(np.maximum(1 - factor**2, 0)) / factor / math.sqrt(max(d - 1, 1))
    own = keys[np.arange(n), band]
    for shift in range(1, n):
        i = np.flatnonzero((own[shift:] == own[:-shift]) & (band[shift:] == band[:-shift]))
        if not len(i):
            break
        j = i + shift
        i, j = (x[(~cross[i]) | (salt[i] != salt[j])] for x in (i, j))
        near = (signs[i] * rotated[j]).sum(1) / factor[i] + margin[i] >= threshold
        i, j = i[near], j[near]
        exact = (unit[i] * unit[j]).sum(1) >= threshold
        i, j = i[exact], j[exact]
        earlier = ((keys[i] == keys[j]) & (np.arange(keys.shape[1]) < band[i][:, None])).any(1)
        yield i[~earlier], j[~earlier]


def join_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give the rows that pairs connect one common label, the smallest row."""
    while len(i):
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]


def near_vectors(table: DataFrame, threshold: float = 0.9) -> DataFrame:
    """One row per input row: vec_id, n_links, component_id and kept.

    Vectors that are null, zero or hold null or non-finite components link with
    nothing. Equal vectors are compared once, and their links are counted for all.
    """
    spark = table.sparkSession
    can_link = F.coalesce(finite() & F.exists("embedding", lambda c: c != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    usable = table.where(can_link)
    same = saved(usable.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors")
    rows, width = same.count(), same.select(F.max(F.size("embedding"))).first()[0] or 0
    bits, bands = band_plan(rows, threshold)

    @F.pandas_udf("array<long>")
    def band_keys(vectors: pd.Series) -> pd.Series:
        out = np.empty(len(vectors), object)
        lengths = vectors.map(len).to_numpy()
        for d in np.unique(lengths):
            at = np.flatnonzero(lengths == d)
            turned = np.stack(vectors.iloc[at].to_numpy()).astype(float) @ rotations(d, math.ceil(bits * bands / d))
            sign = (turned[:, : bits * bands] >= 0).reshape(len(at), bands, bits)
            for k, row in zip(at, sign @ (1 << np.arange(bits, dtype=np.int64))):
                out[k] = row
        return pd.Series(out)

    keyed = saved(same.withColumn("keys", band_keys("embedding")).withColumn("d", F.size("embedding")), "codes")
    spread = keyed.select("*", F.posexplode("keys").alias("band", "key"))
    spread = spread.join(spread.groupBy("d", "band", "key").agg(F.count("*").alias("n")).where("n > 1"), ["d", "band", "key"])
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("first"), blocks).cast("int")
    spread = spread.withColumns({"blocks": blocks, "salt": own}).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = spread.withColumns({"lo": F.least("salt", "other"), "hi": F.greatest("salt", "other")})
    cells = max(partitions(spark), math.ceil(rows * bands / BLOCK_ROWS))
    cell = F.when(F.col("blocks") > 1, F.xxhash64("band", "key", "lo", "hi")).otherwise(F.pmod(F.xxhash64("band", "key"), F.lit(cells)))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["band", "key"], kind="stable")
        unit = np.stack(part["embedding"].to_numpy()).astype(float)
        unit /= np.abs(unit).max(1, keepdims=True)
        unit /= np.sqrt((unit**2).sum(1, keepdims=True))
        first, copies = part["first"].to_numpy(), part["copies"].to_numpy()
        links, label = np.zeros(len(part), np.int64), np.arange(len(part))
        cross = (part["lo"] != part["hi"]).to_numpy()
        for i, j in linked_pairs(unit, np.stack(part["keys"].to_numpy()), part["band"].to_numpy(), part["salt"].to_numpy(), cross, threshold):
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            join_labels(label, i, j)
        out = pd.DataFrame({"first": first, "links": links, "root": first[label]})
        return out[out["links"] > 0]

    found = spread.groupBy("d", cell.alias("cell")).applyInPandas(compare, "first long, links long, root long")
    found = saved(found.groupBy("first", "root").agg(F.sum("links").alias("links")), "links")
    groups = connected_components(found.select("first", "root"))
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    classes = same.join(links, "first", "left").join(groups, F.col("first") == F.col("node"), "left")
    classes = classes.select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("of"))
    alone = table.where(~can_link).select("vec_id", F.lit(0).cast("long").alias("n_links"), "vec_id")
    grouped = usable.join(classes, "embedding").select("vec_id", "n_links", "of")
    whole = grouped.union(alone).toDF("vec_id", "n_links", "component_id")
    return whole.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings whose cosine is 0.9 or more, whatever their labels."""
    return near_vectors(read(spark, data_dir, "embeddings").select("vec_id", "embedding"))
