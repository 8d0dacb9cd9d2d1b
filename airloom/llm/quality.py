"""Quality classifier: a linear hinge-loss model over n-gram indicators scaled by class log-count ratios.

A text's features are the byte pairs and triples that occur in it. Each is scaled by
the log ratio of how often the two classes show it, and a support vector machine is
fitted to the scaled features by dual coordinate descent.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm.common import hash_remainder, read

#: Labelled rows of each class that the model is fitted to, at most; beyond it a fixed pseudo-random choice.
FIT_ROWS_PER_CLASS = 3000
TRIPLE_BITS = 18
FEATURES = (1 << 16) + (1 << TRIPLE_BITS)


class Model(NamedTuple):
    weights: np.ndarray  # of each feature, its log-count ratio included
    squares: np.ndarray  # squared ratios, for a text's length
    bias: float

    def margin(self, features: np.ndarray) -> float:
        """Positive for class 1; a text without features has the bias alone."""
        length = np.sqrt(self.squares[features].sum(dtype=float))
        return float(self.weights[features].sum(dtype=float) / max(length, 1e-9) + self.bias)


def text_features(text: str) -> np.ndarray:
    """Sorted ids of the byte pairs and (hashed) byte triples that occur in a text."""
    b = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    pairs = b[:-1] << 8 | b[1:]
    triples = (pairs[:-1] << 8 | b[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - TRIPLE_BITS)
    seen = np.zeros(FEATURES, bool)
    seen[pairs] = True
    seen[triples + (1 << 16)] = True
    return np.flatnonzero(seen).astype(np.int32)


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, epochs: int = 20) -> Model:
    """Fit to feature ids and their classes, both classes weighing the same. Without rows of both classes the bias alone decides."""
    sizes = np.array([(~good).sum(), good.sum()])
    if not sizes.all():
        return Model(np.zeros(FEATURES), np.zeros(FEATURES), 0.0 if not len(rows) else 1.0 if sizes[1] else -1.0)
    counts = np.ones((2, FEATURES))
    for features, label in zip(rows, good.astype(int)):
        counts[label, features] += 1
    ratio = np.log(counts[1] / (sizes[1] + 2)) - np.log(counts[0] / (sizes[0] + 2))
    scaled = [ratio[f] / max(np.sqrt((ratio[f] ** 2).sum()), 1e-9) for f in rows]
    sign, limit = np.where(good, 1.0, -1.0), cost * len(rows) / (2 * sizes[good.astype(int)])
    w, bias, alpha = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    random = np.random.default_rng(0)
    for _ in range(epochs):
        for k in random.permutation(len(rows)):
            f, x = rows[k], scaled[k]
            gradient = sign[k] * (w[f] @ x + bias) - 1
            new = min(max(alpha[k] - gradient / 2, 0.0), limit[k])  # 2: the squared length with the bias's own feature
            if step := (new - alpha[k]) * sign[k]:
                alpha[k] = new
                w[f] += step * x
                bias += step
    return Model(w * ratio, ratio**2, float(bias))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = FIT_ROWS_PER_CLASS) -> Model:
    """Learn ``labels.quality`` (1 or 0) from documents' texts.

    Rows without a doc_id or label, and documents with contradictory labels, teach nothing.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
    known = known.where("quality = most").join(docs.select("doc_id").distinct(), "doc_id")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("quality = 0").orderBy(*order).limit(per_class).union(known.where("quality = 1").orderBy(*order).limit(per_class))

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_features(t).tobytes())

    fitted = docs.join(F.broadcast(chosen.select("doc_id", "quality")), "doc_id").dropDuplicates(["doc_id"])
    fitted = fitted.select("doc_id", "quality", features(F.coalesce("text", F.lit(""))).alias("features")).toPandas().sort_values("doc_id")
    return fit([np.frombuffer(f, np.int32) for f in fitted["features"]], fitted["quality"].to_numpy() == 1)


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Add score (0 to 1, from the text alone; a null text counts as empty) and predicted."""
    small = Model(model.weights.astype(np.float32), model.squares.astype(np.float32), model.bias)
    shared = docs.sparkSession.sparkContext.broadcast(small)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        model = shared.value
        margins = np.array([model.margin(text_features(t)) for t in texts], float)
        return pd.Series(1 / (1 + np.exp(np.clip(-2 * margins, -500, 500))))

    return docs.withColumn("score", score(F.coalesce("text", F.lit("")))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from two thirds of the labelled ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", hash_remainder("doc_id", 3) == 1)
    model = fit_quality(docs.where("not held_out"), read(spark, data_dir, "labels"))
    return score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")
