"""Prepare a corpus for training: filter, deduplicate, mix and pack its documents.

STAGES names the steps in order. Each takes (spark, docs, data_dir) and works on all
documents that the step before it kept. All but the last return the columns of the
documents; the last returns where each piece of a document lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm import mixing, packing, quality, similar, spans, tokens
from airloom.llm.common import read, saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a classifier, fitted to the labelled ones, rejects."""
    model = quality.fit_quality(docs, read(spark, data_dir, "labels"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return quality.score_quality(rows, model).where("predicted = 1").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares three quarters of its five-word shingles."""
    return similar.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur more than once; n_chars follows the text."""
    kept = spans.remove_repeats(docs, keep_text=True)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents out so that their sources alternate by target weight."""
    return mixing.in_mixed_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2,048 tokens, which follow the stored mix."""
    return packing.pack_in_stored_order(docs, tokens.vocabulary_path())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored and read again."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
