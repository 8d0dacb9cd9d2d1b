"""Groups of documents that share most of their word n-grams, by a token-group matrix.

A document can only have a partner if most of its shingles occur in another document.
Those that qualify are partitioned into groups of similar documents around the most
typical one. Each group's union of rare tokens is one column of a matrix. All documents
order their tokens from rare to common, so the first token that a document shares with a
group bounds its overlap with every member: only what follows can be shared too. Groups
whose bound reaches the threshold are opened, and their members are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm.blocks import ROW_BITS, Distinct, Words, answered, ask, dealt, mix, ranges, restored, text_blocks
from airloom.llm.common import bucketed, partitions, read, saved
from airloom.operators.components import connected_components, extended_components

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: Occurrences are counted up to this number.
MOST_SEEN = 255


def shingle_sets(row) -> list[np.ndarray]:
    """The sorted distinct shingle names of each document of a block; a text of fewer words is one shingle."""
    words = Words(row)
    keys = words.keys()
    n = max(len(keys) - SHINGLE_WORDS + 1, 0)
    names = np.full(n, SHINGLE_WORDS, np.uint64)
    for k in range(SHINGLE_WORDS):
        names = mix(names ^ keys[k : k + n])
    sets = []
    for first, count in zip(words.first, words.counts):
        if count >= SHINGLE_WORDS:
            sets.append(np.unique(names[first : first + count - SHINGLE_WORDS + 1]))
            continue
        whole = np.full(min(count, 1), count, np.uint64)
        for key in keys[first : first + count]:
            whole = mix(whole ^ key)
        sets.append(whole)
    return sets


def spread_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """In how many documents each key occurs, up to MOST_SEEN."""
    _, inverse = np.unique(keys, return_inverse=True)
    return np.minimum(np.bincount(inverse, weights=counts)[inverse], MOST_SEEN).astype(np.uint8)


def shingle_rows(blocks: DataFrame, percent: int) -> DataFrame:
    """One row for each document, with its tokens only if enough of them occur elsewhere.

    ``prefix`` holds its rarest tokens, the rarest first: one more than can be missing in a similar document.
    It leaves out the ``alone`` tokens that no other document has, which come before all others.
    """
    count = ranges(blocks)

    def distinct(sets: list[np.ndarray]) -> Distinct:
        tokens = np.concatenate([np.zeros(0, np.uint64), *sets])
        return Distinct(dealt(tokens, count), tokens.astype(np.uint32))

    def question(row):
        keys = distinct(shingle_sets(row))
        return keys, np.minimum(keys.counts, MOST_SEEN).astype(np.uint8)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                sets = shingle_sets(row)
                common = answered(row.answers, "u1")[distinct(sets).inverse]
                out, end = [], 0
                for k, (doc_id, tokens) in enumerate(zip(row.doc_ids, sets)):
                    n, end = len(tokens), end + len(tokens)
                    seen = common[end - n : end]
                    if not n or 100 * int((seen > 1).sum()) < percent * n:
                        out.append(((row.block << ROW_BITS) + k, doc_id, n, None, None, None, None, None))
                        continue
                    order = np.lexsort((tokens, seen))[: n - -(-percent * n // 100) + 1]
                    alone = int((seen == 1).sum())
                    prefix = tokens[order[alone:]].view(np.int64)
                    signature = hashlib.blake2b(tokens.tobytes(), digest_size=16).hexdigest()
                    out.append(((row.block << ROW_BITS) + k, doc_id, n, signature, tokens.view(np.int64), prefix, alone, float(seen.mean())))
                names = ["row", "doc_id", "n_shingles", "signature", "tokens", "prefix", "alone", "typical"]
                yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64", "alone": "Int64", "typical": "Float64"})

    schema = "row long, doc_id long, n_shingles long, signature string, tokens array<long>, prefix array<long>, alone long, typical double"
    return saved(ask(blocks, count, question, spread_counts, "answers").mapInPandas(rows, schema), "shingles")


def distinct_texts(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """One text of each class of equal sets, in a table bucketed by ``v``."""
    spread = rows.repartition(partitions(rows.sparkSession), "row").join(classes.select(F.col("v").alias("row")), "row", "left_semi")
    return bucketed(spread.select(F.col("row").alias("v"), "n_shingles", "tokens", "prefix", "alone", "typical"), "v", "texts")


def similar_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose token sets have the similarity, compared exactly."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        shared = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(left, right)]
        return pd.Series([100 * n >= percent * (len(a) + len(b) - n) for n, a, b in zip(shared, left, right)], dtype=bool)

    side = lambda name: texts.select(F.col("v").alias(name), F.col("tokens").alias(f"{name}_tokens"), F.col("n_shingles").alias(f"{name}_n"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(similar("a_tokens", "b_tokens")).select("a", "b")


def rare_across_groups(texts: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The rare tokens (v, g, n, token, reach) of all texts that texts of other groups and fitting size hold.

    ``reach`` is the largest size of a similar text, if this is the rarest token shared with it.
    """
    grouped = texts.join(groups.toDF("v", "g"), "v", "left")
    rare = grouped.select("v", F.coalesce("g", "v").alias("g"), F.col("n_shingles").alias("n"), "alone", F.posexplode("prefix").alias("place", "token"))
    rare = rare.select("v", "g", "n", "token", F.expr(f"(n - alone - place) * {100 + percent} div {percent} - n").alias("reach"))
    across = rare.groupBy("token").agg(F.min("g").alias("low"), F.max("g").alias("high"), F.min("n").alias("least_n"), F.max("reach").alias("most_reach"))
    fitting = rare.join(across.where("low != high"), "token").where("least_n <= reach and n <= most_reach")
    return saved(fitting.select("v", "g", "n", "token", "reach"), "rare")


def random_partners(rare: DataFrame) -> DataFrame:
    """For each text one text of another group that shares a rare token. Each token offers one text, so that large groups make few pairs."""
    offers = rare.groupBy("token").agg(F.max(F.struct(F.xxhash64("token", "v", "g").alias("chance"), "v", "g", "n", "reach")).alias("offer"))
    met = rare.join(offers, "token").where("g != offer.g and n <= offer.reach and offer.n <= reach")
    return met.groupBy(F.col("v").alias("a")).agg(F.max(F.struct("offer.chance", "offer.v"))["v"].alias("b"))


def opened_pairs(rare: DataFrame) -> DataFrame:
    """The pairs (a, b) of texts and members of other groups that the token-group matrix cannot rule out."""
    union = rare.groupBy("token", F.col("g").alias("other")).agg(F.min("n").alias("least_n"), F.max("reach").alias("most_reach"))
    opened = rare.join(union, "token").where("g < other and least_n <= reach and n <= most_reach")
    members = rare.select("token", F.col("g").alias("other"), F.col("v").alias("b"), F.col("n").alias("b_n"), F.col("reach").alias("b_reach"))
    return opened.join(members, ["token", "other"]).where("n <= b_reach and b_n <= reach").select(F.col("v").alias("a"), "b").distinct()


def linked_rows(blocks: DataFrame, percent: int) -> DataFrame:
    """Row number, doc_id, n_shingles and root, the same for all rows that links connect, of every row of the blocks."""
    rows = shingle_rows(blocks, percent)
    linkable = rows.where("signature is not null")
    classes = saved(linkable.groupBy("signature").agg(F.min("row").alias("v")), "classes")
    texts = distinct_texts(linkable, classes)

    # groups: every text joins the most typical one that shares a rare token, if they are similar
    postings = texts.select("v", "typical", F.explode("prefix").alias("token"))
    hubs = postings.groupBy("token").agg(F.max(F.struct("typical", "v")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    stars = postings.join(hubs, "token").where("hub.v != v").groupBy("v").agg(F.max("hub").alias("hub"))
    near = saved(similar_pairs(stars.select(F.col("v").alias("a"), F.col("hub.v").alias("b")), texts, percent), "links")
    groups = connected_components(near)
    rare = rare_across_groups(texts, groups, percent)
    while True:
        tries = saved(random_partners(rare), "tries")
        more = saved(similar_pairs(tries, texts, percent), "links")
        linked = more.count()
        if linked:
            groups = saved(extended_components(groups, more), "groups")
            rare = rare_across_groups(texts, groups, percent)
        if 10 * linked <= tries.count():  # few chance meetings link now: the rest is left to the matrix
            break
    more = saved(similar_pairs(opened_pairs(rare), texts, percent), "links")

    found = extended_components(groups, more).toDF("v", "root")
    of = classes.join(found, "v", "left").select("signature", F.coalesce("root", "v").alias("root"))
    columns = ["row", "doc_id", "n_shingles"]
    rooted = linkable.select(*columns, "signature").join(of, "signature").select(*columns, "root")
    return rooted.union(rows.where("signature is null").select(*columns, F.col("row").alias("root")))


def similar_documents(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable by links, for each row.

    Documents link when their sets of five-word shingles have a Jaccard similarity of
    ``percent`` or more. Texts without words, null ones too, link with nothing. Equal
    sets are compared once; a null doc_id takes part but names no component.
    """
    linked = saved(linked_rows(text_blocks(docs), percent), "linked")
    least = linked.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return linked.join(least, "root").select("doc_id", "n_shingles", "component_id")


def one_of_each_group(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The documents without their near duplicates: of each group the row with the smallest doc_id stays, unchanged."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    blocks = text_blocks(docs, others=others)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = linked_rows(blocks, percent).groupBy("root").agg(first.alias("row"))
    kept = kept.groupBy(F.shiftright("row", ROW_BITS).alias("block")).agg(F.collect_list("row").alias("rows"))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                at = np.sort(row.rows) & ((1 << ROW_BITS) - 1)
                found = [(row.doc_ids[k], row.data[row.starts[k] : row.stops[k]].decode(), row.others[k]) for k in at]
                yield pd.DataFrame(found, columns=["doc_id", "text", "other"]).astype({"doc_id": "Int64"})

    return restored(blocks.join(kept, "block").mapInPandas(keep, "doc_id long, text string, other string"), docs, others)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents among all documents."""
    return similar_documents(read(spark, data_dir, "documents").select("doc_id", "text"))
