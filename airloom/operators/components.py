"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.session import fresh_folder


def stored(edges: DataFrame) -> DataFrame:
    """Write an edge table to the shared folder and read it back, so that plans stay short and a lost executor costs one round at most."""
    path = fresh_folder(edges.sparkSession, "components")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: one row (node, component) for every node with an edge.

    ``edges`` has two columns of one orderable type, in any direction, repeats allowed.
    Every round points each node's larger, then smaller neighbours at the smallest
    node seen, until each node has either larger neighbours only or a single smaller
    one; a path of n nodes takes about log(n) rounds.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v")
    while both_ways(pairs).groupBy("u").agg(F.min("v").alias("low"), F.max("v").alias("high")).where("low < u and low < high").count():
        both = both_ways(pairs)
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u")
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").union(low.select("u", "m")).distinct()
        pairs = stored(small)
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots).distinct()


def extended_components(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """The components (node, component) after more ``edges`` were found; only the groups that these touch are connected anew."""
    a, b = edges.columns
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b"))
    of = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
    between = ends.join(of("a"), "a", "left").join(of("b"), "b", "left").select(F.coalesce("a_group", "a").alias("a"), F.coalesce("b_group", "b").alias("b"))
    moved = connected_components(stored(between.where("a != b").distinct())).toDF("component", "root")
    new = ends.select("a").union(ends.select("b")).distinct().toDF("node").join(groups, "node", "left_anti")
    every = groups.union(new.select("node", F.col("node").alias("component")))
    return every.join(moved, "component", "left").select("node", F.coalesce("root", "component").alias("component"))
