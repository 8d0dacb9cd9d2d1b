"""Helpers shared by the corpus operators: saved tables and ranks that need no single task."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airloom.session import fresh_folder


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so that a lost executor costs no recomputation."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, column: str, name: str) -> DataFrame:
    """Store a table in the shared work folder in buckets by a column, so that joins on it move the other side only."""
    table = f"{name}_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(partitions(df.sparkSession), column).option("compression", "zstd")
    writer.option("path", fresh_folder(df.sparkSession, name)).saveAsTable(table)
    return df.sparkSession.table(table)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hash_remainder(key: str | Column, divisor: int) -> Column:
    """crc32 of a key's text, modulo a divisor: a split into folds that no other row can change. Null keys get remainder 0."""
    text = (F.col(key) if isinstance(key, str) else key).cast("string")
    return F.coalesce(F.crc32(text.cast("binary")) % divisor, F.lit(0))


def stored_place(df: DataFrame) -> Column | None:
    """Where each row lies in the table's files: file, part of it and row; None if the table is not read from files as it is."""
    try:
        name = df.select("_metadata.file_name", "_metadata.row_index") and F.col("_metadata.file_name")
    except AnalysisException:
        return None
    number = lambda pattern: F.coalesce(F.regexp_extract(name, pattern, 1).try_cast("long"), F.lit(0))
    return F.struct(number(r"^part-(\d+)").alias("file"), number(r"-c(\d+)\.").alias("part"), F.col("_metadata.row_index").alias("row"))


def ranked(df: DataFrame, group: str, order: list[str], name: str = "rank", stretch: Column | None = None) -> DataFrame:
    """Add each row's zero-based rank within its group, in a fixed pseudo-random order.

    Rows are ranked inside (group, salt) and shifted by the counts of the group's
    earlier salts, so a group that holds most of the rows is still spread over all tasks.
    With ``stretch``, which must rise with ``order``, as the salt, the ranks follow ``order`` itself.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(partitions(df.sparkSession) * 4)) if stretch is None else stretch)
    inner = Window.partitionBy(group, "_salt").orderBy(*order)
    counts = salted.groupBy(F.col(group).alias("_group"), F.col("_salt").alias("_of")).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_group", "_of", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    at = salted.withColumn("_at", F.row_number().over(inner) - 1)
    joined = at.join(counts, (at["_salt"] == counts["_of"]) & at[group].eqNullSafe(counts["_group"]))
    return joined.withColumn(name, F.col("_before") + F.col("_at")).drop("_salt", "_group", "_of", "_before", "_at")
