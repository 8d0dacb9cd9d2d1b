"""Readers of the raw hourly feeds and the reference tables.

Raw readings come either as the source's headed CSV files laid out as
``BATCH/FEED/hourly_CODE_YEAR.csv`` below a bronze root, or as a columnar copy
with the same 25 text columns (one table per feed). Both readers return the
same all-text schema, so every later step is independent of the delivery form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.schemas import CSV_SCHEMA, FEED_TABLES, RAW_COLUMNS, READING_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Location of a columnar table ``name`` in a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One columnar table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """One raw feed ('gases' or 'met') from its columnar copy, all 25 fields as text."""
    df = read_table(spark, data_dir, FEED_TABLES[feed])
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS])


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case names with spaces turned into underscores, in one projection."""
    return df.toDF(*[c.lower().replace(" ", "_") for c in df.columns])


def read_readings_csv(spark: SparkSession, bronze_root: str, feed: str) -> DataFrame:
    """One raw feed from headed CSV files in every batch folder: ``{root}/*/{feed}``.

    Fields are read by position as text (no inference), so nothing is lost
    before parsing; ``source_file`` is the path below the bronze root.
    """
    df = (
        spark.read.schema(CSV_SCHEMA)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')  # inner quotes are doubled; a backslash is text
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(f"{bronze_root.rstrip('/')}/*/{feed}")
    )
    renamed = normalize_column_names(df).replace("", None)
    source = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+/[^/]+)$", 1)
    return renamed.select(*READING_COLUMNS, source.alias("source_file"))


def input_version(spark: SparkSession, data_dir: str) -> int:
    """A number that changes when a raw feed's files do, from their listing alone."""
    paths = [table_path(data_dir, t) for t in FEED_TABLES.values()]
    files = spark.read.format("binaryFile").load(paths).select(F.xxhash64("path", "length", "modificationTime").alias("h"))
    return files.agg(F.expr("bit_xor(h)")).first()[0] or 0


def spread_input(df: DataFrame) -> DataFrame:
    """Spread a scan that would leave most task slots idle over all slots.

    A feed delivered as one or two small files scans in as many tasks; a
    round-robin repartition then lets the heavy per-row work (parsing and
    encoding every column) run on every slot. A scan with enough splits for
    half the slots, as of any large delivery, keeps its rows in place and in
    order: moving them would cost far more disk than the stored rows.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 < slots:
        return df.repartition(slots)
    return df
