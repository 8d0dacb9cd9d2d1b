"""Silver readings: typed, one table per feed, partitioned by GMT year.

Parsing is one projection of built-in expressions over the scan, so Spark keeps
it inside whole-stage code generation and pushes year filters of later reads
down to partition pruning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.parsing import parse_date, parse_float, parse_int
from airloom.schemas import (
    DATE_COLUMNS, FEEDS, FLOAT_COLUMNS, INT_COLUMNS, RAW_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA, SITE,
)
from airloom.session import open_folders


def parse_readings(raw: DataFrame, feed: str | None = None) -> DataFrame:
    """Raw text readings to typed silver rows (27 columns), one row per input row.

    Codes become INT, coordinates and the measurement FLOAT and ``date_gmt`` a
    DATE; text that does not parse becomes null. Every other field keeps its
    text. ``extracted_year`` is the GMT year, ``feed`` names the feed when
    given (otherwise the input must already carry a ``feed`` column).
    """
    cols = []
    for c in RAW_COLUMNS:
        if c in INT_COLUMNS:
            cols.append(parse_int(c).alias(c))
        elif c in FLOAT_COLUMNS:
            cols.append(parse_float(c).alias(c))
        elif c in DATE_COLUMNS:
            cols.append(parse_date(c).alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    feed_col = F.lit(feed) if feed is not None else F.col("feed")
    typed = raw.select(*cols, feed_col.alias("feed"))
    return typed.select(*RAW_COLUMNS, F.year("date_gmt").alias("extracted_year"), "feed")


def silver_path(silver_root: str, feed: str) -> str:
    return f"{silver_root.rstrip('/')}/{feed}"


def write_silver(parsed: DataFrame, silver_root: str, feed: str, mode: str = "overwrite") -> None:
    """Store one feed's silver rows partitioned by ``extracted_year``, read once.

    Each task writes all its years side by side: nothing is sorted, and the rows keep the order that makes the
    files small. ``overwrite`` replaces the table; ``append`` adds files.
    """
    with open_folders(parsed.sparkSession):
        (
            parsed.select(*SILVER_COLUMNS)
            .write.mode(mode)
            .option("compression", "zstd")
            .partitionBy("extracted_year")
            .parquet(silver_path(silver_root, feed))
        )


def read_silver(spark: SparkSession, silver_root: str, feeds: Iterable[str] = FEEDS) -> DataFrame:
    """All silver rows of the given feeds, with the fixed silver schema."""
    frames = [
        spark.read.schema(SILVER_SCHEMA).parquet(silver_path(silver_root, f)).select(*SILVER_COLUMNS)
        for f in feeds
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_silver_year(spark: SparkSession, silver_root: str, year: int, feeds: Iterable[str] = FEEDS) -> DataFrame:
    """One GMT year of silver; the filter on the partition column prunes the other years."""
    return read_silver(spark, silver_root, feeds).where(F.col("extracted_year") == F.lit(int(year)))


def silver_years(spark: SparkSession, silver_root: str, feeds: Iterable[str] = FEEDS) -> list[int]:
    """Non-null GMT years present in silver, ascending (a tiny aggregate over partition values)."""
    rows = (
        read_silver(spark, silver_root, feeds)
        .select("extracted_year").where(F.col("extracted_year").isNotNull())
        .distinct().orderBy("extracted_year").collect()
    )
    return [r[0] for r in rows]


def write_year_state_layout(parsed: DataFrame, path: str) -> None:
    """Store silver rows laid out by ``extracted_year`` then ``state_code``.

    Nulls get their own partition folders. A rebalance on the partition
    columns lets adaptive execution split hot (year, state) groups and merge
    small ones before the write, so files stay few and evenly sized.
    """
    (
        parsed.select(*SILVER_COLUMNS)
        .hint("rebalance", "extracted_year", "state_code")
        .write.mode("overwrite")
        .partitionBy("extracted_year", "state_code")
        .parquet(path)
    )


def read_year_state_layout(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*SILVER_COLUMNS)


# -- layout by site ------------------------------------------------------------------------
def site_key() -> Column:
    """One text for a site's three codes; a missing code is a dash, so that equal sites have equal keys."""
    return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in SITE])


def write_by_site(parsed: DataFrame, schema: str, feed: str, root: str, groups: int = 32) -> str:
    """Store a feed's silver rows as the table ``schema.feed``, in groups that each hold whole sites; returns its name.

    The groups are Spark buckets by ``site_key``: both feeds of a schema join by site, and one site is read, without a shuffle or other
    groups. A group that holds far more than others is written by several tasks. A table of that name is replaced.
    """
    spark, full = parsed.sparkSession, f"{schema}.{feed}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{root}/{schema}'")
    rows = parsed.select(*SILVER_COLUMNS, site_key().alias("site_key")).hint("rebalance", groups, "site_key")
    rows.write.mode("overwrite").format("parquet").option("path", f"{root}/{schema}/{feed}").bucketBy(groups, "site_key").sortBy("site_key").saveAsTable(full)
    return full


def stored_sites(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Each site's group and its number of rows in each table, as read from the stored groups."""
    group = F.regexp_extract("_metadata.file_name", r"_(\d+)\.c\d+", 1).cast("int").alias("group_no")
    counts = None
    for column, table in tables.items():
        found = spark.table(table).select("site_key", *SITE, group).groupBy("site_key", *SITE, "group_no").agg(F.count(F.lit(1)).alias(column))
        others = {c: F.lit(0).cast("long") for c in tables if c != column}
        found = found.withColumns(others).select("site_key", *SITE, "group_no", *tables)
        counts = found if counts is None else counts.unionByName(found)
    return counts.groupBy("site_key", *SITE, "group_no").agg(*[F.sum(c).alias(c) for c in tables]).drop("site_key")
