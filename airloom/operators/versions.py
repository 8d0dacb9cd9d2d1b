"""Current versions of readings among repeats and re-deliveries."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airloom.functions.parsing import batch_year, parse_date
from airloom.operators.joins import BROADCAST_MAX_ROWS
from airloom.schemas import READING_KEY

CURRENT_PAYLOAD = [
    "date_local", "time_local", "sample_measurement", "units_of_measure", "qualifier",
    "date_of_last_change", "source_file",
]


def _desc_nulls_last(c: Column) -> Column:
    return F.struct(c.isNull(), F.negative(c))


def _asc_nulls_last(c: Column) -> Column:
    return F.struct(c.isNull(), c)


def version_order(df: DataFrame) -> Column:
    """Ordering key whose minimum is the winning version of a reading.

    Latest change date first (nulls last), then the later delivery folder,
    the larger measurement (nulls last), then the smaller unit, qualifier and
    local date text (nulls last); the remaining text only makes ties
    deterministic.
    """
    change = F.unix_date(parse_date(F.col("date_of_last_change")))
    return F.struct(
        _desc_nulls_last(change),
        _desc_nulls_last(batch_year()),
        _desc_nulls_last(F.col("sample_measurement").cast("double")),
        _asc_nulls_last(F.col("units_of_measure")),
        _asc_nulls_last(F.col("qualifier")),
        _asc_nulls_last(F.col("date_local")),
        _asc_nulls_last(F.col("time_local")),
        _asc_nulls_last(F.col("source_file")),
    )


def version_sort_columns() -> list[Column]:
    """The winning-version order as sort columns (first row wins)."""
    return [
        F.col("_change").desc_nulls_last(), F.col("_batch").desc_nulls_last(),
        F.col("sample_measurement").desc_nulls_last(), F.col("units_of_measure").asc_nulls_last(),
        F.col("qualifier").asc_nulls_last(), F.col("date_local").asc_nulls_last(),
        F.col("time_local").asc_nulls_last(), F.col("source_file").asc_nulls_last(),
    ]


def _with_key(parsed: DataFrame) -> DataFrame:
    """Rows whose reading key is complete enough to have a current version."""
    return parsed.where(
        F.col("state_code").isNotNull() & F.col("county_code").isNotNull() & F.col("site_num").isNotNull()
        & F.col("parameter_code").isNotNull() & F.col("date_gmt").isNotNull()
    )


def latest_versions(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One current row per reading key (feed, monitor, GMT date and time text).

    Written as ``row_number() == 1`` over the reading key: Spark plans it with
    a group limit applied inside each task before the shuffle, so however many
    copies of one key arrive, each task sends at most one of them, and the
    sorts run on generated code with plain sort keys.
    """
    payload = CURRENT_PAYLOAD + [c for c in (extra or []) if c not in CURRENT_PAYLOAD]
    keyed = _with_key(parsed).select(
        *READING_KEY, *[c for c in payload if c != "date_of_last_change"],
        parse_date(F.col("date_of_last_change")).alias("_change"), batch_year().alias("_batch"),
    )
    w = Window.partitionBy(*READING_KEY).orderBy(*version_sort_columns())
    best = keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return best.withColumn("date_of_last_change", F.col("_change")).select(*READING_KEY, *payload)


def latest_among_few_repeats(parsed: DataFrame, max_repeated: int = 8 * BROADCAST_MAX_ROWS) -> DataFrame:
    """The rows of ``latest_versions`` for columnar readings of which few are repeated or delivered again.

    Keys are counted by 64-bit hashes first. A reading whose hash occurs once
    is current as it stands: it is not shuffled and keeps its place, so that a
    monitor's readings stay together for later aggregations. Only the others
    compete. With more than ``max_repeated`` repeated hashes, all rows do.
    """
    name = F.xxhash64(*READING_KEY)
    counts = _with_key(parsed).groupBy(name.alias("_name")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = counts.where("_n > 1").select("_name").persist(StorageLevel.MEMORY_AND_DISK)
    if repeated.count() > max_repeated:
        repeated.unpersist()
        return latest_versions(parsed)
    rows, repeated = _with_key(parsed).withColumn("_name", name), F.broadcast(repeated)
    single = rows.join(repeated, "_name", "left_anti").withColumn("date_of_last_change", parse_date("date_of_last_change"))
    several = latest_versions(rows.join(repeated, "_name", "left_semi"))
    return single.select(*READING_KEY, *CURRENT_PAYLOAD).unionByName(several)
