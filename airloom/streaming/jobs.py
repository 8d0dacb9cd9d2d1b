"""Structured Streaming jobs over the raw feeds.

Sources are file streams over the raw feeds (new files are picked up as they
land); every query keeps its progress in a checkpoint folder, so a restart
resumes after the last committed micro-batch. Running results live in Spark's
state store; ``foreachBatch`` sinks append each micro-batch's updated rows to
an update log partitioned by batch id, which a replay rewrites in place, and
readers take the newest row per key.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.functions.parsing import batch_year, parse_date
from airloom.functions.time import hour_index, reading_hour
from airloom.operators.joins import BROADCAST_MAX_ROWS
from airloom.operators.versions import version_order
from airloom.plans.analytics import EXCEEDANCE_THRESHOLDS, threshold_column
from airloom.plans.ingest import READING_DAY, late_arrivals, rows_per_folder
from airloom.plans.inputs import CURRENT_READINGS_SQL, PARSED_READINGS_SQL
from airloom.schemas import FEED_TABLES, FEEDS, MONITOR, RAW_COLUMNS, RAW_SCHEMA, READING_KEY, SITE
from airloom.session import fresh_folder
from airloom.sources.silver import parse_readings, read_silver, silver_path


def raw_stream(spark: SparkSession, source: tuple[str, str], feed: str, max_files: int | None = None) -> DataFrame:
    """A file stream of one raw feed: tables in folder ``source[0]`` whose names match ``source[1]``, each a file or a folder of part files."""
    folder, pattern = source
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}").select(*RAW_COLUMNS)


def feed_sources(data_dir: str) -> dict[str, tuple[str, str]]:
    """Stream sources of both feeds in a folder of tables (each feed's files share a name prefix)."""
    return {feed: (data_dir.rstrip("/"), f"{FEED_TABLES[feed]}*.parquet") for feed in FEEDS}


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- update logs written from micro-batches ---------------------------------------------------
def append_updates(batch: DataFrame, root: str, epoch: int) -> None:
    """Store one micro-batch's updated result rows as partition ``_epoch=epoch`` of an update log.

    Spark's state store keeps the running results; the sink only writes what
    changed in the batch, so its cost follows the batch, not the table. A
    replayed batch overwrites its own partition and is applied once.
    """
    batch.write.mode("overwrite").parquet(f"{root}/_epoch={int(epoch)}")  # named as a partition: its rows need no sort


def read_current(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The newest row of every key in an update log (nulls in keys compare equal)."""
    log = spark.read.parquet(root)
    w = Window.partitionBy(*keys).orderBy(F.col("_epoch").desc())
    return log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "_epoch")


# -- jobs ----------------------------------------------------------------------------------------
def ingest_to_silver(spark: SparkSession, sources: dict[str, tuple[str, str]], silver_root: str, checkpoint_root: str,
                     max_files: int | None = None) -> None:
    """Stream each raw feed into its silver table (partitioned by GMT year) until the input is drained.

    The file sink and the checkpoint together write each input file's rows
    exactly once, across any number of stops and restarts.
    """
    queries = []
    for feed, src in sources.items():
        parsed = parse_readings(raw_stream(spark, src, feed, max_files), feed)
        q = (parsed.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{checkpoint_root}/{feed}")
             .partitionBy("extracted_year").trigger(availableNow=True)
             .start(silver_path(silver_root, feed)))
        queries.append(q)
    for q in queries:
        _run(q)


def stream_silver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both raw feeds as streams into silver with a checkpoint; returns the silver rows."""
    root = fresh_folder(spark, "stream-silver")
    ingest_to_silver(spark, feed_sources(data_dir), f"{root}/silver", f"{root}/checkpoints")
    return read_silver(spark, f"{root}/silver")


def _raw_union(spark: SparkSession, sources: dict[str, tuple[str, str]], max_files: int | None = None) -> DataFrame:
    frames = [raw_stream(spark, src, f, max_files).withColumn("feed", F.lit(f)) for f, src in sources.items()]
    return frames[0].unionByName(frames[1]) if len(frames) > 1 else frames[0]


def distinct_rows(rows: DataFrame, max_repeated: int = 8 * BROADCAST_MAX_ROWS) -> DataFrame:
    """Each distinct row once. Only rows whose 64-bit hash repeats are moved and compared, unless there are more than ``max_repeated`` such hashes."""
    name = F.xxhash64(*rows.columns)
    repeated = rows.groupBy(name.alias("_name")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_name").persist(StorageLevel.MEMORY_AND_DISK)
    if repeated.count() > max_repeated:
        repeated.unpersist()
        return rows.distinct()
    named, repeated = rows.withColumn("_name", name), F.broadcast(repeated)
    several = named.join(repeated, "_name", "left_semi").drop("_name").distinct()
    return named.join(repeated, "_name", "left_anti").drop("_name").unionByName(several)


def dedup_stream(spark: SparkSession, sources: dict[str, tuple[str, str]], out: str, checkpoint: str,
                 max_files: int | None = None) -> None:
    """Drop exact repeats (all 25 fields and the feed) as rows stream in; first copies go to ``out``.

    What was written is the only memory of it: a micro-batch drops its own
    repeats, then the rows that earlier batches wrote from the same source files.
    """
    columns = RAW_COLUMNS + ["feed"]

    def add(batch: DataFrame, epoch: int) -> None:
        rows = distinct_rows(batch.select(*columns))
        if epoch > 0:
            stored = spark.read.schema(T.StructType(RAW_SCHEMA.fields + [T.StructField("feed", T.StringType()), T.StructField("_epoch", T.LongType())])).parquet(out)
            files = F.broadcast(batch.select(F.col("source_file").alias("_file")).distinct())
            stored = stored.where(F.col("_epoch") < epoch).join(files, F.col("source_file").eqNullSafe(F.col("_file")), "left_semi").select(*[F.col(c).alias(f"_{c}") for c in columns])
            rows = rows.join(stored, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns], "left_anti")
        append_updates(rows, out, epoch)

    _run(_raw_union(spark, sources, max_files).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw row once, deduplicated as the feeds stream in."""
    root = fresh_folder(spark, "stream-dedup")
    dedup_stream(spark, feed_sources(data_dir), f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out").select(*RAW_COLUMNS, "feed")


def _parsed_union(spark: SparkSession, sources: dict[str, tuple[str, str]], max_files: int | None = None) -> DataFrame:
    frames = [parse_readings(raw_stream(spark, src, f, max_files), f) for f, src in sources.items()]
    return frames[0].unionByName(frames[1]) if len(frames) > 1 else frames[0]


def daily_counts_stream(spark: SparkSession, sources: dict[str, tuple[str, str]], root: str,
                        max_files: int | None = None) -> None:
    """Running count of distinct readings per site and GMT day.

    The state holds a day's readings (feed, parameter, POC and time) as a set
    of 64-bit hashes, so each counts once, however late it arrives; each
    micro-batch logs the counts it changed.
    """
    rows = _parsed_union(spark, sources, max_files).where(
        F.col("state_code").isNotNull() & F.col("county_code").isNotNull() & F.col("site_num").isNotNull()
        & F.col("date_gmt").isNotNull())
    reading = F.xxhash64("feed", "parameter_code", "poc", F.col("time_gmt").isNull(), "time_gmt")
    counts = rows.groupBy(*SITE, "date_gmt").agg(F.size(F.collect_set(reading)).cast("long").alias("readings"))
    q = (counts.writeStream.outputMode("update")
         .foreachBatch(lambda b, e: append_updates(b, f"{root}/table", e))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    _run(q)


def stream_daily_site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings per site and GMT day, kept current as rows stream in."""
    root = fresh_folder(spark, "stream-daily-counts")
    daily_counts_stream(spark, feed_sources(data_dir), root)
    return read_current(spark, f"{root}/table", SITE + ["date_gmt"]).select(*SITE, "date_gmt", "readings")


def _keyed(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("state_code").isNotNull() & F.col("county_code").isNotNull()
                      & F.col("site_num").isNotNull() & F.col("parameter_code").isNotNull()
                      & F.col("date_gmt").isNotNull())


def latest_value_stream(spark: SparkSession, sources: dict[str, tuple[str, str]], root: str, max_files: int | None = None) -> None:
    """Each monitor's greatest hour and the current version's value at that hour, updated per micro-batch."""
    rows = _keyed(_parsed_union(spark, sources, max_files))
    h = reading_hour("date_gmt", "time_gmt")
    rows = rows.where(h.isNotNull()).withColumn("hour", h)
    order = F.struct(F.negative(hour_index(F.col("hour"))), version_order(rows))
    latest = rows.groupBy(*MONITOR).agg(F.min_by(F.struct("hour", "sample_measurement"), order).alias("m"))
    out = latest.select(*MONITOR, F.col("m.hour").alias("latest_hour"), F.col("m.sample_measurement").alias("value"))
    q = (out.writeStream.outputMode("update")
         .foreachBatch(lambda b, e: append_updates(b, f"{root}/table", e))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    _run(q)


def stream_latest_value_per_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monitor's most recent hour and its current value, kept up to date as rows stream in."""
    root = fresh_folder(spark, "stream-latest")
    latest_value_stream(spark, feed_sources(data_dir), root)
    return read_current(spark, f"{root}/table", MONITOR).select(*MONITOR, "latest_hour", "value")


def alerts_stream(spark: SparkSession, sources: dict[str, tuple[str, str]], root: str, max_files: int | None = None,
                  thresholds: dict[int, float] = EXCEEDANCE_THRESHOLDS) -> None:
    """Alerts for current readings above their parameter's threshold, withdrawn when corrected below.

    A streaming aggregation keeps the versions of a monitor's day together, each
    as its time and what ranks it. A micro-batch logs the readings of changed
    days that were ever above the threshold, flagged when their current version
    is, so a later correction below it withdraws the alert.
    """
    rows = _keyed(_parsed_union(spark, sources, max_files)).where(F.col("parameter_code").isin(list(thresholds)))
    # the later fields of the version order only part versions of equal value
    version = F.struct(parse_date("date_of_last_change").alias("change"), batch_year().alias("batch"), F.col("sample_measurement").alias("value"))
    days = rows.groupBy("feed", *MONITOR, "date_gmt").agg(F.collect_set(F.struct("time_gmt", version.alias("version"))).alias("versions"))

    def apply(batch: DataFrame, epoch: int) -> None:
        b = batch.withColumn("threshold", threshold_column(thresholds))
        above = lambda value: F.coalesce(value > F.col("threshold").cast("float"), F.lit(False))
        b = b.where(F.exists("versions", lambda v: above(v["version"]["value"]))).select("feed", *MONITOR, "date_gmt", "threshold", F.inline("versions"))
        b = b.groupBy(*READING_KEY, "threshold").agg(F.max("version").alias("current"), F.bool_or(above(F.col("version.value"))).alias("ever"))
        b = b.where("ever").select(*READING_KEY, "current.value", "threshold")
        append_updates(b.withColumn("alert", above(F.col("value"))), f"{root}/table", epoch)

    q = (days.writeStream.outputMode("update").foreachBatch(apply)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    _run(q)


def stream_exceedance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose current version is above its concentration threshold, kept current as rows stream in."""
    root = fresh_folder(spark, "stream-alerts")
    alerts_stream(spark, feed_sources(data_dir), root)
    t = read_current(spark, f"{root}/table", READING_KEY)
    return t.where(F.col("alert")).select(*MONITOR, "date_gmt", "time_gmt", F.col("value"), "threshold")


def late_keys_stream(spark: SparkSession, sources: dict[str, tuple[str, str]], root: str, max_files: int | None = None) -> None:
    """Rows and hours per monitor's day and delivery folder, kept current as rows stream in."""
    counts = rows_per_folder(_parsed_union(spark, sources, max_files))
    q = (counts.writeStream.outputMode("update")
         .foreachBatch(lambda b, e: append_updates(b, f"{root}/table", e))
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    _run(q)


def stream_late_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival counts per feed, year and folder over everything that streamed in."""
    root = fresh_folder(spark, "stream-late")
    late_keys_stream(spark, feed_sources(data_dir), root)
    keys = READING_DAY + ["extracted_year", "batch"]
    return late_arrivals(read_current(spark, f"{root}/table", keys))


# -- reference SQL (DuckDB): what each stream's final result holds --------------------------
STREAM_DEDUP_SQL = """
SELECT DISTINCT *, 'gases' AS feed FROM gas_hourly
UNION ALL
SELECT DISTINCT *, 'met' AS feed FROM met_hourly
"""

STREAM_DAILY_SITE_COUNTS_SQL = PARSED_READINGS_SQL + """
SELECT state_code, county_code, site_num, date_gmt, count(*) AS readings
FROM (SELECT DISTINCT state_code, county_code, site_num, date_gmt, feed, parameter_code, poc, time_gmt
      FROM readings
      WHERE state_code IS NOT NULL AND county_code IS NOT NULL AND site_num IS NOT NULL AND date_gmt IS NOT NULL)
GROUP BY ALL
"""

STREAM_LATEST_VALUE_SQL = CURRENT_READINGS_SQL.replace(
    "source_file, batch\n    FROM readings", "source_file, batch\n    FROM readings", 1) + """,
timed AS (
    SELECT *, CASE WHEN regexp_full_match(time_gmt, '([01][0-9]|2[0-3]):[0-5][0-9]')
                   THEN make_timestamp(year(date_gmt), month(date_gmt), day(date_gmt),
                                       CAST(substr(time_gmt, 1, 2) AS INTEGER), 0, 0) END AS h
    FROM versions
)
SELECT state_code, county_code, site_num, parameter_code, poc, h AS latest_hour, sample_measurement AS value
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY state_code, county_code, site_num, parameter_code, poc
        ORDER BY h DESC, date_of_last_change DESC NULLS LAST, batch DESC NULLS LAST,
                 sample_measurement DESC NULLS LAST, units_of_measure ASC NULLS LAST, qualifier ASC NULLS LAST,
                 date_local ASC NULLS LAST, time_local ASC NULLS LAST, source_file ASC NULLS LAST) AS pos
    FROM timed WHERE h IS NOT NULL
) WHERE pos = 1
"""

STREAM_EXCEEDANCE_ALERTS_SQL = CURRENT_READINGS_SQL + """,
thresholds(parameter_code, threshold) AS (VALUES (40120, 100.0), (40130, 75.0), (40140, 0.070), (40170, 35.0))
SELECT c.state_code, c.county_code, c.site_num, c.parameter_code, c.poc, c.date_gmt, c.time_gmt,
       c.sample_measurement AS value, CAST(t.threshold AS DOUBLE) AS threshold
FROM current_readings c JOIN thresholds t ON c.parameter_code = t.parameter_code
WHERE c.sample_measurement > t.threshold
"""
