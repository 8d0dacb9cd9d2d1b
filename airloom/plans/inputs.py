"""Shared inputs of the query jobs, derived from a folder of raw tables.

``parsed`` readings are both feeds typed by the silver rules (no write);
``current`` readings keep one version per reading key. Both are lazy plans:
each query's filters and column needs reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.operators.versions import latest_among_few_repeats, latest_versions
from airloom.sources.feeds import input_version, read_raw_feed, read_table, spread_input
from airloom.sources.silver import parse_readings
from airloom.schemas import CURRENT_COLUMNS, CURRENT_SCHEMA, FEEDS
from airloom.session import fresh_folder


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw feeds as text with a ``feed`` column ('gases' or 'met')."""
    frames = [read_raw_feed(spark, data_dir, f).withColumn("feed", F.lit(f)) for f in FEEDS]
    return frames[0].unionByName(frames[1])


def parsed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds parsed by the silver rules, repeats kept."""
    frames = [parse_readings(read_raw_feed(spark, data_dir, f), f) for f in FEEDS]
    return frames[0].unionByName(frames[1])


# Stored current readings per session and data folder (see stored_current_readings).
_CURRENT: dict[tuple[str, str, int], str] = {}


def stored_current_readings(spark: SparkSession, data_dir: str, rebuild: bool = False) -> DataFrame:
    """Current readings of ``data_dir`` as a stored table, partitioned by feed.

    Versions are picked once and written below the session's shared folder;
    later jobs of the session read the stored table, which cuts their lineage,
    prunes by feed and scans in parallel however the raw files are laid out.
    Readings are stored in the order of the raw files, which keeps a monitor's
    hours together: the table is small, and tasks send few partial results.
    ``rebuild`` picks them again.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), input_version(spark, data_dir))
    if rebuild or key not in _CURRENT:
        path = fresh_folder(spark, "current-readings")
        for feed in FEEDS:
            current = latest_among_few_repeats(parse_readings(spread_input(read_raw_feed(spark, data_dir, feed)), feed))
            current.select(*CURRENT_COLUMNS).drop("feed").write.option("compression", "zstd").parquet(f"{path}/feed={feed}")
        _CURRENT[key] = path
    return spark.read.schema(CURRENT_SCHEMA).parquet(_CURRENT[key]).select(*CURRENT_COLUMNS)


def current_readings(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    """One current version per reading key (latest change wins).

    Without ``extra`` columns this is the session's stored table; with them,
    versions are picked again carrying those columns.
    """
    if extra:
        return latest_versions(parsed_readings(spark, data_dir), extra)
    return stored_current_readings(spark, data_dir)


def monitor_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitor_sites")


def parameter_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parameter_codes")


# Reference SQL (DuckDB dialect) over the raw tables registered as views under
# their own names. These WITH-clause fragments define parsed and current
# readings exactly as the Spark jobs above do; each query's reference SQL
# beside its job starts with one of them.
PARSED_READINGS_SQL = """
WITH raw AS (
    SELECT *, 'gases' AS feed FROM gas_hourly
    UNION ALL
    SELECT *, 'met' AS feed FROM met_hourly
),
parsed AS (
    SELECT
        TRY_CAST(state_code AS INTEGER) AS state_code,
        TRY_CAST(county_code AS INTEGER) AS county_code,
        TRY_CAST(site_num AS INTEGER) AS site_num,
        TRY_CAST(parameter_code AS INTEGER) AS parameter_code,
        poc,
        TRY_CAST(latitude AS FLOAT) AS latitude,
        TRY_CAST(longitude AS FLOAT) AS longitude,
        datum, parameter_name, date_local, time_local,
        CASE WHEN length(date_gmt) = 10 AND substr(date_gmt, 5, 1) = '-' AND substr(date_gmt, 8, 1) = '-'
             THEN TRY_CAST(date_gmt AS DATE) END AS date_gmt,
        time_gmt,
        TRY_CAST(sample_measurement AS FLOAT) AS sample_measurement,
        units_of_measure, mdl, uncertainty, qualifier, method_type, method_code, method_name,
        state_name, county_name, date_of_last_change, source_file,
        feed
    FROM raw
),
readings AS (
    SELECT *, CAST(year(date_gmt) AS INTEGER) AS extracted_year,
           TRY_CAST(split_part(source_file, '/', 1) AS INTEGER) AS batch
    FROM parsed
)"""

CURRENT_READINGS_SQL = PARSED_READINGS_SQL + """,
versions AS (
    SELECT feed, state_code, county_code, site_num, parameter_code, poc, date_gmt, time_gmt,
           date_local, time_local, sample_measurement, units_of_measure, qualifier,
           CASE WHEN length(date_of_last_change) = 10 AND substr(date_of_last_change, 5, 1) = '-'
                     AND substr(date_of_last_change, 8, 1) = '-'
                THEN TRY_CAST(date_of_last_change AS DATE) END AS date_of_last_change,
           source_file, batch
    FROM readings
    WHERE state_code IS NOT NULL AND county_code IS NOT NULL AND site_num IS NOT NULL
      AND parameter_code IS NOT NULL AND date_gmt IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY feed, state_code, county_code, site_num, parameter_code, poc, date_gmt, time_gmt
        ORDER BY date_of_last_change DESC NULLS LAST, batch DESC NULLS LAST,
                 sample_measurement DESC NULLS LAST, units_of_measure ASC NULLS LAST,
                 qualifier ASC NULLS LAST, date_local ASC NULLS LAST, time_local ASC NULLS LAST,
                 source_file ASC NULLS LAST) AS rn
    FROM versions
),
current_readings AS (
    SELECT feed, state_code, county_code, site_num, parameter_code, poc, date_gmt, time_gmt,
           date_local, time_local, sample_measurement, units_of_measure, qualifier,
           date_of_last_change, source_file,
           CASE WHEN regexp_full_match(time_gmt, '([01][0-9]|2[0-3]):[0-5][0-9]')
                THEN make_timestamp(year(date_gmt), month(date_gmt), day(date_gmt),
                                    CAST(substr(time_gmt, 1, 2) AS INTEGER), 0, 0) END AS hour
    FROM ranked WHERE rn = 1
)"""

CONFORMED_READINGS_SQL = PARSED_READINGS_SQL + """,
kept AS (
    SELECT state_code, county_code, site_num, parameter_code, parameter_name, sample_measurement,
           units_of_measure, uncertainty, method_type, method_code, method_name, state_name, county_name,
           extracted_year,
           CASE WHEN date_gmt IS NOT NULL AND regexp_full_match(time_gmt, '([01][0-9]|2[0-3]):[0-5][0-9]')
                THEN make_timestamp(year(date_gmt), month(date_gmt), day(date_gmt),
                                    CAST(substr(time_gmt, 1, 2) AS INTEGER),
                                    CAST(substr(time_gmt, 4, 2) AS INTEGER), 0) END AS combined_datetime,
           CAST(round(latitude, 5) AS FLOAT) AS latitude, CAST(round(longitude, 5) AS FLOAT) AS longitude
    FROM readings
    WHERE state_code IS NOT NULL AND extracted_year IS NOT NULL
),
votes AS (
    SELECT extracted_year, state_code, county_code, site_num, latitude, longitude, count(*) AS n
    FROM kept GROUP BY ALL
),
modal AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY extracted_year, state_code, county_code, site_num
            ORDER BY n DESC, latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
        FROM votes
    ) WHERE rn = 1
),
conformed AS (
    SELECT k.state_code, k.county_code, k.site_num, k.parameter_code, k.parameter_name, k.sample_measurement,
           k.units_of_measure, k.uncertainty, k.method_type, k.method_code, k.method_name, k.state_name,
           k.county_name, k.extracted_year, k.combined_datetime, m.latitude, m.longitude
    FROM kept k
    JOIN modal m
      ON k.extracted_year = m.extracted_year AND k.state_code = m.state_code
     AND k.county_code IS NOT DISTINCT FROM m.county_code AND k.site_num IS NOT DISTINCT FROM m.site_num
)"""
