"""Yearly star-schema loads and the jobs built on them.

A yearly load reads one GMT year of silver (partition pruning keeps the
working set to that year), cleans it, merges the six dimensions insert-only,
looks the year's facts' keys up in the stored dimensions and replaces the
year's fact partition, then records the year as complete. Backfill, resume, reload and refresh are loops of that load.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.parsing import batch_year
from airloom.operators.conform import clean_readings, conform_readings, conform_year, member_votes, reading_times
from airloom.operators.joins import BROADCAST_MAX_ROWS, null_safe_join
from airloom.operators.star import DIMENSION_SPECS, build_facts, calendar_parts, site_members
from airloom.plans.inputs import CONFORMED_READINGS_SQL, PARSED_READINGS_SQL, raw_readings
from airloom.sources.feeds import input_version, spread_input
from airloom.schemas import FEEDS, SITE
from airloom.session import fresh_folder, open_folders
from airloom.sources.silver import parse_readings, read_silver, read_silver_year, silver_years, write_silver
from airloom.sources.warehouse import Warehouse

DEFAULT_YEAR = 2021


def in_parallel(tasks):
    """Run independent Spark actions as concurrent jobs; results in task order, first error re-raised."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


class StopRequested(RuntimeError):
    """Raised by a load asked to stop part way (used to exercise restarts)."""


# -- silver --------------------------------------------------------------------------------
def build_silver(spark: SparkSession, data_dir: str, silver_root: str | None = None,
                 raw: DataFrame | None = None) -> str:
    """Parse both raw feeds of ``data_dir`` (or the given raw rows) into silver; returns its root."""
    silver_root = silver_root or fresh_folder(spark, "silver")
    raw = raw if raw is not None else raw_readings(spark, data_dir)
    def write(feed):
        rows = spread_input(raw.where(F.col("feed") == feed).drop("feed"))
        write_silver(parse_readings(rows, feed), silver_root, feed)

    with open_folders(spark):  # one setting for both feeds
        in_parallel([(lambda f=f: write(f)) for f in FEEDS])
    return silver_root


# -- the yearly load -----------------------------------------------------------------------
def load_year(spark: SparkSession, silver_root: str, wh: Warehouse, year: int, digits: int = 5,
              stop_after: str | None = None) -> None:
    """Load one GMT year: insert-only dimension merges, then the year's facts.

    ``stop_after`` ('dimensions' or 'fact_write') stops the load at that
    point by raising :class:`StopRequested`, leaving storage as a crash there
    would; a later run of the same year repairs it.
    """
    # Every step reads only its own columns of the stored year, which costs
    # less than keeping a copy of it. Most dimensions are built from counts
    # of the year's readings; no step joins coordinates to every row.
    stored_year = read_silver_year(spark, silver_root, year)
    cleaned = clean_readings(stored_year, digits)
    votes = member_votes(stored_year, digits).persist(StorageLevel.MEMORY_AND_DISK)
    others = {"dim_uncertainty": cleaned, "dim_datetime": reading_times(stored_year)}

    def merge(spec):
        build = site_members if spec.table == "dim_location" else spec.build
        members = build(others.get(spec.table, votes))
        return lambda: wh.insert_missing(spec.table, members, list(spec.natural_key))

    # The six merges are independent: submit them as concurrent Spark jobs, those built from the counts once these are stored.
    in_parallel([votes.count, *[merge(s) for s in DIMENSION_SPECS if s.table in others]])
    in_parallel([merge(s) for s in DIMENSION_SPECS if s.table not in others])
    votes.unpersist()
    if stop_after == "dimensions":
        raise StopRequested(f"stopped after the dimension merges of {year}")
    dims = wh.dimensions()
    dims["dim_datetime"] = dims["dim_datetime"].where(F.col("extracted_year") == F.lit(int(year)))
    counts = in_parallel([(lambda df=df: df.count()) for df in dims.values()])
    rows = dict(zip(dims, counts))
    facts = build_facts(cleaned, dims, year, rows)
    if stop_after == "fact_write":
        # A write whose tasks fail part way: the job aborts before commit.
        failing = facts.withColumn(
            "sample_measurement",
            F.when(F.rand(7) < 0.5, F.raise_error(F.lit("simulated stop"))).otherwise(F.col("sample_measurement")),
        )
        try:
            wh.replace_fact_year(failing, year)
        except Exception as exc:
            raise StopRequested(f"stopped during the fact write of {year}") from exc
        raise StopRequested(f"stopped during the fact write of {year}")
    if cleaned.isEmpty():
        wh.clear_fact_year(year)
    else:
        wh.replace_fact_year(facts, year)
    stored = wh.fact().where(F.col("load_year") == F.lit(int(year))).count()
    wh.record_year(year, stored)


def new_warehouse(spark: SparkSession, name: str = "warehouse") -> Warehouse:
    return Warehouse(spark, fresh_folder(spark, name)).create_star_tables()


def backfill(spark: SparkSession, silver_root: str, wh: Warehouse, years: list[int] | None = None,
             resume: bool = False) -> Warehouse:
    """Load years in ascending order; with ``resume``, skip years the load log marks complete."""
    years = sorted(years if years is not None else silver_years(spark, silver_root))
    done = wh.completed_years() if resume else set()
    for y in years:
        if y in done:
            continue
        load_year(spark, silver_root, wh, y)
    return wh


# Warehouses built in this session, by data folder: jobs that read a
# backfilled warehouse reuse the latest one instead of rebuilding it.
_BUILT: dict[tuple[str, str, int], tuple[str, Warehouse]] = {}


def _session_key(spark: SparkSession, data_dir: str) -> tuple[str, str, int]:
    """New or changed files in the folder give another key, so that nothing stale is reused."""
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), input_version(spark, data_dir))


_SILVER: dict[tuple[str, str, int], str] = {}


def session_silver(spark: SparkSession, data_dir: str, rebuild: bool = False) -> str:
    """Silver root for ``data_dir``: built once per session, rebuilt on request."""
    key = _session_key(spark, data_dir)
    if rebuild or key not in _SILVER:
        _SILVER[key] = build_silver(spark, data_dir)
    return _SILVER[key]


def backfilled_warehouse(spark: SparkSession, data_dir: str, rebuild: bool = False) -> tuple[str, Warehouse]:
    """(silver root, warehouse) after a full backfill of ``data_dir``, built once per session."""
    key = _session_key(spark, data_dir)
    if rebuild or key not in _BUILT:
        silver_root = session_silver(spark, data_dir)
        wh = backfill(spark, silver_root, new_warehouse(spark))
        _BUILT[key] = (silver_root, wh)
    return _BUILT[key]


# -- query jobs ----------------------------------------------------------------------------
def conform_year_readings(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Union one GMT year of both feeds, clean it and give rows their site's modal coordinates.

    Reads the year's silver partitions (the session's silver for the folder),
    as the yearly loader does.
    """
    silver_root = session_silver(spark, data_dir)
    return conform_year(read_silver_year(spark, silver_root, year), year)


def readings_in_time_order(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Conformed readings of one year sorted by time (nulls last), for exports."""
    return conform_year_readings(spark, data_dir, year).orderBy(F.col("combined_datetime").asc_nulls_last())


def load_year_star(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Load one year into an empty warehouse; returns the stored fact rows."""
    silver_root = session_silver(spark, data_dir)
    wh = new_warehouse(spark)
    load_year(spark, silver_root, wh, year)
    return wh.fact()


def backfill_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every GMT year, oldest first, into an empty warehouse; returns the stored facts."""
    _, wh = backfilled_warehouse(spark, data_dir, rebuild=True)
    return wh.fact()


def reload_year_idempotent(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Backfill, then load ``year`` twice more with a stop in the fact write before the second.

    The result equals the backfill: the year's partition is replaced, never
    doubled, and the dimension merges add nothing on a rerun.
    """
    silver_root = session_silver(spark, data_dir)
    wh = backfill(spark, silver_root, new_warehouse(spark))
    load_year(spark, silver_root, wh, year)
    try:
        load_year(spark, silver_root, wh, year, stop_after="fact_write")
    except StopRequested:
        pass
    load_year(spark, silver_root, wh, year)
    return wh.fact()


def resume_backfill_after_stop(spark: SparkSession, data_dir: str, stop_year: int = DEFAULT_YEAR) -> DataFrame:
    """A backfill stops during the load of ``stop_year``; the resumed run loads what is not complete."""
    silver_root = session_silver(spark, data_dir)
    wh = new_warehouse(spark)
    years = silver_years(spark, silver_root)
    backfill(spark, silver_root, wh, [y for y in years if y < stop_year])
    if stop_year in years:
        try:
            load_year(spark, silver_root, wh, stop_year, stop_after="fact_write")
        except StopRequested:
            pass
    backfill(spark, silver_root, wh, years, resume=True)
    return wh.fact()


def refresh_years_after_late_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from batch folders before the newest one, then take the newest folder in.

    Silver is rewritten from all folders and exactly the GMT years having rows
    in the new folder are reloaded, ascending; other years are not touched.
    """
    raw = raw_readings(spark, data_dir).withColumn("_batch", batch_year("source_file"))
    newest = raw.agg(F.max("_batch")).first()[0]
    early = raw.where(F.col("_batch") < F.lit(newest)).drop("_batch")
    silver_early = build_silver(spark, data_dir, raw=early)
    wh = backfill(spark, silver_early, new_warehouse(spark))
    silver_all = build_silver(spark, data_dir, raw=raw.drop("_batch"))
    touched = sorted(
        r[0] for r in read_silver(spark, silver_all)
        .where((batch_year("source_file") == F.lit(newest)) & F.col("extracted_year").isNotNull())
        .select("extracted_year").distinct().collect()
    )
    for y in touched:
        load_year(spark, silver_all, wh, y)
    return wh.fact()


def reading_location_counts_year(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Readings per location for one year loaded alone into an empty warehouse."""
    from airloom.plans.marts import location_counts
    silver_root = session_silver(spark, data_dir)
    wh = new_warehouse(spark)
    load_year(spark, silver_root, wh, year)
    return location_counts(wh.fact(), wh.table("dim_location"))


def dim_members(table: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        _, wh = backfilled_warehouse(spark, data_dir)
        return wh.table(table)
    job.__name__ = f"{table}_members"
    job.__doc__ = f"Stored {table} after backfilling every year."
    return job


dim_unit_members = dim_members("dim_unit")
dim_uncertainty_members = dim_members("dim_uncertainty")
dim_parameter_members = dim_members("dim_parameter")
dim_method_members = dim_members("dim_method")
dim_location_members = dim_members("dim_location")
dim_datetime_members = dim_members("dim_datetime")


# -- the earlier full-rebuild loader ---------------------------------------------------------
def _with_generated_key(members: DataFrame, key: str) -> DataFrame:
    return members.withColumn(key, F.monotonically_increasing_id())


def rebuild_warehouse(spark: SparkSession, silver_root: str, wh: Warehouse, digits: int = 2) -> DataFrame:
    """Overwrite all seven tables from every year at once, with generated 64-bit keys.

    Each dimension is written first and read back before the fact joins it,
    so the generated keys the fact refers to are the stored ones.
    """
    conformed = conform_readings(read_silver(spark, silver_root), digits, per_year=False)
    # stored once: the members, the keys and the facts are all read from it
    wh.overwrite("full_conformed", conformed)
    conformed = wh.spark.read.schema(conformed.schema).parquet(wh.path("full_conformed"))
    specs = {
        "dim_unit": (["units_of_measure"], conformed.select("units_of_measure").distinct()),
        "dim_uncertainty": (["uncertainty"], conformed.select("uncertainty").distinct()),
        "dim_parameter": (["parameter_code"], conformed.groupBy("parameter_code").agg(
            F.min("parameter_name").alias("parameter_name"))),
        "dim_method": (["method_type", "method_code", "method_name"],
                       conformed.select("method_type", "method_code", "method_name").distinct()),
        "dim_location": (SITE, conformed.groupBy(*SITE).agg(
            F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude"),
            F.min("state_name").alias("state_name"), F.min("county_name").alias("county_name"))),
        "dim_datetime": (["combined_datetime"], conformed.select("combined_datetime").distinct()
                         .select("combined_datetime", *calendar_parts())),
    }
    stored = {}
    for name, (natural, members) in specs.items():
        key = f"{name}_id"
        wh.overwrite(f"full_{name}", _with_generated_key(members, key))
        dim = wh.spark.read.parquet(wh.path(f"full_{name}"))
        stored[name] = (natural, key, dim, dim.count())
    fact = conformed.withColumn("fact_id", F.monotonically_increasing_id())
    for name, (natural, key, dim, n) in stored.items():
        side = dim.select(key, *natural)
        side = F.broadcast(side) if n <= BROADCAST_MAX_ROWS else side
        fact = null_safe_join(fact, side, natural, "left")
    keys = [v[1] for v in stored.values()]
    wh.overwrite("full_fact", fact.select("fact_id", "sample_measurement", *keys))
    out = wh.spark.read.parquet(wh.path("full_fact"))
    for name, (natural, key, dim, n) in stored.items():
        cols = {
            "dim_location": ["state_code", "county_code", "site_num", "latitude", "longitude"],
            "dim_parameter": ["parameter_code", "parameter_name"],
            "dim_unit": ["units_of_measure"],
            "dim_method": ["method_code"],
            "dim_datetime": ["combined_datetime"],
            "dim_uncertainty": [],
        }[name]
        side = dim.select(key, *cols)
        side = F.broadcast(side) if n <= BROADCAST_MAX_ROWS else side
        out = out.join(side, key, "left")
    return out.select(
        "state_code", "county_code", "site_num", "latitude", "longitude", "parameter_code", "parameter_name",
        "units_of_measure", "method_code", "combined_datetime", "sample_measurement",
    )


def rebuild_warehouse_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier loader: all years at once, generated keys, two-decimal coordinates; joined back."""
    silver_root = session_silver(spark, data_dir)
    wh = Warehouse(spark, fresh_folder(spark, "full-warehouse"))
    return rebuild_warehouse(spark, silver_root, wh)




# -- reference SQL (DuckDB) --------------------------------------------------------------------

CONFORM_YEAR_READINGS_SQL = CONFORMED_READINGS_SQL + f"""
SELECT * FROM conformed WHERE extracted_year = {DEFAULT_YEAR}
"""

DIM_UNIT_MEMBERS_SQL = CONFORMED_READINGS_SQL + """
SELECT DISTINCT sha256(units_of_measure) AS unit_surr_key, units_of_measure
FROM conformed WHERE units_of_measure IS NOT NULL
"""

DIM_UNCERTAINTY_MEMBERS_SQL = CONFORMED_READINGS_SQL + """
SELECT DISTINCT sha256(coalesce(uncertainty, 'NULL')) AS uncert_surr_key, uncertainty FROM conformed
"""

DIM_METHOD_MEMBERS_SQL = CONFORMED_READINGS_SQL + """
SELECT DISTINCT sha256(concat_ws('_', method_type, method_code, method_name)) AS method_surr_key,
       method_code, method_type, method_name
FROM conformed
"""

DIM_DATETIME_MEMBERS_SQL = CONFORMED_READINGS_SQL + """
SELECT DISTINCT sha256(strftime(combined_datetime, '%Y-%m-%d %H:%M:%S')) AS date_surr_key, combined_datetime,
       CAST(combined_datetime AS DATE) AS extracted_date, CAST(day(combined_datetime) AS INTEGER) AS dayOfMonth,
       CAST(month(combined_datetime) AS INTEGER) AS extracted_month,
       CAST(year(combined_datetime) AS INTEGER) AS extracted_year,
       CAST(hour(combined_datetime) AS INTEGER) AS extracted_hour,
       CAST(minute(combined_datetime) AS INTEGER) AS extracted_minute,
       CAST(second(combined_datetime) AS INTEGER) AS extracted_second
FROM conformed WHERE combined_datetime IS NOT NULL
"""

DIM_PARAMETER_MEMBERS_SQL = CONFORMED_READINGS_SQL + """,
first_year AS (
    SELECT parameter_code, min(extracted_year) AS y FROM conformed WHERE parameter_code IS NOT NULL GROUP BY 1
),
named AS (
    SELECT c.parameter_code, min(c.parameter_name) AS parameter_name
    FROM conformed c JOIN first_year f ON c.parameter_code = f.parameter_code AND c.extracted_year = f.y
    GROUP BY 1
)
SELECT sha256(concat_ws('_', parameter_code, parameter_name)) AS parameter_surr_key, parameter_code, parameter_name
FROM named
"""

DIM_LOCATION_MEMBERS_SQL = CONFORMED_READINGS_SQL + """,
complete AS (
    SELECT * FROM conformed WHERE county_code IS NOT NULL AND site_num IS NOT NULL
),
first_year AS (
    SELECT state_code, county_code, site_num, min(extracted_year) AS y FROM complete GROUP BY ALL
),
names AS (
    SELECT c.state_code, c.county_code, c.site_num, c.latitude, c.longitude, c.state_name, c.county_name,
           count(*) AS n
    FROM complete c JOIN first_year f
      ON c.state_code = f.state_code AND c.county_code = f.county_code AND c.site_num = f.site_num
     AND c.extracted_year = f.y
    GROUP BY ALL
),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY state_code, county_code, site_num
                                     ORDER BY n DESC, state_name ASC NULLS LAST, county_name ASC NULLS LAST) AS rn
        FROM names
    ) WHERE rn = 1
)
SELECT sha256(concat_ws('_', state_code, county_code, site_num)) AS location_surr_key,
       state_code, county_code, site_num, latitude, longitude, state_name, county_name
FROM best
"""

LOAD_YEAR_STAR_SQL = CONFORMED_READINGS_SQL + f""",
year_rows AS (SELECT * FROM conformed WHERE extracted_year = {DEFAULT_YEAR}),
param AS (SELECT parameter_code, min(parameter_name) AS parameter_name FROM year_rows GROUP BY 1)
SELECT sha256(concat_ws('_', r.state_code, r.county_code, r.site_num, r.units_of_measure, r.parameter_code,
                        coalesce(r.uncertainty, 'NULL'), strftime(r.combined_datetime, '%Y-%m-%d %H:%M:%S'),
                        r.method_code)) AS fact_surr_key,
       r.sample_measurement,
       sha256(r.units_of_measure) AS unit_surr_key,
       sha256(coalesce(r.uncertainty, 'NULL')) AS uncert_surr_key,
       CASE WHEN r.parameter_code IS NOT NULL
            THEN sha256(concat_ws('_', r.parameter_code, p.parameter_name)) END AS parameter_surr_key,
       sha256(concat_ws('_', r.method_type, r.method_code, r.method_name)) AS method_surr_key,
       CASE WHEN r.county_code IS NOT NULL AND r.site_num IS NOT NULL
            THEN sha256(concat_ws('_', r.state_code, r.county_code, r.site_num)) END AS location_surr_key,
       sha256(strftime(r.combined_datetime, '%Y-%m-%d %H:%M:%S')) AS date_surr_key,
       {DEFAULT_YEAR} AS load_year
FROM year_rows r LEFT JOIN param p ON r.parameter_code = p.parameter_code
"""

READING_LOCATION_COUNTS_YEAR_SQL = CONFORMED_READINGS_SQL + f""",
year_rows AS (
    SELECT * FROM conformed WHERE extracted_year = {DEFAULT_YEAR} AND county_code IS NOT NULL AND site_num IS NOT NULL
),
names AS (
    SELECT state_code, county_code, site_num, latitude, longitude, state_name, county_name, count(*) AS n
    FROM year_rows GROUP BY ALL
),
sites AS (
    SELECT state_code, county_code, site_num, latitude, longitude, state_name, county_name,
           sum(n) OVER (PARTITION BY state_code, county_code, site_num) AS total_readings,
           row_number() OVER (PARTITION BY state_code, county_code, site_num
                              ORDER BY n DESC, state_name ASC NULLS LAST, county_name ASC NULLS LAST) AS rn
    FROM names
)
SELECT state_name, county_name, latitude, longitude, sum(total_readings) AS total_readings
FROM sites
WHERE rn = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0
GROUP BY ALL
"""

# The warehouse after a backfill, stated directly: every member takes its
# attributes from the first year it appears in.
WAREHOUSE_SQL = CONFORMED_READINGS_SQL + """,
param_first AS (
    SELECT parameter_code, min(extracted_year) AS y FROM conformed WHERE parameter_code IS NOT NULL GROUP BY 1
),
dim_parameter AS (
    SELECT c.parameter_code, min(c.parameter_name) AS parameter_name
    FROM conformed c JOIN param_first f ON c.parameter_code = f.parameter_code AND c.extracted_year = f.y
    GROUP BY 1
),
complete AS (SELECT * FROM conformed WHERE county_code IS NOT NULL AND site_num IS NOT NULL),
site_first AS (SELECT state_code, county_code, site_num, min(extracted_year) AS y FROM complete GROUP BY ALL),
site_names AS (
    SELECT c.state_code, c.county_code, c.site_num, c.latitude, c.longitude, c.state_name, c.county_name,
           count(*) AS n
    FROM complete c JOIN site_first f
      ON c.state_code = f.state_code AND c.county_code = f.county_code AND c.site_num = f.site_num
     AND c.extracted_year = f.y
    GROUP BY ALL
),
dim_location AS (
    SELECT * EXCLUDE (rn, n) FROM (
        SELECT *, row_number() OVER (PARTITION BY state_code, county_code, site_num
                                     ORDER BY n DESC, state_name ASC NULLS LAST, county_name ASC NULLS LAST) AS rn
        FROM site_names
    ) WHERE rn = 1
),
metrics AS (
    SELECT sha256(concat_ws('_', c.state_code, c.county_code, c.site_num, c.units_of_measure, c.parameter_code,
                            coalesce(c.uncertainty, 'NULL'), strftime(c.combined_datetime, '%Y-%m-%d %H:%M:%S'),
                            c.method_code)) AS fact_surr_key,
           c.sample_measurement, CAST(c.combined_datetime AS DATE) AS extracted_date,
           CAST(year(c.combined_datetime) AS INTEGER) AS extracted_year,
           CAST(month(c.combined_datetime) AS INTEGER) AS extracted_month,
           p.parameter_name, l.state_name, l.county_name
    FROM conformed c
    JOIN dim_parameter p ON c.parameter_code = p.parameter_code
    JOIN dim_location l ON c.state_code = l.state_code AND c.county_code = l.county_code AND c.site_num = l.site_num
    WHERE c.combined_datetime IS NOT NULL
)"""

BACKFILL_YEARS_SQL = WAREHOUSE_SQL + """
SELECT sha256(concat_ws('_', c.state_code, c.county_code, c.site_num, c.units_of_measure, c.parameter_code,
                        coalesce(c.uncertainty, 'NULL'), strftime(c.combined_datetime, '%Y-%m-%d %H:%M:%S'),
                        c.method_code)) AS fact_surr_key,
       c.sample_measurement,
       sha256(c.units_of_measure) AS unit_surr_key,
       sha256(coalesce(c.uncertainty, 'NULL')) AS uncert_surr_key,
       CASE WHEN c.parameter_code IS NOT NULL
            THEN sha256(concat_ws('_', c.parameter_code, p.parameter_name)) END AS parameter_surr_key,
       sha256(concat_ws('_', c.method_type, c.method_code, c.method_name)) AS method_surr_key,
       CASE WHEN c.county_code IS NOT NULL AND c.site_num IS NOT NULL
            THEN sha256(concat_ws('_', c.state_code, c.county_code, c.site_num)) END AS location_surr_key,
       sha256(strftime(c.combined_datetime, '%Y-%m-%d %H:%M:%S')) AS date_surr_key,
       c.extracted_year AS load_year
FROM conformed c LEFT JOIN dim_parameter p ON c.parameter_code = p.parameter_code
"""

_KEYS_SQL = BACKFILL_YEARS_SQL.replace("\nSELECT sha256(concat_ws('_', c.state_code", ",\nfacts AS (SELECT sha256(concat_ws('_', c.state_code", 1) + """),
dims AS (
    SELECT 'dim_unit' AS table_name, sha256(units_of_measure) AS key_value
    FROM (SELECT DISTINCT units_of_measure FROM conformed WHERE units_of_measure IS NOT NULL)
    UNION ALL
    SELECT 'dim_uncertainty', sha256(coalesce(uncertainty, 'NULL')) FROM (SELECT DISTINCT uncertainty FROM conformed)
    UNION ALL
    SELECT 'dim_parameter', sha256(concat_ws('_', parameter_code, parameter_name)) FROM dim_parameter
    UNION ALL
    SELECT 'dim_method', sha256(concat_ws('_', method_type, method_code, method_name))
    FROM (SELECT DISTINCT method_type, method_code, method_name FROM conformed)
    UNION ALL
    SELECT 'dim_location', sha256(concat_ws('_', state_code, county_code, site_num)) FROM dim_location
    UNION ALL
    SELECT 'dim_datetime', sha256(strftime(combined_datetime, '%Y-%m-%d %H:%M:%S'))
    FROM (SELECT DISTINCT combined_datetime FROM conformed WHERE combined_datetime IS NOT NULL)
    UNION ALL
    SELECT 'fact_aqs', fact_surr_key FROM facts
)"""

CHECK_PRIMARY_KEYS_SQL = _KEYS_SQL + """
SELECT table_name, key_value, count(*) AS row_count FROM dims
GROUP BY ALL HAVING key_value IS NULL OR count(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = _KEYS_SQL + """,
checks AS (
    SELECT 'unit' AS dimension, f.unit_surr_key AS k, 'dim_unit' AS t FROM facts f
    UNION ALL SELECT 'uncertainty', uncert_surr_key, 'dim_uncertainty' FROM facts
    UNION ALL SELECT 'parameter', parameter_surr_key, 'dim_parameter' FROM facts
    UNION ALL SELECT 'method', method_surr_key, 'dim_method' FROM facts
    UNION ALL SELECT 'location', location_surr_key, 'dim_location' FROM facts
    UNION ALL SELECT 'datetime', date_surr_key, 'dim_datetime' FROM facts
)
SELECT c.dimension, count(*) AS fact_rows, count(*) FILTER (WHERE c.k IS NULL) AS null_keys,
       count(*) FILTER (WHERE c.k IS NOT NULL AND d.key_value IS NULL) AS orphan_keys
FROM checks c LEFT JOIN (SELECT DISTINCT table_name, key_value FROM dims) d
  ON c.t = d.table_name AND c.k = d.key_value
GROUP BY c.dimension
"""

REBUILD_WAREHOUSE_FULL_SQL = PARSED_READINGS_SQL + """,
kept AS (
    SELECT state_code, county_code, site_num, parameter_code, parameter_name, sample_measurement,
           units_of_measure, method_code,
           CASE WHEN date_gmt IS NOT NULL AND regexp_full_match(time_gmt, '([01][0-9]|2[0-3]):[0-5][0-9]')
                THEN make_timestamp(year(date_gmt), month(date_gmt), day(date_gmt),
                                    CAST(substr(time_gmt, 1, 2) AS INTEGER),
                                    CAST(substr(time_gmt, 4, 2) AS INTEGER), 0) END AS combined_datetime,
           CAST(round(latitude, 2) AS FLOAT) AS latitude, CAST(round(longitude, 2) AS FLOAT) AS longitude
    FROM readings WHERE state_code IS NOT NULL
),
votes AS (SELECT state_code, county_code, site_num, latitude, longitude, count(*) AS n FROM kept GROUP BY ALL),
modal AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY state_code, county_code, site_num
                                     ORDER BY n DESC, latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
        FROM votes
    ) WHERE rn = 1
),
names AS (SELECT parameter_code, min(parameter_name) AS parameter_name FROM kept GROUP BY 1)
SELECT k.state_code, k.county_code, k.site_num, m.latitude, m.longitude, k.parameter_code, p.parameter_name,
       k.units_of_measure, k.method_code, k.combined_datetime, k.sample_measurement
FROM kept k
JOIN modal m ON k.state_code = m.state_code AND k.county_code IS NOT DISTINCT FROM m.county_code
            AND k.site_num IS NOT DISTINCT FROM m.site_num
JOIN names p ON k.parameter_code IS NOT DISTINCT FROM p.parameter_code
"""
