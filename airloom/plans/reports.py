"""Data-quality and registry reports over parsed readings.

Each report aggregates first (per site, code or pair), so the joins to the
site registry and parameter list touch small tables; those are broadcast
behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airloom.functions.geo import great_circle_km
from airloom.functions.parsing import parse_date, valid_hhmm
from airloom.functions.time import combine_datetime, minute_index, reading_hour
from airloom.operators.conform import coordinate_votes, modal_pairs, round_coordinates, yearly_modal_pairs
from airloom.operators.joins import bounded_broadcast, null_safe_join
from airloom.plans.inputs import (
    CONFORMED_READINGS_SQL, CURRENT_READINGS_SQL, PARSED_READINGS_SQL, current_readings, monitor_sites,
    parameter_codes, parsed_readings,
)
from airloom.schemas import MONITOR, RAW_COLUMNS, SITE
from airloom.sources.feeds import read_table
from airloom.sources.silver import parse_readings


def _complete_sites(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("state_code").isNotNull() & F.col("county_code").isNotNull()
                        & F.col("site_num").isNotNull())


# -- names and codes -----------------------------------------------------------------------
def name_variants(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    """Sites whose rows spell (state, county) names in more than one way, with the canonical pair."""
    pairs = _complete_sites(parsed).groupBy(*SITE, "state_name", "county_name").agg(
        F.count(F.lit(1)).alias("rows")
    )
    by_site = Window.partitionBy(*SITE)
    ranked = pairs.withColumn("n_pairs", F.count(F.lit(1)).over(by_site)).withColumn(
        "pos", F.row_number().over(by_site.orderBy(
            F.col("rows").desc(), F.col("state_name").asc_nulls_last(), F.col("county_name").asc_nulls_last()))
    ).where(F.col("n_pairs") >= 2)
    reg = bounded_broadcast(registry.select(
        *SITE, F.col("state_name").alias("reg_state"), F.col("county_name").alias("reg_county"),
        F.lit(True).alias("registered")))
    joined = ranked.join(reg, SITE, "left")
    matches = F.when(
        F.col("registered").isNull(), F.lit(None).cast("boolean")
    ).otherwise(F.coalesce((F.col("state_name") == F.col("reg_state")) & (F.col("county_name") == F.col("reg_county")),
                           F.lit(False)))
    return joined.select(*SITE, "state_name", "county_name", "rows", (F.col("pos") == 1).alias("canonical"),
                         matches.alias("matches_registry"))


def county_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites spelling state or county names more than one way, compared with the registry."""
    return name_variants(parsed_readings(spark, data_dir), monitor_sites(spark, data_dir))


def name_conflicts(parsed: DataFrame) -> DataFrame:
    """Parameter codes printed under two or more names, with row counts and first and last dates."""
    per_name = parsed.where(F.col("parameter_code").isNotNull()).groupBy("parameter_code", "parameter_name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date_gmt").alias("first_date"), F.max("date_gmt").alias("last_date")
    )
    names = F.count("parameter_name").over(Window.partitionBy("parameter_code"))
    return per_name.withColumn("names", names).where(F.col("names") >= 2).drop("names")


def parameter_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List parameter codes printed under more than one name, with when each name was used."""
    return name_conflicts(parsed_readings(spark, data_dir))


def method_conflicts(parsed: DataFrame) -> DataFrame:
    """Method codes used with two or more (type, name) pairs, nulls equal."""
    per_pair = parsed.where(F.col("method_code").isNotNull()).groupBy("method_code", "method_type", "method_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("parameter_code").alias("parameters")
    )
    pairs = F.count(F.lit(1)).over(Window.partitionBy("method_code"))
    return per_pair.withColumn("pairs", pairs).where(F.col("pairs") >= 2).drop("pairs")


def method_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List method codes used with more than one method type or name."""
    return method_conflicts(parsed_readings(spark, data_dir))


def unit_mismatches(parsed: DataFrame, params: DataFrame) -> DataFrame:
    """Unit texts per parameter compared with the parameter's standard unit."""
    units = parsed.where(F.col("parameter_code").isNotNull()).groupBy("parameter_code", "units_of_measure").agg(
        F.count(F.lit(1)).alias("rows")
    )
    std = bounded_broadcast(params.select(F.col("parameter_code").cast("int").alias("parameter_code"),
                                          "standard_units"))
    out = units.join(std, "parameter_code", "left")
    return out.select("parameter_code", "units_of_measure", "rows", "standard_units",
                      F.coalesce(F.col("units_of_measure") == F.col("standard_units"), F.lit(False)).alias("matches"))


def unit_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each parameter's unit text in readings with its standard unit."""
    return unit_mismatches(parsed_readings(spark, data_dir), parameter_codes(spark, data_dir))


# -- registry --------------------------------------------------------------------------------
def registry_mismatch(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    """Sites seen in readings against the registry: membership, modal reported position and its distance."""
    rows = _complete_sites(parsed)
    counts = rows.groupBy(*SITE).agg(F.count(F.lit(1)).alias("readings"))
    placed = rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                        & (F.col("latitude") != 0) & (F.col("longitude") != 0))
    votes = placed.groupBy(*SITE, "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    modal = votes.groupBy(*SITE).agg(
        F.min_by(F.struct("latitude", "longitude"),
                 F.struct(F.negative(F.col("n")), F.col("latitude"), F.col("longitude"))).alias("m")
    ).select(*SITE, F.col("m.latitude").alias("modal_latitude"), F.col("m.longitude").alias("modal_longitude"))
    reg = bounded_broadcast(registry.select(*SITE, F.col("latitude").alias("reg_lat"),
                                            F.col("longitude").alias("reg_lon")))
    out = counts.join(modal, SITE, "left").join(reg, SITE, "left")
    dist = great_circle_km(F.col("modal_latitude").cast("double"), F.col("modal_longitude").cast("double"),
                           F.col("reg_lat"), F.col("reg_lon"))
    return out.select(*SITE, "readings", F.col("reg_lat").isNotNull().alias("in_registry"),
                      "modal_latitude", "modal_longitude", dist.alias("distance_km"))


def registry_site_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregistered sites, and reported positions far from the registered one."""
    return registry_mismatch(parsed_readings(spark, data_dir), monitor_sites(spark, data_dir))


def time_offsets(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    """Local minus GMT time per site: modal offset, registry offset and rows that disagree with it."""
    rows = _complete_sites(parsed)
    local_date = parse_date(F.col("date_local"))
    ok = (local_date.isNotNull() & valid_hhmm("time_local") & F.col("date_gmt").isNotNull()
          & valid_hhmm("time_gmt"))
    diff = minute_index(combine_datetime(local_date, F.col("time_local"))) - minute_index(
        combine_datetime("date_gmt", "time_gmt"))
    offsets = rows.where(ok).groupBy(*SITE, F.floor(diff / 60).cast("int").alias("offset")).agg(
        F.count(F.lit(1)).alias("n"))
    reg = bounded_broadcast(registry.select(*SITE, F.col("utc_offset_hours").alias("registry_offset")))
    joined = offsets.join(reg, SITE, "left")
    return joined.groupBy(*SITE).agg(
        F.sum("n").cast("long").alias("rows"),
        F.min_by("offset", F.struct(F.negative(F.col("n")), F.col("offset"))).alias("modal_offset"),
        F.first("registry_offset", ignorenulls=True).alias("registry_offset"),
        F.sum(F.when(F.col("registry_offset").isNotNull() & (F.col("offset") != F.col("registry_offset")),
                     F.col("n")).otherwise(F.lit(0))).cast("long").alias("mismatched_rows"),
    )


def local_time_offset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each site's local times equal GMT plus the registry's fixed offset."""
    return time_offsets(parsed_readings(spark, data_dir), monitor_sites(spark, data_dir))


def inactive_sites(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered sites without readings in the latest year of data, with their last reporting year."""
    years = _complete_sites(parsed).groupBy(*SITE).agg(F.max("extracted_year").alias("last_year"))
    latest = parsed.agg(F.max("extracted_year")).first()[0]
    out = registry.select("site_id", *SITE, "close_date").join(years, SITE, "left")
    return out.where(F.col("last_year").isNull() | (F.col("last_year") < F.lit(latest))).select(
        "site_id", "last_year", "close_date")


def inactive_registered_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List registered sites with no readings at all, or none in the latest year of data."""
    return inactive_sites(parsed_readings(spark, data_dir), monitor_sites(spark, data_dir))


# -- coordinates -----------------------------------------------------------------------------
def coordinate_votes_report(parsed: DataFrame, digits: int = 5) -> DataFrame:
    """Rounded coordinate pairs per site and year with counts, vote rank and tie flag."""
    df = round_coordinates(parsed.where(F.col("state_code").isNotNull() & F.col("extracted_year").isNotNull()), digits)
    group = ["extracted_year"] + SITE
    votes = coordinate_votes(df, group)
    w = Window.partitionBy(*group)
    ranked = votes.withColumn("vote_rank", F.rank().over(w.orderBy(F.col("readings").desc())).cast("int"))
    firsts = F.sum(F.when(F.col("vote_rank") == 1, 1).otherwise(0)).over(w)
    return ranked.withColumn("tied", (F.col("vote_rank") == 1) & (firsts > 1)).select(
        "extracted_year", *SITE, "latitude", "longitude", "readings", "vote_rank", "tied")


def site_coordinate_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's coordinate pairs per year with reading counts and vote rank, exposing ties."""
    return coordinate_votes_report(parsed_readings(spark, data_dir))


def grid_coverage(parsed: DataFrame) -> DataFrame:
    """Readings and distinct sites per one-degree cell and year; all of a site's readings of a year lie at its modal coordinates.

    The readings are only counted, per site, year and coordinate pair; everything else works on those counts.
    """
    group = ["extracted_year", *SITE]
    votes = coordinate_votes(round_coordinates(parsed.where(F.col("state_code").isNotNull() & F.col("extracted_year").isNotNull())), group)
    placed = null_safe_join(modal_pairs(votes, group), votes.groupBy(*group).agg(F.sum("readings").alias("n")), group, "inner")
    placed = placed.where((F.col("latitude") != 0) & (F.col("longitude") != 0))
    return placed.groupBy(F.floor("latitude").cast("int").alias("cell_lat"), F.floor("longitude").cast("int").alias("cell_lon"), "extracted_year").agg(
        F.count(F.lit(1)).alias("sites"), F.sum("n").cast("long").alias("readings"))


def grid_cell_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and active sites per one-degree grid cell and year, for coverage maps."""
    return grid_coverage(parsed_readings(spark, data_dir))


def location_history(parsed: DataFrame) -> DataFrame:
    """Validity periods of each site's yearly modal position: runs of consecutive years with one pair."""
    modal = yearly_modal_pairs(parsed).where(F.col("county_code").isNotNull() & F.col("site_num").isNotNull())
    w = Window.partitionBy(*SITE).orderBy("extracted_year")
    prev_year = F.lag("extracted_year").over(w)
    same = (F.lag("latitude").over(w).eqNullSafe(F.col("latitude"))
            & F.lag("longitude").over(w).eqNullSafe(F.col("longitude")))
    starts = modal.withColumn(
        "new_run", F.when(prev_year.isNull() | (prev_year != F.col("extracted_year") - 1) | ~same, 1).otherwise(0))
    runs = starts.withColumn("run", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    periods = runs.groupBy(*SITE, "run").agg(
        F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude"),
        F.min("extracted_year").alias("valid_from_year"), F.max("extracted_year").alias("valid_to_year"))
    last = F.max("valid_to_year").over(Window.partitionBy(*SITE))
    return periods.withColumn("is_current", F.col("valid_to_year") == last).select(
        *SITE, "latitude", "longitude", "valid_from_year", "valid_to_year", "is_current")


def site_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of each site's yearly modal position as validity periods."""
    return location_history(parsed_readings(spark, data_dir))



def method_history(parsed: DataFrame) -> DataFrame:
    """Each monitor's runs of reporting dates with the same measurement method.

    A date's method is the one on most of its rows; ties go to the smaller type, code
    and name, nulls last. Rows are counted per date first, so a monitor's window holds
    its reporting dates only.
    """
    method, day = ["method_type", "method_code", "method_name"], [*MONITOR, "date_gmt"]
    votes = parsed.dropna(subset=[*SITE, "parameter_code", "date_gmt"]).groupBy(*day, *method).agg(F.count("*").alias("n"))
    best = Window.partitionBy(*day).orderBy(F.desc("n"), *[F.asc_nulls_last(c) for c in method])
    daily = votes.withColumn("place", F.row_number().over(best)).where("place = 1").withColumn("method", F.struct(*method))
    dates = Window.partitionBy(*MONITOR).orderBy("date_gmt")
    changed = F.coalesce(~F.lag("method").over(dates).eqNullSafe(F.col("method")), F.lit(True)).cast("int")
    runs = daily.withColumn("changed", changed).withColumn("run", F.sum("changed").over(dates))
    runs = runs.groupBy(*MONITOR, "run").agg(
        *[F.first(c).alias(c) for c in method], F.min("date_gmt").alias("valid_from"), F.max("date_gmt").alias("valid_to"), F.count("*").alias("days"))
    last = F.max("run").over(Window.partitionBy(*MONITOR))
    return runs.withColumn("is_current", F.col("run") == last).drop("run")


def monitor_method_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity periods of every monitor's measurement method, over all three feeds."""
    particles = parse_readings(read_table(spark, data_dir, "particle_hourly").select(*RAW_COLUMNS), "particles")
    return method_history(parsed_readings(spark, data_dir).unionByName(particles))


def inventory(cur: DataFrame, registry: DataFrame) -> DataFrame:
    """Every monitor with its first and last hour, volume and registry status."""
    h = reading_hour("date_gmt", "time_gmt")
    per = cur.groupBy(*MONITOR).agg(
        F.min(h).alias("first_hour"), F.max(h).alias("last_hour"), F.count(F.lit(1)).alias("rows"),
        F.count("sample_measurement").alias("valid"))
    reg = bounded_broadcast(registry.select(*SITE, "open_date", "close_date", F.lit(True).alias("_reg")))
    j = per.join(reg, SITE, "left")
    open_ok = (F.to_date("first_hour") >= F.col("open_date")) & (
        F.col("close_date").isNull() | (F.to_date("last_hour") < F.col("close_date")))
    return j.select(*MONITOR, "first_hour", "last_hour", "rows", "valid",
                    F.col("_reg").isNotNull().alias("in_registry"),
                    F.when(F.col("_reg").isNotNull(), open_ok).alias("registered_open"))


def monitor_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue every monitor with its reporting period, volume and registry status."""
    return inventory(current_readings(spark, data_dir), monitor_sites(spark, data_dir))


# -- reference SQL (DuckDB) --------------------------------------------------------------------
PARAMETER_NAME_CONFLICTS_SQL = PARSED_READINGS_SQL + """,
per_name AS (
    SELECT parameter_code, parameter_name, count(*) AS rows, min(date_gmt) AS first_date, max(date_gmt) AS last_date
    FROM readings WHERE parameter_code IS NOT NULL GROUP BY ALL
)
SELECT * FROM per_name
WHERE parameter_code IN (SELECT parameter_code FROM per_name GROUP BY 1 HAVING count(parameter_name) >= 2)
"""

METHOD_CODE_CONFLICTS_SQL = PARSED_READINGS_SQL + """,
per_pair AS (
    SELECT method_code, method_type, method_name, count(*) AS rows, count(DISTINCT parameter_code) AS parameters
    FROM readings WHERE method_code IS NOT NULL GROUP BY ALL
)
SELECT * FROM per_pair WHERE method_code IN (SELECT method_code FROM per_pair GROUP BY 1 HAVING count(*) >= 2)
"""

UNIT_MISMATCH_SQL = PARSED_READINGS_SQL + """,
units AS (
    SELECT parameter_code, units_of_measure, count(*) AS rows FROM readings
    WHERE parameter_code IS NOT NULL GROUP BY ALL
)
SELECT u.parameter_code, u.units_of_measure, u.rows, p.standard_units,
       coalesce(u.units_of_measure = p.standard_units, false) AS matches
FROM units u LEFT JOIN parameter_codes p ON u.parameter_code = p.parameter_code
"""

COUNTY_NAME_VARIANTS_SQL = PARSED_READINGS_SQL + """,
pairs AS (
    SELECT state_code, county_code, site_num, state_name, county_name, count(*) AS rows
    FROM readings WHERE state_code IS NOT NULL AND county_code IS NOT NULL AND site_num IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY state_code, county_code, site_num) AS n_pairs,
           row_number() OVER (PARTITION BY state_code, county_code, site_num
                              ORDER BY rows DESC, state_name ASC NULLS LAST, county_name ASC NULLS LAST) AS pos
    FROM pairs
)
SELECT r.state_code, r.county_code, r.site_num, r.state_name, r.county_name, r.rows, r.pos = 1 AS canonical,
       CASE WHEN m.site_id IS NULL THEN NULL
            ELSE coalesce(r.state_name = m.state_name AND r.county_name = m.county_name, false) END
           AS matches_registry
FROM ranked r LEFT JOIN monitor_sites m
  ON r.state_code = m.state_code AND r.county_code = m.county_code AND r.site_num = m.site_num
WHERE r.n_pairs >= 2
"""

INACTIVE_REGISTERED_SITES_SQL = PARSED_READINGS_SQL + """,
years AS (
    SELECT state_code, county_code, site_num, max(extracted_year) AS last_year FROM readings
    WHERE state_code IS NOT NULL AND county_code IS NOT NULL AND site_num IS NOT NULL GROUP BY ALL
)
SELECT m.site_id, y.last_year, m.close_date
FROM monitor_sites m LEFT JOIN years y
  ON m.state_code = y.state_code AND m.county_code = y.county_code AND m.site_num = y.site_num
WHERE y.last_year IS NULL OR y.last_year < (SELECT max(extracted_year) FROM readings)
"""

SITE_COORDINATE_VOTES_SQL = PARSED_READINGS_SQL + """,
votes AS (
    SELECT extracted_year, state_code, county_code, site_num,
           CAST(round(latitude, 5) AS FLOAT) AS latitude, CAST(round(longitude, 5) AS FLOAT) AS longitude,
           count(*) AS readings
    FROM readings WHERE state_code IS NOT NULL AND extracted_year IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY extracted_year, state_code, county_code, site_num
                                ORDER BY readings DESC) AS INTEGER) AS vote_rank
    FROM votes
)
SELECT *, vote_rank = 1 AND count(*) FILTER (WHERE vote_rank = 1)
          OVER (PARTITION BY extracted_year, state_code, county_code, site_num) > 1 AS tied
FROM ranked
"""

GRID_CELL_COVERAGE_SQL = CONFORMED_READINGS_SQL + """,
cells AS (
    SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
           extracted_year, state_code, county_code, site_num, count(*) AS n
    FROM conformed
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0
    GROUP BY ALL
)
SELECT cell_lat, cell_lon, extracted_year, count(*) AS sites, sum(n) AS readings FROM cells GROUP BY ALL
"""

MONITOR_INVENTORY_SQL = CURRENT_READINGS_SQL + """,
per AS (
    SELECT state_code, county_code, site_num, parameter_code, poc, min(hour) AS first_hour, max(hour) AS last_hour,
           count(*) AS rows, count(sample_measurement) AS valid
    FROM current_readings GROUP BY ALL
)
SELECT p.*, m.site_id IS NOT NULL AS in_registry,
       CASE WHEN m.site_id IS NOT NULL
            THEN CAST(p.first_hour AS DATE) >= m.open_date
                 AND (m.close_date IS NULL OR CAST(p.last_hour AS DATE) < m.close_date) END AS registered_open
FROM per p LEFT JOIN monitor_sites m
  ON p.state_code = m.state_code AND p.county_code = m.county_code AND p.site_num = m.site_num
"""

REGISTRY_SITE_MISMATCH_SQL = PARSED_READINGS_SQL + """,
rows_ AS (
    SELECT * FROM readings WHERE state_code IS NOT NULL AND county_code IS NOT NULL AND site_num IS NOT NULL
),
counts AS (SELECT state_code, county_code, site_num, count(*) AS readings FROM rows_ GROUP BY ALL),
votes AS (
    SELECT state_code, county_code, site_num, latitude, longitude, count(*) AS n FROM rows_
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0 GROUP BY ALL
),
modal AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY state_code, county_code, site_num
                                     ORDER BY n DESC, latitude, longitude) AS rn FROM votes
    ) WHERE rn = 1
)
SELECT c.state_code, c.county_code, c.site_num, c.readings, s.site_id IS NOT NULL AS in_registry,
       m.latitude AS modal_latitude, m.longitude AS modal_longitude,
       2 * 6371.0088 * asin(least(1.0, sqrt(
           pow(sin(radians(s.latitude - CAST(m.latitude AS DOUBLE)) / 2), 2)
           + cos(radians(CAST(m.latitude AS DOUBLE))) * cos(radians(s.latitude))
             * pow(sin(radians(s.longitude - CAST(m.longitude AS DOUBLE)) / 2), 2)))) AS distance_km
FROM counts c
LEFT JOIN modal m ON c.state_code = m.state_code AND c.county_code = m.county_code AND c.site_num = m.site_num
LEFT JOIN monitor_sites s ON c.state_code = s.state_code AND c.county_code = s.county_code AND c.site_num = s.site_num
"""

LOCAL_TIME_OFFSET_SQL = PARSED_READINGS_SQL + """,
ok AS (
    SELECT state_code, county_code, site_num,
           CAST(floor(date_diff('minute',
               make_timestamp(year(date_gmt), month(date_gmt), day(date_gmt),
                              CAST(substr(time_gmt, 1, 2) AS INTEGER), CAST(substr(time_gmt, 4, 2) AS INTEGER), 0),
               make_timestamp(year(ld), month(ld), day(ld),
                              CAST(substr(time_local, 1, 2) AS INTEGER), CAST(substr(time_local, 4, 2) AS INTEGER), 0)
           ) / 60) AS INTEGER) AS "offset"
    FROM (SELECT *, CASE WHEN length(date_local) = 10 AND substr(date_local, 5, 1) = '-'
                              AND substr(date_local, 8, 1) = '-' THEN TRY_CAST(date_local AS DATE) END AS ld
          FROM readings)
    WHERE state_code IS NOT NULL AND county_code IS NOT NULL AND site_num IS NOT NULL AND ld IS NOT NULL
      AND date_gmt IS NOT NULL
      AND regexp_full_match(time_local, '([01][0-9]|2[0-3]):[0-5][0-9]')
      AND regexp_full_match(time_gmt, '([01][0-9]|2[0-3]):[0-5][0-9]')
),
per AS (SELECT state_code, county_code, site_num, "offset", count(*) AS n FROM ok GROUP BY ALL)
SELECT p.state_code, p.county_code, p.site_num, sum(p.n) AS rows,
       CAST(arg_min(p."offset", (-p.n, p."offset")) AS INTEGER) AS modal_offset,
       any_value(s.utc_offset_hours) AS registry_offset,
       coalesce(sum(p.n) FILTER (WHERE s.utc_offset_hours IS NOT NULL AND p."offset" <> s.utc_offset_hours), 0)
           AS mismatched_rows
FROM per p LEFT JOIN monitor_sites s
  ON p.state_code = s.state_code AND p.county_code = s.county_code AND p.site_num = s.site_num
GROUP BY p.state_code, p.county_code, p.site_num
"""

SITE_LOCATION_HISTORY_SQL = CONFORMED_READINGS_SQL + """,
yearly AS (
    SELECT DISTINCT state_code, county_code, site_num, extracted_year, latitude, longitude FROM conformed
    WHERE county_code IS NOT NULL AND site_num IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN lag(extracted_year) OVER w = extracted_year - 1
                        AND lag(latitude) OVER w IS NOT DISTINCT FROM latitude
                        AND lag(longitude) OVER w IS NOT DISTINCT FROM longitude THEN 0 ELSE 1 END AS new_run
    FROM yearly WINDOW w AS (PARTITION BY state_code, county_code, site_num ORDER BY extracted_year)
),
runs AS (
    SELECT *, sum(new_run) OVER (PARTITION BY state_code, county_code, site_num ORDER BY extracted_year
                                 ROWS UNBOUNDED PRECEDING) AS run
    FROM marked
),
periods AS (
    SELECT state_code, county_code, site_num, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
           min(extracted_year) AS valid_from_year, max(extracted_year) AS valid_to_year
    FROM runs GROUP BY state_code, county_code, site_num, run
)
SELECT *, valid_to_year = max(valid_to_year) OVER (PARTITION BY state_code, county_code, site_num) AS is_current
FROM periods
"""
