"""Conformed readings: one GMT year of both feeds, cleaned, with modal site coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.functions.time import combine_datetime
from airloom.operators.joins import bounded_broadcast, null_safe_join
from airloom.schemas import CONFORMED_COLUMNS, SITE

# Columns the yearly loader drops before conforming (uncertainty is kept: the
# uncertainty dimension and the fact key need it).
UNUSED_COLUMNS = [
    "poc", "datum", "date_local", "time_local", "date_gmt", "time_gmt", "mdl", "qualifier",
    "date_of_last_change",
]

# What members of the unit, parameter, method and location dimensions are made of.
VOTE_COLUMNS = [
    *SITE, "latitude", "longitude", "state_name", "county_name", "parameter_code", "parameter_name", "units_of_measure",
    "method_type", "method_code", "method_name",
]


def round_coordinates(df: DataFrame, digits: int = 5) -> DataFrame:
    """Round both coordinates half-up to ``digits`` decimals, keeping them FLOAT."""
    return df.withColumn("latitude", F.round("latitude", digits)).withColumn("longitude", F.round("longitude", digits))


def coordinate_votes(df: DataFrame, group: list[str]) -> DataFrame:
    """Rows per group and (latitude, longitude) pair; null is a value like any other."""
    return df.groupBy(*group, "latitude", "longitude").agg(F.count(F.lit(1)).alias("readings"))


def modal_pairs(votes: DataFrame, group: list[str], ties: str = "first") -> DataFrame:
    """Top-1 pair per group: most readings, then smaller latitude, then longitude, nulls last.

    ``ties='all'`` returns every pair sharing the highest count instead.
    """
    if ties == "all":
        top = votes.groupBy(*group).agg(F.max("readings").alias("_top"))
        tied = null_safe_join(votes, top, group, "inner").where(F.col("readings") == F.col("_top"))
        return tied.select(*group, "latitude", "longitude")
    order = F.struct(
        F.negative(F.col("readings")),
        F.col("latitude").isNull(), F.col("latitude"),
        F.col("longitude").isNull(), F.col("longitude"),
    )
    best = votes.groupBy(*group).agg(F.min_by(F.struct("latitude", "longitude"), order).alias("m"))
    return best.select(*group, F.col("m.latitude").alias("latitude"), F.col("m.longitude").alias("longitude"))


def apply_modal_coordinates(df: DataFrame, modal: DataFrame, group: list[str] = SITE) -> DataFrame:
    """Replace each row's coordinates with its group's modal pair (null-safe on the group).

    The modal table has one row per site; it is broadcast when its size is
    within bounds, so the readings are not shuffled.
    """
    return null_safe_join(df.drop("latitude", "longitude"), bounded_broadcast(modal), group, "left")


def with_combined_datetime(df: DataFrame) -> DataFrame:
    return df.withColumn("combined_datetime", combine_datetime("date_gmt", "time_gmt"))


def clean_readings(parsed: DataFrame, digits: int = 5) -> DataFrame:
    """Timestamp built, unused columns dropped, rows without a state removed, coordinates rounded."""
    df = with_combined_datetime(parsed).drop(*UNUSED_COLUMNS)
    df = df.where(F.col("state_code").isNotNull())
    return round_coordinates(df, digits)


def member_votes(parsed: DataFrame, digits: int = 5) -> DataFrame:
    """Cleaned readings counted (``readings``) by site, place, parameter, unit and method, of which a monitor has few.

    Coordinates are rounded after counting. Dimension members of all these are built from the counts, so that the
    readings are gone through once.
    """
    rows = parsed.where(F.col("state_code").isNotNull())
    return round_coordinates(rows.groupBy(*VOTE_COLUMNS).agg(F.count(F.lit(1)).alias("readings")), digits)


def reading_times(parsed: DataFrame) -> DataFrame:
    """Distinct timestamps of the readings that cleaning keeps, built once for each date and time."""
    pairs = parsed.where(F.col("state_code").isNotNull()).select("date_gmt", "time_gmt").distinct()
    return with_combined_datetime(pairs).select("combined_datetime")


def attach_modal_coordinates(cleaned: DataFrame, per_year: bool = True) -> DataFrame:
    """Give every cleaned row its site's modal pair, voted per GMT year or over all rows."""
    group = (["extracted_year"] + SITE) if per_year else SITE
    modal = modal_pairs(coordinate_votes(cleaned, group), group)
    return apply_modal_coordinates(cleaned, modal, group).select(*CONFORMED_COLUMNS)


def conform_readings(parsed: DataFrame, digits: int = 5, per_year: bool = True) -> DataFrame:
    """Clean parsed readings and give every row its site's modal coordinates.

    Rows with a null state code are dropped, repeats stay. With ``per_year``
    the modal pair is voted within each GMT year (the yearly loader), else
    over all rows together (the earlier full rebuild).
    """
    return attach_modal_coordinates(clean_readings(parsed, digits), per_year)


def conform_year(parsed: DataFrame, year: int, digits: int = 5) -> DataFrame:
    """Conformed readings of one GMT year; the year filter reaches the scan."""
    return conform_readings(parsed.where(F.col("extracted_year") == F.lit(int(year))), digits)


def yearly_modal_pairs(parsed: DataFrame, digits: int = 5) -> DataFrame:
    """Each site's modal rounded pair per GMT year: the coordinates its conformed rows carry that year."""
    df = round_coordinates(
        parsed.where(F.col("state_code").isNotNull() & F.col("extracted_year").isNotNull()), digits
    )
    group = ["extracted_year"] + SITE
    return modal_pairs(coordinate_votes(df, group), group)
