"""Deterministic surrogate keys: lower-case hex SHA-256 of a member's natural key.

Hashed keys let every yearly load compute the same key for the same member
without a sequence generator, so loads are repeatable and can run on any
number of executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hash_key(col) -> Column:
    """SHA-256 of one text value; null stays null."""
    return F.sha2(_c(col).cast("string"), 256)


def nullable_hash_key(col) -> Column:
    """SHA-256 of a text value, hashing null as the text 'NULL'."""
    return F.sha2(F.coalesce(_c(col).cast("string"), F.lit("NULL")), 256)


def composite_hash_key(*cols) -> Column:
    """SHA-256 of the non-null values joined by '_' (numbers print without leading zeros)."""
    return F.sha2(F.concat_ws("_", *[_c(c).cast("string") for c in cols]), 256)


def fact_key() -> Column:
    """Fact key: hash of site, unit, parameter, uncertainty ('NULL' if null), timestamp and method code."""
    return composite_hash_key(
        "state_code", "county_code", "site_num", "units_of_measure", "parameter_code",
        F.coalesce(F.col("uncertainty"), F.lit("NULL")), "combined_datetime", "method_code",
    )


def timestamp_hash_key(col) -> Column:
    """SHA-256 of a TIMESTAMP_NTZ written 'yyyy-MM-dd HH:mm:ss'; null stays null.

    The text comes from a plain cast, which involves no time zone: formatting
    functions would read the value in the session zone and could move hours
    that do not exist there (daylight-saving gaps).
    """
    return F.sha2(_c(col).cast("string"), 256)
