"""Timestamps of readings, built without any session time zone (TIMESTAMP_NTZ)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airloom.functions.parsing import valid_hhmm


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def combine_datetime(date_col="date_gmt", time_col="time_gmt") -> Column:
    """The date at the hour and minute of an 'HH:mm' time; null when either is missing or malformed."""
    d, t = _c(date_col), _c(time_col)
    hour = F.substring(t, 1, 2).cast("int")
    minute = F.substring(t, 4, 2).cast("int")
    return F.when(
        d.isNotNull() & valid_hhmm(t),
        F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), hour, minute, F.lit(0)),
    )


def reading_hour(date_col="date_gmt", time_col="time_gmt") -> Column:
    """The date at the hour of an 'HH:mm' time, minutes dropped; null when malformed."""
    d, t = _c(date_col), _c(time_col)
    hour = F.substring(t, 1, 2).cast("int")
    return F.when(
        d.isNotNull() & valid_hhmm(t),
        F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), hour, F.lit(0), F.lit(0)),
    )


def reading_hour_index(date_col="date_gmt", time_col="time_gmt") -> Column:
    """:func:`hour_index` of :func:`reading_hour`, without building a timestamp for each reading."""
    d, t = _c(date_col), _c(time_col)
    return F.when(d.isNotNull() & valid_hhmm(t), F.unix_date(d).cast("long") * 24 + F.substring(t, 1, 2).cast("int"))


def reading_minute(time_col="time_gmt") -> Column:
    """Minute of a well-formed 'HH:mm' time."""
    return F.substring(_c(time_col), 4, 2).try_cast("int")


def hour_index(ts) -> Column:
    """Whole hours since 1970-01-01 00:00 of a TIMESTAMP_NTZ, for gap and run arithmetic."""
    c = _c(ts)
    return (F.unix_date(F.to_date(c)).cast("long") * 24 + F.hour(c)).cast("long")


def hour_from_index(idx) -> Column:
    """Inverse of :func:`hour_index`: the TIMESTAMP_NTZ at that hour."""
    c = _c(idx)
    d = F.date_from_unix_date(F.floor(c / 24).cast("int"))
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.pmod(c, F.lit(24)).cast("int"), F.lit(0), F.lit(0))


def minute_index(ts) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a TIMESTAMP_NTZ."""
    c = _c(ts)
    return F.unix_date(F.to_date(c)).cast("long") * 1440 + F.hour(c) * 60 + F.minute(c)
