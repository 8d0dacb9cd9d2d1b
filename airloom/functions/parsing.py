"""Tolerant parsing of the text fields of raw readings.

Everything stays a JVM expression (``try_cast`` / ``try_to_date``), so parsing
runs inside whole-stage code generation; a field that does not parse becomes
null instead of failing the job.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

HHMM_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"
# Letters by which a cast takes other text for a number: 1d, 1f, 0x1p3, NaN, Infinity.
FOOLING_LETTERS = "dDfFxXnN"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_int(col) -> Column:
    """Integer code from text; '03' and '3' give 3, anything non-numeric gives null."""
    return _c(col).try_cast("int")


def parse_float(col) -> Column:
    """32-bit float from decimal text; junk such as 'N/A', '1d' or 'NaN' gives null."""
    fooled = reduce(or_, [F.contains(_c(col), F.lit(x)) for x in FOOLING_LETTERS])
    return F.when(~fooled, _c(col).try_cast("float"))


def parse_date(col) -> Column:
    """DATE from strict 'yyyy-MM-dd' text; impossible dates such as 2021-02-29 give null."""
    dashes = (F.substring(_c(col), 5, 1) == "-") & (F.substring(_c(col), 8, 1) == "-")
    return F.when((F.length(_c(col)) == 10) & dashes & F.substring(_c(col), 10, 1).between("0", "9"), _c(col).try_cast("date"))


def valid_hhmm(col) -> Column:
    """True when the text is a clock time 'HH:mm' with hour 0-23 and minute 0-59."""
    return F.coalesce(_c(col).rlike(HHMM_PATTERN), F.lit(False))


def batch_year(source_file="source_file") -> Column:
    """Delivery folder of a reading: the year before the first '/' of its source file."""
    return F.substring_index(_c(source_file), "/", 1).try_cast("int")
