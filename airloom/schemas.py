"""Column lists and schemas of the raw feeds, silver readings and the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 columns of the source's hourly CSV files, in file order, with the
# lower-case underscore names silver uses for them.
CSV_HEADERS = [
    "State Code", "County Code", "Site Num", "Parameter Code", "POC", "Latitude", "Longitude", "Datum",
    "Parameter Name", "Date Local", "Time Local", "Date GMT", "Time GMT", "Sample Measurement",
    "Units of Measure", "MDL", "Uncertainty", "Qualifier", "Method Type", "Method Code", "Method Name",
    "State Name", "County Name", "Date of Last Change",
]


def silver_name(header: str) -> str:
    """Silver column name of a CSV header: lower case, spaces to underscores."""
    return header.lower().replace(" ", "_")


READING_COLUMNS = [silver_name(h) for h in CSV_HEADERS]
RAW_COLUMNS = READING_COLUMNS + ["source_file"]

# Raw feeds: every field is text as delivered.
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])
CSV_SCHEMA = T.StructType([T.StructField(h, T.StringType(), True) for h in CSV_HEADERS])

INT_COLUMNS = ["state_code", "county_code", "site_num", "parameter_code"]
FLOAT_COLUMNS = ["latitude", "longitude", "sample_measurement"]
DATE_COLUMNS = ["date_gmt"]

# The eleven columns the source declares required (non-nullable).
REQUIRED_COLUMNS = [
    "state_code", "county_code", "site_num", "parameter_code", "latitude", "longitude",
    "parameter_name", "date_gmt", "time_gmt", "state_name", "county_name",
]


def _silver_type(name: str) -> T.DataType:
    if name in INT_COLUMNS:
        return T.IntegerType()
    if name in FLOAT_COLUMNS:
        return T.FloatType()
    if name in DATE_COLUMNS:
        return T.DateType()
    return T.StringType()


SILVER_COLUMNS = RAW_COLUMNS + ["extracted_year", "feed"]
SILVER_SCHEMA = T.StructType(
    [T.StructField(c, _silver_type(c), True) for c in RAW_COLUMNS]
    + [T.StructField("extracted_year", T.IntegerType(), True), T.StructField("feed", T.StringType(), True)]
)

FEEDS = ("gases", "met")
FEED_TABLES = {"gases": "gas_hourly", "met": "met_hourly"}

SITE = ["state_code", "county_code", "site_num"]
MONITOR = SITE + ["parameter_code", "poc"]
READING_KEY = ["feed"] + MONITOR + ["date_gmt", "time_gmt"]

CURRENT_COLUMNS = READING_KEY + [
    "date_local", "time_local", "sample_measurement", "units_of_measure", "qualifier",
    "date_of_last_change", "source_file",
]

CONFORMED_COLUMNS = [
    "state_code", "county_code", "site_num", "parameter_code", "parameter_name", "sample_measurement",
    "units_of_measure", "uncertainty", "method_type", "method_code", "method_name", "state_name",
    "county_name", "extracted_year", "combined_datetime", "latitude", "longitude",
]

FACT_COLUMNS = [
    "fact_surr_key", "sample_measurement", "unit_surr_key", "uncert_surr_key", "parameter_surr_key",
    "method_surr_key", "location_surr_key", "date_surr_key", "load_year",
]

_S, _I, _F = T.StringType(), T.IntegerType(), T.FloatType()

WAREHOUSE_SCHEMAS = {
    "dim_unit": T.StructType([T.StructField("unit_surr_key", _S), T.StructField("units_of_measure", _S)]),
    "dim_uncertainty": T.StructType([T.StructField("uncert_surr_key", _S), T.StructField("uncertainty", _S)]),
    "dim_parameter": T.StructType([
        T.StructField("parameter_surr_key", _S), T.StructField("parameter_code", _I),
        T.StructField("parameter_name", _S),
    ]),
    "dim_method": T.StructType([
        T.StructField("method_surr_key", _S), T.StructField("method_code", _S),
        T.StructField("method_type", _S), T.StructField("method_name", _S),
    ]),
    "dim_location": T.StructType([
        T.StructField("location_surr_key", _S), T.StructField("state_code", _I), T.StructField("county_code", _I),
        T.StructField("site_num", _I), T.StructField("latitude", _F), T.StructField("longitude", _F),
        T.StructField("state_name", _S), T.StructField("county_name", _S),
    ]),
    "dim_datetime": T.StructType([
        T.StructField("date_surr_key", _S), T.StructField("combined_datetime", T.TimestampNTZType()),
        T.StructField("extracted_date", T.DateType()), T.StructField("dayOfMonth", _I),
        T.StructField("extracted_month", _I), T.StructField("extracted_year", _I),
        T.StructField("extracted_hour", _I), T.StructField("extracted_minute", _I),
        T.StructField("extracted_second", _I),
    ]),
    "fact_aqs": T.StructType([
        T.StructField("fact_surr_key", _S), T.StructField("sample_measurement", _F),
        T.StructField("unit_surr_key", _S), T.StructField("uncert_surr_key", _S),
        T.StructField("parameter_surr_key", _S), T.StructField("method_surr_key", _S),
        T.StructField("location_surr_key", _S), T.StructField("date_surr_key", _S),
        T.StructField("load_year", _I),
    ]),
}

# The fields whose hash is a fact's key. Stored facts and metrics hold them instead of the key: they repeat from row
# to row and take a few bits, where a hash takes 32 bytes that nothing can compress.
FACT_KEY_PARTS = [
    "state_code", "county_code", "site_num", "units_of_measure", "parameter_code", "uncertainty", "combined_datetime",
    "method_code",
]
FACT_KEY_PART_FIELDS = [
    T.StructField(c, T.TimestampNTZType() if c == "combined_datetime" else SILVER_SCHEMA[c].dataType) for c in FACT_KEY_PARTS
]

DIMENSIONS = ["dim_unit", "dim_uncertainty", "dim_parameter", "dim_method", "dim_location", "dim_datetime"]

# Stored current readings: the current-version columns, with the change date
# as a DATE, partitioned by feed and GMT year.
CURRENT_SCHEMA = T.StructType(
    [T.StructField(c, T.DateType() if c == "date_of_last_change" else SILVER_SCHEMA[c].dataType)
     for c in CURRENT_COLUMNS]
    + [T.StructField("extracted_year", T.IntegerType())]
)
