"""Column expressions shared by the jobs: parsing, keys, time and distance."""
from airloom.functions.keys import composite_hash_key, hash_key, nullable_hash_key, timestamp_hash_key
from airloom.functions.parsing import batch_year, parse_date, parse_float, parse_int, valid_hhmm
from airloom.functions.time import combine_datetime, reading_hour

__all__ = [
    "batch_year", "combine_datetime", "composite_hash_key", "hash_key",
    "nullable_hash_key", "parse_date", "parse_float", "parse_int", "reading_hour",
    "timestamp_hash_key", "valid_hhmm",
]
