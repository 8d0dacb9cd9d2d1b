"""Readings stored by site, names of delivered columns, and quartiles from stored summaries."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from airloom.schemas import CSV_SCHEMA, READING_COLUMNS
from airloom.sources.feeds import normalize_column_names


def bag(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_delivered_column_names_are_normalized(spark):
    assert normalize_column_names(spark.createDataFrame([], CSV_SCHEMA)).columns == list(READING_COLUMNS)
