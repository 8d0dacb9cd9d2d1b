"""Rerun, resume, refresh, merge and ingest laws on the small tables."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from airloom.plans import warehouse_jobs
from airloom.schemas import FACT_COLUMNS


def bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_reload_and_resume_equal_backfill(spark, small_dir):
    full = bag(warehouse_jobs.backfill_years(spark, small_dir), FACT_COLUMNS)
    assert bag(warehouse_jobs.reload_year_idempotent(spark, small_dir), FACT_COLUMNS) == full
    assert bag(warehouse_jobs.resume_backfill_after_stop(spark, small_dir), FACT_COLUMNS) == full
    refreshed = warehouse_jobs.refresh_years_after_late_batch(spark, small_dir)
    cols = [c for c in FACT_COLUMNS if c != "parameter_surr_key"]
    assert bag(refreshed, cols) == bag(warehouse_jobs.backfill_years(spark, small_dir), cols)


def test_backfill_twice_changes_nothing(spark, small_dir):
    silver = warehouse_jobs.session_silver(spark, small_dir)
    wh = warehouse_jobs.backfill(spark, silver, warehouse_jobs.new_warehouse(spark))
    before = bag(wh.fact(), FACT_COLUMNS)
    dims = {t: wh.table(t).count() for t in ["dim_unit", "dim_method", "dim_location", "dim_datetime"]}
    warehouse_jobs.backfill(spark, silver, wh)
    assert bag(wh.fact(), FACT_COLUMNS) == before
    assert {t: wh.table(t).count() for t in dims} == dims
