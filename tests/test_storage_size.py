"""Stored tables take little room (all readings are made up for the test)."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airloom.functions.keys import fact_key
from airloom.plans.warehouse_jobs import build_silver, load_year
from airloom.schemas import RAW_COLUMNS
from airloom.session import open_folders
from airloom.sources.feeds import spread_input
from airloom.sources.silver import read_silver
from airloom.sources.warehouse import Warehouse
from test_edge_cases import BASE


def hourly(spark, n):
    """One made-up monitor's readings of n successive hours from 2020, and one without a date, in order in one split."""
    hour = F.timestamp_seconds(F.lit(1577836800) + F.col("id") * 3600)
    fields = {c: F.lit(BASE[c]).cast("string") for c in RAW_COLUMNS} | {
        "date_gmt": F.when(F.col("id") > 0, F.date_format(hour, "yyyy-MM-dd")), "time_gmt": F.date_format(hour, "HH:mm")}
    return spark.range(0, n, 1, 1).select(*[x.alias(c) for c, x in fields.items()])


def test_facts_take_about_half_the_digits_of_their_keys(spark, tmp_path):
    raw = hourly(spark, 12_000).withColumn("feed", F.lit("gases"))
    silver = build_silver(spark, "", f"{tmp_path}/silver", raw=raw)
    years = {r[0]: r[1] for r in read_silver(spark, silver).groupBy("extracted_year").count().collect()}
    assert years == {None: 1, 2020: 8783, 2021: 3216}
    wh = Warehouse(spark, f"{tmp_path}/warehouse").create_star_tables()
    load_year(spark, silver, wh, 2020)
    assert wh.fact().select("fact_surr_key").distinct().count() == 8783
    size = 0
    for path in glob.glob(f"{tmp_path}/warehouse/fact_aqs/load_year=2020/*.parquet"):
        groups = pq.ParquetFile(path).metadata
        size += sum(groups.row_group(i).column(0).total_compressed_size for i in range(groups.num_row_groups))
    assert size < 45 * 8783


def test_rebuilt_silver_drops_years_that_are_gone(spark, tmp_path):
    raw = hourly(spark, 12_000).withColumn("feed", F.lit("gases"))
    for rows in (raw, raw.where("date_gmt >= '2021'")):
        silver = build_silver(spark, "", f"{tmp_path}/silver", raw=rows)
    assert [tuple(r) for r in read_silver(spark, silver).groupBy("extracted_year").count().collect()] == [(2021, 3216)]


def test_scans_for_half_the_slots_are_not_dealt_anew(spark):
    slots = spark.sparkContext.defaultParallelism
    assert spread_input(spark.range(0, 100, 1, slots - 1)).rdd.getNumPartitions() == slots - 1
    assert spread_input(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == slots


def test_partitioned_writes_do_not_sort_rows(spark, tmp_path):
    spark.sql(f"CREATE TABLE open_folders_test (id LONG, year INT) USING parquet PARTITIONED BY (year) LOCATION '{tmp_path}/table'")
    plan = lambda: spark.sql("EXPLAIN INSERT INTO open_folders_test SELECT id, CAST(id % 3 AS INT) FROM range(9)").first()[0]
    assert "Sort " in plan()
    with open_folders(spark):
        assert "Sort " not in plan()
    assert "Sort " in plan()
    spark.sql("DROP TABLE open_folders_test")


def test_silver_of_many_years_is_read_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def count(batches):
        reads.add(1)
        yield from batches

    raw = hourly(spark, 30_000)
    raw = raw.mapInPandas(count, raw.schema).withColumn("feed", F.lit("gases"))
    build_silver(spark, "", f"{tmp_path}/silver", raw=raw)
    assert reads.value <= 2  # once for each feed


def columns_below(pattern):
    return {c for path in glob.glob(pattern, recursive=True) for c in pq.ParquetFile(path).schema_arrow.names}


def test_facts_are_stored_without_their_hash(spark, tmp_path):
    silver = build_silver(spark, "", f"{tmp_path}/silver", raw=hourly(spark, 50).withColumn("feed", F.lit("gases")))
    wh = Warehouse(spark, f"{tmp_path}/warehouse").create_star_tables()
    for _ in range(2):
        load_year(spark, silver, wh, 2020)
    stored = columns_below(f"{tmp_path}/warehouse/fact_aqs/**/*.parquet")
    assert "date_surr_key" in stored and "fact_surr_key" not in stored
    assert wh.fact().count() == 49
    assert wh.fact_with_parts().where(F.col("fact_surr_key") == fact_key()).count() == 49
