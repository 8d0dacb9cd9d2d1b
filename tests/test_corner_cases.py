"""Constant series, readings at a threshold, long chains, folder tables, new files and quoted CSV (all rows are made up)."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from test_streams import rows

from airloom.functions.parsing import parse_date, parse_float
from airloom.operators.components import connected_components, extended_components
from airloom.plans import analytics, reports
from airloom.plans.inputs import current_readings
from airloom.plans.warehouse_jobs import build_silver, load_year, new_warehouse
from airloom.schemas import RAW_SCHEMA
from airloom.sources.silver import parse_readings, silver_years
from airloom.sources.warehouse import refresh_mart
from airloom.streaming.jobs import feed_sources, raw_stream


def test_constant_series_have_no_correlation(spark):
    data = [(k, 5.0, float(k), float(-k)) for k in range(4)] + [(9, None, 1.0, 2.0)]
    df = spark.createDataFrame(data, "k int, same double, x double, y double")
    got = df.agg(analytics.correlation("same", "x").alias("none"), analytics.correlation("x", "y").alias("r")).first()
    assert got.none is None and got.r == pytest.approx(-1, abs=0.5)


def test_a_reading_at_the_threshold_is_not_above_it(spark):
    hours = [dict(parameter_code="40110", time_gmt=f"{k:02}:00", sample_measurement=v) for k, v in enumerate(("0.070", "0.071", "0.069"))]
    limit = {40110: 0.070}
    parsed = parse_readings(spark.createDataFrame(rows(*hours), RAW_SCHEMA), "gases")
    assert [r.hours_over for r in analytics.exceedances(parsed, limit).collect()] == [1]


def test_numbers_and_dates_must_look_like_them(spark):
    texts = ["1d", "1.5f", "NaN", "Infinity", "-0.5", ".5", "1e3", "2021-01-1T", "2021-02-29", "2021-02-28", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_float("t").alias("f"), parse_date("t").alias("d")).collect()
    assert [r.f for r in got] == [None] * 4 + [-0.5, 0.5, 1000.0] + [None] * 4
    assert [r.d for r in got] == [None] * 9 + [datetime.date(2021, 2, 28), None]


def test_components_of_a_long_chain(spark):
    edges = [(f"n{k:03}", f"n{k + 1:03}") for k in range(150)] + [("z1", "z0"), ("z0", "z1")]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a string, b string")).collect()}
    assert got == {(f"n{k:03}", "n000") for k in range(151)} | {("z0", "z0"), ("z1", "z0")}


def test_components_extended_by_more_edges(spark):
    graph = lambda edges: spark.createDataFrame(edges, "a long, b long")
    first, more = [(5, 6), (6, 7), (2, 9), (20, 21)], [(7, 9), (1, 30), (5, 6), (30, 2), (40, 41), (8, 8)]
    got = extended_components(connected_components(graph(first)), graph(more)).collect()
    assert sorted(map(tuple, got)) == [(n, 1) for n in (1, 2, 5, 6, 7)] + [(8, 8), (9, 1)] + [(20, 20), (21, 20), (30, 1), (40, 40), (41, 40)]
    assert extended_components(connected_components(graph([])), graph([])).count() == 0


def test_streams_read_files_and_folders_alike(spark):
    root = tempfile.mkdtemp()
    data = spark.createDataFrame(rows({}, {"time_gmt": "07:00"}, {"time_gmt": "08:00"}), RAW_SCHEMA)
    data.repartition(3).write.parquet(f"{root}/gas_hourly.parquet")
    data.coalesce(1).write.parquet(f"{root}/part")
    os.rename(next(f.path for f in os.scandir(f"{root}/part") if f.name.endswith(".parquet")), f"{root}/met_hourly.parquet")
    for feed, source in feed_sources(root).items():
        query = raw_stream(spark, source, feed).writeStream.format("memory").queryName(f"rows_{feed}").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(f"rows_{feed}").count() == 3


def test_new_files_change_the_next_result(spark):
    root = tempfile.mkdtemp()
    for k, table in enumerate(("gas_hourly", "met_hourly")):
        spark.createDataFrame(rows({"poc": str(k)}), RAW_SCHEMA).write.parquet(f"{root}/{table}.parquet")
    assert current_readings(spark, root).count() == 2
    spark.createDataFrame(rows({"poc": "7"}), RAW_SCHEMA).write.mode("append").parquet(f"{root}/gas_hourly.parquet")
    assert current_readings(spark, root).count() == 3


def test_method_history_keeps_returning_methods_apart(spark):
    days = [("01", "074"), ("02", "074"), ("04", "011"), ("04", "011"), ("04", "074"), ("05", "074"), ("09", None)]
    changes = [dict(date_gmt=f"2021-01-{d}", method_code=m, time_gmt=f"{k:02}:00") for k, (d, m) in enumerate(days)]
    parsed = parse_readings(spark.createDataFrame(rows(*changes), RAW_SCHEMA), "gases")
    got = reports.method_history(parsed).orderBy("valid_from").select("method_code", F.dayofmonth("valid_from"), F.dayofmonth("valid_to"), "days", "is_current")
    assert [tuple(r) for r in got.collect()] == [("074", 1, 2, 2, False), ("011", 4, 4, 1, False), ("074", 5, 5, 1, False), (None, 9, 9, 1, True)]


def test_marts_are_replaced_in_place_and_keep_names_as_text(spark):
    path = f"{tempfile.mkdtemp()}/mart"
    first = spark.createDataFrame([("old", 1)], "name string, n int")
    second = spark.createDataFrame([("007", 1), ("", 2), (None, 3), ("a/b", 4)], "name string, n int")
    refresh_mart(first, path, ["name"])
    assert sorted(map(tuple, refresh_mart(second, path, ["name"]).collect()), key=lambda r: r[1]) == [("007", 1), ("", 2), (None, 3), ("a/b", 4)]


def test_reloading_a_year_that_is_now_empty_clears_its_facts(spark):
    raw = spark.createDataFrame(rows({}, {"time_gmt": "07:00"}), RAW_SCHEMA).withColumn("feed", F.lit("gases"))
    full = build_silver(spark, "", raw=raw)
    empty = build_silver(spark, "", raw=raw.where("time_gmt is null"))
    year = silver_years(spark, full)[0]
    wh = new_warehouse(spark)
    load_year(spark, full, wh, year)
    assert wh.fact().count() == 2
    load_year(spark, empty, wh, year)
    assert wh.fact().count() == 0
