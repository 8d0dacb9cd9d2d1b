"""Streaming jobs across restarts, fed file by file (all rows are made up for the test)."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from airloom.schemas import RAW_COLUMNS
from airloom.streaming.jobs import alerts_stream, daily_counts_stream, dedup_stream, read_current

BASE = dict(
    state_code="01", county_code="073", site_num="0023", parameter_code="40120", poc="1", latitude="33.5",
    longitude="-86.75", datum="WGS84", parameter_name="Nitrogen dioxide (NO2)", date_local="2021-01-01",
    time_local="00:00", date_gmt="2021-01-01", time_gmt="06:00", sample_measurement="150", units_of_measure="ppb",
    mdl="0.1", uncertainty=None, qualifier=None, method_type="FRM", method_code="074", method_name="Chemi",
    state_name="Alpha", county_name="North", date_of_last_change="2021-02-01", source_file="2021/gases/f.csv",
)


def rows(*changes):
    return [tuple(dict(BASE, **c)[k] for k in RAW_COLUMNS) for c in changes]


def drop_file(spark, folder, name, data):
    table = pa.table({c: pa.array([r[i] for r in data], pa.string()) for i, c in enumerate(RAW_COLUMNS)})
    pq.write_table(table, f"{folder}/{name}.parquet")


def test_alert_withdrawn_after_correction_and_restart(spark):
    src, root = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="alerts-")
    sources = {"gases": (src, "*.parquet")}
    drop_file(spark, src, "a", rows({}, {"time_gmt": "07:00", "sample_measurement": "50"}))
    alerts_stream(spark, sources, root)
    first = read_current(spark, f"{root}/table", ["feed", "state_code", "county_code", "site_num", "parameter_code",
                                                   "poc", "date_gmt", "time_gmt"])
    assert sorted(r.time_gmt for r in first.where("alert").collect()) == ["06:00"]
    # A re-delivery with a later change date corrects the 06:00 reading below the threshold.
    drop_file(spark, src, "b", rows({"sample_measurement": "80", "date_of_last_change": "2021-03-01",
                                     "source_file": "2022/gases/f.csv"},
                                    {"time_gmt": "08:00", "sample_measurement": "120"}))
    alerts_stream(spark, sources, root)
    alerts_stream(spark, sources, root)
    after = read_current(spark, f"{root}/table", ["feed", "state_code", "county_code", "site_num", "parameter_code",
                                                   "poc", "date_gmt", "time_gmt"])
    assert sorted(r.time_gmt for r in after.where("alert").collect()) == ["08:00"]


def test_daily_counts_take_late_rows_once(spark):
    src, root = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="daily-")
    sources = {"gases": (src, "*.parquet")}
    drop_file(spark, src, "a", rows({}, {"time_gmt": "07:00"}, {}))
    daily_counts_stream(spark, sources, root)
    drop_file(spark, src, "b", rows({"time_gmt": "07:00", "source_file": "2022/gases/f.csv"},
                                    {"time_gmt": "09:00"}, {"date_gmt": "2021-01-02"}))
    daily_counts_stream(spark, sources, root)
    got = {(str(r.date_gmt), r.readings) for r in read_current(
        spark, f"{root}/table", ["state_code", "county_code", "site_num", "date_gmt"]).collect()}
    assert got == {("2021-01-01", 3), ("2021-01-02", 1)}


def test_repeats_dropped_across_batches_without_state(spark):
    src, root = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="dedup-")
    sources = {"gases": (src, "*.parquet")}
    drop_file(spark, src, "a", rows({}, {}, {"qualifier": ""}, {"source_file": None}))
    dedup_stream(spark, sources, f"{root}/out", f"{root}/checkpoint")
    drop_file(spark, src, "b", rows({}, {"source_file": None}, {"time_gmt": "07:00"}, {"time_gmt": "07:00"}))
    for _ in range(2):
        dedup_stream(spark, sources, f"{root}/out", f"{root}/checkpoint")
    got = sorted((r.time_gmt, r.qualifier is None, r.source_file is None) for r in spark.read.parquet(f"{root}/out").collect())
    assert got == [("06:00", False, False), ("06:00", True, False), ("06:00", True, True), ("07:00", True, False)]
    assert not os.path.exists(f"{root}/checkpoint/state")


def test_alerts_log_only_readings_that_were_above(spark):
    src, root = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="alerts-")
    sources = {"gases": (src, "*.parquet")}
    drop_file(spark, src, "a", rows({}, {"time_gmt": "07:00", "sample_measurement": "50"}, {"time_gmt": "08:00", "sample_measurement": None}))
    alerts_stream(spark, sources, root)
    assert [(r.time_gmt, r.alert) for r in spark.read.parquet(f"{root}/table").collect()] == [("06:00", True)]
    # an older version that comes late raises no alert
    drop_file(spark, src, "b", rows({"time_gmt": "07:00", "sample_measurement": "150", "date_of_last_change": "2021-01-15"}))
    alerts_stream(spark, sources, root)
    log = spark.read.parquet(f"{root}/table").where("_epoch > 0").select("time_gmt", "value", "alert").distinct()
    assert sorted(tuple(r) for r in log.collect()) == [("06:00", 150.0, True), ("07:00", 50.0, False)]
def test_day_counts_keep_one_state_row_for_a_site_and_day(spark):
    src, root = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="daily-")
    drop_file(spark, src, "a", rows(*[{"time_gmt": f"{h:02d}:00", "poc": poc} for h in range(24) for poc in "12"], {"time_gmt": "05:30"}, {}))
    daily_counts_stream(spark, {"gases": (src, "*.parquet")}, root)
    assert [r.readings for r in read_current(spark, f"{root}/table", ["state_code", "county_code", "site_num", "date_gmt"]).collect()] == [49]
    assert os.listdir(f"{root}/checkpoint/state") == ["0"]  # no second state with a row for each reading


