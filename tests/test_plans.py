"""Physical plans: pruning and pushdown reach the scan, lookups broadcast, no Python evaluation."""

from __future__ import annotations

import pytest

from airloom.operators.versions import latest_versions
from airloom.plans import warehouse_jobs
from airloom.plans.analytics import reporting_gaps, rolling_8h_average, stuck_value_runs
from airloom.plans.inputs import parsed_readings
from airloom.sources.silver import read_silver_year
from airloom.sources.warehouse import Warehouse


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_read_prunes_partitions(spark, small_dir):
    silver = warehouse_jobs.session_silver(spark, small_dir)
    p = plan(read_silver_year(spark, silver, 2021).select("state_code", "sample_measurement"))
    assert "PartitionFilters: [isnotnull(extracted_year" in p and "(extracted_year" in p
    assert "ReadSchema: struct<state_code:int,sample_measurement:float>" in p


def test_versions_limit_groups_before_the_shuffle(spark, small_dir):
    p = plan(latest_versions(parsed_readings(spark, small_dir)))
    assert p.count("WindowGroupLimit") >= 2
    assert "EvalPython" not in p


def test_filters_reach_the_raw_scan(spark, small_dir):
    df = parsed_readings(spark, small_dir).where("feed = 'gases'").select("parameter_code")
    p = plan(df)
    assert "gas_hourly" in p and "met_hourly" not in p


def test_year_state_layout_reads_one_slice(spark, small_dir):
    from airloom.session import fresh_folder
    from airloom.sources.silver import read_year_state_layout, write_year_state_layout
    path = fresh_folder(spark, "layout-test")
    write_year_state_layout(parsed_readings(spark, small_dir), path)
    df = read_year_state_layout(spark, path).where("extracted_year = 2021 AND state_code = 3")
    p = plan(df)
    assert "PartitionFilters" in p and "(extracted_year" in p and "(state_code" in p
    assert df.count() == parsed_readings(spark, small_dir).where("extracted_year = 2021 AND state_code = 3").count()
    import os
    folders = sorted(os.listdir(path))
    assert "extracted_year=__HIVE_DEFAULT_PARTITION__" in folders


@pytest.mark.parametrize("job", [rolling_8h_average, stuck_value_runs, reporting_gaps], ids=lambda j: j.__name__)
def test_hours_of_a_monitor_are_shuffled_and_sorted_once(spark, small_dir, job):
    p = plan(job(spark, small_dir))
    assert p.count("Exchange hashpartitioning") == 1
    assert p.count("Sort [") == 1


def test_members_come_from_counts_of_the_year(spark, small_dir, tmp_path, monkeypatch):
    counted, merge = set(), Warehouse.insert_missing

    def watched(self, name, members, *args, **more):
        if "InMemoryTableScan" in plan(members):
            counted.add(name)
        merge(self, name, members, *args, **more)

    monkeypatch.setattr(Warehouse, "insert_missing", watched)
    silver = warehouse_jobs.session_silver(spark, small_dir)
    warehouse_jobs.load_year(spark, silver, Warehouse(spark, str(tmp_path)).create_star_tables(), 2021)
    assert counted == {"dim_unit", "dim_parameter", "dim_method", "dim_location"}
