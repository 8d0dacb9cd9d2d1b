"""Picking current versions among the repeated readings only gives the same rows as among all (readings of the second test are made up)."""

from __future__ import annotations

from collections import Counter

import pytest

from airloom.operators.versions import latest_among_few_repeats, latest_versions
from airloom.plans.inputs import parsed_readings
from airloom.schemas import RAW_SCHEMA
from airloom.sources.silver import parse_readings
from test_edge_cases import reading


def bag(df):
    return Counter(map(repr, df.collect()))


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_same_rows_as_among_all(spark, odd_dir, most):
    parsed = parsed_readings(spark, odd_dir)
    assert bag(latest_among_few_repeats(parsed, most)) == bag(latest_versions(parsed))


def test_single_readings_keep_their_place(spark):
    rows = [reading(site_num=str(i), time_gmt=None if i % 5 == 0 else "06:00") for i in range(200)]
    rows += [reading(site_num="7", date_of_last_change="2022-01-01", sample_measurement="9"), reading(site_num="10", time_gmt=None)]
    parsed = parse_readings(spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1), "gases")
    found = latest_among_few_repeats(parsed).collect()
    single = [r.site_num for r in found if r.site_num not in (7, 10)]
    assert single == [i for i in range(200) if i not in (7, 10)]
    assert sorted((r.site_num, r.sample_measurement) for r in found if r.site_num in (7, 10)) == [(7, 9.0), (10, 0.5)]
