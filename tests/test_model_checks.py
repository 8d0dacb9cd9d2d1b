"""Accuracy checks of the learned jobs, the air quality index and the comparison with neighbours."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from airloom.plans import analytics


def test_index_by_straight_lines(spark):
    points = ((0, 0), (10, 50), (20, 150))
    levels = [(-3.0, 0.0), (0.0, 0.0), (5.0, 25.0), (10.0, 50.0), (12.0, 70.0), (20.0, 150.0), (99.0, 150.0)]
    rows = spark.createDataFrame(levels, "level double, index double").select("index", analytics.index_value(F.col("level"), points).alias("found"))
    assert all(math.isclose(*r) for r in rows.collect())
