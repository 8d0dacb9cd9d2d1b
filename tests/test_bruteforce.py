"""Jobs without reference SQL, checked against brute force, bounds or held-out accuracy."""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F
from airloom.plans import analytics
from airloom.plans.inputs import current_readings, monitor_sites, parsed_readings


def registry(spark, data_dir):
    return [(r.site_id, r.latitude, r.longitude) for r in monitor_sites(spark, data_dir).collect()]


def _hourly_ozone(spark, data_dir):
    cur = current_readings(spark, data_dir).where("parameter_code = 40140")
    pdf = cur.select("state_code", "county_code", "site_num", "parameter_code", "poc", "date_gmt", "time_gmt",
                     "sample_measurement").toPandas()
    pdf = pdf[pdf.time_gmt.str.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]")]
    pdf["hour"] = pd.to_datetime(pdf.date_gmt.astype(str)) + pd.to_timedelta(pdf.time_gmt.str[:2].astype(int), "h")
    return pdf


def test_rolling_mean_matches_brute_force(spark, small_dir):
    pdf = _hourly_ozone(spark, small_dir)
    valid = pdf[pdf.sample_measurement.notna()]
    want = {}
    for key, g in valid.groupby(["state_code", "county_code", "site_num", "parameter_code", "poc"]):
        vals = dict(zip(g.hour, g.sample_measurement.astype(float)))
        ends = {h + pd.Timedelta(hours=k) for h in vals for k in range(8)}
        for e in ends:
            window = [vals[e - pd.Timedelta(hours=k)] for k in range(8) if e - pd.Timedelta(hours=k) in vals]
            if len(window) >= 6:
                want[key + (e.to_pydatetime(),)] = (len(window), sum(window) / len(window))
    got = {(r.state_code, r.county_code, r.site_num, r.parameter_code, r.poc, r.window_end): (r.valid_hours, r.mean_8h)
           for r in analytics.rolling_8h_average(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, (n, m) in want.items():
        assert got[k][0] == n and math.isclose(got[k][1], m, rel_tol=1e-9)


def test_runs_gaps_and_interpolation_match_brute_force(spark, small_dir):
    pdf = _hourly_ozone(spark, small_dir)
    runs, fills = set(), {}
    for key, g in pdf.groupby(["state_code", "county_code", "site_num", "parameter_code", "poc"]):
        g = g.sort_values("hour")
        valid = g[g.sample_measurement.notna()].drop_duplicates("hour")
        hours, vals = list(valid.hour), list(valid.sample_measurement)
        for i in range(len(hours) - 1):
            n = int((hours[i + 1] - hours[i]) / pd.Timedelta(hours=1)) - 1
            if 1 <= n <= 3:
                for k in range(1, n + 1):
                    fills[key + ((hours[i] + pd.Timedelta(hours=k)).to_pydatetime(),)] = (
                        vals[i] + (vals[i + 1] - vals[i]) * k / (n + 1))
        i = 0
        while i < len(hours):
            j = i
            while j + 1 < len(hours) and hours[j + 1] - hours[j] == pd.Timedelta(hours=1) and vals[j + 1] == vals[i]:
                j += 1
            if j - i + 1 >= 6:
                runs.add(key + (hours[i].to_pydatetime(), j - i + 1))
            i = j + 1
    cur = current_readings(spark, small_dir).where("parameter_code = 40140")
    got_fill = {(r.state_code, r.county_code, r.site_num, r.parameter_code, r.poc, r.hour): r.value
                for r in analytics.short_gap_fill(cur).collect()}
    assert set(got_fill) == set(fills)
    for k, v in fills.items():
        assert math.isclose(got_fill[k], float(v), rel_tol=1e-6, abs_tol=1e-9)
    got_runs = {(r.state_code, r.county_code, r.site_num, r.parameter_code, r.poc, r.run_start, r.run_hours)
                for r in analytics.stuck_runs(cur).collect()}
    assert got_runs == runs


def test_approximations_within_bounds(spark, small_dir):
    cur = current_readings(spark, small_dir)
    exact = {(r.state_code, r.y): r.n for r in cur.groupBy("state_code", F.year("date_gmt").alias("y")).agg(
        F.count_distinct("county_code", "site_num", "parameter_code", "poc").alias("n")).collect()}
    for r in analytics.distinct_monitors(cur).collect():
        assert abs(r.monitors - exact[(r.state_code, r.year)]) <= 0.05 * exact[(r.state_code, r.year)]
    vals = defaultdict(list)
    for r in cur.where("sample_measurement IS NOT NULL").select("state_code", "parameter_code", "date_gmt",
                                                                  "sample_measurement").collect():
        vals[(r.state_code, r.parameter_code, r.date_gmt)].append(float(r.sample_measurement))
    for r in analytics.daily_median_approx(cur).collect():
        v = sorted(vals[(r.state_code, r.parameter_code, r.date_gmt)])
        n = len(v)
        lo = max(0, math.floor(0.5 * (n - 1) - 0.01 * n))
        hi = min(n - 1, math.ceil(0.5 * (n - 1) + 0.01 * n))
        assert r.readings == n and v[lo] <= r.median_value <= v[hi]


def test_heavy_sites_and_sample(spark, small_dir):
    parsed = parsed_readings(spark, small_dir)
    n = parsed.count()
    counts = {tuple(r[:3]): r[3] for r in parsed.groupBy("state_code", "county_code", "site_num").count().collect()}
    got = {(r.state_code, r.county_code, r.site_num): r.est_readings
           for r in analytics.heavy_sites(parsed).collect()}
    assert len(got) <= 100
    for site, c in counts.items():
        if c >= 0.02 * n:
            assert site in got
        if c < 0.01 * n:
            assert site not in got
    for site, est in got.items():
        assert abs(est - counts[site]) <= 0.01 * n
    cur = current_readings(spark, small_dir)
    a = analytics.stratified_sample(cur, seed=5)
    b = analytics.stratified_sample(cur.repartition(7), seed=5)
    key = ["state_code", "county_code", "site_num", "parameter_code", "poc", "date_gmt", "time_gmt"]
    rows_a = sorted(tuple(r) for r in a.select(*key).collect())
    assert rows_a == sorted(tuple(r) for r in b.select(*key).collect())
    assert len(rows_a) == len(set(rows_a))
    for r in a.groupBy("state_code", "parameter_code", "stratum_rows").count().collect():
        if r.stratum_rows >= 100:
            m = 0.01 * r.stratum_rows
            assert m - 5 * math.sqrt(m) - 1 <= r["count"] <= m + 5 * math.sqrt(m) + 1
        else:
            assert r["count"] == r.stratum_rows
