"""Analytics over current readings: monitor statistics, time series, pairings and sketches.

Per-monitor windows (gaps, runs, interpolation) partition by monitor and sort
by hour. A monitor has at most one current row per hour, so a window group is
bounded by the hours in the covered span, whatever the data volume.
Computations that only need a multiset of values (rolling means, daily
maxima) are written as aggregations so that partial aggregation applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airloom.functions.parsing import parse_date, valid_hhmm
from airloom.functions.time import hour_from_index, hour_index, reading_hour, reading_hour_index, reading_minute
from airloom.operators.joins import bounded_broadcast
from airloom.plans.inputs import CURRENT_READINGS_SQL, PARSED_READINGS_SQL, current_readings, parsed_readings
from airloom.schemas import MONITOR, SITE

# Concentration thresholds per parameter code used by exceedance counts and
# alerts: NO2 100 ppb, SO2 75 ppb, ozone 0.070 ppm, PM2.5 35 ug/m3.
EXCEEDANCE_THRESHOLDS = {40120: 100.0, 40130: 75.0, 40140: 0.070, 40170: 35.0}
OZONE, PARTICLES = 40140, 40170
# (level, index) points of the air quality index: ozone in ppm over eight hours, fine particles in ug/m3 over a day.
INDEX_POINTS = {
    OZONE: ((0, 0), (0.054, 50), (0.070, 100), (0.085, 150), (0.105, 200), (0.200, 300)),
    PARTICLES: ((0, 0), (12, 50), (35.4, 100), (55.4, 150), (150.4, 200), (250.4, 300), (500.4, 500)),
}
WIND_SPEED, WIND_DIRECTION, TEMPERATURE = 60110, 60120, 60130


def _valid(cur: DataFrame) -> DataFrame:
    return cur.where(F.col("sample_measurement").isNotNull())


def _hourly(cur: DataFrame) -> DataFrame:
    """Current rows with a well-formed hour, as (monitor, hidx, hour, value)."""
    h = reading_hour("date_gmt", "time_gmt")
    return cur.where(h.isNotNull()).select(*MONITOR, hour_index(h).alias("hidx"), h.alias("hour"),
                                           "sample_measurement")


def _monitor_hours(cur: DataFrame, *columns: Column | str) -> DataFrame:
    """Rows with a well-formed hour, as (monitor, hidx, ``columns``)."""
    rows = cur.where(F.col("date_gmt").isNotNull() & valid_hhmm("time_gmt"))
    return rows.select(*MONITOR, reading_hour_index().alias("hidx"), *columns)


def _hour_values(cur: DataFrame) -> DataFrame:
    """One valid value per monitor and hour (the earliest minute of the hour wins).

    A monitor's hours come out in order in one partition, so that windows over them and aggregations by monitor
    follow without moving or sorting rows again.
    """
    rows = _monitor_hours(_valid(cur), reading_minute().alias("minute"), F.col("sample_measurement").alias("value"))
    before = F.lag("hidx").over(Window.partitionBy(*MONITOR).orderBy("hidx", "minute"))
    return rows.withColumn("before", before).where("before IS NULL OR before < hidx").select(*MONITOR, "hidx", "value")


# -- monitor statistics ------------------------------------------------------------------------
def annual_means_change(cur: DataFrame) -> DataFrame:
    yearly = _valid(cur).groupBy(*MONITOR, F.year("date_gmt").alias("year")).agg(
        F.count(F.lit(1)).alias("valid_hours"), F.avg("sample_measurement").alias("mean_value"))
    w = Window.partitionBy(*MONITOR).orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("mean_value").over(w))
    return yearly.withColumn("prev_mean", prev).withColumn("change", F.col("mean_value") - F.col("prev_mean"))


def annual_site_means_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change in each monitor's annual mean."""
    return annual_means_change(current_readings(spark, data_dir))


def monthly_means(cur: DataFrame) -> DataFrame:
    return _valid(cur).groupBy(*MONITOR, F.trunc("date_gmt", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("valid_hours"), F.avg("sample_measurement").alias("mean_value"),
        F.max("sample_measurement").alias("max_value"))


def site_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean and maximum of each monitor's current readings."""
    return monthly_means(current_readings(spark, data_dir))


def daily_stats(cur: DataFrame) -> DataFrame:
    """Count, mean, max and the earliest local hour of the max, per monitor and local date."""
    local_date = parse_date(F.col("date_local"))
    v = _valid(cur).where(local_date.isNotNull() & valid_hhmm("time_local"))
    hour = F.substring("time_local", 1, 2).cast("int")
    return v.groupBy(*MONITOR, local_date.alias("date_local")).agg(
        F.count(F.lit(1)).alias("valid_hours"), F.avg("sample_measurement").alias("mean_value"),
        F.max("sample_measurement").alias("max_value"),
        F.min_by(hour, F.struct(F.negative(F.col("sample_measurement")), hour)).alias("max_hour"))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics of each monitor by local date."""
    return daily_stats(current_readings(spark, data_dir))


def diurnal(cur: DataFrame) -> DataFrame:
    v = _valid(cur).where(valid_hhmm("time_local"))
    return v.groupBy("state_code", "parameter_code",
                     F.substring("time_local", 1, 2).cast("int").alias("local_hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("sample_measurement").alias("mean_value"))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average value by local hour of day per state and parameter."""
    return diurnal(current_readings(spark, data_dir))


def threshold_column(thresholds: dict[int, float] = EXCEEDANCE_THRESHOLDS) -> Column:
    """The parameter's threshold as a literal map lookup (null for other parameters)."""
    m = F.create_map(*[x for k, v in thresholds.items() for x in (F.lit(k), F.lit(float(v)))])
    return m[F.col("parameter_code")]


def exceedances(cur: DataFrame, thresholds: dict[int, float] = EXCEEDANCE_THRESHOLDS) -> DataFrame:
    v = _valid(cur).where(F.col("parameter_code").isin(list(thresholds))).withColumn("thr", threshold_column(thresholds))
    return v.groupBy(*SITE, "parameter_code", F.year("date_gmt").alias("year")).agg(
        F.count(F.lit(1)).alias("valid_hours"),
        F.count_if(F.col("sample_measurement") > F.col("thr").cast("float")).alias("hours_over"),
        F.max("sample_measurement").alias("max_value"))


def exceedance_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours above a concentration threshold per site, parameter and year."""
    return exceedances(current_readings(spark, data_dir))


def top_sites(cur: DataFrame, k: int = 10, min_hours: int = 100) -> DataFrame:
    """Top ``k`` qualifying sites by annual mean per parameter and year (a top-k report)."""
    site_year = _valid(cur).groupBy("parameter_code", F.year("date_gmt").alias("year"), *SITE).agg(
        F.count(F.lit(1)).alias("valid_hours"), F.avg("sample_measurement").alias("mean_value")
    ).where(F.col("valid_hours") >= min_hours)
    w = Window.partitionBy("parameter_code", "year").orderBy(
        F.col("mean_value").desc(), "state_code", "county_code", "site_num")
    return site_year.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "parameter_code", "year", "rank", *SITE, "mean_value", "valid_hours")


def top_sites_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten sites by annual mean of each parameter."""
    return top_sites(current_readings(spark, data_dir))


# -- completeness and gaps -------------------------------------------------------------------
def completeness(cur: DataFrame) -> DataFrame:
    """Share of each calendar quarter's hours with a valid reading, per monitor."""
    h = _hourly(cur)
    per_hour = h.groupBy(*MONITOR, "hour").agg(
        F.max(F.col("sample_measurement").isNotNull().cast("int")).alias("valid"))
    q_start = F.make_date(F.year("hour"), (F.quarter("hour") - 1) * 3 + 1, F.lit(1))
    per_q = per_hour.groupBy(*MONITOR, F.year("hour").alias("year"), F.quarter("hour").alias("quarter"),
                             q_start.alias("q_start")).agg(
        F.sum("valid").cast("long").alias("valid_hours"), F.count(F.lit(1)).alias("reported_hours"))
    hours = (F.datediff(F.add_months("q_start", 3), F.col("q_start")) * 24).cast("int")
    return per_q.withColumn("quarter_hours", hours).withColumn(
        "capture_pct", F.lit(100.0) * F.col("valid_hours") / F.col("quarter_hours")).drop("q_start")


def hourly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data capture per monitor and calendar quarter."""
    return completeness(current_readings(spark, data_dir))


def monitor_gaps(cur: DataFrame) -> DataFrame:
    """Runs of missing hours between each monitor's first and last reported hour."""
    hours = _monitor_hours(cur)  # an hour that is repeated opens no gap
    w = Window.partitionBy(*MONITOR).orderBy("hidx")
    prev = F.lag("hidx").over(w)
    gaps = hours.withColumn("prev", prev).where(F.col("hidx") - F.col("prev") > 1)
    return gaps.select(*MONITOR, hour_from_index(F.col("prev") + 1).alias("gap_start"),
                       hour_from_index(F.col("hidx") - 1).alias("gap_end"),
                       (F.col("hidx") - F.col("prev") - 1).alias("gap_hours"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monitor's stretches of missing hours between its first and last report."""
    return monitor_gaps(current_readings(spark, data_dir))


def silent_hours(parsed: DataFrame) -> DataFrame:
    """Runs of hours inside the covered span in which no monitor reported anything.

    The distinct reporting hours are bounded by the span (8,784 per year), so
    the single ordered window over them stays small at any data volume.
    """
    h = reading_hour("date_gmt", "time_gmt")
    hours = parsed.where(h.isNotNull()).select(hour_index(h).alias("hidx")).distinct()
    w = Window.orderBy("hidx")
    gaps = hours.withColumn("prev", F.lag("hidx").over(w)).where(F.col("hidx") - F.col("prev") > 1)
    return gaps.select(hour_from_index(F.col("prev") + 1).alias("gap_start"),
                       hour_from_index(F.col("hidx") - 1).alias("gap_end"),
                       (F.col("hidx") - F.col("prev") - 1).alias("hours"))


def hours_without_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of the covered span in which no monitor reported anything."""
    return silent_hours(parsed_readings(spark, data_dir))


def short_gap_fill(cur: DataFrame, max_gap: int = 3) -> DataFrame:
    """Linear interpolation across holes of at most ``max_gap`` hours between valid hours."""
    v = _hour_values(cur)
    w = Window.partitionBy(*MONITOR).orderBy("hidx")
    nxt = v.withColumn("next_hidx", F.lead("hidx").over(w)).withColumn("next_value", F.lead("value").over(w))
    n = F.col("next_hidx") - F.col("hidx") - 1
    holes = nxt.where((n >= 1) & (n <= max_gap)).withColumn("n", n)
    filled = holes.select(*MONITOR, "hidx", "value", "next_value", "n",
                          F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("k"))
    val = F.col("value").cast("double") + (F.col("next_value").cast("double") - F.col("value").cast("double")) \
        * F.col("k") / (F.col("n") + 1)
    return filled.select(*MONITOR, hour_from_index(F.col("hidx") + F.col("k")).alias("hour"), val.alias("value"))


def interpolate_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each monitor's holes of up to three hours by straight-line interpolation."""
    return short_gap_fill(current_readings(spark, data_dir))


def rolling_mean(cur: DataFrame, parameter: int = OZONE, hours: int = 8, min_valid: int = 6) -> DataFrame:
    """Running ``hours``-hour mean per monitor where at least ``min_valid`` hours are valid.

    Each valid hour contributes to the windows ending in it and the following
    ``hours - 1`` hours: an explode plus an aggregation, so window ends
    without a reading of their own are produced too. Only the readings are
    shuffled, once; the exploded rows are added up where they are made.
    """
    v = _hour_values(cur.where(F.col("parameter_code") == F.lit(parameter)))
    spread = v.select(*MONITOR, "value", F.explode(F.sequence(F.col("hidx"), F.col("hidx") + (hours - 1))).alias("end"))
    agg = spread.groupBy(*MONITOR, "end").agg(F.count(F.lit(1)).cast("int").alias("valid_hours"),
                                              F.avg("value").alias("mean_8h"))
    return agg.where(F.col("valid_hours") >= min_valid).select(
        *MONITOR, hour_from_index(F.col("end")).alias("window_end"), "valid_hours", "mean_8h")


def rolling_8h_average(spark: SparkSession, data_dir: str, parameter: int = OZONE) -> DataFrame:
    """Eight-hour running mean of each ozone monitor where at least six hours are valid."""
    return rolling_mean(current_readings(spark, data_dir), parameter)


def daily_max(rolling: DataFrame) -> DataFrame:
    """Daily maximum of the running means, by the date each window starts (seven hours before its end)."""
    start = F.col("window_end") - F.expr("INTERVAL 7 HOURS")
    r = rolling.withColumn("start", start)
    return r.groupBy(*MONITOR, F.to_date("start").alias("date")).agg(
        F.count(F.lit(1)).cast("int").alias("windows"), F.max("mean_8h").alias("max_8h"),
        F.min_by("start", F.struct(F.negative(F.col("mean_8h")), F.col("start"))).alias("max_start"))


def daily_max_8h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maximum eight-hour ozone average per monitor."""
    return daily_max(rolling_8h_average(spark, data_dir))


def fourth_highest(daily: DataFrame) -> DataFrame:
    """Fourth-highest daily maximum per monitor and year (at most 366 values per group)."""
    g = daily.groupBy(*MONITOR, F.year("date").alias("year")).agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.sort_array(F.collect_list("max_8h"), asc=False).alias("v"))
    return g.select(*MONITOR, "year", "days",
                    F.when(F.col("days") >= 4, F.col("v")[3]).alias("fourth_highest"))


def ozone_fourth_highest_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ozone monitor's fourth-highest daily maximum eight-hour average per year."""
    return fourth_highest(daily_max_8h(spark, data_dir))


def index_value(level: Column, points: tuple[tuple[float, float], ...]) -> Column:
    """The index of a level by straight lines between (level, index) points; outside them it is that of the nearest point."""
    value = F.lit(float(points[-1][1]))
    for (low, below), (high, above) in reversed(list(zip(points, points[1:]))):
        value = F.when(level <= high, below + (level - low) * (above - below) / (high - low)).otherwise(value)
    return F.when(level < points[0][0], float(points[0][1])).otherwise(value)


def air_quality_index(ozone_days: DataFrame, cur: DataFrame, points: dict[int, tuple[tuple[float, float], ...]] = INDEX_POINTS,
                      min_readings: int = 18) -> DataFrame:
    """Per county and day, the largest index of its monitors and the parameter that sets it.

    Ozone counts by its daily maximum eight-hour mean, particles by the mean of a day with enough readings.
    """
    particles = cur.where((F.col("parameter_code") == PARTICLES) & (F.col("sample_measurement") != -999)).groupBy(
        *MONITOR, F.col("date_gmt").alias("date")).agg(F.avg("sample_measurement").alias("level"), F.count(F.lit(1)).alias("n"))
    levels = ozone_days.select(*MONITOR, "date", F.col("max_8h").alias("level")).unionByName(particles.where(F.col("n") >= min_readings).drop("n"))
    index = F.coalesce(*[F.when(F.col("parameter_code") == code, index_value(F.col("level"), p)) for code, p in points.items()])
    return levels.withColumn("index", index).groupBy("state_code", "county_code", "date").agg(
        F.max("index").alias("air_index"), F.max_by("parameter_code", F.struct("index", F.negative("parameter_code"))).alias("main_parameter"),
        F.count(F.lit(1)).alias("monitors"))


def daily_air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily air quality index per county from ozone and fine particles."""
    return air_quality_index(daily_max_8h(spark, data_dir), current_readings(spark, data_dir))


def stuck_runs(cur: DataFrame, min_hours: int = 6) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive hours repeating one non-null value."""
    v = _hour_values(cur)
    w = Window.partitionBy(*MONITOR).orderBy("hidx")
    new_run = (F.lag("hidx").over(w).isNull() | (F.lag("hidx").over(w) != F.col("hidx") - 1)
               | (F.lag("value").over(w) != F.col("value")))
    runs = v.withColumn("new", new_run.cast("int")).withColumn(
        "run", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    g = runs.groupBy(*MONITOR, "run").agg(F.min("hidx").alias("a"), F.max("hidx").alias("b"),
                                           F.count(F.lit(1)).alias("run_hours"), F.first("value").alias("value"))
    return g.where(F.col("run_hours") >= min_hours).select(
        *MONITOR, hour_from_index("a").alias("run_start"), hour_from_index("b").alias("run_end"), "run_hours", "value")


def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of six or more consecutive hours in which a monitor repeats one value."""
    return stuck_runs(current_readings(spark, data_dir))


def spikes(cur: DataFrame, factor: float = 10.0) -> DataFrame:
    """Readings whose distance above the monitor-month median exceeds ``factor`` median absolute deviations.

    Medians are the lower middle value. A monitor-month's few hundred hourly
    values meet in one row, so the readings are shuffled once.
    """
    h = reading_hour("date_gmt", "time_gmt")
    v = _valid(cur).where(h.isNotNull()).select(*MONITOR, F.trunc("date_gmt", "month").alias("month"), h.alias("hour"),
                                                 F.col("sample_measurement").alias("value"))
    months = v.groupBy(*MONITOR, "month").agg(F.collect_list(F.struct("value", "hour")).alias("hours"))
    # exploded, so that a month's medians are worked out once and not for each of its readings
    middle = lambda values: F.explode(F.array(F.element_at(F.array_sort(values), F.ceil(F.size("hours") / 2).cast("int"))))
    months = months.select("*", middle(F.col("hours.value")).alias("month_median"))
    above = lambda value: value.cast("double") - F.col("month_median").cast("double")
    months = months.select("*", middle(F.transform("hours.value", lambda x: F.abs(above(x)))).alias("month_mad")).where("month_mad > 0")
    high = F.filter("hours", lambda x: above(x["value"]) / F.col("month_mad") > factor)
    return months.select(*MONITOR, "month_median", "month_mad", F.inline(high)).select(
        *MONITOR, "hour", "value", "month_median", "month_mad", (above(F.col("value")) / F.col("month_mad")).alias("score"))


def spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings far above their monitor's usual level for the month."""
    return spikes(current_readings(spark, data_dir))


def correlation(x: str, y: str) -> Column:
    """Pearson correlation; null when either series is constant."""
    x, y = F.col(x).cast("double"), F.col(y).cast("double")
    both = x.isNotNull() & y.isNotNull()
    spread = F.stddev_pop(F.when(both, x)) * F.stddev_pop(F.when(both, y))
    return F.try_divide(F.covar_pop(x, y), spread)


# -- pairings ----------------------------------------------------------------------------------
def poc_agreement(cur: DataFrame) -> DataFrame:
    """Hour-by-hour comparison of collocated instruments (same site, parameter and time, different POC).

    The self-join matches rows of one site, parameter and GMT time; current
    readings hold one row per instrument there, so each match group has as
    many rows as the site has instruments for the parameter.
    """
    v = _valid(cur).select(*SITE, "parameter_code", "date_gmt", "time_gmt", "poc", "sample_measurement")
    a = v.select(*SITE, "parameter_code", "date_gmt", "time_gmt", F.col("poc").alias("poc_a"),
                 F.col("sample_measurement").cast("double").alias("va"))
    b = v.select(*SITE, "parameter_code", "date_gmt", "time_gmt", F.col("poc").alias("poc_b"),
                 F.col("sample_measurement").cast("double").alias("vb"))
    pairs = a.join(b, SITE + ["parameter_code", "date_gmt", "time_gmt"]).where(F.col("poc_a") < F.col("poc_b"))
    g = pairs.groupBy(*SITE, "parameter_code", "poc_a", "poc_b").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(F.col("vb") - F.col("va")).alias("mean_diff"),
        F.avg(F.abs(F.col("vb") - F.col("va"))).alias("mean_abs_diff"), correlation("va", "vb").alias("correlation"))
    return g.withColumn("correlation", F.when(F.col("pairs") >= 3, F.col("correlation")))


def collocated_poc_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare collocated instruments measuring one parameter at one site, hour by hour."""
    return poc_agreement(current_readings(spark, data_dir))


def gas_with_weather(cur: DataFrame) -> DataFrame:
    """Each valid gas reading with the site's wind speed, direction and temperature at the same GMT time.

    Weather is first reduced to one row per site and time (smallest POC per
    parameter), then joined to the gas rows by site, date and time.
    """
    met = cur.where((F.col("feed") == "met") & F.col("parameter_code").isin(WIND_SPEED, WIND_DIRECTION, TEMPERATURE))

    def pick(code):
        return F.min(F.when(F.col("parameter_code") == code, F.struct("poc", "sample_measurement")))

    wx = met.groupBy(*SITE, "date_gmt", "time_gmt").agg(
        pick(WIND_SPEED).alias("ws"), pick(WIND_DIRECTION).alias("wd"), pick(TEMPERATURE).alias("t"))
    gas = _valid(cur.where(F.col("feed") == "gases")).select(
        *SITE, "parameter_code", "poc", "date_gmt", "time_gmt", F.col("sample_measurement").alias("value"))
    joined = gas.join(wx, SITE + ["date_gmt", "time_gmt"], "left")
    return joined.select(*SITE, "parameter_code", "poc", "date_gmt", "time_gmt", "value",
                         F.col("ws.sample_measurement").alias("wind_speed"),
                         F.col("wd.sample_measurement").alias("wind_direction"),
                         F.col("t.sample_measurement").alias("temperature"))


def gas_met_hourly_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each gas reading with the same site's wind and temperature at the same GMT hour."""
    return gas_with_weather(current_readings(spark, data_dir))


def wind_rose(joined: DataFrame) -> DataFrame:
    j = joined.where(F.col("wind_direction").isNotNull())
    sector = F.floor(F.pmod(F.col("wind_direction").cast("double") + 22.5, F.lit(360.0)) / 45).cast("int")
    return j.groupBy(*SITE, "parameter_code", sector.alias("sector")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean_value"),
        F.avg("wind_speed").alias("mean_wind_speed"))


def pollution_wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gas level per site by wind direction sector."""
    return wind_rose(gas_met_hourly_join(spark, data_dir))


def wind_correlation(joined: DataFrame, min_pairs: int = 24) -> DataFrame:
    j = joined.where(F.col("wind_speed").isNotNull())
    g = j.groupBy(*SITE, "parameter_code").agg(
        F.count(F.lit(1)).alias("pairs"), correlation("value", "wind_speed").alias("correlation"))
    return g.where(F.col("pairs") >= min_pairs).select(*SITE, "parameter_code", "pairs", "correlation")


def parameter_correlation_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation between each gas and wind speed at the same site and hour."""
    return wind_correlation(gas_met_hourly_join(spark, data_dir))


# -- sketches and samples -----------------------------------------------------------------------
def distinct_monitors(cur: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact readings and HyperLogLog++ estimate of distinct monitors per state and year."""
    return cur.groupBy("state_code", F.year("date_gmt").alias("year")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct(F.struct(*MONITOR), rsd).cast("long").alias("monitors"))


def approx_distinct_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct active monitors per state and year."""
    return distinct_monitors(current_readings(spark, data_dir))


def daily_median_approx(cur: DataFrame, accuracy: int = 10000) -> DataFrame:
    v = _valid(cur)
    return v.groupBy("state_code", "parameter_code", "date_gmt").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx(F.col("sample_measurement").cast("double"), 0.5, accuracy).alias("median_value"))


def approx_daily_median_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median of each parameter per state."""
    return daily_median_approx(current_readings(spark, data_dir))


def uniform_hash(cols: list[str], seed: int) -> Column:
    """A reproducible value in [0, 1) per row, from a 64-bit hash of ``cols`` and ``seed``.

    Unlike ``rand()``, it does not depend on how rows are partitioned, so the
    same seed selects the same rows on any cluster.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


def heavy_sites(parsed: DataFrame, share: float = 0.015, tracked: int = 10_000) -> DataFrame:
    """Sites holding more than ``share`` of all rows, from one frequent-items sketch over every row.

    The sketch keeps ``tracked`` counters at most, however many sites there are; an
    estimate is off by a few rows in ``tracked`` at most, far less than the share.
    """
    site = F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in SITE])
    sketch = parsed.select(site.alias("site")).agg(F.expr(f"approx_top_k(site, {int(1 / share) + 1}, {tracked})").alias("top"), F.count("*").alias("n"))
    top = sketch.select(F.explode("top").alias("t"), "n").where(F.col("t.count") >= F.col("n") * share)
    codes = F.split("t.item", "/")
    return top.select(*[codes[k].try_cast("int").alias(c) for k, c in enumerate(SITE)], F.col("t.count").alias("est_readings"))


def approx_top_sites_by_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites holding the most readings, without an exact count per site."""
    return heavy_sites(parsed_readings(spark, data_dir))


def stratified_sample(cur: DataFrame, fraction: float = 0.01, keep_whole_below: int = 100, seed: int = 42) -> DataFrame:
    """Reproducible sample: small strata whole, others by an independent per-row draw.

    Stratum sizes come from a partial aggregation joined back by broadcast
    when the number of strata is within bounds.
    """
    strata = cur.groupBy("state_code", "parameter_code").agg(F.count(F.lit(1)).alias("stratum_rows"))
    joined = cur.join(bounded_broadcast(strata), ["state_code", "parameter_code"])
    u = uniform_hash(["feed", *MONITOR, "date_gmt", "time_gmt"], seed)
    kept = joined.where((F.col("stratum_rows") < keep_whole_below) | (u < F.lit(fraction)))
    return kept.select(*MONITOR, "date_gmt", "time_gmt", "sample_measurement", "stratum_rows")


def sample_readings_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible one-percent sample of current readings, stratified by state and parameter."""
    return stratified_sample(current_readings(spark, data_dir))


# -- reference SQL (DuckDB) --------------------------------------------------------------------
_MONITOR_SQL = "state_code, county_code, site_num, parameter_code, poc"

ANNUAL_SITE_MEANS_CHANGE_SQL = CURRENT_READINGS_SQL + f""",
yearly AS (
    SELECT {_MONITOR_SQL}, CAST(year(date_gmt) AS INTEGER) AS year, count(*) AS valid_hours,
           avg(sample_measurement) AS mean_value
    FROM current_readings WHERE sample_measurement IS NOT NULL GROUP BY ALL
)
SELECT a.*, b.mean_value AS prev_mean, a.mean_value - b.mean_value AS change
FROM yearly a LEFT JOIN yearly b
  ON a.state_code = b.state_code AND a.county_code = b.county_code AND a.site_num = b.site_num
 AND a.parameter_code = b.parameter_code AND a.poc IS NOT DISTINCT FROM b.poc AND b.year = a.year - 1
"""

SITE_MONTHLY_MEANS_SQL = CURRENT_READINGS_SQL + f"""
SELECT {_MONITOR_SQL}, CAST(date_trunc('month', date_gmt) AS DATE) AS month_start, count(*) AS valid_hours,
       avg(sample_measurement) AS mean_value, max(sample_measurement) AS max_value
FROM current_readings WHERE sample_measurement IS NOT NULL GROUP BY ALL
"""

DAILY_SUMMARY_SQL = CURRENT_READINGS_SQL + f""",
v AS (
    SELECT {_MONITOR_SQL},
           CASE WHEN length(date_local) = 10 AND substr(date_local, 5, 1) = '-' AND substr(date_local, 8, 1) = '-'
                THEN TRY_CAST(date_local AS DATE) END AS d,
           CAST(substr(time_local, 1, 2) AS INTEGER) AS h, sample_measurement AS x
    FROM current_readings
    WHERE sample_measurement IS NOT NULL AND regexp_full_match(time_local, '([01][0-9]|2[0-3]):[0-5][0-9]')
)
SELECT {_MONITOR_SQL}, d AS date_local, count(*) AS valid_hours, avg(x) AS mean_value, max(x) AS max_value,
       CAST(arg_min(h, (-x, h)) AS INTEGER) AS max_hour
FROM v WHERE d IS NOT NULL GROUP BY ALL
"""

DIURNAL_PROFILE_SQL = CURRENT_READINGS_SQL + """
SELECT state_code, parameter_code, CAST(substr(time_local, 1, 2) AS INTEGER) AS local_hour, count(*) AS readings,
       avg(sample_measurement) AS mean_value
FROM current_readings
WHERE sample_measurement IS NOT NULL AND regexp_full_match(time_local, '([01][0-9]|2[0-3]):[0-5][0-9]')
GROUP BY ALL
"""

EXCEEDANCE_HOURS_SQL = CURRENT_READINGS_SQL + """,
thresholds(parameter_code, thr) AS (VALUES (40120, 100.0), (40130, 75.0), (40140, 0.070), (40170, 35.0))
SELECT state_code, county_code, site_num, c.parameter_code, CAST(year(date_gmt) AS INTEGER) AS year,
       count(*) AS valid_hours, count(*) FILTER (WHERE sample_measurement > thr) AS hours_over,
       max(sample_measurement) AS max_value
FROM current_readings c JOIN thresholds t ON c.parameter_code = t.parameter_code
WHERE sample_measurement IS NOT NULL GROUP BY ALL
"""

TOP_SITES_BY_MEAN_SQL = CURRENT_READINGS_SQL + """,
site_year AS (
    SELECT parameter_code, CAST(year(date_gmt) AS INTEGER) AS year, state_code, county_code, site_num,
           count(*) AS valid_hours, avg(sample_measurement) AS mean_value
    FROM current_readings WHERE sample_measurement IS NOT NULL GROUP BY ALL HAVING count(*) >= 100
)
SELECT * FROM (
    SELECT parameter_code, year,
           CAST(row_number() OVER (PARTITION BY parameter_code, year
                                   ORDER BY mean_value DESC, state_code, county_code, site_num) AS INTEGER) AS rank,
           state_code, county_code, site_num, mean_value, valid_hours
    FROM site_year
) WHERE rank <= 10
"""

HOURLY_COMPLETENESS_SQL = CURRENT_READINGS_SQL + f""",
per_hour AS (
    SELECT {_MONITOR_SQL}, hour, max(CAST(sample_measurement IS NOT NULL AS INTEGER)) AS ok
    FROM current_readings WHERE hour IS NOT NULL GROUP BY ALL
),
per_q AS (
    SELECT {_MONITOR_SQL}, CAST(year(hour) AS INTEGER) AS year, CAST(quarter(hour) AS INTEGER) AS quarter,
           sum(ok) AS valid_hours, count(*) AS reported_hours
    FROM per_hour GROUP BY ALL
)
SELECT *, CAST(24 * date_diff('day', make_date(year, (quarter - 1) * 3 + 1, 1),
                               make_date(year, (quarter - 1) * 3 + 1, 1) + INTERVAL 3 MONTH) AS INTEGER)
          AS quarter_hours,
       100.0 * valid_hours / (24 * date_diff('day', make_date(year, (quarter - 1) * 3 + 1, 1),
                                             make_date(year, (quarter - 1) * 3 + 1, 1) + INTERVAL 3 MONTH))
          AS capture_pct
FROM per_q
"""

REPORTING_GAPS_SQL = CURRENT_READINGS_SQL + f""",
hours AS (SELECT DISTINCT {_MONITOR_SQL}, hour FROM current_readings WHERE hour IS NOT NULL),
steps AS (
    SELECT *, lag(hour) OVER (PARTITION BY {_MONITOR_SQL} ORDER BY hour) AS prev FROM hours
)
SELECT {_MONITOR_SQL}, prev + INTERVAL 1 HOUR AS gap_start, hour - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', prev, hour) - 1 AS BIGINT) AS gap_hours
FROM steps WHERE date_diff('hour', prev, hour) > 1
"""

GAS_MET_HOURLY_JOIN_SQL = CURRENT_READINGS_SQL + """,
met AS (
    SELECT state_code, county_code, site_num, date_gmt, time_gmt,
           arg_min_null(sample_measurement, poc) FILTER (WHERE parameter_code = 60110) AS wind_speed,
           arg_min_null(sample_measurement, poc) FILTER (WHERE parameter_code = 60120) AS wind_direction,
           arg_min_null(sample_measurement, poc) FILTER (WHERE parameter_code = 60130) AS temperature
    FROM current_readings WHERE feed = 'met' AND parameter_code IN (60110, 60120, 60130)
    GROUP BY ALL
)
SELECT g.state_code, g.county_code, g.site_num, g.parameter_code, g.poc, g.date_gmt, g.time_gmt,
       g.sample_measurement AS value, m.wind_speed, m.wind_direction, m.temperature
FROM current_readings g
LEFT JOIN met m ON g.state_code = m.state_code AND g.county_code = m.county_code AND g.site_num = m.site_num
               AND g.date_gmt = m.date_gmt AND g.time_gmt = m.time_gmt
WHERE g.feed = 'gases' AND g.sample_measurement IS NOT NULL
"""

POLLUTION_WIND_ROSE_SQL = GAS_MET_HOURLY_JOIN_SQL.replace(
    "SELECT g.state_code, g.county_code", "), joined AS (SELECT g.state_code, g.county_code", 1
).replace("    GROUP BY ALL\n)\n), joined", "    GROUP BY ALL\n), joined") + """)
SELECT state_code, county_code, site_num, parameter_code,
       CAST(floor(((CAST(wind_direction AS DOUBLE) + 22.5) % 360 + 360) % 360 / 45) AS INTEGER) AS sector,
       count(*) AS readings, avg(value) AS mean_value, avg(wind_speed) AS mean_wind_speed
FROM joined WHERE wind_direction IS NOT NULL GROUP BY ALL
"""

# One valid value per monitor and hour (the earliest time text of the hour), as the jobs above use.
_HOUR_VALUES_SQL = CURRENT_READINGS_SQL + f""",
hv AS (
    SELECT {_MONITOR_SQL}, hour, arg_min(sample_measurement, time_gmt) AS v
    FROM current_readings WHERE hour IS NOT NULL AND sample_measurement IS NOT NULL GROUP BY ALL
)"""

ROLLING_8H_AVERAGE_SQL = _HOUR_VALUES_SQL + f""",
oz AS (SELECT * FROM hv WHERE parameter_code = 40140),
ends AS (SELECT DISTINCT {_MONITOR_SQL}, hour + to_hours(k) AS window_end FROM oz, range(0, 8) t(k)),
win AS (
    SELECT e.state_code, e.county_code, e.site_num, e.parameter_code, e.poc, e.window_end,
           CAST(count(*) AS INTEGER) AS valid_hours, avg(CAST(o.v AS DOUBLE)) AS mean_8h
    FROM ends e JOIN oz o
      ON e.state_code = o.state_code AND e.county_code = o.county_code AND e.site_num = o.site_num
     AND e.parameter_code = o.parameter_code AND e.poc = o.poc
     AND o.hour BETWEEN e.window_end - INTERVAL 7 HOUR AND e.window_end
    GROUP BY ALL
)"""

DAILY_MAX_8H_SQL = ROLLING_8H_AVERAGE_SQL + f""",
rolling AS (SELECT *, window_end - INTERVAL 7 HOUR AS start FROM win WHERE valid_hours >= 6),
daily AS (
    SELECT {_MONITOR_SQL}, CAST(start AS DATE) AS date, CAST(count(*) AS INTEGER) AS windows, max(mean_8h) AS max_8h,
           arg_min(start, (-mean_8h, start)) AS max_start
    FROM rolling GROUP BY ALL
)"""

OZONE_FOURTH_HIGHEST_SQL = DAILY_MAX_8H_SQL + f"""
SELECT {_MONITOR_SQL}, CAST(year(date) AS INTEGER) AS year, CAST(count(*) AS INTEGER) AS days,
       CASE WHEN count(*) >= 4 THEN list_sort(list(max_8h), 'DESC')[4] END AS fourth_highest
FROM daily GROUP BY ALL
"""

DAILY_MAX_8H_SQL = DAILY_MAX_8H_SQL + """
SELECT * FROM daily
"""

ROLLING_8H_AVERAGE_SQL = ROLLING_8H_AVERAGE_SQL + """
SELECT * FROM win WHERE valid_hours >= 6
"""

DAILY_AIR_QUALITY_INDEX_SQL = f"""
WITH ozone AS ({DAILY_MAX_8H_SQL}),
particles AS (
    {CURRENT_READINGS_SQL}
    SELECT {_MONITOR_SQL}, date_gmt AS date, avg(sample_measurement) AS level FROM current_readings
    WHERE parameter_code = 40170 AND sample_measurement <> -999 GROUP BY ALL HAVING count(*) >= 18
),
levels AS (
    SELECT {_MONITOR_SQL}, date, greatest(max_8h, 0) AS level FROM ozone
    UNION ALL SELECT {_MONITOR_SQL}, date, greatest(level, 0) FROM particles
),
lines(code, low, below, high, above) AS (VALUES
    (40140, 0, 0, 0.054, 50), (40140, 0.054, 50, 0.070, 100), (40140, 0.070, 100, 0.085, 150), (40140, 0.085, 150, 0.105, 200),
    (40140, 0.105, 200, 0.200, 300), (40140, 0.200, 300, 1e9, 300),
    (40170, 0, 0, 12, 50), (40170, 12, 50, 35.4, 100), (40170, 35.4, 100, 55.4, 150), (40170, 55.4, 150, 150.4, 200),
    (40170, 150.4, 200, 250.4, 300), (40170, 250.4, 300, 500.4, 500), (40170, 500.4, 500, 1e9, 500)),
indexed AS (
    SELECT v.*, l.below + (v.level - l.low) * (l.above - l.below) / (l.high - l.low) AS index
    FROM levels v JOIN lines l ON v.parameter_code = l.code AND v.level >= l.low AND v.level < l.high
)
SELECT state_code, county_code, date, max(index) AS air_index, arg_max(parameter_code, (index, -parameter_code)) AS main_parameter,
       count(*) AS monitors
FROM indexed GROUP BY ALL
"""

STUCK_VALUE_RUNS_SQL = _HOUR_VALUES_SQL + f""",
marked AS (
    SELECT *, CASE WHEN lag(hour) OVER w = hour - INTERVAL 1 HOUR AND lag(v) OVER w = v THEN 0 ELSE 1 END AS new_run
    FROM hv WINDOW w AS (PARTITION BY {_MONITOR_SQL} ORDER BY hour)
),
runs AS (
    SELECT *, sum(new_run) OVER (PARTITION BY {_MONITOR_SQL} ORDER BY hour ROWS UNBOUNDED PRECEDING) AS run
    FROM marked
)
SELECT {_MONITOR_SQL}, min(hour) AS run_start, max(hour) AS run_end, count(*) AS run_hours, any_value(v) AS value
FROM runs GROUP BY {_MONITOR_SQL}, run HAVING count(*) >= 6
"""

INTERPOLATE_SHORT_GAPS_SQL = _HOUR_VALUES_SQL + f""",
nxt AS (
    SELECT *, lead(hour) OVER w AS next_hour, lead(v) OVER w AS next_v
    FROM hv WINDOW w AS (PARTITION BY {_MONITOR_SQL} ORDER BY hour)
),
holes AS (SELECT *, date_diff('hour', hour, next_hour) - 1 AS n FROM nxt WHERE next_hour IS NOT NULL)
SELECT {_MONITOR_SQL}, hour + to_hours(k) AS hour,
       CAST(v AS DOUBLE) + (CAST(next_v AS DOUBLE) - CAST(v AS DOUBLE)) * k / (n + 1) AS value
FROM holes, range(1, 4) t(k)
WHERE n BETWEEN 1 AND 3 AND k <= n
"""

SPIKE_DETECTION_SQL = CURRENT_READINGS_SQL + f""",
v AS (
    SELECT {_MONITOR_SQL}, hour, CAST(date_trunc('month', date_gmt) AS DATE) AS month, sample_measurement AS value
    FROM current_readings WHERE hour IS NOT NULL AND sample_measurement IS NOT NULL
),
med AS (SELECT {_MONITOR_SQL}, month, quantile_disc(value, 0.5) AS m FROM v GROUP BY ALL),
dev AS (
    SELECT v.*, med.m, abs(CAST(v.value AS DOUBLE) - CAST(med.m AS DOUBLE)) AS dev
    FROM v JOIN med USING (state_code, county_code, site_num, parameter_code, poc, month)
),
mad AS (SELECT {_MONITOR_SQL}, month, quantile_disc(dev, 0.5) AS d FROM dev GROUP BY ALL)
SELECT {_MONITOR_SQL}, hour, value, m AS month_median, d AS month_mad,
       (CAST(value AS DOUBLE) - CAST(m AS DOUBLE)) / d AS score
FROM dev JOIN mad USING (state_code, county_code, site_num, parameter_code, poc, month)
WHERE d > 0 AND (CAST(value AS DOUBLE) - CAST(m AS DOUBLE)) / d > 10
"""

HOURS_WITHOUT_READINGS_SQL = PARSED_READINGS_SQL + """,
hours AS (
    SELECT DISTINCT make_timestamp(year(date_gmt), month(date_gmt), day(date_gmt),
                                   CAST(substr(time_gmt, 1, 2) AS INTEGER), 0, 0) AS h
    FROM readings WHERE date_gmt IS NOT NULL AND regexp_full_match(time_gmt, '([01][0-9]|2[0-3]):[0-5][0-9]')
),
steps AS (SELECT h, lag(h) OVER (ORDER BY h) AS prev FROM hours)
SELECT prev + INTERVAL 1 HOUR AS gap_start, h - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', prev, h) - 1 AS BIGINT) AS hours
FROM steps WHERE date_diff('hour', prev, h) > 1
"""

COLLOCATED_POC_AGREEMENT_SQL = CURRENT_READINGS_SQL + """,
v AS (SELECT * FROM current_readings WHERE sample_measurement IS NOT NULL),
pairs AS (
    SELECT a.state_code, a.county_code, a.site_num, a.parameter_code, a.poc AS poc_a, b.poc AS poc_b,
           CAST(a.sample_measurement AS DOUBLE) AS va, CAST(b.sample_measurement AS DOUBLE) AS vb
    FROM v a JOIN v b
      ON a.state_code = b.state_code AND a.county_code = b.county_code AND a.site_num = b.site_num
     AND a.parameter_code = b.parameter_code AND a.date_gmt = b.date_gmt AND a.time_gmt = b.time_gmt
     AND a.poc < b.poc
)
SELECT state_code, county_code, site_num, parameter_code, poc_a, poc_b, count(*) AS pairs,
       avg(vb - va) AS mean_diff, avg(abs(vb - va)) AS mean_abs_diff,
       CASE WHEN count(*) >= 3 AND var_pop(va) > 0 AND var_pop(vb) > 0 THEN corr(va, vb) END AS correlation
FROM pairs GROUP BY ALL
"""

PARAMETER_CORRELATION_BY_SITE_SQL = GAS_MET_HOURLY_JOIN_SQL.replace(
    "SELECT g.state_code, g.county_code", "), joined AS (SELECT g.state_code, g.county_code", 1
).replace("    GROUP BY ALL\n)\n), joined", "    GROUP BY ALL\n), joined") + """)
SELECT state_code, county_code, site_num, parameter_code, count(*) AS pairs,
       CASE WHEN var_pop(CAST(value AS DOUBLE)) > 0 AND var_pop(CAST(wind_speed AS DOUBLE)) > 0
            THEN corr(CAST(value AS DOUBLE), CAST(wind_speed AS DOUBLE)) END AS correlation
FROM joined WHERE wind_speed IS NOT NULL GROUP BY ALL HAVING count(*) >= 24
"""
