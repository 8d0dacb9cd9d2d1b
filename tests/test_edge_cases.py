"""Edge cases of cleaning, keys and loads, on small rows built here (all values are made up for the test)."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import functions as F

from airloom.functions.time import hour_index, reading_hour, reading_hour_index
from airloom.operators.conform import conform_year
from airloom.operators.star import DIMENSION_SPECS, build_facts
from airloom.plans.warehouse_jobs import load_year, rebuild_warehouse
from airloom.schemas import RAW_COLUMNS, RAW_SCHEMA
from airloom.sources.feeds import read_readings_csv
from airloom.sources.silver import parse_readings, read_silver, write_silver
from airloom.sources.warehouse import Warehouse

BASE = dict(
    state_code="01", county_code="073", site_num="0023", parameter_code="101", poc="1", latitude="33.5",
    longitude="-86.75", datum="WGS84", parameter_name="CO", date_local="2020-01-01", time_local="00:00",
    date_gmt="2020-01-01", time_gmt="06:00", sample_measurement="0.5", units_of_measure="ppm", mdl="0.1",
    uncertainty=None, qualifier=None, method_type="T1", method_code="054", method_name="Method A",
    state_name="Alpha", county_name="North", date_of_last_change="2021-06-01", source_file="2020/gases/part.csv",
)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reading(**changes):
    row = dict(BASE, **changes)
    return tuple(row[c] for c in RAW_COLUMNS)


def silver_of(spark, gases, met=()):
    root = tempfile.mkdtemp(prefix="silver-")
    for feed, rows in (("gases", gases), ("met", met)):
        write_silver(parse_readings(spark.createDataFrame(list(rows), RAW_SCHEMA), feed), root, feed)
    return root


def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-")).create_star_tables()


def test_coordinates_that_round_alike_vote_together(spark):
    rows = [reading(latitude=x, time_gmt=f"0{i}:00") for i, x in enumerate(["33.1211", "33.1212", "33.1213", "33.5", "33.5"])]
    wh = warehouse(spark)
    load_year(spark, silver_of(spark, rows), wh, 2020, digits=3)
    assert [round(r.latitude, 3) for r in wh.table("dim_location").collect()] == [33.121]


def test_hour_numbers_match_timestamps(spark):
    times = ["00:00", "07:30", "23:59", "24:00", "7:30", "", None]
    days = spark.createDataFrame([(d, t) for d in ("1969-12-31", "2020-02-29", None) for t in times], "d string, time_gmt string")
    days = days.withColumn("date_gmt", F.col("d").cast("date"))
    found = days.select(reading_hour_index().alias("a"), hour_index(reading_hour()).alias("b")).collect()
    assert [r.a for r in found] == [r.b for r in found] and len({r.a for r in found}) == 7


def test_shared_method_code_does_not_multiply_facts(spark):
    rows = [reading(method_name="Method A", time_gmt="06:00"), reading(method_name="Method A2", time_gmt="07:00")]
    silver = silver_of(spark, rows)
    wh = warehouse(spark)
    load_year(spark, silver, wh, 2020)
    assert wh.fact().count() == 2
    conformed = conform_year(read_silver(spark, silver), 2020)
    code_only = build_facts(conformed, wh.dimensions(), 2020, join_keys={"dim_method": ("method_code",)})
    assert code_only.count() == 4


def test_null_uncertainty_is_one_member_across_loads(spark):
    rows = [reading(date_gmt="2020-05-01"), reading(date_gmt="2021-05-01", source_file="2021/gases/part.csv")]
    silver = silver_of(spark, rows)
    wh = warehouse(spark)
    load_year(spark, silver, wh, 2020)
    load_year(spark, silver, wh, 2021)
    members = wh.table("dim_uncertainty").collect()
    assert len(members) == 1 and members[0].uncert_surr_key == sha("NULL")
    assert {r.uncert_surr_key for r in wh.fact().collect()} == {sha("NULL")}
    plain = warehouse(spark)
    batch = spark.createDataFrame([(sha("NULL"), None)], "uncert_surr_key string, uncertainty string")
    plain.insert_missing("dim_uncertainty", batch, ["uncertainty"], null_safe=False)
    plain.insert_missing("dim_uncertainty", batch, ["uncertainty"], null_safe=False)
    assert plain.table("dim_uncertainty").count() == 2


def test_two_county_spellings_give_one_site(spark):
    rows = [reading(site_num="7", county_name="North", time_gmt="06:00"),
            reading(site_num="7", county_name="NORTH", time_gmt="07:00")]
    wh = warehouse(spark)
    load_year(spark, silver_of(spark, rows), wh, 2020)
    loc = wh.table("dim_location").collect()
    assert len(loc) == 1 and loc[0].county_name == "NORTH"
    assert wh.fact().count() == 2


def test_bad_csv_fields_become_null(spark):
    root = tempfile.mkdtemp(prefix="bronze-")
    os.makedirs(f"{root}/2020/gases")
    header = ",".join(["State Code", "County Code", "Site Num", "Parameter Code", "POC", "Latitude", "Longitude",
                       "Datum", "Parameter Name", "Date Local", "Time Local", "Date GMT", "Time GMT",
                       "Sample Measurement", "Units of Measure", "MDL", "Uncertainty", "Qualifier", "Method Type",
                       "Method Code", "Method Name", "State Name", "County Name", "Date of Last Change"])
    good = "01,073,0023,101,1,33.5,-86.75,WGS84,CO,2020-01-01,00:00,2020-01-01,06:00,abc,ppm,0.1,,,T1,054,A,Alpha,North,2021-06-01"
    bad_state = good.replace("01,073", "XX,073", 1).replace("abc", "1.5")
    short = "01,073,0023,101,1,33.5"
    with open(f"{root}/2020/gases/part.csv", "w") as f:
        f.write("\n".join([header, good, bad_state, short]) + "\n")
    parsed = parse_readings(read_readings_csv(spark, root, "gases"), "gases")
    rows = parsed.orderBy(F.col("state_code").asc_nulls_last(), "sample_measurement").collect()
    assert len(rows) == 3
    assert rows[0].sample_measurement is None and rows[0].method_code == "054"
    assert rows[1].state_code == 1 and rows[1].longitude is None and rows[1].date_gmt is None
    assert rows[2].state_code is None and rows[2].sample_measurement == 1.5


def test_timestamps_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [reading(date_gmt="2020-03-08", time_gmt="02:00"), reading(date_gmt="2020-03-08", time_gmt="03:00")]
        wh = warehouse(spark)
        load_year(spark, silver_of(spark, rows), wh, 2020)
        assert wh.table("dim_datetime").count() == 2
        assert {r.date_surr_key for r in wh.fact().collect()} == {sha("2020-03-08 02:00:00"), sha("2020-03-08 03:00:00")}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_float_coordinates_merge_beyond_their_precision(spark):
    rows = [reading(longitude="-149.12344", time_gmt="06:00"), reading(longitude="-149.12345", time_gmt="07:00")]
    conformed = conform_year(read_silver(spark, silver_of(spark, rows)), 2020)
    assert conformed.select("longitude").distinct().count() == 1


def test_one_fact_partition_per_year_and_year_isolation(spark):
    gases = [reading(time_gmt=f"{h:02d}:00") for h in range(24)]
    gases += [reading(date_gmt="2021-01-02", source_file="2021/gases/part.csv")]
    met = [reading(parameter_code="105", date_gmt="2021-03-01", source_file="2021/met/part.csv")]
    wh = warehouse(spark)
    load_year(spark, silver_of(spark, gases, met), wh, 2020)
    assert [r.load_year for r in wh.fact().select("load_year").distinct().collect()] == [2020]
    assert wh.fact().count() == 24
    parts = [p for p in os.listdir(wh.path("fact_aqs")) if p.startswith("load_year=")]
    assert parts == ["load_year=2020"]


def test_setup_again_keeps_loaded_tables(spark):
    wh = warehouse(spark)
    load_year(spark, silver_of(spark, [reading()]), wh, 2020)
    wh.create_star_tables()
    assert wh.fact().count() == 1 and wh.table("dim_unit").count() == 1


def test_full_rebuild_has_no_orphans(spark):
    rows = [reading(time_gmt="06:00"), reading(time_gmt="07:00", units_of_measure=None),
            reading(site_num="5", time_gmt="08:00", uncertainty="0.5")]
    silver = silver_of(spark, rows)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="full-"))
    out = rebuild_warehouse(spark, silver, wh)
    assert out.count() == 3
    fact = spark.read.parquet(wh.path("full_fact"))
    for name in ["dim_unit", "dim_uncertainty", "dim_parameter", "dim_method", "dim_location", "dim_datetime"]:
        dim = spark.read.parquet(wh.path(f"full_{name}"))
        key = f"{name}_id"
        assert fact.join(dim, key, "left_anti").count() == 0


def test_members_in_another_column_order_are_stored_by_name(spark):
    wh = warehouse(spark)
    batch = spark.createDataFrame([("X", "T9", "M", "k")], "method_name string, method_type string, "
                                  "method_code string, method_surr_key string")
    wh.insert_missing("dim_method", batch, ["method_type", "method_code", "method_name"])
    row = wh.table("dim_method").first()
    assert (row.method_surr_key, row.method_code, row.method_type, row.method_name) == ("k", "M", "T9", "X")
    assert [s.table for s in DIMENSION_SPECS][0] == "dim_unit"
