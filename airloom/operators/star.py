"""Star-schema members and facts built from conformed readings.

Each dimension is described once (natural key, key expression, builder), so
the same code builds, merges and looks up all six.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.functions.keys import composite_hash_key, fact_key, hash_key, nullable_hash_key, timestamp_hash_key
from airloom.operators.joins import BROADCAST_MAX_ROWS, null_safe_join
from airloom.schemas import FACT_KEY_PARTS, SITE, WAREHOUSE_SCHEMAS


def _in_table_order(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in WAREHOUSE_SCHEMAS[table].fields])


def unit_members(conformed: DataFrame) -> DataFrame:
    """Distinct non-null unit texts; a null unit gets no member (its facts get a null key)."""
    u = conformed.select("units_of_measure").where(F.col("units_of_measure").isNotNull()).distinct()
    return _in_table_order(u.withColumn("unit_surr_key", hash_key("units_of_measure")), "dim_unit")


def uncertainty_members(conformed: DataFrame) -> DataFrame:
    """Distinct uncertainty texts, null included (hashed as 'NULL')."""
    u = conformed.select("uncertainty").distinct()
    return _in_table_order(u.withColumn("uncert_surr_key", nullable_hash_key("uncertainty")), "dim_uncertainty")


def parameter_members(conformed: DataFrame) -> DataFrame:
    """One member per parameter code, named by the smallest name of the code in the batch."""
    p = (
        conformed.where(F.col("parameter_code").isNotNull())
        .groupBy("parameter_code").agg(F.min("parameter_name").alias("parameter_name"))
    )
    return _in_table_order(
        p.withColumn("parameter_surr_key", composite_hash_key("parameter_code", "parameter_name")), "dim_parameter"
    )


def method_members(conformed: DataFrame) -> DataFrame:
    """Distinct (type, code, name) triples, nulls included; keys may coincide (kept as rows)."""
    m = conformed.select("method_type", "method_code", "method_name").distinct()
    return _in_table_order(
        m.withColumn("method_surr_key", composite_hash_key("method_type", "method_code", "method_name")),
        "dim_method",
    )


def location_members(conformed: DataFrame) -> DataFrame:
    """One member per complete site: its modal coordinates and most frequent name pair.

    Conformed rows of a site all carry the same modal pair. The name pair with
    the most rows wins, ties to the smaller state name, then county name.
    """
    complete = conformed.where(
        F.col("state_code").isNotNull() & F.col("county_code").isNotNull() & F.col("site_num").isNotNull()
    )
    votes = complete.groupBy(*SITE, "latitude", "longitude", "state_name", "county_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    order = F.struct(
        F.negative(F.col("n")),
        F.col("state_name").isNull(), F.col("state_name"),
        F.col("county_name").isNull(), F.col("county_name"),
    )
    best = votes.groupBy(*SITE).agg(
        F.min_by(F.struct("latitude", "longitude", "state_name", "county_name"), order).alias("m")
    )
    loc = best.select(*SITE, "m.latitude", "m.longitude", "m.state_name", "m.county_name")
    return _in_table_order(loc.withColumn("location_surr_key", composite_hash_key(*SITE)), "dim_location")


def site_members(votes: DataFrame) -> DataFrame:
    """Site members from the counted readings of one batch, without attaching coordinates to every row.

    The modal pair (vote over the batch's rounded coordinates) and the most
    frequent name pair are each computed per site and joined per site, which
    gives the same members as :func:`location_members` over conformed rows.
    """
    complete = votes.where(
        F.col("state_code").isNotNull() & F.col("county_code").isNotNull() & F.col("site_num").isNotNull()
    )
    coords = complete.groupBy(*SITE, "latitude", "longitude").agg(F.sum("readings").alias("n"))
    modal = coords.groupBy(*SITE).agg(F.min_by(F.struct("latitude", "longitude"), F.struct(
        F.negative(F.col("n")), F.col("latitude").isNull(), F.col("latitude"),
        F.col("longitude").isNull(), F.col("longitude"))).alias("c"))
    names = complete.groupBy(*SITE, "state_name", "county_name").agg(F.sum("readings").alias("n"))
    best = names.groupBy(*SITE).agg(F.min_by(F.struct("state_name", "county_name"), F.struct(
        F.negative(F.col("n")), F.col("state_name").isNull(), F.col("state_name"),
        F.col("county_name").isNull(), F.col("county_name"))).alias("m"))
    loc = modal.join(best, SITE).select(*SITE, "c.latitude", "c.longitude", "m.state_name", "m.county_name")
    return _in_table_order(loc.withColumn("location_surr_key", composite_hash_key(*SITE)), "dim_location")


def calendar_parts(ts: str = "combined_datetime") -> list:
    c = F.col(ts)
    return [
        F.to_date(c).alias("extracted_date"), F.dayofmonth(c).alias("dayOfMonth"),
        F.month(c).alias("extracted_month"), F.year(c).alias("extracted_year"),
        F.hour(c).alias("extracted_hour"), F.minute(c).alias("extracted_minute"),
        F.second(c).cast("int").alias("extracted_second"),
    ]


def datetime_members(conformed: DataFrame) -> DataFrame:
    """Every distinct non-null reading timestamp with its calendar parts; gaps are not filled."""
    d = conformed.select("combined_datetime").where(F.col("combined_datetime").isNotNull()).distinct()
    d = d.select(timestamp_hash_key("combined_datetime").alias("date_surr_key"), "combined_datetime", *calendar_parts())
    return _in_table_order(d, "dim_datetime")


@dataclass(frozen=True)
class Dimension:
    table: str
    key: str
    natural_key: tuple[str, ...]
    lookup_key: tuple[str, ...]
    null_safe: bool
    build: Callable[[DataFrame], DataFrame]


DIMENSION_SPECS = [
    Dimension("dim_unit", "unit_surr_key", ("units_of_measure",), ("units_of_measure",), False, unit_members),
    Dimension("dim_uncertainty", "uncert_surr_key", ("uncertainty",), ("uncertainty",), True, uncertainty_members),
    Dimension("dim_parameter", "parameter_surr_key", ("parameter_code",), ("parameter_code",), False, parameter_members),
    Dimension(
        "dim_method", "method_surr_key", ("method_type", "method_code", "method_name"),
        ("method_type", "method_code", "method_name"), True, method_members,
    ),
    Dimension("dim_location", "location_surr_key", tuple(SITE), tuple(SITE), False, location_members),
    Dimension("dim_datetime", "date_surr_key", ("combined_datetime",), ("combined_datetime",), False, datetime_members),
]


def lookup_keys(conformed: DataFrame, dims: dict[str, DataFrame], dim_rows: dict[str, int] | None = None,
                max_broadcast_rows: int = BROADCAST_MAX_ROWS,
                join_keys: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Replace natural keys by surrogate keys looked up in the stored dimensions.

    Each lookup is a left join on the dimension's natural key (null-safe for
    uncertainty and method), so unmatched rows get a null key and no row is
    multiplied (every stored dimension has one member per lookup key). A
    dimension is broadcast when its row count, taken from ``dim_rows``, is
    within ``max_broadcast_rows``; larger ones are shuffle-joined.
    ``join_keys`` may narrow a dimension's lookup columns, e.g.
    ``{"dim_method": ("method_code",)}``; a narrower key that several members
    share multiplies the facts that match it.
    """
    df = conformed
    for spec in DIMENSION_SPECS:
        keys = list((join_keys or {}).get(spec.table, spec.lookup_key))
        dim = dims[spec.table].select(spec.key, *keys)
        rows = (dim_rows or {}).get(spec.table)
        if rows is not None and rows <= max_broadcast_rows:
            dim = F.broadcast(dim)
        if spec.null_safe:
            df = null_safe_join(df, dim, keys, "left")
        else:
            df = df.join(dim, keys, "left")
    return df


def build_facts(conformed: DataFrame, dims: dict[str, DataFrame], year: int,
                dim_rows: dict[str, int] | None = None,
                join_keys: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """One fact row per conformed reading of ``year``, with its seven keys, ``load_year`` and the fields that the fact key is made of."""
    keyed = lookup_keys(conformed.withColumn("fact_surr_key", fact_key()), dims, dim_rows, join_keys=join_keys)
    keyed = keyed.withColumn("load_year", F.lit(int(year)))
    return keyed.select(*[F.col(f.name).cast(f.dataType) for f in WAREHOUSE_SCHEMAS["fact_aqs"].fields], *FACT_KEY_PARTS)
