"""Comparison helpers: Spark results against DuckDB reference SQL or brute force."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["gas_hourly", "met_hourly", "monitor_sites", "parameter_codes"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-5, abs_tol=1e-6)
    return a == b


def rows_of(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns: list[str]) -> None:
    """Equal as multisets, floats compared with a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for i, (ra, re) in enumerate(zip(a, e)):
        for c, x, y in zip(columns, ra, re):
            assert _close(x, y), f"row {i} column {c}: {x!r} != {y!r}\n{ra}\n{re}"


def assert_matches_sql(df, con, sql: str, float_columns_sorted_last: bool = False) -> None:
    columns = df.columns
    rel = con.sql(sql)
    got_cols = rel.columns
    expected = [tuple(_norm(v) for v in row) for row in rel.fetchall()]
    idx = [got_cols.index(c) for c in columns]
    expected = [tuple(r[i] for i in idx) for r in expected]
    actual = rows_of(df, columns)
    # Sort on non-float columns first so float noise cannot reorder rows.
    exact = [i for i, c in enumerate(columns) if not any(isinstance(r[i], float) for r in actual[:50])]
    order = exact + [i for i in range(len(columns)) if i not in exact]

    def perm(rows):
        return [tuple(r[i] for i in order) for r in rows]

    assert_same_rows(perm(actual), perm(expected), [columns[i] for i in order])
