"""Helpers to compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table below ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, np.floating):
        return _norm(float(value))
    if isinstance(value, np.integer):
        return int(value)
    if isinstance(value, np.bool_):
        return bool(value)
    if isinstance(value, (list, tuple, np.ndarray)):
        if len(value) and isinstance(value[0], tuple) and len(value[0]) == 2:
            return tuple(sorted((_norm(k), _norm(v)) for k, v in value))
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((_norm(k), _norm(v)) for k, v in value.items()))
    if isinstance(value, pd.Timestamp) or hasattr(value, "isoformat"):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if value is pd.NaT:
        return None
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v.asDict(recursive=True) if hasattr(v, "asDict") else v) for v in r)
            for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, tuple) else repr(v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9):
    """Order-insensitive comparison; floats are compared with a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-12), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def check_against_sql(spark_df, root: str, sql: str, columns: list[str] | None = None):
    """Assert that ``spark_df`` equals the DuckDB query over the tables in ``root``."""
    con = duck(root)
    if columns is not None:
        assert spark_df.columns == columns, spark_df.columns
    assert_same_rows(rows_of_spark(spark_df), rows_of_duck(con, sql))
