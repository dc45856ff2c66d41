"""Helpers shared by the tests: data folders, DuckDB reference runs and
order-insensitive comparison of results with a floating-point tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from ledgerscope.plans import (
    payers,
)
from ledgerscope.sources.schemas import WAREHOUSE_SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(folder: str, sql: str, tables=tuple(WAREHOUSE_SCHEMAS)) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _key(value):
    """Sort key that orders equal-looking values identically across engines:
    exact for integers and decimals, six significant digits for doubles."""
    if value is None:
        return (0, 0.0, "")
    if isinstance(value, bool):
        return (3, 0.0, str(value))
    if isinstance(value, float):
        if math.isnan(value):
            return (1, 0.0, "")
        return (2, float(f"{value:.6g}"), "")
    if isinstance(value, (int, decimal.Decimal)):
        return (2, float(value), "")
    return (3, 0.0, str(value))


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (dt.date, dt.datetime, str, bool)) or isinstance(b, (str, bool)):
        return a == b
    fa, fb = float(a), float(b)
    if math.isnan(fa) or math.isnan(fb):
        return math.isnan(fa) and math.isnan(fb)
    return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel=1e-9, abs_tol=1e-9, label=""):
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    sa = sorted(actual, key=lambda r: tuple(_key(v) for v in r))
    se = sorted(expected, key=lambda r: tuple(_key(v) for v in r))
    for i, (ra, re_) in enumerate(zip(sa, se)):
        assert len(ra) == len(re_), f"{label}: row width differs"
        for a, b in zip(ra, re_):
            assert close(a, b, rel, abs_tol), f"{label}: row {i} differs: {ra} != {re_}"
