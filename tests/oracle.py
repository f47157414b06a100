"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("market_responses", "vendor_forecasts", "weather_arrays", "forecast_archives",
          "outage_messages", "wx_codes", "holidays", "ramadan_days")


def data_dir(size: str) -> str:
    """The folder of one data size, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def _sort_key(row):
    return tuple((0, round(v, 2)) if isinstance(v, float) else (1, "") if v is None else (2, str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _tolerant_equal(got: Counter, want: Counter) -> bool:
    g = sorted(got.elements(), key=_sort_key)
    w = sorted(want.elements(), key=_sort_key)
    return len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w))


def assert_same(df, con, sql: str, digits: int = 6) -> int:
    """Assert equal multisets of rows, floats equal to a relative 1e-9; return the row count."""
    got, want = rows_of_spark(df, 12), rows_of_sql(con, sql, 12)
    if got != want and not _tolerant_equal(got, want):
        got, want = rows_of_spark(df, digits), rows_of_sql(con, sql, digits)
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())} expected; "
                             f"unexpected {extra}; missing {missing}")
    return sum(got.values())
