"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("locations", "places", "feed_requests", "feed_responses", "geocode_replies",
          "air_hourly", "weather_hourly", "severity_bands", "csv_lines", "air_daily_archive", "service_replies")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _canon(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) if isinstance(x, str) else (2, x)
                 if not isinstance(x, tuple) else (3, str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-7)
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_canon(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_canon(x) for x in r) for r in cur.fetchall()]


def assert_same(df, con, sql: str) -> None:
    """Same column names, same row count, and equal rows after sorting (floats to 1e-7)."""
    names, expected = duck_rows(con, sql)
    assert list(df.columns) == names, (df.columns, names)
    actual = spark_rows(df)
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual.sort(key=_key)
    expected.sort(key=_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        if not all(_close(x, y) for x, y in zip(a, e)):
            raise AssertionError(f"row differs:\n spark {a}\n duck  {e}")
