"""Compare a Spark result with a DuckDB query over the same input tables."""

from __future__ import annotations

import math
import os
from datetime import datetime

import duckdb

from tests.conftest import PROJECT_TABLES


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    return value


def _sort_key(row):
    # Exact values first, floats last, so rows that differ only in the last bits of a float still line up.
    exact = tuple((v is None, repr(type(v)), v if not isinstance(v, float) else 0) for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(folder: str, sql: str):
    return [tuple(_norm(v) for v in row) for row in duck(folder).execute(sql).fetchall()]


def assert_rows_equal(got, want):
    got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    if len(got) != len(want):
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}")
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    if bad:
        raise AssertionError(f"{len(bad)} of {len(got)} rows differ, e.g. got/expected {bad[:3]}")


def assert_same(df, folder: str, sql: str):
    assert_rows_equal(spark_rows(df), duck_rows(folder, sql))
