"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False, digits: int = 6):
    con = duck_connection(data_dir)
    expected_rel = con.sql(sql)
    expected = expected_rel.fetchall()
    assert list(spark_df.columns) == list(expected_rel.columns), (
        spark_df.columns,
        expected_rel.columns,
    )
    actual = [tuple(_norm(v, 15) for v in r) for r in rows_of(spark_df)]
    expected = [tuple(_norm(v, 15) for v in r) for r in expected]
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        def by_rounded(row):
            return _key(tuple(_norm(v, digits) for v in row))

        actual = sorted(actual, key=by_rounded)
        expected = sorted(expected, key=by_rounded)
    tol = 10.0 ** (-digits)
    for a, e in zip(actual, expected):
        assert _close(a, e, tol), (a, e)
