"""Comparison helpers: run DuckDB SQL over a folder and compare with a Spark result."""

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

FORUM_TABLES = ("users", "logs", "topics", "messages", "deletion_requests", "report_requests")


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in FORUM_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time())
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def spark_rows(sdf, columns) -> list[tuple]:
    out = []
    for r in sdf.select(*columns).collect():
        out.append(tuple(_norm(v) for v in r))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    """Multiset equality with float tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=lambda r: _key(tuple(str(x) if x is not None else None for x in r)))
    e = sorted(expected, key=lambda r: _key(tuple(str(x) if x is not None else None for x in r)))
    for ra, re_ in zip(a, e):
        assert all(_close(x, y) for x, y in zip(ra, re_)), f"{ra} != {re_}"


def assert_matches_sql(sdf, sql: str, folder: str):
    columns = sdf.columns
    expected = rows_of(duck(sql, folder), columns)
    assert_same_rows(spark_rows(sdf, columns), expected)
