"""Comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def normalize(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    return normalize([tuple(r) for r in df.collect()])


def sql_rows(sf_dir: str, sql: str):
    con = duck(sf_dir)
    try:
        return normalize(con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same(df, sf_dir: str, sql: str, limit: int = 10) -> None:
    got = spark_rows(df)
    want = sql_rows(sf_dir, sql)
    if got != want:
        gs, ws = set(got), set(want)
        missing = sorted(ws - gs, key=str)[:limit]
        extra = sorted(gs - ws, key=str)[:limit]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}\nmissing: {missing}\nextra: {extra}"
        )
