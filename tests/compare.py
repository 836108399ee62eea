"""Helpers that compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

BILLING_TABLES = ["customers", "cards", "card_txns", "bills", "payments", "late_fee_config"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in BILLING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_df(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    out = []
    for r in rel.fetchall():
        out.append(tuple(_norm(r[i]) for i in idx))
    return sorted(out, key=_key)


def assert_same(df, con, sql: str) -> int:
    cols = df.columns
    got = rows_of_df(df)
    want = rows_of_sql(con, sql, cols)
    if got != want:
        gs, ws = set(got), set(want)
        extra = sorted(gs - ws, key=_key)[:5]
        missing = sorted(ws - gs, key=_key)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; extra={extra} missing={missing}")
    return len(got)
