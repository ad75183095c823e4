"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import decimal
import glob
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return ("decimal", format(v.normalize(), "f"))
    if isinstance(v, float):
        return ("float", round(v, 6))
    if isinstance(v, (datetime.datetime, datetime.date)):
        return ("time", v.isoformat())
    if isinstance(v, bool):
        return ("bool", v)
    return v


def rows(values) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in values]


def sort_key(r):
    return tuple((x is None, str(x)) for x in r)


def same_rows(a, b) -> bool:
    return sorted(rows(a), key=sort_key) == sorted(rows(b), key=sort_key)
