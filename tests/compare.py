"""Helpers to compare a Spark result with the result of its expected SQL on DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["transactions", "identities", "prospects", "ad_spend", "staff", "departments"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(spark_rows, digits: int = 9):
    return [tuple(_norm(v, digits) for v in r) for r in spark_rows]


def same_rows(left, right, digits: int = 9, ordered: bool = False) -> tuple[bool, str]:
    a, b = rows_of(left, digits), rows_of(right, digits)
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            if len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)):
                continue
            return False, f"first difference: {x} vs {y}"
    return True, ""


def _sort_key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def _close(p, q) -> bool:
    if isinstance(p, float) and isinstance(q, float):
        return math.isclose(p, q, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(p, tuple) and isinstance(q, tuple):
        return len(p) == len(q) and all(_close(x, y) for x, y in zip(p, q))
    return p == q
