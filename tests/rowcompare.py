"""Compare Spark results with DuckDB reference rows, tolerant to float noise."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["trips", "taxi_zones", "trip_feed", "documents"]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (dt.date, dt.datetime)):
        return v.item()
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (2, v)
                 for v in (round(x, 6) if isinstance(x, float) else x for x in row))


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def same_rows(spark_rows, ref_rows, ordered: bool = False, rel: float = 1e-9):
    """Return None when equal as multisets (or sequences), else a message."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in ref_rows]
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    if not ordered:
        a.sort(key=_key)
        b.sort(key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(u, v, rel) for u, v in zip(x, y)):
            return f"row {i}: {x} != {y}"
    return None
