"""Shared test helpers: DuckDB over the same Parquet tables, and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "trip_lines", "bus_records", "contact_master", "contact_updates", "fin_transactions", "fin_dims",
    "cdn_traffic", "web_sessions", "taxi_trips", "penguins", "face_vectors", "cloud_assets",
]


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, unordered: bool = False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list):
        items = [_norm(x, unordered) for x in v]
        return tuple(sorted(items, key=_key)) if unordered else tuple(items)
    if isinstance(v, tuple):
        return tuple(_norm(x, unordered) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, unordered) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-6, unordered_lists: bool = False) -> tuple[bool, str]:
    """Multiset equality with tolerance for floats; ``unordered_lists`` compares array
    values as multisets too."""
    a = sorted((tuple(_norm(x, unordered_lists) for x in r) for r in left), key=_key)
    b = sorted((tuple(_norm(x, unordered_lists) for x in r) for r in right), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-6):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]
