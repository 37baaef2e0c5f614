"""Compare a Spark DataFrame with DuckDB SQL over the same raw Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

RAW_TABLES = (
    "raw_orders",
    "raw_customers",
    "raw_order_items",
    "raw_order_payments",
    "raw_order_reviews",
    "raw_products",
    "raw_sellers",
    "raw_geolocation",
    "raw_category_translation",
    "raw_order_feed",
)


def duck(base_path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_path, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-7, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(df, con, sql: str, *, rel: float = 1e-7) -> None:
    """Rows of ``df`` equal the SQL result as multisets, floats within a tolerance."""
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert df.columns == want_cols, f"columns {df.columns} != {want_cols}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert len(got) == len(want), f"{len(got)} rows != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        ok = all(_close(a, b, rel=rel) for a, b in zip(g, w))
        assert ok, f"row {i}: {g} != {w}"
