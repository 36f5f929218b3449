"""Helpers that compare a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def data_dir(scale: str) -> str:
    """Folder of one test warehouse (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


TABLES = (
    "gl_entries", "budget_lines", "risk_events", "operations_log", "accounts", "cost_centers",
    "divisions", "products", "facilities", "user_grants", "report_inventory", "column_map",
)


def duck_connection(base_dir: str, extra: dict | None = None):
    """DuckDB connection with each warehouse table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    for name, df in (extra or {}).items():
        con.register(name, df)
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_bag(got, want, columns=None, limit=5):
    """Assert two lists of row tuples are equal as multisets (floats compared with tolerance)."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    bad = [(a, b) for a, b in zip(g, w) if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ (columns {columns}); first: {bad[:limit]}"
