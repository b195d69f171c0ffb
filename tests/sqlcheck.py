"""Compare a Spark result with a DuckDB result over the same landed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

LANDED_TABLES = (
    "products", "customers", "suppliers", "festivals", "shop_sales", "upi_payments", "purchases", "credit_records",
)


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return decimal.Decimal(v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(float(x) if isinstance(x, decimal.Decimal) else x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):  # whole numbers and decimals must agree exactly
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def compare(spark_rows, duck_rows, ordered: bool = False) -> list[str]:
    """Differences between two row lists (empty when they agree)."""
    s = [tuple(_norm(x) for x in r) for r in spark_rows]
    d = [tuple(_norm(x) for x in r) for r in duck_rows]
    if not ordered:
        s.sort(key=_key)
        d.sort(key=_key)
    problems = []
    if len(s) != len(d):
        problems.append(f"row count {len(s)} (spark) != {len(d)} (duckdb)")
    for i, (a, b) in enumerate(zip(s, d)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"row {i}: spark {a} != duckdb {b}")
            if len(problems) > 5:
                break
    return problems
