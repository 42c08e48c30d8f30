"""Compare a Spark result with a DuckDB reference statement as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "raw_submissions", "raw_comments", "comment_manifest", "completion_snapshots", "token_tags",
    "ticker_listings", "company_profiles", "daily_bars", "earnings_dates", "trading_sessions",
    "load_manifest", "price_csv_lines",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") if v != 0 else 0.0
    if isinstance(v, decimal.Decimal):
        return norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> list:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list:
    res = con.execute(sql)
    return sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=repr), [d[0] for d in res.description]


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-5, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def _coarse(v):
    if isinstance(v, float):
        return round(v, 2)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def diff(spark_rows: list, duck_rows: list, limit: int = 5) -> str:
    """Empty when both sides hold the same rows (doubles compared with a relative tolerance)."""
    from collections import Counter

    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a = sorted((a - b).elements(), key=lambda r: repr(_coarse(r)))
    only_b = sorted((b - a).elements(), key=lambda r: repr(_coarse(r)))
    if len(only_a) == len(only_b) and all(_close(x, y) for x, y in zip(only_a, only_b)):
        return ""
    return f"spark {len(spark_rows)} rows, sql {len(duck_rows)} rows\n only spark: {only_a[:limit]}\n only sql: {only_b[:limit]}"
