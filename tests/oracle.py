"""Helpers that run the reference SQL in DuckDB and compare results with Spark's."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "meter_readings",
    "curated_readings",
    "service_accounts",
    "naics_codes",
    "zip_areas",
    "county_codes",
    "reported_sales",
    "holiday_calendar",
    "run_audit",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 3):.3f}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def diff_rows(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two bags of rows (floats compared with a tolerance)."""
    a = sorted(([_norm(v) for v in r] for r in spark_rows), key=_sort_key)
    b = sorted(([_norm(v) for v in r] for r in duck_rows), key=_sort_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"spark {x} != duckdb {y}")
            if len(problems) >= limit:
                break
    return problems
