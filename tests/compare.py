"""Comparing a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["people_big", "people_feed", "people_changes", "orders_big", "orders_feed",
          "orders_changes"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, Decimal):
        return ("d", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return ("v", v)


def _key(row):
    return tuple((t, "" if v is None else str(v)) for t, v in row)


def _same(a, b, rel=1e-9):
    if a[0] == "f" or b[0] == "f":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is None and y is None
        if isinstance(x, float) and math.isnan(x):
            return isinstance(y, float) and math.isnan(y)
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9)
    return a[1] == b[1]


def rows_equal(spark_rows, sql_rows, ordered: bool = False, rel: float = 1e-9) -> tuple[bool, str]:
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in sql_rows]
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} sql {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_same(p, q, rel) for p, q in zip(x, y)):
            return False, f"row {i} differs: spark {x} sql {y}"
    return True, ""


def run_sql(con, sql: str):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def check(spark_df, con, sql: str, ordered: bool = False, columns: list[str] | None = None):
    rows = [tuple(r) for r in spark_df.collect()]
    ok, why = rows_equal(rows, run_sql(con, sql), ordered)
    assert ok, why
    if columns is not None:
        assert spark_df.columns == columns
