"""Compare a Spark DataFrame with a DuckDB SQL result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "geolocation",
    "category_names",
    "customers",
    "sellers",
    "products",
    "store_orders",
    "order_items",
    "order_payments",
    "order_reviews",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple], ordered: bool = False, rel: float = 1e-9):
    assert len(spark_rows) == len(sql_rows), f"row counts differ: spark {len(spark_rows)} vs sql {len(sql_rows)}"
    if not ordered:
        spark_rows = sorted(spark_rows, key=_key)
        sql_rows = sorted(sql_rows, key=_key)
    for i, (a, b) in enumerate(zip(spark_rows, sql_rows)):
        assert _close(a, b, rel), f"row {i} differs:\n spark {a}\n sql   {b}"
