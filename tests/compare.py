"""Row-multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

PROJECT_TABLES = (
    "raw_customers",
    "raw_products",
    "raw_date_dim",
    "raw_orders",
    "click_messages",
    "support_tickets",
)


def canonical(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 4)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    return value


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, folder: str) -> int:
    """Assert the Spark DataFrame and the DuckDB query hold the same rows; return the count."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(sql, folder)
    assert s_names == d_names, (s_names, d_names)
    s = Counter(tuple(canonical(v) for v in r) for r in s_rows)
    d = Counter(tuple(canonical(v) for v in r) for r in d_rows)
    only_spark = list((s - d).elements())[:5]
    only_duck = list((d - s).elements())[:5]
    assert s == d, f"spark-only {only_spark}\nduckdb-only {only_duck}"
    return sum(s.values())
