"""Row comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

RAW_TABLES = ("mms_export", "cause_rules", "urgencias")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in con.sql(sql).fetchall())


def diff(got: Counter, want: Counter, limit: int = 5) -> str:
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return f"got {sum(got.values())} rows, want {sum(want.values())}; extra {extra}; missing {missing}"
