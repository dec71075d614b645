"""Comparing Spark results with DuckDB reference SQL, ignoring row order."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, Decimal):
        return f"{v:.2f}" if v == v.quantize(Decimal("0.01")) else str(v.normalize())
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v.asDict(recursive=False).values())
    return v


def spark_rows(df: DataFrame, columns: list[str]) -> Counter:
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, Counter(tuple(norm(x) for x in row) for row in rel.fetchall())


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    cols, expected = duck_rows(con, sql)
    assert cols == df.columns, f"columns differ: sql {cols} vs spark {df.columns}"
    got = spark_rows(df, cols)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows only in SQL, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:3]}")
