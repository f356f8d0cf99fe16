"""Comparing Spark results with DuckDB results of the same SQL."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("change_events", "topic_records", "consumer_commits", "contact_snapshots", "replica_rows", "load_progress", "orders_change_log")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df):
    def conv(x):
        if hasattr(x, "asDict"):
            return {k: conv(v) for k, v in x.asDict().items()}
        if isinstance(x, list):
            return [conv(i) for i in x]
        return x

    return Counter(norm(tuple(conv(v) for v in r)) for r in df.collect())


def duck_rows(con, sql: str):
    return Counter(norm(tuple(r)) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str):
    got, want = spark_rows(df), duck_rows(con, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]} ({sum(got.values())} vs {sum(want.values())} rows)"
