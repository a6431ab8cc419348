"""Comparing a Spark result with the reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

INPUT_TABLES = (
    "user_profiles", "user_upload", "user_changes", "event_messages", "user_events",
    "third_order", "body_order", "medical_order", "fire_order", "financial_order", "query_log", "currency_rates",
)


def run_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, dt.date):
        return ("d", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, (int,)):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    """Collect a Spark result with timestamps as UTC datetimes."""
    return [tuple(r) for r in df.collect()]


def assert_same(df, root: str, sql: str, ordered: bool = False) -> int:
    cols, expected = run_sql(root, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = spark_rows(df)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    g, e = normalize(got), normalize(expected)
    if g != e:
        gs, es = set(g), set(e)
        only_g = [r for r in g if r not in es][:5]
        only_e = [r for r in e if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(g)} vs sql {len(e)}\nonly spark: {only_g}\nonly sql: {only_e}"
        )
    return len(g)
