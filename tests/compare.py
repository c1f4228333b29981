"""Order-free comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb

FEEDS = ("order_feed", "customer_feed", "order_lines", "shipment_scans", "support_tickets")


def duck(feed_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feed_dir}/{name}.parquet')")
    return con


def canon(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return value


def rows(records) -> list[tuple]:
    return sorted((tuple(canon(v) for v in r) for r in records), key=repr)


def assert_same(df, con, sql: str) -> None:
    """Same column names and the same multiset of rows."""
    result = con.execute(sql)
    expected_cols = [d[0] for d in result.description]
    expected = rows(result.fetchall())
    assert df.columns == expected_cols, (df.columns, expected_cols)
    got = rows(df.collect())
    assert len(got) == len(expected), (len(got), len(expected))
    missing = [r for r in expected if r not in got][:3]
    extra = [r for r in got if r not in expected][:3]
    assert got == expected, f"missing {missing} extra {extra}"
