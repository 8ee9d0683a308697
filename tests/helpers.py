"""Comparison helpers: rows of Spark and DuckDB as hashable, engine-neutral values."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable

import duckdb

TABLES = ("sales_log", "sales_raw", "fx_rates", "weather", "currencies", "locations")


def neutral(value):
    """A value comparable across engines: aware times in UTC, lists as tuples."""
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list | tuple):
        return tuple(neutral(v) for v in value)
    return value


def as_bag(rows: Iterable) -> Counter:
    return Counter(tuple(neutral(v) for v in row) for row in rows)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def bag_difference(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).items())[:limit]
    only_right = list((right - left).items())[:limit]
    return f"only in Spark: {only_left}\nonly in SQL: {only_right}"
