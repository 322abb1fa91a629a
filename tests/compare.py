"""Compare a Spark query with its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("interaction_messages", "comment_messages", "graph_lines", "reels", "moderation_labels", "friendships")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def warehouse(scale: str) -> str:
    return os.path.join(data_dir(), scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df, columns=None):
    if columns is not None:
        df = df.select(*columns)
    # Timestamps are returned as naive local datetimes; the sessions run in UTC.
    return [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, folder: str, digits: int = 9, columns=None) -> int:
    cols, expected = duckdb_rows(sql, folder)
    use = columns or cols
    got = spark_rows(df, use)
    a, b = normalise(got, digits), normalise(expected, digits)
    if a != b:
        extra = list((a - b).items())[:5]
        missing = list((b - a).items())[:5]
        raise AssertionError(
            f"Spark and SQL differ: {sum(a.values())} vs {sum(b.values())} rows\n"
            f"only in Spark: {extra}\nonly in SQL: {missing}"
        )
    return sum(a.values())
