"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("tracking", "job", "company", "master_publisher", "events_etl", "fact_export",
          "fact_messages", "visit_log", "job_changes")


class Result:
    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows


def duckdb_result(folder: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def norm(v):
    """A comparable form: numbers as floats to 6 places, times as naive UTC."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def spark_result(df) -> Result:
    return Result(df.columns, [tuple(r) for r in df.collect()])


def assert_same_rows(spark_df, expected: Result, float_tol: float = 1e-6):
    actual = spark_result(spark_df)
    assert actual.columns == expected.columns, (
        f"columns differ: {actual.columns} vs {expected.columns}")
    got = sorted((tuple(norm(x) for x in r) for r in actual.rows), key=_sort_key)
    want = sorted((tuple(norm(x) for x in r) for r in expected.rows), key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        same = all(
            (a == b) or (isinstance(a, float) and isinstance(b, float) and abs(a - b) <= float_tol)
            for a, b in zip(g, w))
        assert same, f"row {i} differs:\n got  {g}\n want {w}"
