"""Comparing a Spark result with DuckDB over the same raw logs."""

from __future__ import annotations

import collections
import datetime
import decimal
import math

import duckdb

RAW_LOGS = ("machine_health_log", "production_output_log", "maintenance_workorder_log", "quality_defect_log")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for log in (*RAW_LOGS, "machine_lines"):
        con.execute(f"CREATE VIEW {log} AS SELECT * FROM read_parquet('{source_dir}/{log}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def as_multiset(rows, places: int = 6) -> collections.Counter:
    return collections.Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    """The DataFrame and the DuckDB query give the same columns and the same rows (as a multiset)."""
    rows = df.collect()
    cur = con.execute(sql)
    expected = cur.fetchall()
    names = [d[0].upper() for d in cur.description]
    assert [c.upper() for c in df.columns] == names
    got, want = as_multiset(rows), as_multiset(expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
    if ordered:
        assert [tuple(_norm(v, 6) for v in r) for r in rows] == [tuple(_norm(v, 6) for v in r) for r in expected]
