"""Shared helpers: DuckDB views over the table folders and multiset comparison."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("reviews", "run_reviews", "export_lines", "app_titles")


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def duck_from_rows(**frames):
    """DuckDB connection with pandas frames registered under the given names."""
    con = duckdb.connect()
    for name, pdf in frames.items():
        con.register(name, pdf)
    return con


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (2, round(v, 6))
    if isinstance(v, int):
        return (2, v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return (5, v.isoformat()[:10])
    return (6, str(v))


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return abs(fa - fb) <= 1e-6 * max(1.0, abs(fa), abs(fb))
    if isinstance(a, (datetime.date, datetime.datetime)):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(spark_df, duck_rel):
    """Equal as multisets of rows, columns by position and name, floats within 1e-6."""
    rows = [tuple(r) for r in spark_df.collect()]
    other = duck_rel.fetchall()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in duck_rel.columns]
    assert len(rows) == len(other), (len(rows), len(other))
    a = sorted(rows, key=lambda r: tuple(_key(v) for v in r))
    b = sorted((tuple(r) for r in other), key=lambda r: tuple(_key(v) for v in r))
    for ra, rb in zip(a, b):
        assert all(_close(x, y) for x, y in zip(ra, rb)), (ra, rb)
