"""Comparison helpers: order-insensitive equality of Spark and DuckDB results."""

from __future__ import annotations

import collections
import datetime
import math

import duckdb


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.10g}")
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(normalise(v) for v in row) for row in rows)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in ("patients", "encounters", "treatments"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet')")
    return con


def _is_float(v) -> bool:
    return isinstance(v, float)


def _grouped(rows) -> dict:
    groups: dict = collections.defaultdict(list)
    for row in rows:
        values = [normalise(v) if not _is_float(v) else v for v in row]
        key = tuple(v for v in values if not _is_float(v))
        groups[key].append(tuple(v for v in values if _is_float(v)))
    return groups


def _close(a: float, b: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _sortable(values: tuple) -> tuple:
    return tuple(math.inf if math.isnan(v) else v for v in values)


def same_rows(actual, expected) -> str | None:
    """None when the row multisets agree (floats within 1e-9 relative), else a description."""
    a, e = _grouped(actual), _grouped(expected)
    if a.keys() != e.keys():
        return f"missing {list(e.keys() - a.keys())[:3]} extra {list(a.keys() - e.keys())[:3]}"
    for key in a:
        left, right = sorted(a[key], key=_sortable), sorted(e[key], key=_sortable)
        if len(left) != len(right):
            return f"{key}: {len(left)} rows, expected {len(right)}"
        for x, y in zip(left, right):
            if not all(_close(p, q) for p, q in zip(x, y)):
                return f"{key}: {x} vs {y}"
    return None


def assert_same(df, con, sql: str) -> None:
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    assert df.columns == columns
    problem = same_rows(df.collect(), result.fetchall())
    assert problem is None, problem


def rows_of(df, order_by=None):
    if order_by:
        df = df.orderBy(*order_by)
    return [tuple(r) for r in df.collect()]
