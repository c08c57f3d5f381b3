"""Helpers to compare a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

from dispensary.sources.tables import SCHEMAS


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return json.dumps([_norm(x) for x in v], sort_keys=True, default=str)
    if isinstance(v, dict):
        return json.dumps({k: _norm(x) for k, x in v.items()}, sort_keys=True, default=str)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, con, sql: str, approx: float = 1e-6) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    s_sorted = sorted(s_rows, key=lambda r: _sort_key(r))
    d_sorted = sorted(d_rows, key=lambda r: _sort_key(r))
    for a, b in zip(s_sorted, d_sorted):
        for x, y, c in zip(a, b, s_cols):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and abs(x - y) <= approx * max(1.0, abs(x), abs(y)), (
                    f"column {c}: {x} vs {y} in {a} / {b}"
                )
            else:
                assert x == y, f"column {c}: {x!r} vs {y!r} in {a} / {b}"


def plan_of(df) -> str:
    """What is left to compute when ``df`` is read."""
    return df._jdf.queryExecution().optimizedPlan().toString()
