"""Exact comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["snapshot_history", "fetch_runs", "api_responses", "landed_csv"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duck_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(df, sql: str, root: str, order_by: list[str] | None = None):
    """Same columns and same rows; with ``order_by``, also the same key sequence.

    Rows equal in the ``order_by`` columns may come in any order.
    """
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(sql, root)
    assert scols == dcols, (scols, dcols)
    assert len(srows) == len(drows), (len(srows), len(drows))
    if order_by:
        idx = [scols.index(c) for c in order_by]
        skeys = [tuple(r[i] for i in idx) for r in srows]
        dkeys = [tuple(r[i] for i in idx) for r in drows]
        assert skeys == dkeys, "row order differs"
    srows = sorted(srows, key=_key)
    drows = sorted(drows, key=_key)
    for i, (a, b) in enumerate(zip(srows, drows)):
        assert a == b, f"row {i}: spark={a} duckdb={b}"
