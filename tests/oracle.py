"""Run a job in Spark and its SQL statement in DuckDB over the same Parquet
tables, and compare the results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if isinstance(v, float):
        if v != v:
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return norm(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 6):
    return [tuple(norm(x, digits) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 6):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x, digits) for x in r) for r in cur.fetchall()]


def compare(df, con, sql: str, digits: int = 6):
    """Return a message describing the first difference, or None."""
    cols, expected = duck_rows(con, sql, digits)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    got = spark_rows(df, digits)
    ce, cg = Counter(expected), Counter(got)
    if ce == cg:
        return None
    missing = list((ce - cg).elements())[:5]
    extra = list((cg - ce).elements())[:5]
    return (f"rows differ: spark {len(got)} vs sql {len(expected)}; "
            f"missing {missing}; extra {extra}")
