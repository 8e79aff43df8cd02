"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9) + 0.0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return ("v", v)


def key(row):
    return tuple(norm(v) for v in row)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, folder: str, sql: str):
    cols, expected = duckdb_rows(folder, sql)
    got = spark_rows(spark_df)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    g = sorted(map(key, got), key=repr)
    e = sorted(map(key, expected), key=repr)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"{a} != {b}"
