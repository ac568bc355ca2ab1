"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v, places):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def same_rows(spark_rows, duck_rows, places: int = 6):
    a = sorted((tuple(_norm(v, places) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(v, places) for v in r) for r in duck_rows), key=repr)
    return a == b


def assert_matches(df, folder: str, sql: str, places: int = 6):
    got = rows_of(df)
    want = duck(folder, sql)
    assert len(got) == len(want), (len(got), len(want))
    if not same_rows(got, want, places):
        a = sorted((tuple(_norm(v, places) for v in r) for r in got), key=repr)
        b = sorted((tuple(_norm(v, places) for v in r) for r in want), key=repr)
        diff = [(x, y) for x, y in zip(a, b) if x != y][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
