"""Comparing DataFrame results with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from ovenbird.schemas import SHOP_TABLES


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SHOP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("n", None)
        return ("f", round(v, 6))
    if isinstance(v, int):
        return ("f", round(float(v), 6))
    if hasattr(v, "item"):
        return _norm(v.item())
    return ("o", v)


def _key(row):
    return tuple((x[0], repr(x[1])) for x in row)


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(spark_rows, sql_rows, rel_tol=1e-6):
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if u[0] == "f" and v[0] == "f":
                assert math.isclose(u[1], v[1], rel_tol=rel_tol, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
