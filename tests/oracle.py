"""Compare a DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import collections
import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        con.sql(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 4)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same(df, con, sql: str) -> None:
    rel = con.sql(sql)
    expected = rel.fetchall()
    got = df.collect()
    assert df.columns == rel.columns
    a, b = bag(got), bag(expected)
    assert a == b, f"only in Spark: {list((a - b).items())[:3]}; only in SQL: {list((b - a).items())[:3]}"
