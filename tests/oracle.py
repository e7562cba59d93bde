"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("sell_through_raw", "sell_through_typed", "unit_series", "lineitem", "part")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0.0:
            return 0.0
        return float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows(records) -> list[str]:
    return sorted(repr(tuple(norm(x) for x in r)) for r in records)


def assert_same(spark_df, con, sql: str) -> None:
    got = rows(spark_df.collect())
    want = rows(con.execute(sql).fetchall())
    if got != want:
        a, b = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only in Spark: {sorted(a - b)[:3]}; only expected: {sorted(b - a)[:3]}"
        )
