"""Comparison of a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("ad_records", "platform_rates", "object_listing", "export_lines")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(values) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in values), key=repr)


def assert_same(df, con, sql: str) -> None:
    result = con.execute(sql)
    expected = result.fetchall()
    columns = [c[0] for c in result.description]
    assert df.columns == columns
    got = rows_of(tuple(r) for r in df.collect())
    want = rows_of(expected)
    assert len(got) == len(want)
    assert got == want
