"""Helpers comparing a Spark result with a DuckDB statement over the same
parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["residency_episodes", "episode_updates", "person_forms"]


def duckdb_connection(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=_key)


def _sort_key(row, places: int):
    """Order by the exact values first, doubles (rounded) last, so rows
    whose doubles differ in the last bits still line up."""
    exact = tuple(v for v in row if not isinstance(v, float))
    inexact = tuple(v for v in row if isinstance(v, float))
    return _key(exact) + _key(tuple(_norm(v, places) for v in inexact))


def _close(a, b, places: int) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= 10 ** -places
    return a == b


def assert_same(df, con, sql: str, places: int = 6) -> None:
    """Same columns and rows; doubles agree to ``places`` decimals."""
    rel = con.sql(sql)
    assert df.columns == rel.columns
    expected = sorted((tuple(r) for r in rel.fetchall()), key=lambda r: _sort_key(r, places))
    got = sorted((tuple(r) for r in df.collect()), key=lambda r: _sort_key(r, places))
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_close(a, b, places) for a, b in zip(g, e)), (g, e)
