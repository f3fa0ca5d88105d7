"""Comparing Spark results with DuckDB statements over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("providers", "indicator_series", "range_rules", "indicator_store", "fetch_runs", "api_payloads")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool) or v is None or isinstance(v, str) or isinstance(v, dt.date):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _group_key(row) -> str:
    return repr(tuple(None if isinstance(v, float) else v for v in row))


def rows_of(df):
    cols = df.columns
    return cols, [tuple(r[c] for c in cols) for r in df.collect()]


def assert_same(spark_df, data_dir: str, sql: str, limit_report: int = 5) -> int:
    """Assert both results hold the same rows as multisets, doubles within 1e-9."""
    s_cols, s_rows = rows_of(spark_df)
    d_cols, d_rows = duck(data_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    groups: dict[str, list] = {}
    for r in d_rows:
        r = tuple(_plain(v) for v in r)
        groups.setdefault(_group_key(r), []).append(r)
    unmatched = []
    for r in s_rows:
        r = tuple(_plain(v) for v in r)
        cands = groups.get(_group_key(r), [])
        for i, c in enumerate(cands):
            if all(_close(x, y) for x, y in zip(r, c)):
                cands.pop(i)
                break
        else:
            unmatched.append(r)
    left = [r for g in groups.values() for r in g]
    if unmatched or left:
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows\n"
            f"only spark: {unmatched[:limit_report]}\nonly duckdb: {left[:limit_report]}"
        )
    return len(s_rows)
