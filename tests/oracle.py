"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = [
    "cpu_model_results", "cpu_model_names", "system_names", "cpu_model_benchmarks",
    "cpu_model_details", "detail_drafts", "listing_entries", "crawl_pages",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in duck(folder).execute(sql).fetchall()]


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False) -> None:
    got = spark_rows(df)
    want = duck_rows(folder, sql)
    if ordered:
        assert got == want
        return
    missing = Counter(want) - Counter(got)
    extra = Counter(got) - Counter(want)
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)}; missing {list(missing.items())[:5]}; "
        f"extra {list(extra.items())[:5]}")
