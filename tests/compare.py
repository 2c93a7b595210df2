"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUT_TABLES = ["service_requests", "code_violations", "address_lookups", "address_cache",
                "counts_snapshot", "feed_pages", "key_list", "orders", "lineitem", "customer"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", round(float(v), 9))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows, columns: list[str]) -> Counter:
    return Counter(tuple(_norm(r[i]) for i in range(len(columns))) for r in rows)


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, normalize([tuple(r) for r in df.collect()], cols)


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    got_cols = rel.columns
    idx = [got_cols.index(c) for c in columns]
    return normalize([tuple(r[i] for i in idx) for r in rel.fetchall()], columns)


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).items())[:n]
    only_b = list((b - a).items())[:n]
    return f"spark-only={only_a}\nduck-only={only_b}"
