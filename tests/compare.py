"""Comparing a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

LOGS = ("station_log", "pings", "fence_events", "eta_feed")


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LOGS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalised(rows, columns) -> Counter:
    return Counter(tuple(_norm(r[c] if hasattr(r, "asDict") else r[i])
                         for i, c in enumerate(columns)) for r in rows)


def assert_same_rows(spark_df, base_dir: str, sql: str, max_report: int = 5) -> int:
    cols, drows = duckdb_rows(base_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    srows = spark_df.collect()
    a = normalised(srows, cols)
    b = Counter(tuple(_norm(x) for x in r) for r in drows)
    only_spark = a - b
    only_ref = b - a
    assert not only_spark and not only_ref, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:max_report]}; "
        f"{sum(only_ref.values())} only in the reference, e.g. {list(only_ref)[:max_report]}")
    return len(srows)
