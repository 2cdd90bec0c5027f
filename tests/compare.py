"""Helpers to compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("chart_tracks", "catalog_tracks", "chart_responses", "catalog_responses", "recording_isrcs",
          "backfill_pages", "events")


def duck(lake_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if not Path(f"{lake_dir}/{t}.parquet").exists():
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{lake_dir}/{t}.parquet')")
    return con


def norm(v, local_naive: bool):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone(dt.timezone.utc) if local_naive else v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return norm(v.asDict(), local_naive)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, local_naive)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, local_naive) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(norm(x, True) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(x, False) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark-only {only_a}\nsql-only {only_b}"
