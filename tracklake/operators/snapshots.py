"""Daily snapshots of landed tables.

A run date (``dt``) may hold several captures: a stopped run and its
rerun, or repeated runs.  The one that counts is the capture written
last: the greatest latest ``fetched_at``, ties going to the larger
``capture_id``.

The choice is made with two small aggregations (one row per capture,
then one per date) and a semi-join back to the rows.  Both aggregations
combine map-side, so a date holding a third of all rows never lands in
one task, and the capture list is one row per capture: adaptive query
execution broadcasts it only when its measured size is under the
broadcast threshold and sort-merges otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def capture_times(df: DataFrame) -> DataFrame:
    """One row per (dt, capture_id) with its row count and write times."""
    return df.groupBy("dt", "capture_id").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count(F.lit(1)).alias("rows"),
    )


def latest_captures(df: DataFrame, by: str = "last") -> DataFrame:
    """The capture that counts for each dt: (dt, capture_id, fetched_at).

    *by* ``"last"`` ranks captures by their latest write time (landed
    tables); ``"first"`` ranks them by when they started (captured
    response pages, where retried pages of an old run arrive late).
    """
    times = df.groupBy("dt", "capture_id").agg(
        (F.max("fetched_at") if by == "last" else F.min("fetched_at")).alias("at"))
    best = times.groupBy("dt").agg(F.max(F.struct("at", "capture_id")).alias("best"))
    return best.select(
        "dt",
        F.col("best.capture_id").alias("capture_id"),
        F.col("best.at").alias("fetched_at"),
    )


def daily_snapshot(df: DataFrame, by: str = "last") -> DataFrame:
    """Rows of each dt's capture that counts; other captures are dropped."""
    keep = latest_captures(df, by).select("dt", "capture_id")
    return df.join(keep, ["dt", "capture_id"], "left_semi")


def effective_captures(tables: dict[str, DataFrame]) -> DataFrame:
    """Per landed table and dt: the capture that counts and what it superseded.

    Columns: table_name, dt, capture_id, fetched_at, rows, captures,
    superseded_rows.
    """
    parts = []
    for name, df in tables.items():
        per_capture = capture_times(df.select("dt", "capture_id", "fetched_at"))
        per_dt = per_capture.groupBy("dt").agg(
            F.max(F.struct("last_fetched_at", "capture_id", "rows")).alias("best"),
            F.count(F.lit(1)).alias("captures"),
            F.sum("rows").alias("all_rows"),
        )
        parts.append(per_dt.select(
            F.lit(name).alias("table_name"),
            "dt",
            F.col("best.capture_id").alias("capture_id"),
            F.col("best.last_fetched_at").alias("fetched_at"),
            F.col("best.rows").alias("rows"),
            F.col("captures").cast("long").alias("captures"),
            (F.col("all_rows") - F.col("best.rows")).alias("superseded_rows"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
