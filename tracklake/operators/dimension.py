"""The catalog track dimension: one row per track id, newest capture wins.

Each batch of landed catalog records is reduced to one contribution per
track id, then merged with the stored dimension by a full outer join on
the id.  Every field merges with an order-free, idempotent rule (newest
capture by (dt, fetched_at, capture_id) with ties broken by the values,
least first date, greatest last date, union of capture ids), so merging dates one at a time, in any
order or more than once, gives the same table as merging all at once.
The capture-id set of a track is bounded by the number of collection
runs that returned it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.columns import first_artist

def contributions(catalog_tracks: DataFrame) -> DataFrame:
    """One row per non-NULL track id of a batch, in the stored layout.

    ``latest`` orders a row by (dt, fetched_at, capture_id) and then by
    its own values, so when rows of the newest capture differ the choice
    is still the same whichever order batches are merged in.
    """
    rows = catalog_tracks.where(F.col("id").isNotNull()).select(
        F.col("id").alias("track_id"),
        F.struct("dt", "fetched_at", "capture_id", F.col("name").alias("track_name"), "popularity",
                 first_artist("id").alias("artist_id")).alias("latest"),
        "dt", "capture_id")
    return rows.groupBy("track_id").agg(
        F.max("latest").alias("latest"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.array_sort(F.collect_set("capture_id")).alias("capture_ids"))


def merge_dimension(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch's contributions into the stored dimension."""
    if current is None:
        merged = batch
    else:
        c, b = current.alias("c"), batch.alias("b")
        empty = F.array().cast("array<bigint>")
        merged = c.join(b, "track_id", "full_outer").select(
            "track_id",
            F.greatest("c.latest", "b.latest").alias("latest"),
            F.least("c.first_dt", "b.first_dt").alias("first_dt"),
            F.greatest("c.last_dt", "b.last_dt").alias("last_dt"),
            F.array_sort(F.array_union(F.coalesce("c.capture_ids", empty),
                                       F.coalesce("b.capture_ids", empty))).alias("capture_ids"))
    return merged.select("track_id", "latest", "first_dt", "last_dt", "capture_ids")


def dimension_view(stored: DataFrame) -> DataFrame:
    """The dimension's public columns."""
    return stored.select(
        "track_id", "latest.track_name", "latest.popularity", "latest.artist_id",
        "first_dt", "last_dt", F.size("capture_ids").cast("long").alias("captures"))
