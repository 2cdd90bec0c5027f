"""Cross-feed matching of chart entries and catalog records.

The feeds share no identifier, so rows match on normalised title and
artist name within the same run date.  The match is an inner equi-join
on (dt, title key, artist key): many-to-many, repeats kept, NULL keys
never matching.  Catalyst picks the join strategy from sizes; adaptive
execution splits skewed key partitions (a song with many releases)
instead of sending one hot key to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.columns import match_key

KEYS = ["dt", "track_key", "artist_key"]


def with_keys(df: DataFrame, title: str = "track_name", artist: str = "artist_name") -> DataFrame:
    """Add ``track_key`` and ``artist_key`` computed from *title* and *artist*."""
    return df.withColumns({"track_key": match_key(title), "artist_key": match_key(artist)})


def match_tracks(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every chart row paired with every catalog row of equal keys and dt.

    Both inputs carry ``dt``, ``track_key`` and ``artist_key``; the other
    column names must not collide.
    """
    return chart.join(catalog, KEYS, "inner")


def known_keys(df: DataFrame) -> DataFrame:
    """Distinct (dt, track_key, artist_key) of *df* with both keys non-NULL."""
    return df.select(*KEYS).where(
        F.col("track_key").isNotNull() & F.col("artist_key").isNotNull()).distinct()



def unmatched(side: DataFrame, other: DataFrame) -> DataFrame:
    """Rows of *side* (with keys) whose (dt, keys) no row of *other* has.

    ``reason`` is ``null_key`` when a key is NULL, else ``no_partner``.
    Only dates present in *other* are considered.
    """
    other_keys = known_keys(other)
    other_days = other.select("dt").distinct()
    on_common_days = side.join(other_days, "dt", "left_semi")
    missing = on_common_days.join(other_keys, KEYS, "left_anti")
    reason = F.when(F.col("track_key").isNull() | F.col("artist_key").isNull(), "null_key").otherwise("no_partner")
    return missing.withColumn("reason", reason)
