"""Where catalog tracks can be played, as periods with unchanged markets.

Only changes are kept: a row for each track and date on which its markets
differ from what was last observed.  Periods are read from the changes, each
ending where the track's next one begins.  A date on which a track wasn't
observed says nothing about it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHANGES = "track_id string, markets array<string>, added array<string>, removed array<string>, dt string"


def observed_markets(snapshot: DataFrame) -> DataFrame:
    """(track_id, markets, dt): the distinct market codes over all rows of a track and date, in order.

    An empty list is an observation of no markets; rows without a track id or
    a list are ignored, and so are NULL codes.
    """
    rows = snapshot.where(F.col("id").isNotNull() & F.col("available_markets").isNotNull())
    codes = rows.select(F.col("id").alias("track_id"), "dt", F.explode_outer("available_markets").alias("code"))
    return codes.groupBy("track_id", "dt").agg(F.sort_array(F.collect_set("code")).alias("markets")).select(
        "track_id", "markets", "dt")


def market_changes(observed: DataFrame, earlier: DataFrame) -> DataFrame:
    """Changes that one date's observations bring to the changes of *earlier* dates.

    The latest markets already lie grouped by track, so the observations are
    brought to them: a broadcast would pass all markets through the driver,
    once for each date.
    """
    last = earlier.groupBy("track_id").agg(F.max_by("markets", "dt").alias("last")).hint("merge")
    none = F.array().cast("array<string>")
    return (observed.join(last, "track_id", "left").where(~F.col("markets").eqNullSafe(F.col("last")))
            .select("track_id", "markets",
                    F.array_except("markets", F.coalesce("last", none)).alias("added"),
                    F.array_except(F.coalesce("last", none), "markets").alias("removed"), "dt"))


def all_changes(observed: DataFrame) -> DataFrame:
    """The changes of all dates at once, for readers without a stored history."""
    last = F.lag("markets").over(Window.partitionBy("track_id").orderBy("dt"))
    none = F.array().cast("array<string>")
    return (observed.withColumn("last", last).where(~F.col("markets").eqNullSafe(F.col("last")))
            .select("track_id", "markets", F.array_except("markets", F.coalesce("last", none)).alias("added"),
                    F.array_except(F.coalesce("last", none), "markets").alias("removed"), "dt"))


def market_periods(changes: DataFrame) -> DataFrame:
    """One row for each change: from when it held and until when (NULL: it still does)."""
    following = F.lead("dt").over(Window.partitionBy("track_id").orderBy("dt"))
    return changes.select("track_id", F.col("dt").alias("valid_from"), following.alias("valid_to"),
                          "markets", "added", "removed")
