"""Which songs will be on the next chart, learned from how earlier charts followed each other.

A song's state before a chart is how many of the last few charts held it,
whether it ever charted, and its popularity.  For each earlier chart but the
first, the songs are counted by the state they were in and by whether they
appeared; the share for a state is the forecast for a song in it now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Charts that a state looks back on.
LOOK_BACK = 5


def _state(at: Column) -> Column:
    """The state of a song before the chart numbered *at*, from its ``charted`` numbers and popularity."""
    before = F.filter("charted", lambda i: i < at)
    recent = F.size(F.filter(before, lambda i: i >= at - LOOK_BACK))
    return F.struct(recent.alias("recent"), (F.size(before) > 0).alias("ever"),
                    F.coalesce(F.floor(F.col("popularity") / 10), F.lit(-1)).alias("popularity"))


def chart_presence(songs: DataFrame, entries: DataFrame, target: str) -> DataFrame:
    """(track_key, artist_key, probability) of each song being on the chart of date *target*.

    *songs* has one row (track_key, artist_key, popularity) per song;
    *entries* the rows (dt, track_key, artist_key) of earlier charts.  A state
    never met counts as even odds that shrink with each song seen in it.
    """
    keys = ["track_key", "artist_key"]
    days = sorted(r["dt"] for r in entries.select("dt").distinct().collect() if r["dt"] < target)
    number = F.array_position(F.array(*map(F.lit, days)).cast("array<string>"), F.col("dt")).cast("int")
    charted = (entries.where(F.col("dt") < target).groupBy(*keys)
               .agg(F.collect_set(number).alias("charted")))
    known = songs.join(charted, keys, "left").withColumn(
        "charted", F.coalesce("charted", F.array().cast("array<int>")))
    # A song that never charted is in one state before all charts, so one row stands for all of them.
    never, last = F.size("charted") == 0, F.lit(len(days))
    past = F.explode(F.when(never, F.array(last)).otherwise(F.sequence(F.lit(2), last)))
    shares = (known.where(last >= 2).select("charted", "popularity", F.when(never, last - 1).otherwise(1).alias("times"), past.alias("at"))
              .select(_state(F.col("at")).alias("state"), F.array_contains("charted", F.col("at")).alias("hit"), "times")
              .groupBy("state").agg(((F.count_if("hit") + 1) / (F.sum("times") + 2)).alias("share")))
    now = known.select(*keys, _state(F.lit(len(days) + 1)).alias("state"))
    return now.join(shares, "state", "left").select(*keys, F.coalesce("share", F.lit(0.5)).alias("probability"))
