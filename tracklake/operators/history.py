"""Histories across run dates: chart runs, position moves, popularity trends.

Windows here are partitioned by an entity key (a track, an artist),
whose history holds at most one row per date, so partitions stay small
however large a date grows.  Date-to-previous-date lookups use the list
of chart dates, one row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.columns import lenient_long, match_key

PAIR = ["track_key", "artist_key"]


def chart_positions(chart_snapshot: DataFrame) -> DataFrame:
    """Per date and key pair (both non-NULL), position = 1 + smallest pos."""
    keyed = chart_snapshot.select(
        "dt", "pos", match_key("name").alias("track_key"),
        match_key(F.col("artist.name")).alias("artist_key"))
    return (keyed.where(F.col("track_key").isNotNull() & F.col("artist_key").isNotNull())
            .groupBy("dt", *PAIR).agg((F.min("pos") + 1).alias("position")))


def previous_dates(dates: DataFrame) -> DataFrame:
    """Each date with the previous date of the same list (NULL for the first).

    *dates* holds one row per date, a list bounded by the calendar, so
    the single ordered window over it stays tiny.
    """
    return dates.select("dt").distinct().withColumn(
        "prev_dt", F.lag("dt").over(Window.orderBy("dt")))


def position_movers(chart_snapshot: DataFrame) -> DataFrame:
    """Key pairs on a chart date and the previous chart date, with the move."""
    pos = chart_positions(chart_snapshot)
    dates = previous_dates(chart_snapshot.select("dt")).where(F.col("prev_dt").isNotNull())
    prev = pos.select(F.col("dt").alias("prev_dt"), *PAIR, F.col("position").alias("prev_position"))
    return (pos.join(dates, "dt").join(prev, ["prev_dt", *PAIR])
            .select("dt", *PAIR, "position", "prev_dt", "prev_position",
                    (F.col("prev_position") - F.col("position")).alias("change")))


def new_entries(chart_snapshot: DataFrame) -> DataFrame:
    """Key pairs on a chart date that the previous chart date lacks."""
    pos = chart_positions(chart_snapshot)
    dates = previous_dates(chart_snapshot.select("dt")).where(F.col("prev_dt").isNotNull())
    prev = pos.select(F.col("dt").alias("prev_dt"), *PAIR)
    return (pos.join(dates, "dt").join(prev, ["prev_dt", *PAIR], "left_anti")
            .select("dt", *PAIR, "position"))


def chart_track_history(chart_snapshot: DataFrame) -> DataFrame:
    """Each chart key pair's first and last date, days charted, best position, plays."""
    keyed = chart_snapshot.select(
        "dt", "pos", match_key("name").alias("track_key"),
        match_key(F.col("artist.name")).alias("artist_key"),
        lenient_long("playcount").alias("plays"))
    return (keyed.where(F.col("track_key").isNotNull() & F.col("artist_key").isNotNull())
            .groupBy(*PAIR).agg(
                F.min("dt").alias("first_dt"),
                F.max("dt").alias("last_dt"),
                F.count_distinct("dt").alias("days_on_chart"),
                (F.min("pos") + 1).alias("best_position"),
                F.try_sum("plays").alias("total_playcount")))


def artist_play_totals(chart_snapshot: DataFrame) -> DataFrame:
    """Per date and normalised artist: plays, listeners, entries, best position."""
    keyed = chart_snapshot.select(
        "dt", "pos", match_key(F.col("artist.name")).alias("artist_key"),
        lenient_long("playcount").alias("plays"), lenient_long("listeners").alias("listeners"))
    return keyed.groupBy("dt", "artist_key").agg(
        F.try_sum("plays").alias("plays"),
        F.try_sum("listeners").alias("listeners"),
        F.count(F.lit(1)).alias("entries"),
        (F.min("pos") + 1).alias("best_position"))


def popularity_trend(catalog_snapshot: DataFrame) -> DataFrame:
    """Each track's popularity per date and the change since its previous date."""
    per_day = (catalog_snapshot.where(F.col("id").isNotNull())
               .groupBy(F.col("id").alias("track_id"), "dt")
               .agg(F.max("popularity").alias("popularity")))
    w = Window.partitionBy("track_id").orderBy("dt")
    return per_day.select(
        "track_id", "dt", "popularity",
        F.lag("dt").over(w).alias("prev_dt"),
        F.lag("popularity").over(w).alias("prev_popularity"),
    ).withColumn("change", F.col("popularity") - F.col("prev_popularity"))
