"""Usage metrics: hot tracks and artist track counts, and their variants."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.columns import (
    audit_time,
    dual_score,
    duration_minutes,
    first_artist,
    market_count,
)
from tracklake.operators.matching import match_tracks, with_keys

HOT_TRACK_COLUMNS = ["track_name", "artist_name", "dual_score", "playcount", "listeners", "country_cnt"]
ARTIST_COUNT_COLUMNS = ["artist_id", "artist_name", "track_count", "processed_at_utc"]


def catalog_match_side(catalog: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Catalog columns the match needs, from a formatted catalog table."""
    keyed = with_keys(catalog)
    return keyed.select(
        "dt", "track_key", "artist_key", "popularity",
        F.col("duration_ms").alias("duration_ms_sp"),
        "album_name", "album_id", "available_markets", *extra)


def enrich_tracks(matched: DataFrame) -> DataFrame:
    """Add ``dual_score``, ``duration_min`` and ``country_cnt`` to matches."""
    return matched.withColumns({
        "dual_score": dual_score("playcount", "popularity"),
        "duration_min": duration_minutes("duration_ms_sp"),
        "country_cnt": market_count("available_markets"),
    })


def hot_track_rows(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unordered hot-track rows with ``dt`` from formatted chart and catalog tables."""
    chart_side = with_keys(chart).select(
        "dt", "track_key", "artist_key", "track_name", "artist_name", "playcount", "listeners")
    matched = match_tracks(chart_side, catalog_match_side(catalog))
    return enrich_tracks(matched).select(*HOT_TRACK_COLUMNS, "dt")


def hot_order(first: tuple[str, ...] = ()) -> list:
    """Score descending with NULLs last, ties by the other columns ascending."""
    return [*first, F.col("dual_score").desc_nulls_last(),
            *[F.col(c).asc_nulls_first() for c in HOT_TRACK_COLUMNS if c != "dual_score"]]


def hot_tracks(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Hot tracks of every date both feeds have, sorted within each date.

    Every match is a hot track (no limit); duplicates from repeated
    records or several releases of a song are kept.
    """
    return hot_track_rows(chart, catalog).orderBy(*hot_order(("dt",)))


def hot_tracks_top_k(hot: DataFrame, k: int = 100) -> DataFrame:
    """The *k* best hot-track rows of each date, with a 1-based rank.

    Spark plans the ranked window with a group limit inside every map
    task, before the shuffle, so a date's final ranking sees at most *k*
    rows per map task however many matches the date has.  Identical rows
    take consecutive ranks.
    """
    w = Window.partitionBy("dt").orderBy(*hot_order())
    ranked = hot.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "dt", F.col("rank").cast("int").alias("rank"), *HOT_TRACK_COLUMNS)


def cross_feed_matches(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every match with both feeds' measures, including ``duration_min``.

    *chart* is a formatted chart table that also carries ``pos``;
    *catalog* a formatted catalog table.
    """
    chart_side = with_keys(chart).select(
        "dt", "track_key", "artist_key", F.col("pos").alias("chart_pos"),
        "track_name", "artist_name", "playcount", "listeners")
    matched = match_tracks(chart_side, catalog_match_side(catalog, ("track_id",)))
    return enrich_tracks(matched).select(
        "dt", "chart_pos", "track_name", "artist_name", "track_id", "album_id",
        "album_name", "popularity", "playcount", "listeners", "dual_score",
        "duration_min", "country_cnt")


def artist_track_count_rows(catalog: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Unordered per-date artist track counts from a formatted catalog table.

    Groups are exact (artist_id, artist_name) pairs; NULL is a group
    value; NULL track ids are not counted.  Spark plans the distinct
    count as two aggregations whose first is keyed by the track id too,
    so one artist holding a large share of rows is still spread out.
    """
    counts = catalog.groupBy("dt", "artist_id", "artist_name").agg(
        F.count_distinct("track_id").alias("track_count"))
    return counts.select(
        "artist_id", "artist_name", "track_count",
        audit_time(as_of).alias("processed_at_utc"), "dt")


def artist_order(first: tuple[str, ...] = ()) -> list:
    return [*first, F.col("track_count").desc(), F.col("artist_id").asc_nulls_first(),
            F.col("artist_name").asc_nulls_first()]


def artist_track_counts(catalog: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Artist track counts per date, by count descending within each date."""
    return artist_track_count_rows(catalog, as_of).orderBy(*artist_order(("dt",)))


def artist_track_counts_all_time(catalog_tracks: DataFrame) -> DataFrame:
    """Distinct tracks per exact first artist over every capture and date."""
    rows = catalog_tracks.select(
        first_artist("id").alias("artist_id"), first_artist("name").alias("artist_name"),
        F.col("id").alias("track_id"), "dt")
    return rows.groupBy("artist_id", "artist_name").agg(
        F.count_distinct("track_id").alias("track_count"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )


def previous_value_change(df: DataFrame, keys: list[str], value: str,
                          prev_name: str, change_name: str) -> DataFrame:
    """Attach the value at the key's previous date and the change since.

    The window is partitioned by the entity key, whose history holds at
    most one row per date, so no partition grows with the data volume.
    """
    w = Window.partitionBy(*keys).orderBy("dt")
    return df.withColumns({
        "prev_dt": F.lag("dt").over(w),
        prev_name: F.lag(value).over(w),
    }).withColumn(change_name, F.col(value) - F.col(prev_name))


def artist_track_count_changes(counts: DataFrame) -> DataFrame:
    """Day-over-day change of each exact artist group's track count."""
    out = previous_value_change(
        counts.select("artist_id", "artist_name", "dt", "track_count"),
        ["artist_id", "artist_name"], "track_count", "prev_track_count", "change")
    return out.select("artist_id", "artist_name", "dt", "track_count",
                      "prev_dt", "prev_track_count", "change")


def hot_artists(hot: DataFrame) -> DataFrame:
    """Per date and chart artist name: summed score, matched rows, distinct titles.

    A roll-up of hot-track rows for artist dashboards; names are the
    chart's own spelling, and a NULL score adds nothing to the sum.
    """
    return hot.groupBy("dt", "artist_name").agg(
        F.try_sum("dual_score").alias("total_score"),
        F.count(F.lit(1)).alias("matched_rows"),
        F.count_distinct("track_name").alias("distinct_titles"))
