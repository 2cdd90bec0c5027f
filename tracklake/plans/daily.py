"""Daily jobs over a lake directory: formatted tables and usage metrics.

Each job takes a session and the directory holding the landed tables,
builds one lazy plan and, where the job's output is a lake table,
writes it per date before returning what was written.  Given a *run_date*
(``yyyyMMdd``), the writing jobs read, write and return that date alone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import formats, metrics, snapshots
from tracklake.sources import lake, tables

# Processing time stamped on rows when the caller gives none, so that
# reruns of a job give identical tables.
DEFAULT_AS_OF = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)


def _on(df: DataFrame, run_date: str | None) -> DataFrame:
    return df if run_date is None else df.where(F.col("dt") == run_date)


def chart_snapshot(spark: SparkSession, lake_dir: str, run_date: str | None = None) -> DataFrame:
    """Each date's chart capture that counts, all landed columns."""
    return snapshots.daily_snapshot(_on(tables.chart_tracks(spark, lake_dir), run_date))


def catalog_snapshot(spark: SparkSession, lake_dir: str, run_date: str | None = None) -> DataFrame:
    """Each date's catalog capture that counts, all landed columns."""
    return snapshots.daily_snapshot(_on(tables.catalog_tracks(spark, lake_dir), run_date))


def formatted_chart(spark: SparkSession, lake_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                    keep: tuple[str, ...] = ("dt",), run_date: str | None = None) -> DataFrame:
    return formats.format_chart(chart_snapshot(spark, lake_dir, run_date), as_of, keep)


def formatted_catalog(spark: SparkSession, lake_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                      keep: tuple[str, ...] = ("dt",), run_date: str | None = None) -> DataFrame:
    return formats.format_catalog(catalog_snapshot(spark, lake_dir, run_date), as_of, keep)


def _write(spark: SparkSession, table: DataFrame, path: str, run_date: str | None) -> None:
    """Write all dates of *table*, or make it the content of one date, also without rows."""
    if run_date is None:
        lake.write_dated(table, path)
    else:
        lake.publish(table, [path], [run_date])


def _written(spark: SparkSession, path: str, table: DataFrame, run_date: str | None) -> DataFrame:
    return lake.read_dated(spark, path, schema=table.schema, dates=None if run_date is None else [run_date])


def format_chart_tracks(spark: SparkSession, lake_dir: str, out_root: str | None = None,
                        as_of: _dt.datetime = DEFAULT_AS_OF, run_date: str | None = None) -> DataFrame:
    """Formatted chart table: written per date as Parquet, then read back."""
    root = out_root or lake.new_lake(spark, "format-chart")
    path = lake.table_dir(root, lake.FORMATTED, "top_tracks")
    table = formatted_chart(spark, lake_dir, as_of, run_date=run_date)
    _write(spark, table, path, run_date)
    return _written(spark, path, table, run_date).select(*formats.CHART_COLUMNS, "dt")


def format_catalog_tracks(spark: SparkSession, lake_dir: str, out_root: str | None = None,
                          as_of: _dt.datetime = DEFAULT_AS_OF, run_date: str | None = None) -> DataFrame:
    """Formatted catalog table: written per date as Parquet, then read back."""
    root = out_root or lake.new_lake(spark, "format-catalog")
    path = lake.table_dir(root, lake.FORMATTED, "track_lists")
    table = formatted_catalog(spark, lake_dir, as_of, run_date=run_date)
    _write(spark, table, path, run_date)
    return _written(spark, path, table, run_date).select(*formats.CATALOG_COLUMNS, "dt")


def _days(landed: DataFrame) -> list[str]:
    """The run dates of a landed table, one value per calendar day."""
    return sorted(r["dt"] for r in landed.select("dt").distinct().collect())


def usage_destinations(root: str, table: str) -> list[str]:
    """The two destinations every usage table is published to."""
    return [lake.table_dir(f"{root}/local", lake.USAGE, table),
            lake.table_dir(f"{root}/remote", lake.USAGE, table)]


def hot_tracks(spark: SparkSession, lake_dir: str, out_root: str | None = None, run_date: str | None = None) -> DataFrame:
    """Hot tracks per date, published to both destinations; returned by score, highest first."""
    root = out_root or lake.new_lake(spark, "hot-tracks")
    table = metrics.hot_track_rows(formatted_chart(spark, lake_dir, run_date=run_date),
                                   formatted_catalog(spark, lake_dir, run_date=run_date))
    dests = usage_destinations(root, "hot_tracks")
    days = [set(_days(_on(t(spark, lake_dir), run_date))) for t in (tables.chart_tracks, tables.catalog_tracks)]
    lake.publish(table, dests, sorted(days[0] & days[1]))
    return (_written(spark, dests[0], table, run_date).select(*metrics.HOT_TRACK_COLUMNS, "dt")
            .orderBy(*metrics.hot_order(), "dt"))


def artist_track_count_metrics(spark: SparkSession, lake_dir: str, out_root: str | None = None,
                               as_of: _dt.datetime = DEFAULT_AS_OF, run_date: str | None = None) -> DataFrame:
    """Artist track counts per date, published to both destinations; returned by count, highest first."""
    root = out_root or lake.new_lake(spark, "artist-counts")
    table = metrics.artist_track_count_rows(formatted_catalog(spark, lake_dir, as_of, run_date=run_date), as_of)
    dests = usage_destinations(root, "artist_track_count_metrics")
    lake.publish(table, dests, _days(_on(tables.catalog_tracks(spark, lake_dir), run_date)))
    return (_written(spark, dests[0], table, run_date).select(*metrics.ARTIST_COUNT_COLUMNS, "dt")
            .orderBy(*metrics.artist_order(), "dt"))


def hot_tracks_top_k_by_day(spark: SparkSession, lake_dir: str, k: int = 100) -> DataFrame:
    """The k best hot-track rows of each date, ranked."""
    hot = metrics.hot_track_rows(formatted_chart(spark, lake_dir), formatted_catalog(spark, lake_dir))
    return metrics.hot_tracks_top_k(hot, k)


def hot_artists_by_day(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Hot-track matches of each date rolled up to the chart artist."""
    hot = metrics.hot_track_rows(formatted_chart(spark, lake_dir), formatted_catalog(spark, lake_dir))
    return metrics.hot_artists(hot)


def cross_feed_matches(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every chart-catalog match per date with both feeds' measures."""
    chart = formatted_chart(spark, lake_dir, keep=("dt", "pos"))
    return metrics.cross_feed_matches(chart, formatted_catalog(spark, lake_dir))


def artist_track_counts_all_time(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Distinct tracks per exact first artist over the whole history."""
    return metrics.artist_track_counts_all_time(tables.catalog_tracks(spark, lake_dir))


def artist_track_count_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Day-over-day change of each artist group's track count."""
    counts = metrics.artist_track_count_rows(formatted_catalog(spark, lake_dir))
    return metrics.artist_track_count_changes(counts)


def effective_captures(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per landed table and date, the capture that counts and what it superseded."""
    return snapshots.effective_captures({
        tables.CHART_TRACKS: tables.chart_tracks(spark, lake_dir),
        tables.CATALOG_TRACKS: tables.catalog_tracks(spark, lake_dir),
    })
