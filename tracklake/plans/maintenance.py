"""Lake maintenance jobs: raw round trips, date rewrites, the track dimension and market history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import dimension, formats, markets
from tracklake.plans.daily import DEFAULT_AS_OF, catalog_snapshot, chart_snapshot
from tracklake.schemas import CATALOG_RECORD
from tracklake.sources import keyed, lake, tables


def raw_json_round_trip(spark: SparkSession, lake_dir: str, out_root: str | None = None) -> DataFrame:
    """Land each date's catalog snapshot as raw JSON and read it back with the declared schema."""
    root = out_root or lake.new_lake(spark, "raw-round-trip")
    path = lake.table_dir(root, lake.RAW, "track_lists")
    snapshot = catalog_snapshot(spark, lake_dir).select(*[f.name for f in CATALOG_RECORD.fields], "dt")
    lake.write_raw(snapshot, path)
    back = lake.read_raw(spark, path, CATALOG_RECORD, multiline=False)
    return back.select("dt", "id", "name", "popularity", "available_markets", "artists")


def dated_snapshot_rewrite(spark: SparkSession, lake_dir: str, out_root: str | None = None,
                           as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write the formatted chart per date, empty the first date, rewrite the last.

    Returns the row count the table holds afterwards for every landed
    chart date.
    """
    root = out_root or lake.new_lake(spark, "snapshot-rewrite")
    path = lake.table_dir(root, lake.FORMATTED, "top_tracks")
    formatted = formats.format_chart(chart_snapshot(spark, lake_dir), as_of)
    lake.write_dated(formatted, path)
    bounds = tables.chart_tracks(spark, lake_dir).agg(F.min("dt").alias("lo"), F.max("dt").alias("hi")).first()
    lake.write_empty_date(spark, formatted.schema, path, bounds["lo"])
    lake.write_dated(formatted.where(F.col("dt") == bounds["hi"]), path)
    held = lake.read_dated(spark, path, schema=formatted.schema).groupBy("dt").agg(F.count(F.lit(1)).alias("row_count"))
    days = tables.chart_tracks(spark, lake_dir).select("dt").distinct()
    return days.join(held, "dt", "left").fillna(0, ["row_count"]).select("dt", F.col("row_count").cast("long"))


def merge_track_dimension(spark: SparkSession, catalog_tracks: DataFrame, path: str) -> DataFrame:
    """Merge landed catalog records into the dimension stored at *path*."""
    stored = keyed.merge(spark, path, dimension.contributions(catalog_tracks), dimension.merge_dimension)
    return dimension.dimension_view(stored)


def catalog_track_dimension_upsert(spark: SparkSession, lake_dir: str, out_root: str | None = None) -> DataFrame:
    """One row per catalog track id, merged into a persistent keyed table."""
    root = out_root or lake.new_lake(spark, "track-dimension")
    return merge_track_dimension(spark, tables.catalog_tracks(spark, lake_dir), f"{root}/dimension/tracks")


def add_to_market_history(spark: SparkSession, observed: DataFrame, path: str, run_date: str) -> None:
    """Make *observed*, the markets of one date, the newest date of the history at *path*.

    Only that date's changes are written, so running it again changes nothing.
    An older date needs the later ones to be run again after it.
    """
    earlier = lake.read_dated(spark, path, schema=markets.CHANGES).where(F.col("dt") < run_date)
    changes = markets.market_changes(observed, earlier)
    changes.drop("dt").write.mode("overwrite").parquet(lake.date_dir(path, run_date))


def market_availability_history(spark: SparkSession, lake_dir: str, out_root: str | None = None) -> DataFrame:
    """Periods in which each catalog track's markets stayed the same, built date by date.

    The observations are filed by date in one pass, so that each update reads
    its own date and the changes before it.
    """
    root = out_root or lake.new_lake(spark, "markets")
    filed = lake.table_dir(lake.new_lake(spark, "observed-markets"), lake.FORMATTED, "observed_markets")
    lake.write_dated(markets.observed_markets(catalog_snapshot(spark, lake_dir)), filed, rebalance=True)
    path = lake.table_dir(root, lake.USAGE, "market_changes")
    for day in lake.written_dates(spark, filed):
        add_to_market_history(spark, lake.read_date(spark, filed, day), path, day)
    return markets.market_periods(lake.read_dated(spark, path, schema=markets.CHANGES))
