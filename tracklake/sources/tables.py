"""Readers of the tables of a music lake directory.

A lake directory holds ``chart_tracks``, ``catalog_tracks``,
``chart_responses`` and ``catalog_responses`` as Parquet, for the match
quality ``recording_isrcs``, and for backfills ``backfill_pages``.  Readers return
lazy DataFrames: Catalyst prunes unused columns and pushes filters into
the scan, so callers select what they need and nothing more is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CHART_TRACKS = "chart_tracks"
CATALOG_TRACKS = "catalog_tracks"
CHART_RESPONSES = "chart_responses"
CATALOG_RESPONSES = "catalog_responses"
RECORDING_ISRCS = "recording_isrcs"
BACKFILL_PAGES = "backfill_pages"


def table_path(lake_dir: str, name: str) -> str:
    return f"{lake_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """One table of a lake directory."""
    return spark.read.parquet(table_path(lake_dir, name))


def chart_tracks(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, CHART_TRACKS)


def catalog_tracks(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, CATALOG_TRACKS)


def chart_responses(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, CHART_RESPONSES)


def catalog_responses(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, CATALOG_RESPONSES)


def recording_isrcs(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, RECORDING_ISRCS)


def backfill_pages(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, BACKFILL_PAGES)
