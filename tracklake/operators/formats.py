"""Formatters: landed nested records to flat, typed tables.

Both are a single projection (one row in, one row out), so they run as
one pipelined stage with no shuffle.  The date column ``dt`` passes
through untouched so the result can be written partitioned by date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.columns import (
    audit_time,
    first_artist,
    image_by_height,
    image_by_size,
    lenient_long,
)

CHART_COLUMNS = [
    "track_name", "artist_name", "playcount", "listeners", "duration_ms",
    "track_mbid", "artist_mbid", "track_url", "artist_url", "cover_image",
    "ingestion_time_utc",
]

CATALOG_COLUMNS = [
    "track_name", "track_id", "duration_ms", "explicit", "popularity",
    "preview_url", "track_number", "disc_number", "isrc", "track_url",
    "track_uri", "is_playable", "is_local", "available_markets",
    "artist_name", "artist_id", "artist_url", "artist_uri", "album_name",
    "album_id", "album_type", "release_date", "release_date_precision",
    "album_total_tracks", "album_url", "album_uri", "cover_image",
    "ingestion_time_utc",
]


def flatten(mapping: dict[str, str | Column]) -> list[Column]:
    """Columns named by *mapping*: output name to a nested path or Column.

    A NULL parent struct gives NULL for every field below it.
    """
    return [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()]


def chart_columns(as_of: _dt.datetime | None = None) -> dict[str, Column | str]:
    """The eleven formatted chart columns, in table order.

    ``duration`` is renamed ``duration_ms`` without unit conversion, as
    the feed documents no unit and no metric reads it.
    """
    return {
        "track_name": "name",
        "artist_name": "artist.name",
        "playcount": lenient_long("playcount"),
        "listeners": lenient_long("listeners"),
        "duration_ms": lenient_long("duration"),
        "track_mbid": "mbid",
        "artist_mbid": "artist.mbid",
        "track_url": "url",
        "artist_url": "artist.url",
        "cover_image": image_by_size("image", "extralarge"),
        "ingestion_time_utc": audit_time(as_of),
    }


def catalog_columns(as_of: _dt.datetime | None = None) -> dict[str, Column | str]:
    """The 28 formatted catalog columns, in table order.

    Only the first credited artist is kept, and the cover is the first
    album image at least 300 pixels tall.
    """
    return {
        "track_name": "name",
        "track_id": "id",
        "duration_ms": "duration_ms",
        "explicit": "explicit",
        "popularity": "popularity",
        "preview_url": "preview_url",
        "track_number": "track_number",
        "disc_number": "disc_number",
        "isrc": "external_ids.isrc",
        "track_url": "external_urls.spotify",
        "track_uri": "uri",
        "is_playable": "is_playable",
        "is_local": "is_local",
        "available_markets": "available_markets",
        "artist_name": first_artist("name"),
        "artist_id": first_artist("id"),
        "artist_url": first_artist("external_urls.spotify"),
        "artist_uri": first_artist("uri"),
        "album_name": "album.name",
        "album_id": "album.id",
        "album_type": "album.album_type",
        "release_date": "album.release_date",
        "release_date_precision": "album.release_date_precision",
        "album_total_tracks": "album.total_tracks",
        "album_url": "album.external_urls.spotify",
        "album_uri": "album.uri",
        "cover_image": image_by_height("album.images", 300),
        "ingestion_time_utc": audit_time(as_of),
    }


def format_chart(raw: DataFrame, as_of: _dt.datetime | None = None,
                 keep: tuple[str, ...] = ("dt",)) -> DataFrame:
    """Landed chart records to the formatted chart table (+ *keep* columns)."""
    return raw.select(*flatten(chart_columns(as_of)), *keep)


def format_catalog(raw: DataFrame, as_of: _dt.datetime | None = None,
                   keep: tuple[str, ...] = ("dt",)) -> DataFrame:
    """Landed catalog records to the formatted catalog table (+ *keep* columns)."""
    return raw.select(*flatten(catalog_columns(as_of)), *keep)
