"""Declared schemas of the landed and captured tables.

Raw JSON is never read with schema inference: inference breaks on empty
or sparse input and costs an extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
B = T.BooleanType()

EXTERNAL_URLS = T.StructType([T.StructField("spotify", S)])

ARTIST = T.StructType([
    T.StructField("external_urls", EXTERNAL_URLS),
    T.StructField("href", S),
    T.StructField("id", S),
    T.StructField("name", S),
    T.StructField("type", S),
    T.StructField("uri", S),
])

ALBUM_IMAGE = T.StructType([
    T.StructField("height", L),
    T.StructField("width", L),
    T.StructField("url", S),
])

ALBUM = T.StructType([
    T.StructField("album_type", S),
    T.StructField("artists", T.ArrayType(ARTIST)),
    T.StructField("available_markets", T.ArrayType(S)),
    T.StructField("external_urls", EXTERNAL_URLS),
    T.StructField("href", S),
    T.StructField("id", S),
    T.StructField("images", T.ArrayType(ALBUM_IMAGE)),
    T.StructField("is_playable", B),
    T.StructField("name", S),
    T.StructField("release_date", S),
    T.StructField("release_date_precision", S),
    T.StructField("total_tracks", L),
    T.StructField("type", S),
    T.StructField("uri", S),
])

# One catalog search record, fields in the API's order.
CATALOG_RECORD = T.StructType([
    T.StructField("album", ALBUM),
    T.StructField("artists", T.ArrayType(ARTIST)),
    T.StructField("available_markets", T.ArrayType(S)),
    T.StructField("disc_number", L),
    T.StructField("duration_ms", L),
    T.StructField("explicit", B),
    T.StructField("external_ids", T.StructType([T.StructField("isrc", S)])),
    T.StructField("external_urls", EXTERNAL_URLS),
    T.StructField("href", S),
    T.StructField("id", S),
    T.StructField("is_local", B),
    T.StructField("is_playable", B),
    T.StructField("name", S),
    T.StructField("popularity", L),
    T.StructField("preview_url", S),
    T.StructField("track_number", L),
    T.StructField("type", S),
    T.StructField("uri", S),
])

# One chart record.  Counters are text: the API sends strings or numbers.
CHART_RECORD = T.StructType([
    T.StructField("name", S),
    T.StructField("duration", S),
    T.StructField("playcount", S),
    T.StructField("listeners", S),
    T.StructField("mbid", S),
    T.StructField("url", S),
    T.StructField("streamable", T.StructType([
        T.StructField("#text", S), T.StructField("fulltrack", S)])),
    T.StructField("artist", T.StructType([
        T.StructField("name", S), T.StructField("mbid", S), T.StructField("url", S)])),
    T.StructField("image", T.ArrayType(T.StructType([
        T.StructField("#text", S), T.StructField("size", S)]))),
])

CAPTURE_FIELDS = [
    T.StructField("capture_id", L),
    T.StructField("dt", S),
    T.StructField("fetched_at", T.TimestampType()),
]

# Landed tables: one row per record, plus the capture it came from.
CATALOG_TRACKS = T.StructType(list(CATALOG_RECORD.fields) + CAPTURE_FIELDS)
CHART_TRACKS = T.StructType(
    list(CHART_RECORD.fields) + [T.StructField("pos", L)] + CAPTURE_FIELDS)

# Captured API pages, one row per page request.
RESPONSES = T.StructType([
    T.StructField("capture_id", L),
    T.StructField("page_offset", L),
    T.StructField("page_limit", L),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("dt", S),
    T.StructField("body", S),
])

# Pages of both feeds that were collected later.
LATE_PAGES = T.StructType(list(RESPONSES.fields) + [T.StructField("feed", S)])


def ddl(data_type: T.DataType) -> str:
    """DDL text of a type, with every field name quoted (``#text`` needs it)."""
    if isinstance(data_type, T.StructType):
        inner = ", ".join(f"`{f.name}`: {ddl(f.dataType)}" for f in data_type.fields)
        return f"struct<{inner}>"
    if isinstance(data_type, T.ArrayType):
        return f"array<{ddl(data_type.elementType)}>"
    return data_type.simpleString()
