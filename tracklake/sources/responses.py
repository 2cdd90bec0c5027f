"""Captured API response pages: validation, unnesting and page selection.

Each page body is parsed once into a VARIANT with ``try_parse_json``:
invalid JSON (a body cut off mid-text) gives NULL instead of failing the
job, so it can be classified and quarantined, and typed fields are read
from the variant without a second parse.  Pages are independent rows, so
all of this is a per-row projection plus an ``explode`` and needs no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.schemas import CATALOG_RECORD, CHART_RECORD, ddl

CHART = "chart"
CATALOG = "catalog"

# JSON path of each feed's record array inside a page body.
RECORD_PATHS = {CHART: "$.tracks.track", CATALOG: "$.tracks.items"}
RECORD_TYPES = {CHART: CHART_RECORD, CATALOG: CATALOG_RECORD}

# Records the chart request asks for.
CHART_LIMIT = 500


def parsed(body: Column | str = "body") -> Column:
    """The body as a VARIANT; NULL when it is not valid JSON."""
    b = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(b)


def record_array(v: Column, feed: str) -> Column:
    """The feed's record array as ARRAY<VARIANT>; NULL when missing."""
    return F.try_variant_get(v, RECORD_PATHS[feed], "array<variant>")


def holds_records(feed: str, body: Column | str = "body") -> Column:
    """Is the body valid JSON with the feed's record array?"""
    return record_array(parsed(body), feed).isNotNull()


def classify_pages(pages: DataFrame, feed: str) -> DataFrame:
    """Add ``status``, ``record_count`` and ``null_elements`` to every page.

    status is ``malformed`` (not valid JSON), ``error`` (a top-level
    ``error`` key), ``empty`` (no record array) or ``ok``.
    """
    v = parsed("body")
    with_v = pages.withColumn("_v", v).withColumn("_records", record_array(F.col("_v"), feed))
    status = (F.when(F.col("_v").isNull(), "malformed")
              .when(F.variant_get(F.col("_v"), "$.error", "variant").isNotNull(), "error")
              .when(F.col("_records").isNull(), "empty")
              .otherwise("ok"))
    nulls = F.size(F.filter(F.col("_records"), lambda e: e.isNull() | F.is_variant_null(e)))
    total = F.size(F.col("_records"))
    ok = F.col("status") == "ok"
    return (with_v.withColumn("status", status)
            .withColumn("null_elements", F.when(ok, nulls).otherwise(0).cast("long"))
            .withColumn("record_count", F.when(ok, total - nulls).otherwise(0).cast("long"))
            .drop("_v", "_records"))


def unnest_records(pages: DataFrame, feed: str, index_name: str = "index") -> DataFrame:
    """One row per non-null record of every page, bag semantics.

    Invalid bodies and bodies without the record array give no rows.
    Adds *index_name* (0-based place in the array) and ``record`` typed
    with the feed's record schema; counters sent as JSON numbers become
    their decimal text.  Every page copy is unnested: a page stored twice
    gives its records twice.
    """
    records = record_array(parsed("body"), feed)
    exploded = pages.select("*", F.posexplode(records).alias(index_name, "_rec"))
    kept = exploded.where(F.col("_rec").isNotNull() & ~F.is_variant_null(F.col("_rec")))
    typed = F.try_variant_get(F.col("_rec"), "$", ddl(RECORD_TYPES[feed]))
    return kept.withColumn("record", typed).drop("_rec").withColumn(
        index_name, F.col(index_name).cast("long"))


def chart_response_records(pages: DataFrame, limit: int = CHART_LIMIT) -> DataFrame:
    """Chart records of every captured page, with chart position < *limit*."""
    recs = unnest_records(pages, CHART, "i").withColumn("pos", F.col("page_offset") + F.col("i"))
    return recs.where(F.col("pos") < limit).select(
        "capture_id", "page_offset", "fetched_at", "pos",
        F.col("record.name").alias("name"),
        F.col("record.artist.name").alias("artist_name"),
        F.col("record.playcount").alias("playcount"),
        F.col("record.listeners").alias("listeners"),
    )


def catalog_response_records(pages: DataFrame) -> DataFrame:
    """Catalog records of every captured page, count requests included."""
    recs = unnest_records(pages, CATALOG, "item_index")
    first = F.get(F.col("record.artists"), 0)
    return recs.select(
        "capture_id", "page_offset", "page_limit", "fetched_at", "item_index",
        F.col("record.id").alias("track_id"),
        F.col("record.name").alias("track_name"),
        F.col("record.popularity").alias("popularity"),
        first["id"].alias("artist_id"),
        F.array_size(F.col("record.available_markets")).alias("market_count"),
    )


def latest_valid_copies(pages: DataFrame, key: list[str], require_records: str | None = None) -> DataFrame:
    """Of every page's copies, the one with the latest ``fetched_at`` whose body parses.

    Among copies fetched at the same time, the one that asked for more records
    wins.  With *require_records* set to a feed, the copy must also hold that
    feed's record array.  One aggregation per page key keeps the winning
    copy (``max_by``), combining map-side so only one body per page and
    map task crosses the shuffle.
    """
    good = parsed("body").isNotNull() if require_records is None else holds_records(require_records)
    rest = [c for c in pages.columns if c not in key]
    best = pages.where(good).groupBy(*key).agg(
        F.max_by(F.struct(*rest), F.struct("fetched_at", "page_limit")).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in rest])


def count_request_totals(pages: DataFrame) -> DataFrame:
    """Per capture, ``total`` from its one-record count request.

    The latest copy with valid JSON is used; a missing, invalid or
    non-integer total gives 0.  Captures without a count request are not
    listed (callers treat them as total 0).
    """
    counts = pages.where(F.col("page_limit") == 1)
    latest = latest_valid_copies(counts, ["capture_id"])
    raw_total = F.variant_get(parsed("body"), "$.tracks.total", "variant")
    is_integer = F.schema_of_variant(raw_total) == "BIGINT"
    total = F.when(is_integer, F.try_variant_get(raw_total, "$", "long"))
    return latest.select("capture_id", F.coalesce(total, F.lit(0)).cast("long").alias("total"))


def page_window(pages: DataFrame, page_size: int = 50, divisor: int = 2) -> DataFrame:
    """The pages a collector keeps: offsets below ``total div divisor``.

    One row per capture and distinct offset of its *page_size* pages
    (any copy) that is a multiple of *page_size* and below the capture's
    count-request total divided by *divisor*.  Columns: capture_id, dt,
    total, page_offset.
    """
    totals = count_request_totals(pages)
    data_pages = pages.where(F.col("page_limit") == page_size).select(
        "capture_id", "dt", "page_offset").distinct()
    joined = data_pages.join(totals, "capture_id", "left").withColumn(
        "total", F.coalesce(F.col("total"), F.lit(0)).cast("long"))
    keep = (F.col("page_offset") % page_size == 0) & (F.col("page_offset") < F.floor(F.col("total") / divisor))
    return joined.where(keep).select("capture_id", "dt", "total", "page_offset")
