"""Landing jobs: from captured response pages to the raw layer.

Every page is validated once; pages that cannot yield records go to a
quarantine table with their reason instead of failing the run, and the
rest are unnested into one landed record per chart entry or search
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake.operators import snapshots
from tracklake.schemas import CATALOG_RECORD, CHART_RECORD
from tracklake.sources import lake, responses, tables

PAGE_COLUMNS = ["capture_id", "page_offset", "page_limit", "fetched_at"]

# Raw landed records: capture, place in the capture, then the API record.
RAW_CHART = T.StructType([T.StructField("capture_id", T.LongType()), T.StructField("pos", T.LongType())]
                         + list(CHART_RECORD.fields))
RAW_CATALOG = T.StructType([T.StructField("capture_id", T.LongType()), T.StructField("page_offset", T.LongType()),
                            T.StructField("item_index", T.LongType())] + list(CATALOG_RECORD.fields))
QUARANTINE_REASONS = {"malformed": "malformed", "error": "error", "empty": "no_records"}


def chart_response_records(spark: SparkSession, lake_dir: str, limit: int = responses.CHART_LIMIT) -> DataFrame:
    """Every chart record of every captured page copy, positions below *limit*."""
    return responses.chart_response_records(tables.chart_responses(spark, lake_dir), limit)


def catalog_response_records(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every catalog record of every captured page copy."""
    return responses.catalog_response_records(tables.catalog_responses(spark, lake_dir))


def catalog_page_window(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per catalog capture, the 50-record pages the collector keeps."""
    return responses.page_window(tables.catalog_responses(spark, lake_dir))


def classified_pages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Both feeds' pages with feed, status and record counts."""
    chart = responses.classify_pages(tables.chart_responses(spark, lake_dir), responses.CHART)
    catalog = responses.classify_pages(tables.catalog_responses(spark, lake_dir), responses.CATALOG)
    return (chart.withColumn("feed", F.lit(responses.CHART))
            .unionByName(catalog.withColumn("feed", F.lit(responses.CATALOG))))


def page_record_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Status and record counts of every captured page of both feeds."""
    return classified_pages(spark, lake_dir).select(
        "feed", *PAGE_COLUMNS, "status", "record_count", "null_elements")


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Classified pages that cannot be landed, with their reason."""
    reason = F.create_map(*[F.lit(x) for kv in QUARANTINE_REASONS.items() for x in kv])[F.col("status")]
    return pages.where(F.col("status") != "ok").select(
        "feed", *PAGE_COLUMNS, "dt", reason.alias("reason"), "body")


def response_quarantine(spark: SparkSession, lake_dir: str, out_root: str | None = None) -> DataFrame:
    """Pages set aside with their reason, written to their own table per date."""
    root = out_root or lake.new_lake(spark, "quarantine")
    path = lake.table_dir(root, lake.QUARANTINE, "responses")
    table = quarantined_pages(classified_pages(spark, lake_dir))
    lake.write_dated(table, path)
    return lake.read_dated(spark, path, schema=table.schema).select(
        "feed", *PAGE_COLUMNS, "dt", "reason", "body")


def landed_chart_records(pages: DataFrame, limit: int = responses.CHART_LIMIT) -> DataFrame:
    """Raw chart records of each date's landed capture.

    The landed capture of a date is the one that started last (its
    earliest page is the latest); of each of its pages the latest copy
    whose body parses is used.  Columns: dt, capture_id, pos and the
    chart record fields.
    """
    landed = snapshots.daily_snapshot(pages, by="first")
    chosen = responses.latest_valid_copies(landed, ["capture_id", "page_offset"])
    recs = responses.unnest_records(chosen, responses.CHART, "i").withColumn(
        "pos", F.col("page_offset") + F.col("i"))
    return recs.where(F.col("pos") < limit).select(
        "dt", "capture_id", "pos", *[F.col(f"record.`{f.name}`").alias(f.name) for f in CHART_RECORD.fields])


def landed_catalog_records(pages: DataFrame, page_size: int = 50, divisor: int = 2) -> DataFrame:
    """Raw catalog records of each date's landed capture.

    Like the chart, the capture that started last counts; only the pages
    of its collection window are kept, each from its latest parsing copy.
    Columns: dt, capture_id, page_offset, item_index and the catalog
    record fields.
    """
    landed = snapshots.daily_snapshot(pages, by="first")
    window = responses.page_window(landed, page_size, divisor).select("capture_id", "page_offset")
    kept = landed.where(F.col("page_limit") == page_size).join(window, ["capture_id", "page_offset"], "left_semi")
    chosen = responses.latest_valid_copies(kept, ["capture_id", "page_offset"])
    recs = responses.unnest_records(chosen, responses.CATALOG, "item_index")
    return recs.select(
        "dt", "capture_id", "page_offset", "item_index",
        *[F.col(f"record.`{f.name}`").alias(f.name) for f in CATALOG_RECORD.fields])


REPORT_SCHEMA = "table_name string, records bigint, dt string"


def land_records(spark: SparkSession, records: DataFrame, pages: DataFrame, raw_path: str, table: str,
                 report_path: str) -> None:
    """Write landed records as raw JSON and a per-date record count next to them.

    The run dates come from the pages, one value per day; a date without
    records is emptied.
    """
    days = sorted(r["dt"] for r in pages.select("dt").distinct().collect())
    counts = lake.write_dated_counted(records, raw_path, days, fmt="json",
                                      ignoreNullFields="false", encoding="UTF-8")
    report = spark.createDataFrame([(table, n, d) for d, n in counts.items() if n > 0], REPORT_SCHEMA)
    lake.write_dated_counted(report, report_path, days)


def land_chart_capture(spark: SparkSession, lake_dir: str, out_root: str | None = None,
                       limit: int = responses.CHART_LIMIT) -> DataFrame:
    """Land each date's chart capture as raw JSON and return the landed records.

    Invalid pages are written to the quarantine table; the raw layer is
    written per date as UTF-8 JSON Lines, replacing only those dates; a
    per-date record count is written next to it.
    """
    root = out_root or lake.new_lake(spark, "land-chart")
    pages = tables.chart_responses(spark, lake_dir)
    classified = responses.classify_pages(pages, responses.CHART).withColumn("feed", F.lit(responses.CHART))
    lake.write_dated(quarantined_pages(classified), lake.table_dir(root, lake.QUARANTINE, "chart_responses"))
    raw_path = lake.table_dir(root, lake.RAW, "top_tracks")
    land_records(spark, landed_chart_records(pages, limit), pages, raw_path, "top_tracks",
                 lake.table_dir(root, lake.RAW, "top_tracks_landing_report"))
    landed = lake.read_raw(spark, raw_path, RAW_CHART, multiline=False)
    return landed.select("dt", "capture_id", "pos", *[f.name for f in CHART_RECORD.fields])


def land_catalog_capture(spark: SparkSession, lake_dir: str, out_root: str | None = None,
                         page_size: int = 50, divisor: int = 2) -> DataFrame:
    """Land each date's catalog capture as raw JSON and return the landed records.

    Only the pages of the collection window are landed, each from its
    latest copy that parses; invalid pages go to the quarantine table.
    """
    root = out_root or lake.new_lake(spark, "land-catalog")
    pages = tables.catalog_responses(spark, lake_dir)
    classified = responses.classify_pages(pages, responses.CATALOG).withColumn("feed", F.lit(responses.CATALOG))
    lake.write_dated(quarantined_pages(classified), lake.table_dir(root, lake.QUARANTINE, "catalog_responses"))
    raw_path = lake.table_dir(root, lake.RAW, "track_lists")
    land_records(spark, landed_catalog_records(pages, page_size, divisor), pages, raw_path, "track_lists",
                 lake.table_dir(root, lake.RAW, "track_lists_landing_report"))
    landed = lake.read_raw(spark, raw_path, RAW_CATALOG, multiline=False)
    return landed.select("dt", "capture_id", "page_offset", "item_index",
                         *[f.name for f in CATALOG_RECORD.fields])
