"""The daily lake refresh: responses to raw, formatted, usage and index layers.

One run handles a set of run dates with one ``as_of``.  Every step
writes only the dates it handles (dynamic partition overwrite), reading
its input from the layer the previous step wrote, so a rerun, or a
restart after a stop at any step, redoes the steps and leaves the same
tables; other dates are never touched.  Steps run once for all the
run's dates rather than once per date.  Jobs that run date after date first
file the pages by date, so that each run reads only its own.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake.operators import formats, metrics
from tracklake.plans.daily import DEFAULT_AS_OF, usage_destinations
from tracklake.plans.export import ARTIST_METRICS, HOT_TRACKS, export_tables, raise_on_failure
from tracklake.plans.landing import (
    RAW_CATALOG,
    RAW_CHART,
    landed_catalog_records,
    landed_chart_records,
    quarantined_pages,
)
from tracklake.sources import lake, responses, tables

#: Run dates that are refreshed side by side.
AT_ONCE = 8

STATUS_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("dt", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("had_records", T.BooleanType()),
])


def _on(df: DataFrame, dates: list[str]) -> DataFrame:
    return df.where(F.col("dt").isin(dates))


def file_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """The same pages, written once to a folder per date, from which a run reads its date alone."""
    path = lake.new_lake(spark, "pages")
    lake.write_dated(pages, path, rebalance=True)
    return lake.read_dated(spark, path, schema=pages.schema)


def refresh(spark: SparkSession, chart_pages: DataFrame, catalog_pages: DataFrame, root: str,
            dates: list[str], as_of: _dt.datetime = DEFAULT_AS_OF, transport_factory=None) -> DataFrame:
    """Take *dates* from captured pages through every layer under *root*.

    A table is written for each date for which its feeds have pages, also
    with zero rows, so nothing of an earlier run stays.  Returns one row per
    (layer, table_name, dt) written with its row count; ``had_records`` is
    false where the pages of a feed that the table needs held no records.
    The same rows are stored under ``<root>/runs``.  Rows are counted in one
    pass over the files written to all layers before the index.  With a
    *transport_factory*, documents are sent through it.
    """
    chart_pages, catalog_pages = _on(chart_pages, dates), _on(catalog_pages, dates)
    paged = (chart_pages.select("dt", F.lit(responses.CHART).alias("feed"))
             .unionByName(catalog_pages.select("dt", F.lit(responses.CATALOG).alias("feed"))).distinct().collect())
    chart_days, catalog_days = (sorted(r["dt"] for r in paged if r["feed"] == feed)
                                for feed in (responses.CHART, responses.CATALOG))
    both = sorted(set(chart_days) & set(catalog_days))

    # Raw layer: unusable pages of both feeds to quarantine, then each date's capture as JSON.
    classified = [responses.classify_pages(p, feed).withColumn("feed", F.lit(feed))
                  for feed, p in [(responses.CHART, chart_pages), (responses.CATALOG, catalog_pages)]]
    lake.replace_dates(quarantined_pages(classified[0].unionByName(classified[1])),
                       lake.table_dir(root, lake.QUARANTINE, "responses"), dates)
    feeds = [
        ("top_tracks", landed_chart_records(chart_pages), RAW_CHART, formats.format_chart, chart_days),
        ("track_lists", landed_catalog_records(catalog_pages), RAW_CATALOG, formats.format_catalog, catalog_days),
    ]
    written: list[tuple[str, str, str, str, list[str]]] = []  # layer, table_name, path, file format and dates
    formatted: dict[str, str] = {}
    for name, records, schema, to_table, days in feeds:
        raw = lake.table_dir(root, lake.RAW, name)
        lake.replace_dates(records, raw, dates, fmt="json", ignoreNullFields="false", encoding="UTF-8")
        lake.ensure_dates(spark, schema, raw, days, fmt="json")
        written.append((lake.RAW, name, raw, "json", days))

        # Formatted layer, read from the raw layer with the declared schema.
        formatted[name] = lake.table_dir(root, lake.FORMATTED, name)
        lake.clear_dates(spark, formatted[name], sorted(set(dates) - set(days)))
        if days:
            table = to_table(lake.read_raw(spark, raw, schema, multiline=False, dates=days), as_of)
            lake.replace_dates(table, formatted[name], days)
            lake.ensure_dates(spark, table.schema, formatted[name], days)
            written.append((lake.FORMATTED, name, formatted[name], "parquet", days))

    # Usage layer: artist metrics need the catalog, hot tracks both feeds.
    wanted = {ARTIST_METRICS: catalog_days, HOT_TRACKS: both}
    usage = {}
    for name, days in wanted.items():
        dests = usage_destinations(root, name)
        for path in dests:
            lake.clear_dates(spark, path, sorted(set(dates) - set(days)))
        if days:
            catalog = lake.read_dated(spark, formatted["track_lists"], dates=days)
            if name == ARTIST_METRICS:
                table = metrics.artist_track_count_rows(catalog, as_of)
            else:
                table = metrics.hot_track_rows(lake.read_dated(spark, formatted["top_tracks"], dates=days), catalog)
            lake.publish(table, dests, days)
            written.append((lake.USAGE, name, dests[0], "parquet", days))
        if lake.held_dates(spark, dests[0], dates):
            usage[name] = dests[0]

    counts = lake.count_dates(spark, {path: fmt for _, _, path, fmt, _ in written}, dates)
    filled = {name: {d for d in days if counts[path][d]} for layer, name, path, _, days in written if layer == lake.RAW}
    filled |= {ARTIST_METRICS: filled["track_lists"], HOT_TRACKS: filled["track_lists"] & filled["top_tracks"]}
    status = [(layer, name, d, counts[path][d], d in filled[name]) for layer, name, path, _, days in written for d in days]

    # Index layer: bulk documents per usage table.
    if usage:
        export_status = export_tables(spark, usage, dates, f"{root}/index/bulk", as_of,
                                      transport_factory=transport_factory)
        raise_on_failure(export_status)
        for r in export_status.where(F.col("status") == "ok").collect():
            if r["dt"] in wanted[r["table_name"]]:
                status.append((lake.INDEX, r["table_name"], r["dt"], int(r["docs"]), r["dt"] in filled[r["table_name"]]))

    report = spark.createDataFrame(status, STATUS_SCHEMA)
    lake.replace_dates(report, f"{root}/runs", dates)
    return report


def run_each(spark: SparkSession, chart_pages: DataFrame, catalog_pages: DataFrame, root: str,
             dates: list[str], as_of: _dt.datetime = DEFAULT_AS_OF) -> None:
    """Refresh each of *dates* in a run of its own.

    A run is many short jobs, and runs of different dates share no files, so
    several go on side by side.  If one fails, runs not yet begun are left
    out and its error is raised; a later call redoes them.
    """
    with ThreadPoolExecutor(AT_ONCE) as pool:
        runs = [pool.submit(inheritable_thread_target(spark)(refresh), spark, chart_pages, catalog_pages, root, [day], as_of)
                for day in dates]
        try:
            for run in runs:
                run.result()
        finally:
            pool.shutdown(cancel_futures=True)


def response_dates(chart_pages: DataFrame, catalog_pages: DataFrame) -> list[str]:
    """Run dates present in either response table."""
    both = chart_pages.select("dt").unionByName(catalog_pages.select("dt")).distinct()
    return sorted(r["dt"] for r in both.collect())


def run_day(spark: SparkSession, lake_dir: str, root: str, run_date: str,
            as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Refresh one run date (``yyyyMMdd``) of the lake under *root*."""
    return refresh(spark, tables.chart_responses(spark, lake_dir), tables.catalog_responses(spark, lake_dir),
                   root, [run_date], as_of)


def daily_lake_refresh(spark: SparkSession, lake_dir: str, out_root: str | None = None,
                       as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Refresh every run date of the captured responses, one run per date.

    Each run takes one date through every layer with the same *as_of*,
    as a daily schedule would.  Returns the report of all runs, without the
    tables whose pages held no records.
    """
    root = out_root or lake.new_lake(spark, "lake")
    chart_pages = file_pages(spark, tables.chart_responses(spark, lake_dir))
    catalog_pages = file_pages(spark, tables.catalog_responses(spark, lake_dir))
    run_each(spark, chart_pages, catalog_pages, root, response_dates(chart_pages, catalog_pages), as_of)
    return lake.read_dated(spark, f"{root}/runs", schema=STATUS_SCHEMA).where("had_records").select(
        "layer", "table_name", "dt", "row_count")


def backfill_run_dates(spark: SparkSession, lake_dir: str, out_root: str | None = None,
                       as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run dates again for which pages were collected later, and report what the lake then holds.

    The lake is first made from the responses captured in time.  Each date of
    ``backfill_pages`` is then run again, from its pages of all three tables;
    other dates stay untouched.  The result equals a lake made from all pages
    at once, and running a date twice changes nothing.  Tables of a date
    whose newest capture holds no records are reported with zero rows.
    """
    root = out_root or lake.new_lake(spark, "backfill")
    daily_lake_refresh(spark, lake_dir, root, as_of)
    late = tables.backfill_pages(spark, lake_dir)
    days = sorted(r["dt"] for r in late.select("dt").distinct().collect())

    def all_pages(in_time: DataFrame, feed: str) -> DataFrame:
        return file_pages(spark, _on(in_time, days).unionByName(late.where(F.col("feed") == feed).drop("feed")))

    chart_pages = all_pages(tables.chart_responses(spark, lake_dir), responses.CHART)
    catalog_pages = all_pages(tables.catalog_responses(spark, lake_dir), responses.CATALOG)
    run_each(spark, chart_pages, catalog_pages, root, days, as_of)
    return lake.read_dated(spark, f"{root}/runs", schema=STATUS_SCHEMA).select(
        "layer", "table_name", "dt", "row_count", F.col("dt").isin(days).alias("rebuilt"))
