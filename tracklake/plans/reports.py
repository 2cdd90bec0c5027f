"""Report jobs: match quality, histories and data-quality checks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.columns import first_artist
from tracklake.operators import drift, history, matching, metrics, quality
from tracklake.operators.formats import format_catalog, format_chart
from tracklake.plans.daily import DEFAULT_AS_OF, catalog_snapshot, chart_snapshot
from tracklake.sources import lake, responses, tables


def unmatched_chart_tracks(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Chart entries of each date that no catalog record matched, with the reason."""
    chart = quality.chart_keyed(chart_snapshot(spark, lake_dir))
    catalog = quality.catalog_keyed(catalog_snapshot(spark, lake_dir))
    out = matching.unmatched(chart, catalog)
    return out.select("dt", "pos", F.col("name").alias("track_name"),
                      F.col("artist.name").alias("artist_name"), "reason")


def unmatched_catalog_tracks(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Catalog records of each date that no chart entry matched, with the reason."""
    chart = quality.chart_keyed(chart_snapshot(spark, lake_dir))
    catalog = quality.catalog_keyed(catalog_snapshot(spark, lake_dir))
    out = matching.unmatched(catalog, chart)
    return out.select("dt", F.col("id").alias("track_id"), F.col("name").alias("track_name"),
                      first_artist("name").alias("artist_name"), "reason")


def match_rate_by_day(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per date, matched rows on each side, pairs and the chart match rate."""
    chart = quality.chart_keyed(chart_snapshot(spark, lake_dir))
    catalog = quality.catalog_keyed(catalog_snapshot(spark, lake_dir))
    return quality.match_rate(chart, catalog)


def name_match_quality(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per date, precision and recall of the name match, judged by shared recording identifiers."""
    chart = quality.chart_keyed(chart_snapshot(spark, lake_dir))
    catalog = quality.catalog_keyed(catalog_snapshot(spark, lake_dir))
    return quality.name_match_quality(chart, catalog, tables.recording_isrcs(spark, lake_dir))


def artist_name_variants(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Artist ids spelled more than one way, over every landed record."""
    return quality.artist_name_variants(tables.catalog_tracks(spark, lake_dir))


def chart_counter_quarantine(spark: SparkSession, lake_dir: str, out_root: str | None = None) -> DataFrame:
    """Unreadable chart counters, written next to the formatted chart table."""
    root = out_root or lake.new_lake(spark, "counter-quarantine")
    path = lake.table_dir(root, lake.FORMATTED, "top_tracks_counter_quarantine")
    table = quality.counter_quarantine(tables.chart_tracks(spark, lake_dir))
    lake.write_dated(table, path)
    return lake.read_dated(spark, path, schema=table.schema).select("capture_id", "dt", "pos", "field", "raw_value")


def catalog_record_validation(spark: SparkSession, lake_dir: str, out_root: str | None = None) -> DataFrame:
    """Catalog records breaking a metric rule, written to a quarantine table."""
    root = out_root or lake.new_lake(spark, "record-validation")
    path = lake.table_dir(root, lake.QUARANTINE, "track_lists_rules")
    table = quality.catalog_rule_violations(tables.catalog_tracks(spark, lake_dir))
    lake.write_dated(table, path)
    return lake.read_dated(spark, path, schema=table.schema).select("capture_id", "dt", "track_id", "rule")


def artist_play_totals_by_day(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per date and normalised artist name: plays, listeners, entries, best position."""
    return history.artist_play_totals(chart_snapshot(spark, lake_dir))


def chart_track_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each chart track's life across run dates."""
    return history.chart_track_history(chart_snapshot(spark, lake_dir))


def track_popularity_trend(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each catalog track's popularity from one run date to the next."""
    return history.popularity_trend(catalog_snapshot(spark, lake_dir))


def chart_position_movers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How far each track moved since the previous chart date."""
    return history.position_movers(chart_snapshot(spark, lake_dir))


def chart_new_entries(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Tracks on a chart date that were absent from the previous chart date."""
    return history.new_entries(chart_snapshot(spark, lake_dir))


def market_track_coverage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per date and market, distinct catalog tracks available there."""
    return quality.market_coverage(catalog_snapshot(spark, lake_dir))


def duplicate_record_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per catalog capture, exact repeats and repeated ids."""
    return quality.duplicate_records(tables.catalog_tracks(spark, lake_dir))


def late_capture_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Captures first written after the day of their run date."""
    return quality.late_captures({
        tables.CHART_TRACKS: tables.chart_tracks(spark, lake_dir).select("capture_id", "dt", "fetched_at"),
        tables.CATALOG_TRACKS: tables.catalog_tracks(spark, lake_dir).select("capture_id", "dt", "fetched_at"),
    })


def response_schema_drift(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every field and JSON type in the captured records, and where they depart from the landed tables."""
    return drift.schema_drift(spark, {responses.CHART: tables.chart_responses(spark, lake_dir),
                                      responses.CATALOG: tables.catalog_responses(spark, lake_dir)})


class ReconciliationError(RuntimeError):
    """Layer row counts disagree for at least one run date."""


def reconcile_layers(chart_raw: DataFrame, catalog_raw: DataFrame, chart_formatted: DataFrame,
                     catalog_formatted: DataFrame, hot: DataFrame, artist_counts: DataFrame) -> DataFrame:
    """Per date present in either raw table, the row counts of every layer.

    Every input carries ``dt``; the raw inputs are landed records (chart
    with ``name`` and ``artist``, catalog with ``name`` and ``artists``).
    """
    def per_dt(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("dt").agg(F.count(F.lit(1)).alias(name))

    days = chart_raw.select("dt").unionByName(catalog_raw.select("dt")).distinct()
    pairs = quality.expected_pairs(quality.chart_keyed(chart_raw), quality.catalog_keyed(catalog_raw))
    out = days
    for df, name in [(chart_raw, "chart_raw"), (chart_formatted, "chart_formatted"),
                     (catalog_raw, "catalog_raw"), (catalog_formatted, "catalog_formatted"),
                     (hot, "hot_rows"), (artist_counts, "artist_groups")]:
        out = out.join(per_dt(df, name), "dt", "left")
    out = out.join(pairs, "dt", "left")
    counts = ["chart_raw", "chart_formatted", "catalog_raw", "catalog_formatted",
              "expected_pairs", "hot_rows", "artist_groups"]
    out = out.fillna(0, counts).select("dt", *[F.col(c).cast("long") for c in counts])
    ok = ((F.col("chart_raw") == F.col("chart_formatted"))
          & (F.col("catalog_raw") == F.col("catalog_formatted"))
          & (F.col("expected_pairs") == F.col("hot_rows")))
    return out.withColumn("ok", ok).select(
        "dt", "chart_raw", "chart_formatted", "catalog_raw", "catalog_formatted",
        "expected_pairs", "hot_rows", "artist_groups", "ok")


def check_reconciliation(report: DataFrame) -> None:
    """Raise when any date of a reconciliation report is not ok."""
    bad = report.where(~F.col("ok")).select("dt").orderBy("dt").collect()
    if bad:
        raise ReconciliationError("layer counts disagree on " + ", ".join(r["dt"] for r in bad))


def lake_layer_reconciliation(spark: SparkSession, lake_dir: str, out_root: str | None = None,
                              as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Reconcile landed, formatted and usage row counts per date; fail on a mismatch.

    The report is written to the lake before it is checked, so a failed
    run still leaves the evidence behind.
    """
    root = out_root or lake.new_lake(spark, "reconciliation")
    chart_raw = chart_snapshot(spark, lake_dir)
    catalog_raw = catalog_snapshot(spark, lake_dir)
    chart_fmt = format_chart(chart_raw, as_of)
    catalog_fmt = format_catalog(catalog_raw, as_of)
    hot = metrics.hot_track_rows(chart_fmt, catalog_fmt)
    artists = metrics.artist_track_count_rows(catalog_fmt, as_of)
    report = reconcile_layers(chart_raw, catalog_raw, chart_fmt, catalog_fmt, hot, artists)
    path = lake.table_dir(root, lake.USAGE, "layer_reconciliation")
    lake.write_dated(report, path)
    written = lake.read_dated(spark, path, schema=report.schema).select(*report.columns)
    check_reconciliation(written)
    return written
