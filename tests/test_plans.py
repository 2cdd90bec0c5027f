"""Plan shapes: built-in expressions only, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from tracklake.plans import analytics, daily, landing, reports

LAZY_JOBS = [
    daily.hot_tracks_top_k_by_day, daily.cross_feed_matches, daily.artist_track_counts_all_time,
    daily.artist_track_count_changes, daily.effective_captures,
    landing.chart_response_records, landing.catalog_response_records, landing.catalog_page_window,
    landing.page_record_counts,
    reports.unmatched_chart_tracks, reports.unmatched_catalog_tracks, reports.match_rate_by_day,
    reports.artist_name_variants, reports.artist_play_totals_by_day, reports.chart_track_history,
    reports.track_popularity_trend, reports.chart_position_movers, reports.chart_new_entries,
    reports.market_track_coverage, reports.duplicate_record_report, reports.late_capture_report,
    analytics.approx_artist_track_counts, analytics.approx_distinct_tracks_by_day,
    analytics.approx_popularity_quantiles, analytics.popularity_from_plays_model,
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian(spark, sf001, job):
    plan = physical(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_match_scans_read_only_needed_fields(spark, sf001):
    from tracklake.operators import metrics

    df = metrics.hot_tracks(daily.formatted_chart(spark, sf001), daily.formatted_catalog(spark, sf001))
    schemas = [ln for ln in df._jdf.queryExecution().executedPlan().treeString().split("\n")
               if "ReadSchema" in ln or "FileScan" in ln]
    text = "\n".join(schemas)
    # The catalog side reads the first artist's name leaf, not whole artist or album records.
    assert "artists:array<struct<name:string>>" in text
    assert "album:" not in text and "href" not in text


def test_top_k_limits_before_the_shuffle(spark, sf001):
    df = daily.hot_tracks_top_k_by_day(spark, sf001)
    df.collect()
    plan = physical(df)
    assert plan.count("WindowGroupLimit") >= 1
