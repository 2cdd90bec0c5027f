"""Reruns with other input, missing feeds, large counters and other time zones.

All records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakes import catalog_rows, chart_rows, pages, write_lake
from test_pages import chart_body
from test_refresh import T0, catalog_page, item
from tracklake.functions.columns import utc_date, utc_text
from tracklake.operators.graph import connected_components
from tracklake.plans import analytics, daily, export, refresh, reports
from tracklake.sources import lake


def test_rerun_with_a_newer_capture_leaves_nothing_of_the_old_one(spark, tmp_path):
    day = "20250303"
    catalog = pages(spark, [(2, 0, 1, T0, day, catalog_page([item("t1", "Song", "Ana", 50)])),
                            (2, 0, 50, T0, day, catalog_page([item("t1", "Song", "Ana", 50)]))])

    def chart(names, capture, hours):
        rows = [{"name": n, "artist": {"name": "Ana"}, "playcount": "10"} for n in names]
        return (capture, 0, 500, T0 + dt.timedelta(hours=hours), day, chart_body(rows))

    first, newer = chart(["Song"], 1, 0), chart(["Else"], 5, 2)
    root, fresh = str(tmp_path / "lake"), str(tmp_path / "fresh")
    refresh.refresh(spark, pages(spark, [first]), catalog, root, [day])
    hot = lake.table_dir(f"{root}/local", lake.USAGE, "hot_tracks")
    assert lake.read_dated(spark, hot).count() == 1
    again = refresh.refresh(spark, pages(spark, [first, newer]), catalog, root, [day])
    anew = refresh.refresh(spark, pages(spark, [first, newer]), catalog, fresh, [day])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, anew.collect()))
    assert lake.read_dated(spark, hot).count() == 0
    assert spark.read.text(f"{root}/index/bulk/index_name=hot_tracks").count() == 0


def test_lake_without_a_catalog_exports(spark, tmp_path):
    src = write_lake(tmp_path, chart=chart_rows(spark, [{"name": "Song", "artist": {"name": "Ana"}}]))
    for job in (export.export_search_documents, export.bulk_index_file, export.idempotent_index_documents):
        assert job(spark, src).count() == 0


def test_failure_of_one_table_names_its_dates_and_leaves_the_other(spark, tmp_path):
    path = str(tmp_path / "usage")
    lake.write_dated(spark.createDataFrame([("a", "20250303")], "artist_id string, dt string"), path)
    days = [f"202503{d:02}" for d in range(3, 11)]
    status = export.export_tables(spark, {"broken": ValueError("no input"), "good": path}, days, str(tmp_path / "bulk"))
    assert {r["table_name"] for r in status.where("status = 'ok'").collect()} == {"good"}
    with pytest.raises(export.ExportError) as failure:
        export.raise_on_failure(status)
    assert all(d in str(failure.value) for d in days)


def test_overflowing_play_sums_are_null(spark, tmp_path):
    rows = [{"name": n, "artist": {"name": "Ana"}, "playcount": p} for n, p in [("a", "9223372036854775807"), ("b", "5")]]
    src = write_lake(tmp_path, chart=chart_rows(spark, rows))
    assert [r["plays"] for r in reports.artist_play_totals_by_day(spark, src).collect()] == [None]
    analytics.approx_top_artists_by_plays(spark, src).collect()


def test_time_text_is_utc_when_clocks_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        instant = F.timestamp_micros(F.lit(1730615400_000001))  # 2024-11-03 06:30 UTC, the repeated hour in New York
        row = spark.range(1).select(utc_text(instant).alias("t"), utc_date(instant).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row["t"].startswith("2024-11-03T06:30:00.000001") and row["d"] == dt.date(2024, 11, 3)


def test_usage_jobs_return_rows_in_order_over_all_dates(spark, sf001):
    counts = [r["track_count"] for r in daily.artist_track_count_metrics(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True)
    scores = [r["dual_score"] for r in daily.hot_tracks(spark, sf001).collect()]
    assert scores == sorted(scores, key=lambda s: (s is None, -(s or 0)))


def test_matching_keeps_odd_names_and_short_live_titles(spark, tmp_path):
    names = [("(Intro)", "(Intro)", "Ana"), ("Song", "Song", "X Ambassadors"), ("River (Live)", "River", "Bo")]
    names += [(f"Tune{i} (Live)", f"Tune{i}", "Cy") for i in range(5)]
    chart = chart_rows(spark, [{"name": c, "artist": {"name": a}} for c, _, a in names])
    catalog = catalog_rows(spark, [{"id": f"t{i}", "name": k, "artists": [{"id": a, "name": a}]}
                                   for i, (_, k, a) in enumerate(names)])
    got = analytics.learned_title_matching(spark, write_lake(tmp_path, chart, catalog)).collect()
    assert {r["track_id"]: r["match_type"] for r in got} == {
        f"t{i}": "exact" if i < 2 else "learned" for i in range(len(names))}


def test_long_shuffled_chain_is_one_component(spark):
    ids = list(range(400))
    random.Random(1).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [(1000, 1001)], "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in [*ids, 1000, 1001, 2000]], "node long")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == dict.fromkeys(ids, 0) | {1000: 1000, 1001: 1000, 2000: 2000}
