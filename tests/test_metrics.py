"""Hot tracks and artist track counts on hand-made edge cases.

The records below are made up for the test; they pin case folding,
padding, fan-out to several releases, repeated records, NULL keys,
counters written in odd ways and first-artist grouping.
"""

from __future__ import annotations

import pytest

from lakes import catalog_rows, chart_rows, write_lake
from tracklake.plans import daily

CHART = [
    {"name": "Blue Sky", "artist": {"name": "Ana"}, "playcount": "1000", "listeners": "100", "duration": "200",
     "image": [{"#text": "s", "size": "small"}, {"#text": "xl1", "size": "extralarge"},
               {"#text": "xl2", "size": "extralarge"}]},
    {"name": " Red Sun ", "artist": {"name": "BO"}, "playcount": 500, "listeners": "50",
     "image": [{"#text": "s", "size": "small"}]},
    {"name": "Café", "artist": {"name": "Zoë"}, "playcount": "", "listeners": "7", "image": []},
    {"name": "Quiet", "artist": {"name": "Cy"}, "playcount": "300.9", "listeners": " 30 ",
     "image": [{"#text": "", "size": "extralarge"}]},
    {"name": "Chart Only", "artist": {"name": "Ana"}, "playcount": "900", "listeners": "90"},
    {"name": "Tab\t", "artist": {"name": "Bo"}, "playcount": "800", "listeners": "80"},
    {"name": "Duet", "artist": {"name": "Bo"}, "playcount": "700", "listeners": "70"},
    {"name": None, "artist": {"name": "Bo"}, "playcount": "600", "listeners": "60"},
]

CATALOG = [
    {"id": "t1", "name": "Blue Sky", "artists": [{"id": "a1", "name": "Ana"}], "popularity": 80,
     "duration_ms": 200100, "available_markets": ["US", "GB"],
     "album": {"images": [{"height": 640, "url": "i640"}, {"height": 300, "url": "i300"}]}},
    {"id": "t1", "name": "Blue Sky", "artists": [{"id": "a1", "name": "Ana"}], "popularity": 80,
     "duration_ms": 200100, "available_markets": ["US", "GB"],
     "album": {"images": [{"height": 640, "url": "i640"}, {"height": 300, "url": "i300"}]}},
    {"id": "t2", "name": "BLUE SKY", "artists": [{"id": "a1", "name": "Ana"}], "popularity": 40,
     "duration_ms": 60300, "available_markets": [],
     "album": {"images": [{"height": 64, "url": "i64"}, {"height": 300, "url": "i300"},
                          {"height": 640, "url": "i640"}]}},
    {"id": "t3", "name": "red sun", "artists": [{"id": "a2", "name": "Bo"}], "popularity": 90,
     "duration_ms": 180000, "available_markets": ["US", "US", "FR"],
     "album": {"images": [{"height": 299, "url": "i299"}, {"height": None, "url": "inull"}]}},
    {"id": "t4", "name": "CAFÉ", "artists": [{"id": "a3", "name": "ZOË"}], "popularity": 70,
     "available_markets": ["FR"]},
    {"id": "t5", "name": "Duet", "artists": [{"id": "a1", "name": "Ana"}, {"id": "a2", "name": "Bo"}],
     "popularity": 60},
    {"id": "t6", "name": "Tab", "artists": [{"id": "a2", "name": "Bo"}], "popularity": 50},
    {"id": "t7", "name": None, "artists": [{"id": "a2", "name": "BO"}], "popularity": 30},
    {"id": "t8", "name": "Quiet", "artists": [{"id": "a4", "name": "Cy"}], "popularity": 0},
    {"id": None, "name": "Local", "artists": []},
]

HOT = [
    ("Blue Sky", "Ana", 80000, 1000, 100, 2),
    ("Blue Sky", "Ana", 80000, 1000, 100, 2),
    (" Red Sun ", "BO", 45000, 500, 50, 3),
    ("Blue Sky", "Ana", 40000, 1000, 100, 0),
    ("Quiet", "Cy", 0, 300, 30, -1),
    ("Café", "Zoë", None, None, 7, 1),
]

ARTISTS = [
    ("a1", "Ana", 3), ("a2", "Bo", 2), ("a2", "BO", 1), ("a3", "ZOË", 1), ("a4", "Cy", 1), (None, None, 0),
]


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    return write_lake(tmp_path_factory.mktemp("metrics"), chart_rows(spark, CHART), catalog_rows(spark, CATALOG))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_hot_tracks_in_order(spark, lake, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        from tracklake.operators import metrics

        hot = metrics.hot_tracks(daily.formatted_chart(spark, lake), daily.formatted_catalog(spark, lake))
        rows = [tuple(r)[:6] for r in hot.collect()]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert rows == HOT


def test_hot_tracks_job_publishes_two_identical_copies(spark, lake, tmp_path):
    out = daily.hot_tracks(spark, lake, out_root=str(tmp_path))
    assert sorted(tuple(r)[:6] for r in out.collect()) == sorted(HOT)
    first, second = daily.usage_destinations(str(tmp_path), "hot_tracks")
    a = spark.read.parquet(first).collect()
    b = spark.read.parquet(second).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_artist_track_counts_in_order(spark, lake, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        from tracklake.operators import metrics

        counts = metrics.artist_track_counts(daily.formatted_catalog(spark, lake))
        rows = [tuple(r)[:3] for r in counts.collect()]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    # Count descending, ties by artist id then name with NULLs first.
    assert rows == ARTISTS


def test_artist_counts_ignore_duplicated_input(spark, lake):
    from tracklake.operators import metrics

    catalog = daily.formatted_catalog(spark, lake)
    once = metrics.artist_track_count_rows(catalog).drop("processed_at_utc").collect()
    twice = metrics.artist_track_count_rows(catalog.unionByName(catalog)).drop("processed_at_utc").collect()
    assert sorted(map(tuple, once), key=repr) == sorted(map(tuple, twice), key=repr)


def test_format_values(spark, lake):
    chart = {r["track_name"]: r for r in daily.formatted_chart(spark, lake).collect()}
    assert chart["Blue Sky"]["cover_image"] == "xl1"
    assert chart["Quiet"]["cover_image"] == ""
    assert chart[" Red Sun "]["cover_image"] is None
    assert chart["Quiet"]["playcount"] == 300 and chart["Quiet"]["listeners"] == 30
    assert chart["Café"]["playcount"] is None
    assert chart["Blue Sky"]["duration_ms"] == 200
    catalog = {r["track_id"]: r for r in daily.formatted_catalog(spark, lake).collect()}
    assert catalog["t1"]["cover_image"] == "i640"
    assert catalog["t2"]["cover_image"] == "i300"
    assert catalog["t3"]["cover_image"] is None
    assert catalog["t5"]["artist_id"] == "a1"
    assert catalog[None]["artist_id"] is None


def test_cross_feed_durations(spark, lake):
    rows = daily.cross_feed_matches(spark, lake).collect()
    minutes = sorted({(r["track_id"], r["duration_min"]) for r in rows}, key=repr)
    assert minutes == [("t1", 3.34), ("t2", 1.01), ("t3", 3.0), ("t4", None), ("t8", None)]


def test_no_python_and_no_cartesian_in_metric_plans(spark, lake):
    from tracklake.operators import metrics

    chart, catalog = daily.formatted_chart(spark, lake), daily.formatted_catalog(spark, lake)
    for df in (metrics.hot_tracks(chart, catalog), metrics.artist_track_counts(catalog)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Cartesian" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
