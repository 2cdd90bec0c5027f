"""Streaming jobs: several arrivals, restarts from the checkpoint, reruns.

Captures below are made up for the test.  Each arrival is one Parquet
file dropped into a landing folder; a job run processes what is there
and a later run with the same output root resumes from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import json
import shutil
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakes import catalog_rows, chart_rows, pages
from test_metrics import CATALOG, CHART
from test_pages import chart_body
from tracklake.streaming import jobs

T0 = dt.datetime(2025, 3, 3, 4, 0, tzinfo=dt.timezone.utc)


def drop(df, folder, name):
    """Write *df* as one Parquet file named *name* inside *folder*."""
    stage = folder.parent / f"stage-{uuid.uuid4().hex[:8]}"
    df.coalesce(1).write.parquet(str(stage))
    part = next(stage.glob("part-*.parquet"))
    folder.mkdir(exist_ok=True)
    shutil.copy(part, folder / name)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_hot_tracks_follow_reruns_and_late_feeds(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    # A stopped chart run, then the catalog, then the chart rerun.
    drop(chart_rows(spark, CHART[:1], capture_id=1, at=T0), landing, "chart_tracks-1.parquet")
    first = jobs.stream_hot_tracks(spark, str(landing), out, "chart_tracks-*.parquet", "catalog_tracks-*.parquet")
    assert first.count() == 0
    drop(catalog_rows(spark, CATALOG, capture_id=2, at=T0), landing, "catalog_tracks-1.parquet")
    second = jobs.stream_hot_tracks(spark, str(landing), out, "chart_tracks-*.parquet", "catalog_tracks-*.parquet")
    assert second.count() == 3
    drop(chart_rows(spark, CHART[1:4], capture_id=3, at=T0 + dt.timedelta(hours=1)), landing, "chart_tracks-2.parquet")
    third = jobs.stream_hot_tracks(spark, str(landing), out, "chart_tracks-*.parquet", "catalog_tracks-*.parquet")
    # The rerun replaced the stopped run: its Blue Sky matches are retracted.
    assert sorted(r["track_name"] for r in third.collect()) == [" Red Sun ", "Café", "Quiet"]


def test_dedup_drops_repeats_across_batches(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    batch = catalog_rows(spark, CATALOG[:3], capture_id=2, at=T0)
    drop(batch, landing, "catalog_tracks-1.parquet")
    jobs.stream_catalog_dedup(spark, str(landing), out, "catalog_tracks-*.parquet")
    drop(batch.limit(1), landing, "catalog_tracks-2.parquet")
    result = jobs.stream_catalog_dedup(spark, str(landing), out, "catalog_tracks-*.parquet")
    assert result.count() == 2


def test_artist_counts_stay_exact_over_batches(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    drop(catalog_rows(spark, CATALOG[:4], capture_id=2, at=T0), landing, "catalog_tracks-1.parquet")
    jobs.stream_artist_track_counts(spark, str(landing), out, "catalog_tracks-*.parquet")
    drop(catalog_rows(spark, CATALOG, capture_id=3, at=T0), landing, "catalog_tracks-2.parquet")
    result = rows(jobs.stream_artist_track_counts(spark, str(landing), out, "catalog_tracks-*.parquet"))
    assert result == sorted([("a1", "Ana", 3), ("a2", "Bo", 2), ("a2", "BO", 1), ("a3", "ZOË", 1),
                             ("a4", "Cy", 1), (None, None, 0)], key=repr)


def test_daily_plays_take_the_latest_capture(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    drop(chart_rows(spark, CHART, capture_id=1, at=T0), landing, "chart_tracks-1.parquet")
    jobs.stream_daily_artist_plays(spark, str(landing), out, "chart_tracks-*.parquet")
    late = T0 + dt.timedelta(days=15)
    drop(chart_rows(spark, CHART[:2], capture_id=4, at=late), landing, "chart_tracks-2.parquet")
    result = rows(jobs.stream_daily_artist_plays(spark, str(landing), out, "chart_tracks-*.parquet"))
    assert result == [("20250303", "ana", 1000, 1), ("20250303", "bo", 500, 1)]


def test_chart_landing_replaces_retried_pages(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    first = [(10, 0, 500, T0, "20250303", chart_body([{"name": "A"}, {"name": "B"}]))]
    drop(pages(spark, first), landing, "chart_responses-1.parquet")
    jobs.stream_chart_landing(spark, str(landing), out, "chart_responses-*.parquet")
    retry = [(10, 0, 500, T0 + dt.timedelta(minutes=5), "20250303", chart_body([{"name": "A2"}])),
             (10, 0, 500, T0 + dt.timedelta(minutes=9), "20250303", '{"tracks": {"track": [')]
    drop(pages(spark, retry), landing, "chart_responses-2.parquet")
    result = jobs.stream_chart_landing(spark, str(landing), out, "chart_responses-*.parquet")
    assert [(r["pos"], r["name"]) for r in result.collect()] == [(0, "A2")]


def landed_by_hand(arrived):
    """Chart records by position and the number of unusable arrivals, from pages in plain Python."""
    def tracks(body):
        try:
            found = json.loads(body)["tracks"]["track"]
        except (ValueError, KeyError, TypeError):
            return None
        return found if isinstance(found, list) else None

    best, unusable, out = {}, 0, {}
    for p in arrived:
        if tracks(p.body) is None:
            unusable += 1
        elif (p.fetched_at, p.page_limit) > best.get((p.capture_id, p.page_offset), ((dt.datetime.min, 0),))[0]:
            best[p.capture_id, p.page_offset] = ((p.fetched_at, p.page_limit), p)
    for _, p in sorted(best.values(), key=lambda b: (b[1].fetched_at, b[1].page_offset)):
        for i, r in enumerate(tracks(p.body)):
            if r is not None and p.page_offset + i < 500:
                counters = [None if r.get(c) is None else str(r[c]) for c in ("playcount", "listeners")]
                out[p.capture_id, p.page_offset + i] = (p.dt, r.get("name"), (r.get("artist") or {}).get("name"), *counters)
    return out, unusable


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_chart_landing_takes_all_pages_of_both_tables(spark, request, tmp_path, tables):
    folder, out = request.getfixturevalue(tables), str(tmp_path / "out")
    pages_late = spark.read.parquet(f"{folder}/backfill_pages.parquet").where("feed = 'chart'").drop("feed")
    expected, unusable = landed_by_hand(
        spark.read.parquet(f"{folder}/chart_responses.parquet").unionByName(pages_late).collect())
    for _ in range(2):  # the second run starts again from the checkpoint and finds nothing new
        got = jobs.stream_chart_landing(spark, folder, out).collect()
        assert {(r.capture_id, r.pos): (r.dt, r.name, r.artist_name, r.playcount, r.listeners) for r in got} == expected
        assert len(got) == len(expected)
        assert spark.read.parquet(f"{out}/quarantine/misc/chart_pages_stream").count() == unusable


def test_chart_pages_retried_with_another_limit_or_overlapping(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    later = [T0 + dt.timedelta(minutes=m) for m in range(6)]
    first = [(10, 0, 4, later[0], "20250303", chart_body([{"name": n} for n in "abcd"])),
             (10, 4, 4, later[1], "20250303", chart_body([{"name": n} for n in "efgh"]))]
    drop(pages(spark, first), landing, "chart_responses-1.parquet")
    jobs.stream_chart_landing(spark, str(landing), out, "chart_responses-*.parquet")
    # The first page comes again in two halves, of which the second is cut off at first.
    retry = [(10, 0, 2, later[3], "20250303", chart_body([{"name": n} for n in "AB"])),
             (10, 2, 2, later[3], "20250303", '{"tracks": {"track": ['),
             (10, 2, 2, later[4], "20250303", json.dumps({"error": 8, "tracks": {"track": [{"name": "C"}, None, {"name": "E"}]}}))]
    drop(pages(spark, retry), landing, "chart_responses-2.parquet")
    got = jobs.stream_chart_landing(spark, str(landing), out, "chart_responses-*.parquet").orderBy("pos").collect()
    assert [(r.pos, r.name) for r in got] == [(0, "A"), (1, "B"), (2, "C"), (4, "E"), (5, "f"), (6, "g"), (7, "h")]
    assert spark.read.parquet(f"{out}/quarantine/misc/chart_pages_stream").count() == 1


def test_dedup_loses_no_record_however_late(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    for i, days in enumerate([40, 0, 40, 0]):
        at = T0 + dt.timedelta(days=days)
        drop(catalog_rows(spark, CATALOG[:3], capture_id=days, at=at), landing, f"catalog_tracks-{i}.parquet")
        jobs.stream_catalog_dedup(spark, str(landing), out, "catalog_tracks-*.parquet")
    result = jobs.stream_catalog_dedup(spark, str(landing), out, "catalog_tracks-*.parquet")
    assert sorted(r.capture_id for r in result.collect()) == [0, 0, 40, 40]


def test_catalog_landing_waits_for_the_count_request(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    body = json.dumps({"tracks": {"total": 250, "items": [{"id": "t1", "name": "x", "popularity": 5}]}})
    data_pages = [(7, off, 50, T0, "20250303", body) for off in (0, 50, 100, 150)]
    drop(pages(spark, data_pages), landing, "catalog_responses-1.parquet")
    assert jobs.stream_catalog_landing(spark, str(landing), out, "catalog_responses-*.parquet").count() == 0
    drop(pages(spark, [(7, 0, 1, T0, "20250303", body)]), landing, "catalog_responses-2.parquet")
    result = jobs.stream_catalog_landing(spark, str(landing), out, "catalog_responses-*.parquet")
    assert sorted(r["page_offset"] for r in result.collect()) == [0, 50, 100]


def test_formatted_catalog_replaced_by_newer_capture(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    drop(catalog_rows(spark, CATALOG, capture_id=2, at=T0), landing, "catalog_tracks-1.parquet")
    jobs.stream_formatted_catalog(spark, str(landing), out, "catalog_tracks-*.parquet")
    drop(catalog_rows(spark, CATALOG[:2], capture_id=3, at=T0 + dt.timedelta(hours=2)), landing,
         "catalog_tracks-2.parquet")
    result = jobs.stream_formatted_catalog(spark, str(landing), out, "catalog_tracks-*.parquet")
    assert [r["track_id"] for r in result.collect()] == ["t1", "t1"]


def test_landing_results_hold_over_many_batches(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    # Made-up pages: a data page first with records, then a later copy without them.
    body = json.dumps({"tracks": {"total": 250, "items": [{"id": "t1", "name": "x", "popularity": 5}]}})
    drop(pages(spark, [(7, 0, 50, T0, "20250303", body), (7, 50, 50, T0, "20250303", body)]),
         landing, "catalog_responses-1.parquet")
    jobs.stream_catalog_landing(spark, str(landing), out, "catalog_responses-*.parquet")
    later = [(7, 0, 50, T0 + dt.timedelta(minutes=3), "20250303", '{"tracks": {}}'),
             (7, 0, 1, T0 + dt.timedelta(minutes=4), "20250303", body)]
    drop(pages(spark, later), landing, "catalog_responses-2.parquet")
    result = jobs.stream_catalog_landing(spark, str(landing), out, "catalog_responses-*.parquet")
    assert sorted((r["page_offset"], r["track_id"]) for r in result.collect()) == [(0, "t1"), (50, "t1")]

    chart_landing, chart_out = tmp_path / "chart", str(tmp_path / "chart-out")
    first = [(10, 0, 500, T0, "20250303", chart_body([{"name": "A"}, {"name": "B"}]))]
    drop(pages(spark, first), chart_landing, "chart_responses-1.parquet")
    jobs.stream_chart_landing(spark, str(chart_landing), chart_out, "chart_responses-*.parquet")
    retry = [(10, 0, 500, T0 + dt.timedelta(minutes=5), "20250303", chart_body([{"name": "A2"}]))]
    drop(pages(spark, retry), chart_landing, "chart_responses-2.parquet")
    older = [(10, 0, 500, T0 - dt.timedelta(minutes=5), "20250303", chart_body([{"name": "old"}]))]
    drop(pages(spark, older), chart_landing, "chart_responses-3.parquet")
    result = jobs.stream_chart_landing(spark, str(chart_landing), chart_out, "chart_responses-*.parquet")
    assert [(r["pos"], r["name"]) for r in result.collect()] == [(0, "A2")]


def test_daily_plays_keep_null_artist_group(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    # Made-up chart rows, one without an artist.
    rows = CHART[:2] + [{"name": "Nobody", "playcount": "3"}]
    drop(chart_rows(spark, rows, capture_id=1, at=T0), landing, "chart_tracks-1.parquet")
    jobs.stream_daily_artist_plays(spark, str(landing), out, "chart_tracks-*.parquet")
    drop(chart_rows(spark, rows[2:], capture_id=1, at=T0), landing, "chart_tracks-2.parquet")
    result = sorted(map(tuple, jobs.stream_daily_artist_plays(
        spark, str(landing), out, "chart_tracks-*.parquet").collect()), key=repr)
    assert result == sorted([("20250303", "ana", 1000, 1), ("20250303", "bo", 500, 1),
                             ("20250303", None, 6, 2)], key=repr)


def test_artist_counts_hold_over_many_batches(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    drop(catalog_rows(spark, CATALOG[:4], capture_id=2, at=T0), landing, "catalog_tracks-1.parquet")
    jobs.stream_artist_track_counts(spark, str(landing), out, "catalog_tracks-*.parquet")
    drop(catalog_rows(spark, CATALOG, capture_id=3, at=T0), landing, "catalog_tracks-2.parquet")
    result = rows(jobs.stream_artist_track_counts(spark, str(landing), out, "catalog_tracks-*.parquet"))
    assert result == sorted([("a1", "Ana", 3), ("a2", "Bo", 2), ("a2", "BO", 1), ("a3", "ZOË", 1),
                             ("a4", "Cy", 1), (None, None, 0)], key=repr)


def test_chart_landing_quarantine_keeps_every_batch(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    # Deliberately broken made-up pages, one per arrival, on the same date.
    drop(pages(spark, [(10, 0, 500, T0, "20250303", '{"tracks": {"track": [')]), landing,
         "chart_responses-1.parquet")
    jobs.stream_chart_landing(spark, str(landing), out, "chart_responses-*.parquet")
    drop(pages(spark, [(10, 0, 500, T0 + dt.timedelta(minutes=1), "20250303", '{"error": 8}')]), landing,
         "chart_responses-2.parquet")
    jobs.stream_chart_landing(spark, str(landing), out, "chart_responses-*.parquet")
    held = spark.read.parquet(f"{out}/quarantine/misc/chart_pages_stream").select("status").collect()
    assert sorted(r["status"] for r in held) == ["error", "malformed"]


def exits_by_hand(entries):
    """Exits between consecutive charts that are closed, from all rows in plain Python."""
    late = dt.timedelta(days=16)
    newest = max(e.fetched_at for e in entries)
    by_day = defaultdict(lambda: defaultdict(list))
    for e in entries:
        begin = dt.datetime.strptime(e.dt, "%Y%m%d")
        if e.fetched_at < begin + late:
            by_day[e.dt][e.capture_id].append(e)
    charts = {}
    for day, captures in sorted(by_day.items()):
        _, kept = max((max(e.fetched_at for e in rows), c) for c, rows in captures.items())
        charts[day] = {}
        for e in captures[kept]:
            if e.track is not None and e.artist is not None:
                charts[day][e.track, e.artist] = min(e.pos + 1, charts[day].get((e.track, e.artist), e.pos + 1))
    return {(day, *song, last, place) for last, day in zip(charts, list(charts)[1:])
            if newest >= dt.datetime.strptime(day, "%Y%m%d") + late
            for song, place in charts[last].items() if song not in charts[day]}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_chart_exits_are_reported_once_over_restarts(spark, request, tmp_path, tables):
    rows_in = spark.read.parquet(f"{request.getfixturevalue(tables)}/chart_tracks.parquet")
    times = sorted(r[0] for r in rows_in.select("fetched_at").distinct().collect())
    cuts = [times[0], times[len(times) // 3], times[2 * len(times) // 3], times[-1] + dt.timedelta(seconds=1)]
    landing, out, seen = tmp_path / "landing", str(tmp_path / "out"), set()
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        drop(rows_in.where((F.col("fetched_at") >= F.lit(a)) & (F.col("fetched_at") < F.lit(b))), landing, f"chart_tracks-{i}.parquet")
        got = [tuple(r) for r in jobs.stream_chart_exits(spark, str(landing), out, "chart_tracks-*.parquet").collect()]
        assert len(got) == len(set(got)) and seen <= set(got)
        seen = set(got)
    entries = rows_in.selectExpr("dt", "capture_id", "pos", "fetched_at", "lower(trim(name)) track", "lower(trim(artist.name)) artist")
    assert seen == exits_by_hand(entries.collect()) and seen
