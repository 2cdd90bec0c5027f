"""The daily refresh: reruns and single-date runs over made-up captured pages."""

from __future__ import annotations

import datetime as dt
import json
import shutil
import threading

import pytest
from pyspark.sql import functions as F

from lakes import catalog_rows, chart_rows, pages, write_lake
from test_pages import chart_body
from test_plans import physical
from tracklake.operators import markets
from tracklake.plans import daily, landing, maintenance, refresh
from tracklake.sources import lake

T0 = dt.datetime(2025, 3, 3, 4, 0, tzinfo=dt.timezone.utc)


def catalog_page(items, total=200, offset=0, limit=50):
    return json.dumps({"tracks": {"href": "h", "limit": limit, "offset": offset, "total": total, "items": items}})


def item(tid, name, artist, pop):
    return {"id": tid, "name": name, "popularity": pop, "available_markets": ["US"],
            "artists": [{"id": artist.lower(), "name": artist}], "album": {"name": "A", "id": "al"}}


def make_lake(spark, tmp_path):
    # Made-up captures for two run dates; the second date has no chart capture.
    chart = [
        (1, 0, 500, T0, "20250303", chart_body([{"name": "Song", "artist": {"name": "Ana"}, "playcount": "10"},
                                                 {"name": "Other", "artist": {"name": "Bo"}, "playcount": "5"}])),
    ]
    catalog = [
        (2, 0, 1, T0, "20250303", catalog_page([item("t1", "Song", "Ana", 50)])),
        (2, 0, 50, T0, "20250303", catalog_page([item("t1", "Song", "Ana", 50), item("t2", "song", "ANA", 7)])),
        (2, 50, 50, T0, "20250303", catalog_page([item("t3", "Far", "Cy", 1)], offset=50)),
        (3, 0, 1, T0 + dt.timedelta(days=1), "20250304", catalog_page([], total=100)),
        (3, 0, 50, T0 + dt.timedelta(days=1), "20250304", catalog_page([item("t9", "New", "Di", 3)], total=100)),
    ]
    return write_lake(tmp_path, chart_pages=pages(spark, chart), catalog_pages=pages(spark, catalog))


def snapshot_of(spark, root):
    out = {}
    for layer, table, fmt in [("raw", "top_tracks", "json"), ("raw", "track_lists", "json"),
                              ("formatted", "top_tracks", "parquet"), ("formatted", "track_lists", "parquet"),
                              ("usage", "hot_tracks", "parquet"), ("usage", "artist_track_count_metrics", "parquet")]:
        path = lake.table_dir(f"{root}/local" if layer == "usage" else root, layer, table)
        if lake.written_dates(spark, path):
            out[(layer, table)] = sorted(map(repr, spark.read.format(fmt).load(path).collect()))
    return out


def test_rerun_gives_the_same_lake(spark, tmp_path):
    src = make_lake(spark, tmp_path)
    root = str(tmp_path / "lake")
    first = sorted(map(tuple, refresh.daily_lake_refresh(spark, src, out_root=root).collect()))
    tables_first = snapshot_of(spark, root)
    again = sorted(map(tuple, refresh.daily_lake_refresh(spark, src, out_root=root).collect()))
    assert first == again
    assert snapshot_of(spark, root) == tables_first
    counts = {(r[0], r[1], r[2]): r[3] for r in first}
    assert counts[("raw", "top_tracks", "20250303")] == 2
    assert counts[("raw", "track_lists", "20250303")] == 3  # total 200 keeps pages 0 and 50
    assert counts[("usage", "hot_tracks", "20250303")] == 2
    assert counts[("index", "hot_tracks", "20250303")] == 2
    assert ("usage", "hot_tracks", "20250304") not in counts
    assert counts[("usage", "artist_track_count_metrics", "20250304")] == 1


def test_single_date_run_leaves_other_dates(spark, tmp_path):
    src = make_lake(spark, tmp_path)
    root = str(tmp_path / "lake")
    refresh.daily_lake_refresh(spark, src, out_root=root)
    before = snapshot_of(spark, root)
    refresh.run_day(spark, src, root, "20250304")
    assert snapshot_of(spark, root) == before


def test_land_catalog_capture_keeps_window_pages(spark, tmp_path):
    src = make_lake(spark, tmp_path)
    out = landing.land_catalog_capture(spark, src, out_root=str(tmp_path / "out")).collect()
    assert sorted((r["dt"], r["page_offset"], r["item_index"], r["id"]) for r in out) == [
        ("20250303", 0, 0, "t1"), ("20250303", 0, 1, "t2"), ("20250303", 50, 0, "t3"),
        ("20250304", 0, 0, "t9")]


def test_backfill_equals_a_lake_made_from_all_pages(spark, tmp_path):
    src, later = make_lake(spark, tmp_path), T0 + dt.timedelta(days=2)
    # The first date gets a newer chart capture without records, the second its first chart capture.
    late = [(7, 0, 500, later, "20250303", '{"error": 8}'),
            (8, 0, 500, later, "20250304", chart_body([{"name": "New", "artist": {"name": "Di"}}]))]
    pages(spark, late).withColumn("feed", F.lit("chart")).write.parquet(f"{src}/backfill_pages.parquet")
    root, fresh = str(tmp_path / "lake"), str(tmp_path / "fresh")
    got = {tuple(r) for r in refresh.backfill_run_dates(spark, src, root).collect()}
    everything = spark.read.parquet(f"{src}/chart_responses.parquet").unionByName(pages(spark, late))
    catalog = spark.read.parquet(f"{src}/catalog_responses.parquet")
    anew = refresh.refresh(spark, everything, catalog, fresh, ["20250303", "20250304"]).drop("had_records")
    assert got == {(*r, True) for r in anew.collect()}
    assert snapshot_of(spark, root) == snapshot_of(spark, fresh)
    assert ("raw", "top_tracks", "20250303", 0, True) in got and ("index", "hot_tracks", "20250303", 0, True) in got
    assert ("usage", "hot_tracks", "20250304", 1, True) in got


def test_daily_jobs_for_one_run_date(spark, tmp_path):
    days = ["20250303", "20250304"]
    def rows(build, record):
        return build(spark, [record], day=days[0]).unionByName(build(spark, [record], capture_id=9, day=days[1]))

    src = write_lake(tmp_path, rows(chart_rows, {"name": "Song", "artist": {"name": "Ana"}}),
                     rows(catalog_rows, {"id": "t", "name": "Song", "artists": [{"id": "a", "name": "Ana"}]}))
    for job in (daily.format_chart_tracks, daily.format_catalog_tracks, daily.hot_tracks, daily.artist_track_count_metrics):
        root = str(tmp_path / job.__name__)
        one = job(spark, src, root, run_date=days[1]).collect()
        assert [r["dt"] for r in one] == [days[1]]
        job(spark, src, root, run_date=days[0])
        assert [r["dt"] for r in job(spark, src, root, run_date="20250305").collect()] == []
        assert sorted(map(repr, job(spark, src, root).collect())) == sorted(map(repr, job(spark, src).collect()))


def test_newest_date_can_run_again_in_the_market_history(spark, tmp_path):
    path = str(tmp_path / "history")
    def observed(day, **codes):
        return spark.createDataFrame([(t, c, day) for t, c in codes.items()], "track_id string, markets array<string>, dt string")

    steps = [("20250303", observed("20250303", a=["DE", "US"], b=[])), ("20250304", observed("20250304", a=["DE", "US"])),
             ("20250305", observed("20250305", a=["FR", "US"], b=[])), ("20250305", observed("20250305", a=["FR", "US"], b=[]))]
    for day, markets_of_day in steps:
        maintenance.add_to_market_history(spark, markets_of_day, path, day)
    got = markets.market_periods(lake.read_dated(spark, path)).orderBy("track_id", "valid_from").collect()
    assert [tuple(r) for r in got] == [
        ("a", "20250303", "20250305", ["DE", "US"], ["DE", "US"], []), ("a", "20250305", None, ["FR", "US"], ["FR"], ["DE"]),
        ("b", "20250303", None, [], [], [])]


def test_market_updates_send_no_table_through_the_driver(spark, tmp_path):
    path = str(tmp_path / "history")
    observed = spark.createDataFrame([("a", ["DE"], "20250303")], "track_id string, markets array<string>, dt string")
    maintenance.add_to_market_history(spark, observed, path, "20250303")
    changes = markets.market_changes(observed, lake.read_dated(spark, path, schema=markets.CHANGES))
    assert changes.collect() == []
    assert "Broadcast" not in physical(changes)


@pytest.mark.parametrize("job", [refresh.daily_lake_refresh, refresh.backfill_run_dates])
def test_runs_of_different_dates_go_on_side_by_side(spark, tmp_path, monkeypatch, job):
    src, root = make_lake(spark, tmp_path), str(tmp_path / "lake")
    late = [(8, 0, 500, T0, day, chart_body([{"name": "New", "artist": {"name": "Di"}}])) for day in ("20250303", "20250304")]
    pages(spark, late).withColumn("feed", F.lit("chart")).write.parquet(f"{src}/backfill_pages.parquet")
    together, run, ran = threading.Barrier(2, timeout=60), refresh.refresh, []

    def met(spark, chart_pages, catalog_pages, root, dates, as_of):
        together.wait()
        ran.append(dates)
        return run(spark, chart_pages, catalog_pages, root, dates, as_of)

    monkeypatch.setattr(refresh, "refresh", met)
    got = job(spark, src, root).collect()
    assert sorted(ran) == sorted([["20250303"], ["20250304"]] * (len(ran) // 2)) and len(got) == len(set(got)) > 0


def test_other_dates_add_nothing_to_the_cost_of_a_run(spark, tmp_path):
    """A run of one date makes the same calls and Spark jobs in a lake of few dates and of many."""
    src = make_lake(spark, tmp_path)
    client, jobs = spark.sparkContext._gateway._gateway_client, spark.sparkContext._jsc.sc().dagScheduler().nextJobId
    send, sent = client.send_command, []

    def cost(root: str) -> tuple[int, int]:
        before = jobs()
        client.send_command = lambda command, *args, **kwargs: (sent.append(command), send(command, *args, **kwargs))[1]
        try:
            sent.clear()
            refresh.run_day(spark, src, root, "20250303")
            return sum(not c.startswith("m\n") for c in sent), jobs() - before  # without releases of memory
        finally:
            client.send_command = send

    root = tmp_path / "lake"
    cost(str(root))
    few = cost(str(root))
    tables = {p.parent for p in root.rglob("dt=20250303")}
    assert len(tables) > 8
    for table in tables:
        for day in range(100):
            shutil.copytree(table / "dt=20250303", table / f"dt=2024{day:04}")
    assert cost(str(root)) == few
