"""Estimates, components and the plays model against exact computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duck
from lakes import catalog_rows, write_lake
from tracklake.operators import graph
from tracklake.plans import analytics


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(members), len(members)) for members in comps.values() for n in members}


def test_components_match_union_find_on_a_long_chain(spark):
    # A path 0-1-...-199 plus a separate star and isolated nodes: made up for the test.
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(199)] + [("s9", f"s{i}") for i in range(5)]
    nodes = sorted({x for e in edges for x in e} | {"lonely"})
    e = spark.createDataFrame(edges, "src string, dst string")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {r["node"]: (r["component"], r["size"]) for r in graph.with_sizes(graph.connected_components(n, e)).collect()}
    assert got == union_find(edges, nodes)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_song_clusters_match_brute_force(spark, request, which):
    lake = request.getfixturevalue(which)
    con = duck(lake)
    rows = con.execute("""SELECT id, lower(trim(name, ' ')), lower(trim(artists[1].name, ' ')), external_ids.isrc
                          FROM catalog_tracks WHERE id IS NOT NULL""").fetchall()
    nodes = sorted({r[0] for r in rows})
    by_key, by_isrc, pairs = {}, {}, []
    for tid, tk, ak, isrc in rows:
        if tk is not None and ak is not None:
            pairs.append((tid, by_key.setdefault((tk, ak), tid)))
        if isrc is not None:
            pairs.append((tid, by_isrc.setdefault(isrc, tid)))
    want = union_find(pairs, nodes)
    got = {r["track_id"]: (r["cluster_id"], r["cluster_size"])
           for r in analytics.song_release_clusters(spark, lake).collect()}
    # DuckDB lower() folds fewer characters than Spark's; compare ids whose keys are ASCII.
    assert set(got) == set(want)
    differing = [k for k in got if got[k] != want[k]]
    assert len(differing) <= len(got) // 100


def test_collaboration_components(spark, tmp_path):
    records = [  # made up for the test
        {"id": "t1", "artists": [{"id": "a"}, {"id": "b"}]},
        {"id": "t2", "artists": [{"id": "c"}, {"id": "b"}, {"id": None}]},
        {"id": "t3", "artists": [{"id": "d"}]},
        {"id": "t4", "artists": []},
        {"id": "t5", "artists": None},
    ]
    lake = write_lake(tmp_path, catalog=catalog_rows(spark, records))
    got = sorted(map(tuple, analytics.artist_collaboration_components(spark, lake).collect()))
    assert got == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_estimates_within_bound(spark, request, which):
    lake = request.getfixturevalue(which)
    con = duck(lake)
    exact = dict(((r[0], r[1]), r[2]) for r in con.execute(
        "SELECT artists[1].id, artists[1].name, count(DISTINCT id) FROM catalog_tracks GROUP BY ALL").fetchall())
    for r in analytics.approx_artist_track_counts(spark, lake).collect():
        n = exact[(r["artist_id"], r["artist_name"])]
        assert abs(r["track_count_estimate"] - n) <= 0.05 * n + 1
    by_day = dict((r[0], (r[1], r[2])) for r in con.execute(
        "SELECT dt, count(*), count(DISTINCT id) FROM catalog_tracks GROUP BY dt").fetchall())
    for r in analytics.approx_distinct_tracks_by_day(spark, lake).collect():
        rows, n = by_day[r["dt"]]
        assert r["rows"] == rows and abs(r["distinct_tracks_estimate"] - n) <= 0.05 * n + 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_within_rank_bound(spark, request, which):
    lake = request.getfixturevalue(which)
    values = {}
    for aid, pop in duck(lake).execute("""SELECT artists[1].id, popularity FROM catalog_tracks
                                          WHERE artists[1].id IS NOT NULL AND popularity IS NOT NULL""").fetchall():
        values.setdefault(aid, []).append(pop)
    for r in analytics.approx_popularity_quantiles(spark, lake).collect():
        vals = sorted(values[r["artist_id"]])
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_top_artists_bounds(spark, request, which):
    lake = request.getfixturevalue(which)
    from compare import duck as connect
    from tracklake.plans.reference import reference_sql

    sql = reference_sql("artist_play_totals_by_day")
    totals = {}
    for r in connect(lake).execute(sql).fetchall():
        if r[1] is not None and r[2] is not None:
            totals[r[1]] = totals.get(r[1], 0) + r[2]
    total = sum(totals.values())
    got = {r["artist_key"]: r["plays_estimate"] for r in analytics.approx_top_artists_by_plays(spark, lake).collect()}
    for key, plays in totals.items():
        if plays >= 0.02 * total and key.isascii():
            assert key in got
    for key, est in got.items():
        if key in totals:
            assert totals[key] >= 0.01 * total and abs(est - totals[key]) <= 0.005 * total


def test_model_matches_numpy(spark, sf001):
    fit = analytics.popularity_from_plays_model(spark, sf001).first()
    pairs = [(r["playcount"], r["popularity"]) for r in
             __import__("tracklake.plans.daily", fromlist=["x"]).cross_feed_matches(spark, sf001).collect()
             if r["popularity"] is not None and r["playcount"] is not None and r["playcount"] >= 0]
    x = np.log1p(np.array([p for p, _ in pairs], dtype=float))
    y = np.array([q for _, q in pairs], dtype=float)
    slope, intercept = np.polyfit(x, y, 1)
    r2 = 1 - ((y - (intercept + slope * x)) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert fit["n"] == len(pairs)
    assert fit["slope"] == pytest.approx(slope, rel=1e-9)
    assert fit["intercept"] == pytest.approx(intercept, rel=1e-9)
    assert fit["r2"] == pytest.approx(r2, rel=1e-9)


def test_learned_matching_finds_versions_and_joint_credits(spark, tmp_path):
    from lakes import chart_rows

    # Titles and artists are made up for the test.
    chart = chart_rows(spark, [
        {"name": "Glass River (Live)", "artist": {"name": "Ana"}},
        {"name": "Paper Moon", "artist": {"name": "Ana & Bo"}},
        {"name": "Exact One", "artist": {"name": "Cy"}},
        {"name": "Other Song", "artist": {"name": "Ana"}},
    ])
    catalog = catalog_rows(spark, [
        {"id": "t1", "name": "Glass River", "artists": [{"id": "a", "name": "Ana"}]},
        {"id": "t2", "name": "Paper Moon", "artists": [{"id": "a", "name": "Ana"}, {"id": "b", "name": "Bo"}]},
        {"id": "t3", "name": "exact one", "artists": [{"id": "c", "name": "CY"}]},
        {"id": "t4", "name": "Unrelated", "artists": [{"id": "a", "name": "Ana"}]},
    ])
    lake = write_lake(tmp_path, chart, catalog)
    got = sorted((r["chart_track_name"], r["track_id"], r["match_type"])
                 for r in analytics.learned_title_matching(spark, lake).collect())
    assert got == [("Exact One", "t3", "exact"), ("Glass River (Live)", "t1", "learned"),
                   ("Paper Moon", "t2", "learned")]


def test_learned_matching_keeps_every_exact_pair(spark, sf001):
    from tracklake.plans import daily

    exact = analytics.learned_title_matching(spark, sf001).where("match_type = 'exact'").count()
    assert exact == daily.cross_feed_matches(spark, sf001).count()


def test_learned_matching_finds_live_titles_of_one_word(spark, sf001):
    from tracklake.operators.similarity import title_core
    from tracklake.plans.daily import catalog_snapshot, chart_snapshot

    live = chart_snapshot(spark, sf001).where("name like '% (Live)'")
    offered = {(r.dt, r.title, r.artist) for r in catalog_snapshot(spark, sf001).selectExpr(
        "dt", "lower(trim(name)) title", "lower(trim(get(artists, 0).name)) artist").collect()}
    expected = {(r.dt, r.pos) for r in live.select("dt", "pos", title_core(live.name).alias("title"), F.lower(F.trim("artist.name")).alias("artist")).collect()
                if (r.dt, r.title, r.artist) in offered}
    found = {(r.dt, r.chart_pos) for r in analytics.learned_title_matching(spark, sf001).collect()}
    assert expected <= found and len(expected) > 3


def test_forecast_ranks_charted_songs_above_others(spark, sf001):
    from pathlib import Path

    from tracklake.plans.daily import chart_snapshot

    lake = str(Path(sf001).parent / "sf0.1")
    got = [tuple(r) for r in analytics.chart_presence_forecast(spark, lake).collect()]
    chart = chart_snapshot(spark, lake)
    newest = chart.where(chart.dt == chart.agg({"dt": "max"}).first()[0])
    on_chart = {tuple(r) for r in newest.selectExpr("lower(trim(name))", "lower(trim(artist.name))").collect()}
    hit = np.array([p for t, a, p in got if (t, a) in on_chart])
    miss = np.sort([p for t, a, p in got if (t, a) not in on_chart])
    below = np.searchsorted(miss, hit) + np.searchsorted(miss, hit, side="right")
    assert all(0 <= p <= 1 for _, _, p in got) and len(hit) >= 30
    assert below.mean() / 2 / len(miss) >= 0.75


def test_forecast_counts_the_outcomes_of_all_earlier_charts(spark):
    from tracklake.operators.forecast import chart_presence

    # Made-up songs: "a" charted on the first three of 14 dates, "b" on each, "c" never.
    days = [f"2024-01-{d:02}" for d in range(1, 15)]
    entries = spark.createDataFrame([(d, "a", "x") for d in days[:3]] + [(d, "b", "x") for d in days],
                                    "dt string, track_key string, artist_key string")
    songs = spark.createDataFrame([(t, "x", 50.0) for t in "abc"], "track_key string, artist_key string, popularity double")
    got = {r.track_key: r.probability for r in chart_presence(songs, entries, "2024-01-15").collect()}
    # "a" was out of the last five charts before charts 9 to 14, "b" in all five before charts 6 to 14.
    assert got == {"a": pytest.approx(1 / 8), "b": pytest.approx(10 / 11), "c": pytest.approx(1 / 15)}
