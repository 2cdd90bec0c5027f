"""Neighbours, misspellings, networks, sets, sketches and breaks against plain computations over all pairs or cases."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tracklake.operators import breaks, influence, itemsets, misspelt, neighbours
from tracklake.plans import insights

TABLES = pytest.mark.parametrize("tables", ["sf001", "odd"])


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near_pairs(asked, known):
    out = {}
    for (a, b), (c, d) in itertools.product(asked, known):
        if abs(len(a) - len(c)) + abs(len(b) - len(d)) <= 2 and 1 <= (n := edits(a, c) + edits(b, d)) <= 2:
            out[a, b, c, d] = n
    return out


def test_misspelt_pairs_are_all_within_two_edits(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice("abé🎵") for _ in range(rng.randrange(8))) for _ in range(60)]
    songs = sorted({(rng.choice(texts), rng.choice(texts[:8])) for _ in range(300)} | {("x" * 5000, "a"), ("x" * 4999, "b")})
    asked, known = songs[::2], songs[1::2]
    frames = [spark.createDataFrame(s, "title string, artist string") for s in (asked, known)]
    got = misspelt.misspelt_pairs(*frames, "title", "artist").collect()
    assert {(r.title, r.artist, r.known_title, r.known_artist): r.distance for r in got} == near_pairs(asked, known)
    assert len(got) == len(near_pairs(asked, known)) > 100


@TABLES
def test_misspelt_titles_of_the_chart(spark, request, tables):
    folder = request.getfixturevalue(tables)
    chart = {tuple(r) for r in spark.read.parquet(f"{folder}/chart_tracks.parquet").selectExpr(
        "lower(trim(name))", "lower(trim(artist.name))").collect() if None not in tuple(r)}
    catalog = {tuple(r) for r in spark.read.parquet(f"{folder}/catalog_tracks.parquet").selectExpr(
        "lower(trim(name))", "lower(trim(get(artists, 0).name))").collect() if None not in tuple(r)}
    got = insights.misspelt_title_matches(spark, folder).collect()
    assert {tuple(r)[:4]: r.distance for r in got} == near_pairs(chart - catalog, catalog)


def credits_of(spark, folder):
    return [(r.id, [a for a in r.artists or [] if a]) for r in
            spark.read.parquet(f"{folder}/catalog_tracks.parquet").selectExpr("id", "artists.id artists").collect()]


@TABLES
def test_influence_solves_the_network_of_joint_credits(spark, request, tables):
    folder = request.getfixturevalue(tables)
    credits, joint = credits_of(spark, folder), defaultdict(set)
    for track, artists in credits:
        if track:
            for a, b in itertools.permutations(set(artists), 2):
                joint[a, b].add(track)
    names = sorted({a for _, artists in credits for a in artists})
    place, n = {a: i for i, a in enumerate(names)}, len(names)
    weight = np.zeros((n, n))
    for (a, b), tracks in joint.items():
        weight[place[a], place[b]] = len(tracks)
    total = weight.sum(axis=0)
    passed = np.where(total > 0, weight / np.where(total > 0, total, 1), 1 / n)
    expected = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    got = {r.artist_id: r for r in insights.artist_influence(spark, folder).collect()}
    assert [got[a].influence for a in names] == pytest.approx(expected, rel=1e-5) and sum(r.influence for r in got.values()) == pytest.approx(1)
    assert [got[a].collaborators for a in names] == (weight > 0).sum(axis=1).tolist()


def test_influence_without_nodes_or_links(spark):
    none, links = spark.createDataFrame([], "node string"), spark.createDataFrame([], "src string, dst string, weight long")
    assert influence.influence(none, links).count() == 0
    got = influence.influence(spark.createDataFrame([("a",), ("b",)], "node string"), links).collect()
    assert [(r.neighbours, r.influence) for r in got] == [(0, 0.5), (0, 0.5)]


def shared_sets(baskets: list[set]) -> dict[tuple, int]:
    """Complete sets by trying every set of items."""
    out = {}
    for size in range(2, len(set().union(*baskets)) + 1):
        for chosen in itertools.combinations(sorted(set().union(*baskets)), size):
            holding = [b for b in baskets if b.issuperset(chosen)]
            if len(holding) > 1 and set.intersection(*holding) == set(chosen):
                out[chosen] = len(holding)
    return out


def test_complete_sets_of_random_baskets(spark):
    rng = random.Random(6)
    # The first three pairs of items are shared outside their trio as well.
    baskets = [set("abc"), set("abc"), set("abx"), set("acy"), set("bcz")] + [set(rng.sample("abcdefgh", rng.randrange(7))) for _ in range(25)]
    frame = spark.createDataFrame([(sorted(b),) for b in baskets], "items array<string>")
    got = {tuple(r["items"]): r.support for r in itemsets.complete_sets(frame).collect()}
    assert got == shared_sets(baskets) and ("a", "b", "c") in got
    assert itemsets.complete_sets(frame.limit(0)).count() == 0


@TABLES
def test_artist_sets_of_the_catalog(spark, request, tables):
    folder = request.getfixturevalue(tables)
    tracks = defaultdict(set)
    for track, artists in credits_of(spark, folder):
        if track:
            tracks[track] |= set(artists)
    together = defaultdict(list)
    for artists in tracks.values():
        for pair in itertools.combinations(sorted(artists), 2):
            together[pair].append(artists)
    got = {tuple(r.artist_ids): r.tracks for r in insights.frequent_artist_sets(spark, folder).collect()}
    pairs = {p: len(s) for p, s in together.items() if len(s) > 1 and set.intersection(*s) == set(p)}
    assert {s: n for s, n in got.items() if len(s) == 2} == pairs
    assert all(sum(t.issuperset(s) for t in tracks.values()) == n for s, n in got.items())


@TABLES
def test_range_counts_from_sketches_and_reruns(spark, request, tmp_path, tables):
    folder, root = request.getfixturevalue(tables), str(tmp_path)
    ids = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/catalog_tracks.parquet").select("dt", "id").distinct().collect():
        ids[r.dt] |= {r.id} - {None}
    got = {(r.from_dt, r.to_dt): r.distinct_tracks_estimate for r in insights.distinct_tracks_in_range(spark, folder, root).collect()}
    exact = {(a, b): len(set().union(*(ids[d] for d in ids if a <= d <= b))) for a in ids for b in ids if a <= b}
    assert got.keys() == exact.keys() and all(abs(got[r] - n) <= 0.05 * n + 1 for r, n in exact.items())
    again = insights.distinct_tracks_in_range(spark, folder, root).collect()
    assert {(r.from_dt, r.to_dt): r.distinct_tracks_estimate for r in again} == got


def best_division(values) -> tuple[int, ...]:
    """The cheapest division into runs of three or more, by trying all."""
    best = []
    for k in range(len(values) // 3):
        for cut in itertools.combinations(range(3, len(values) - 2), k):
            edges = (0, *cut, len(values))
            runs = [values[a:b] for a, b in zip(edges, edges[1:])]
            if all(len(r) >= 3 for r in runs):
                best.append((sum(((r - r.mean()) ** 2).sum() for r in runs) + 0.5 * k, k, cut))
    least = min(b[0] for b in best)
    return min(b[1:] for b in best if b[0] <= least + 1e-9)[1]


def test_breaks_are_the_cheapest_division():
    rng = np.random.default_rng(8)
    for n in range(6, 14):
        for _ in range(12):
            values = np.round(rng.normal(0, 0.3, n) + np.repeat(rng.choice([0, 0, 1, 3], n // 3 + 1), 3)[:n], 1)
            assert breaks.level_breaks(values) == best_division(values)
    assert breaks.level_breaks(np.full(50, 7.3)) == breaks.level_breaks(np.arange(5.0)) == breaks.level_breaks(np.array([])) == ()


def test_planted_jumps_are_found_and_steady_songs_left_alone(spark, tmp_path):
    from lakes import chart_rows, write_lake

    # Made-up play counts: one song jumps on the fifth date, one stays, one has too few values.
    chart = None
    for day in range(9):
        rows = [{"name": " Jump", "artist": {"name": "A"}, "playcount": str(100 if day < 4 else 9000)},
                {"name": "Same", "artist": {"name": "A"}, "playcount": "500"}, {"name": "No count", "artist": {"name": "A"}, "playcount": "n/a"}]
        new = chart_rows(spark, rows + ([{"name": "Short", "artist": {"name": "B"}, "playcount": str(10**day)}] if day < 5 else []),
                         capture_id=day, day=f"2025030{day + 1}")
        chart = new if chart is None else chart.unionByName(new)
    got = insights.play_count_breaks(spark, write_lake(tmp_path, chart)).collect()
    assert [tuple(r)[:4] for r in got] == [("jump", "a", "20250305", "20250304")]
    assert (got[0].level_before, got[0].level_after) == pytest.approx((math.log(101), math.log(9001)))


@pytest.mark.parametrize("cell", [128, 2048])
def test_neighbours_reach_the_true_ones(spark, monkeypatch, cell):
    monkeypatch.setattr(neighbours, "CELL", cell)
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    rng = np.random.default_rng(9)
    groups = rng.standard_normal((40, 24))
    vectors = [(groups[i % 40] + 0.5 * rng.standard_normal(24)).tolist() for i in range(1500)] + [[0.5] * 24] * 30
    odd = [(9001, None), (9002, []), (9003, [0.0] * 24), (9004, [float("nan")] * 24), (9005, [1.0, 2.0]), (9006, [2.0, 4.0]), (9007, [1.0])]
    rows = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in sorted(neighbours.nearest(rows, "vec_id", "embedding").collect(), key=lambda r: (r.vec_id, r.rank)):
        got[r.vec_id].append((r.neighbour_id, r.similarity))
    assert [i for i in got if i > 9000] == [9005, 9006] and [n for n, _ in got.pop(9005) + got.pop(9006)] == [9006, 9005]
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    similar = units @ units.T
    np.fill_diagonal(similar, -2)
    last = np.sort(similar, axis=1)[:, -10]
    good = 0
    for i in range(len(vectors)):
        found = got[i]
        assert len({n for n, _ in found} - {i}) == 10 and found == sorted(found, key=lambda f: (-f[1], f[0]))
        assert [s for _, s in found] == pytest.approx([similar[i, n] for n, _ in found])
        good += sum(s >= last[i] - 1e-6 for _, s in found)
    assert good >= 0.9 * 10 * len(vectors)


def test_a_vector_is_sent_to_few_cells(spark, monkeypatch):
    """Without groups among the vectors nearly all cells are looked into, so there must be few."""
    rng = np.random.default_rng(4)
    searched = []
    fit = neighbours.fit_cells
    monkeypatch.setattr(neighbours, "fit_cells", lambda *a: searched.append(fit(*a)[1]) or fit(*a))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.standard_normal((9000, 8)))], "vec_id long, embedding array<float>")
    assert neighbours.nearest(rows, "vec_id", "embedding").count() == 90000
    assert searched == [1]
