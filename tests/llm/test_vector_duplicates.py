"""Links among vectors against all pairs; the vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from tracklake.llm import vector_duplicates
from tracklake.llm.vector_duplicates import duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, node string, n_links int"


def turned(v: np.ndarray, cosine: float, rng: np.random.Generator) -> np.ndarray:
    """A vector with the given cosine to *v*."""
    other = rng.standard_normal(len(v))
    v = v / np.linalg.norm(v)
    other -= other @ v * v
    return cosine * v + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


def all_pairs(vectors: dict[int, np.ndarray], cosine: float) -> dict[int, tuple[int, int]]:
    """Number of links and smallest reachable id of each vector."""
    ids = sorted(vectors)
    units = np.array([vectors[i] / np.linalg.norm(vectors[i]) for i in ids])
    near = units @ units.T >= cosine
    label = np.arange(len(ids))
    for _ in ids:
        smallest = np.where(near, label, len(ids)).min(axis=1)
        if (smallest == label).all():
            break
        label = smallest
    return {i: (int(n) - 1, ids[k]) for i, n, k in zip(ids, near.sum(axis=1), label)}


def find(spark, vectors: dict[int, np.ndarray]) -> dict[int, tuple[int, int]]:
    rows = [(i, [float(x) for x in v], "x", 1) for i, v in vectors.items()]
    return {r.vec_id: (r.n_links, r.component_id) for r in duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}


@pytest.fixture
def small_cells(monkeypatch):
    """Several tables and blocks also for few vectors."""
    monkeypatch.setattr(vector_duplicates, "CELL", 32)
    monkeypatch.setattr(vector_duplicates, "BLOCK", 24)


def test_nine_in_ten_pairs_at_the_limit_are_found_and_none_below(spark, small_cells):
    rng = np.random.default_rng(1)
    vectors = {i: rng.standard_normal(48) for i in range(0, 1200, 3)}
    for i in range(0, 1200, 3):
        vectors[i + 1] = turned(vectors[i], 0.9001, rng)
        vectors[i + 2] = turned(-vectors[i], 0.8999, rng)
    got, expected = find(spark, vectors), all_pairs({i: v.astype(np.float32).astype(float) for i, v in vectors.items()}, 0.9)
    assert all(got[i][0] <= expected[i][0] for i in vectors)
    assert sum(n for n, _ in got.values()) >= 0.9 * sum(n for n, _ in expected.values()) > 700


@pytest.mark.parametrize("beside", [(), (0.93,), (0.89, 0.88, 0.86)])
def test_a_dense_group_is_counted_whole(spark, small_cells, beside):
    """With outsiders that are linked to all of the group, to none or only to some of it."""
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(48)
    group = {i: turned(centre, 0.995, rng) for i in range(10, 310)}
    vectors = group | {i: rng.standard_normal(48) for i in range(400, 700)}
    vectors |= {i: turned(centre, c, rng) for i, c in enumerate(beside)}
    vectors[8] = vectors[500] * 3
    vectors = {i: v.astype(np.float32).astype(float) for i, v in vectors.items()}
    assert find(spark, vectors) == all_pairs(vectors, 0.9)


def test_odd_vectors_are_linked_with_nothing(spark):
    v, nan = [1.0, 2.0], float("nan")
    rows = [(1, v), (2, v), (2, v), (3, [2.0, 4.0]), (4, None), (5, []), (6, [0.0, 0.0]), (7, [0.0, 0.0]), (8, [nan, 1.0]),
            (9, [None, 1.0]), (10, [float("inf"), 1.0]), (11, [1.0, 2.0, 0.0]), (None, [-1.0, -2.0]), (12, [1e-30, 2e-30])]
    got = duplicate_vectors(spark.createDataFrame([(*r, None, 0) for r in rows], SCHEMA)).collect()
    linked = [(1, 4, 1), (2, 4, 1), (2, 4, 1), (3, 4, 1), (12, 4, 1)]
    alone = [(i, 0, i) for i in (4, 5, 6, 7, 8, 9, 10, 11, None)]
    assert sorted(map(tuple, got), key=repr) == sorted(linked + alone, key=repr)
    assert duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
