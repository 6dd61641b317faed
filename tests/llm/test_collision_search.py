"""Vectors found by collisions against a search that compares every pair."""

import math
import random

import numpy as np
import pytest

from sidefx.llm import collision_search
from sidefx.llm.collision_search import SortedProjections, close_vectors, nearest_found, searchable


def direct(vectors: list[tuple[int, list[float]]], asked: list[int], k: int) -> dict:
    out = {}
    for q in asked:
        own = min(v for i, v in vectors if i == q)
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in vectors if i != q)
        out[q] = [(i, -s) for s, i in scored[:k]]
    return out


def recall(found: list, expected: dict) -> float:
    """The share of the expected vectors that were found; scores and order must be right in any case."""
    hits = 0
    for q, best in expected.items():
        rows = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r[0] for r in rows] == list(range(1, len(best) + 1))
        assert [r[1] for r in rows] == [i for _, i in sorted((-s, i) for _, i, s in rows)]
        scores = {i: s for i, s in best}
        assert all(math.isclose(s, scores[i], rel_tol=1e-12) for _, i, s in rows if i in scores)
        hits += len(scores.keys() & {r[1] for r in rows})
    return hits / sum(map(len, expected.values()))


@pytest.mark.parametrize("shard_rows", [16_384, 300])
def test_finds_nearly_all(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(collision_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(collision_search, "BLOCK_ROWS", 30)
    draw = random.Random(1)
    # Lengths differ, so that the largest product is not the smallest distance.
    vectors = [(i, [draw.gauss(0, 1 + i % 4) for _ in range(24)]) for i in range(900)]
    vectors += [(1000 + i, vectors[40][1]) for i in range(50)] + [(20, [draw.gauss(0, 1) for _ in range(24)])]  # copies, and a repeated id
    odd = [(2000, None), (2020, [0.5, None]), (2040, [float("nan")] * 24), (2060, [float("inf")] * 24), (2080, [0.0] * 24), (2100, []), (None, [0.5] * 24)]
    rows = [(i, v, "x", 1) for i, v in vectors + odd]
    table = searchable(spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string, score int"))
    expected = direct(vectors, sorted({i for i, _ in vectors if i % 20 == 0}), 10)
    found = nearest_found(table.where("id % 20 = 0"), table, 10).collect()
    assert recall(found, expected) > 0.9
    # Of many equal vectors those with the smallest ids are named.
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 40] == [i for i, _ in expected[40]]


def test_finds_nearly_all_embeddings(spark, small_dir, odd_dir, scratch):
    for folder in (small_dir, odd_dir):
        table = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
        vectors = [(r.vec_id, list(r.embedding)) for r in table if r.embedding and None not in r.embedding and all(map(math.isfinite, r.embedding)) and any(r.embedding)]
        found = close_vectors(spark, folder).collect()
        asked = [i for i, _ in vectors if i % 20 == 0]
        assert {r.query_id for r in found} == set(asked)
        assert recall(found, direct(vectors, asked, 20)) > 0.9
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    assert close_vectors(spark, scratch).collect() == []


def test_windows_hold_what_lies_within():
    points = np.random.default_rng(2).normal(size=(200, 5))
    points /= np.linalg.norm(points, axis=1)[:, None]
    index = SortedProjections(points, 12)
    centre = index.centres(points[:1])[0]
    for half in (0.4, index.widest):
        assert (index.collisions(centre, half) == (np.abs((points - points[0]) @ index.axes.T) <= half).sum(axis=1)).all()
