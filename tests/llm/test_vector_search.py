"""The best inner products against a search that scores every pair."""

import math
import random

import numpy as np
import pytest

from sidefx.llm import vector_search
from sidefx.llm.vector_search import best_of_shard, nearest, whole_vectors


def direct(vectors: dict, asked: list, k: int) -> list:
    out = []
    for q in asked:
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return out


@pytest.mark.parametrize("shard_rows", [16_384, 40])
def test_matches_scores_of_all_pairs(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 7)
    draw = random.Random(1)
    floats = {i * 3: [draw.gauss(0, 0.3) for _ in range(24)] for i in range(150)}
    floats |= {900 + i: floats[30] for i in range(40)}  # ties
    odd = [(1000, None), (1001, [0.5, None]), (1002, [float("nan")] * 24), (1003, [float("inf")] * 24), (None, [0.5] * 24)]
    rows = [(i, v, "x", 1) for i, v in [*floats.items(), *odd]]
    table = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string, score int"))
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in floats.items()}
    found = sorted(tuple(r) for r in nearest(table.where("id % 20 = 0"), table, 5).collect())
    assert found == direct(whole, sorted(i for i in whole if i % 20 == 0), 5)


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3]), (3, [-1, 0])], "id long, vector array<long>")
    found = sorted(tuple(r) for r in nearest(table, table, 20).collect())
    assert found == [(1, 1, 2, 3), (1, 2, 3, -1), (2, 1, 1, 3), (2, 2, 3, -3), (3, 1, 1, -1), (3, 2, 2, -3)]
    assert nearest(table.limit(0), table.limit(0)).collect() == []


def test_skipped_terms_lose_nothing():
    draw = np.random.default_rng(4)
    # A few strong dimensions, so that most others are only looked up for the best.
    scale = np.array([200, 90, 40] + [2] * 45)
    vectors = np.floor(draw.normal(0, 1, (3000, 48)) * scale).astype(np.int64)
    ids = draw.permutation(3000).astype(np.int64)
    query, row, score = best_of_shard(ids[:20], vectors[:20], ids, vectors, 10)
    found = list(zip(query.tolist(), ids[row].tolist(), score.tolist()))
    every = vectors[:20] @ vectors.T
    for q in range(20):
        expected = sorted((-int(every[q, j]), int(ids[j])) for j in range(3000) if j != q)[:10]
        assert [(-s, i) for row, i, s in found if row == q] == expected
