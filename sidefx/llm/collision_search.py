"""Approximate nearest neighbours by counting collisions on single projections.

Vectors are projected on many random directions, and each direction keeps them sorted.
A query opens a window around its own value on every direction, and vectors inside
count a collision. Windows widen step by step, which acts like hashing again with wider
buckets. A vector with enough collisions is compared with the query itself. A query ends
when its windows are so wide that any vector nearer than the k best would have been found
with the wanted probability.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sidefx.llm.vectors import finite, matrix

#: Vectors of one shard and queries of one block; a task holds one of each.
SHARD_ROWS = 16_384
BLOCK_ROWS = 4_096
#: Directions, and the share of them on which a vector must collide to be compared.
DIRECTIONS = 64
COLLIDING = 0.5
#: How sure a vector at the distance of the k-th best is found, before shards are merged.
CERTAINTY = 0.9
#: Windows first open for vectors at this distance, when all have length 1, and widen by this factor at most.
FIRST_DISTANCE, WIDENING = 0.75, 1.3


def directions(width: int, count: int, seed: int = 0) -> np.ndarray:
    """Random directions, at right angles within each group of `width`; projections of a unit vector have variance 1."""
    draw = np.random.default_rng(seed)
    groups = [np.linalg.qr(draw.normal(size=(width, width)))[0] for _ in range(-(-count // width))]
    return np.concatenate(groups)[:count] * math.sqrt(width)


class SortedProjections:
    """Unit vectors in the order of their projections, one direction after the other in a single ascending array."""

    def __init__(self, points: np.ndarray, count: int = DIRECTIONS):
        self.size, width = points.shape
        self.axes = directions(width, count)
        # Projections stay within +- sqrt(width), so directions this far apart keep their values and windows apart.
        self.apart = np.arange(count) * 8 * math.sqrt(width)
        self.widest = 2.5 * math.sqrt(width)
        values = points @ self.axes.T
        order = np.argsort(values, axis=0)
        self.values = (np.take_along_axis(values, order, axis=0) + self.apart).T.ravel()
        self.first = np.arange(count) * self.size
        # A vector's place on a direction tells whether a window holds it, for all vectors at once.
        self.places = np.empty((count, self.size), np.min_scalar_type(self.size))
        np.put_along_axis(self.places, order.T, np.arange(self.size, dtype=self.places.dtype)[None], axis=1)

    def centres(self, points: np.ndarray) -> np.ndarray:
        """Where windows around `points` open on every direction."""
        return points @ self.axes.T + self.apart

    def collisions(self, centre: np.ndarray, half: float) -> np.ndarray:
        """On how many directions each vector lies within `half` of the centre."""
        low, high = np.searchsorted(self.values, centre - half), np.searchsorted(self.values, centre + half, "right")
        # Unsigned places before the window become larger than any window.
        after = self.places - (low - self.first).astype(self.places.dtype)[:, None]
        return (after < (high - low)[:, None].astype(self.places.dtype)).sum(axis=0, dtype=np.min_scalar_type(len(self.places)))


def search_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, longest: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector row, inner product) of the k best vectors found for each query, itself left out.

    `longest` is at least the length of every vector. One more component gives
    all vectors that length; queries have 0 there, so the largest inner product
    becomes the smallest distance.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    points = vectors / longest
    points = np.column_stack([points, np.sqrt(np.maximum(0, 1 - (points**2).sum(axis=1)))])
    lengths = np.linalg.norm(queries, axis=1)
    asked = np.column_stack([queries / lengths[:, None], np.zeros(len(queries))])
    index = SortedProjections(points)
    needed = math.ceil(COLLIDING * DIRECTIONS)
    # A vector whose distance is `1 / reach` window halves collides often enough with the wanted certainty.
    spare = NormalDist().inv_cdf(CERTAINTY) * math.sqrt(COLLIDING * (1 - COLLIDING) / DIRECTIONS)
    reach = NormalDist().inv_cdf((1 + min(0.999, COLLIDING + spare)) / 2)
    columns = np.ascontiguousarray(vectors.T)
    found = []
    for row, centre in enumerate(index.centres(asked)):
        # `free` are vectors that were not compared yet; the query itself never is.
        free, near, nearness, half = ids != query_ids[row], np.empty(0, np.int64), np.empty(0), reach * FIRST_DISTANCE
        while True:
            fresh = np.flatnonzero((index.collisions(centre, half) >= needed) & free)
            free[fresh] = False
            near, nearness = np.concatenate([near, fresh]), np.concatenate([nearness, points[fresh] @ asked[row]])
            if len(near) > k:  # only the best so far can stay among the k best
                best = nearness >= np.partition(nearness, -k)[-k] - 1e-9
                near, nearness = near[best], nearness[best]
            if half >= index.widest:
                break
            enough = half * WIDENING
            if len(near) >= k:
                distance = math.sqrt(max(0.0, 2 - 2 * np.partition(nearness, -k)[-k]))
                if half >= reach * distance:
                    break
                enough = min(enough, reach * distance)
            half = min(enough, index.widest)
        near.sort()  # rows are in the order of their ids
        # Summed component by component, so that equal vectors have equal scores.
        scores = (queries[row][:, None] * columns[:, near]).sum(axis=0)
        top = np.argsort(-scores, kind="stable")[:k]
        found.append((np.full(len(top), row), order[near[top]], scores[top]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def nearest_found(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors found with the largest inner products for each query.

    Both inputs have `id` (long, not null) and `vector` (array<double>, finite,
    not all zeros); missing components at the end count as 0. A vector is no
    match of a query with its own id. Ties go to the smaller id. Of queries with
    the same id, the one with the smallest vector is asked; vectors with the
    same id are all candidates.

    Every block of queries meets every shard of vectors once, in a task of its
    own; at most k rows for each query and shard are merged.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows, width, longest = candidates.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.sqrt(F.max(square))).first()
    asked, widest = queries.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    shards, blocks, width = math.ceil(rows / SHARD_ROWS) or 1, math.ceil(asked / BLOCK_ROWS) or 1, max(width or 0, widest or 0)

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    q = queries.groupBy("id").agg(F.min("vector").alias("vector")).select("id", "vector", dealt(blocks).alias("block"), every(shards).alias("shard"))
    v = candidates.select("id", "vector", dealt(shards).alias("shard"), every(blocks).alias("block"))

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        if not (asked.num_rows and shard.num_rows):
            found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        else:
            # Rounding may leave a vector a little longer than the longest.
            found = search_shard(asked["id"].to_numpy(), matrix(asked["vector"], width, np.float64), shard["id"].to_numpy(), matrix(shard["vector"], width, np.float64), longest * (1 + 1e-12), k)
        query, vector, score = found
        return pa.table({"query_id": asked["id"].to_numpy()[query], "vec_id": shard["id"].to_numpy()[vector], "score": score})

    keys = ["shard", "block"]
    best = q.groupBy(*keys).cogroup(v.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def searchable(embeddings: DataFrame, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, vector) in double precision, without vectors that are null, all zeros, or hold null or non-finite components, and without rows that have no id."""
    usable = F.col(id).isNotNull() & finite(vector) & F.exists(vector, lambda x: x != 0)
    return embeddings.where(usable).select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))


def close_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding, among all embeddings."""
    vectors = searchable(spark.read.parquet(f"{base}/embeddings.parquet"))
    return nearest_found(vectors.where(F.col("id") % 20 == 0), vectors)
