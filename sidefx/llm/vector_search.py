"""Exact top-k search by inner product with MaxScore over blocks of integer vectors.

Every component of a query is a term, and a shard's column for it is the term's
posting list. From the range of each column follows how much a term can add to a
score. Terms that together cannot lift a vector into the best k are non-essential:
only the other columns are read in full, and non-essential terms are looked up for
the vectors that can still compete. The best of all shards are merged at the end.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors of one shard and queries of one block; a task holds one of each.
SHARD_ROWS = 16_384
BLOCK_ROWS = 1_024
#: Terms looked up between two checks of which vectors can still compete.
STEP_TERMS = 8


def _matrix(rows: pa.Table, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    lengths = np.array([len(x) for x in rows["vector"]])
    flat = rows["vector"].combine_chunks()
    flat = (flat.flatten() if isinstance(flat, pa.Array) else pa.concat_arrays([c.flatten() for c in flat.chunks])).to_numpy()
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _exact_type(queries: np.ndarray, vectors: np.ndarray) -> type:
    """The fastest number type that holds every sum of products exactly."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1] * 2
    return np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64


def best_of_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector row, score) of each query's k best vectors other than itself; ties go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, columns = ids[order], np.ascontiguousarray(vectors[order].T)
    kind = _exact_type(queries, vectors)
    columns, weights = columns.astype(kind), queries.astype(kind)
    low, high = columns.min(axis=1), columns.max(axis=1)
    # Any k + 1 vectors give a score that k others than the query itself reach.
    first = weights @ columns[:, : 8 * (k + 1)]
    floor = np.partition(first, -(k + 1), axis=1)[:, -(k + 1)] if first.shape[1] > k else None
    found = []
    for row, q in enumerate(weights):
        least, most = np.minimum(q * low, q * high), np.maximum(q * low, q * high)
        terms = np.argsort(most - least)[::-1]
        ahead = np.concatenate([np.cumsum(most[terms][::-1])[::-1], np.zeros(1, kind)])  # what the terms from here on can add
        if floor is None:
            essential = len(terms)
        else:
            # The non-essential terms are the last ones whose ranges stay below what the floor needs.
            spread = np.cumsum((most - least)[terms][::-1])[::-1]
            essential = int(np.count_nonzero(spread >= floor[row] - least.sum()))
        at = max(1, essential) if len(terms) else 0
        scores = q[terms[:at]] @ columns[terms[:at]]
        live = np.arange(len(ids))
        while at < len(terms):
            able = scores + ahead[at] >= floor[row]
            if 2 * np.count_nonzero(able) < len(live):
                live, scores = live[able], scores[able]
            step = terms[at : at + STEP_TERMS]
            part = columns[step] if len(live) == len(ids) else columns[step[:, None], live]
            scores = scores + q[step] @ part
            at += len(step)
        other = ids[live] != query_ids[row]
        live, scores = live[other], scores[other]
        if len(live) > k:
            able = scores >= np.partition(scores, -k)[-k]
            live, scores = live[able], scores[able]
        top = np.argsort(-scores, kind="stable")[:k]  # rows are in the order of their ids
        found.append((np.full(len(top), row), order[live[top]], scores[top].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the highest inner product for each query.

    Both inputs have `id` (long, unique and not null) and `vector` (array<bigint>
    without nulls); missing components at the end count as 0. A vector is no
    match of the query with its own id. Ties go to the smaller id, and a query
    has fewer rows only if there are fewer vectors.

    Every block of queries meets every shard of vectors once, in a task of its
    own; at most k rows for each query and shard are merged.
    """
    rows, width = candidates.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    asked, longest = queries.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    shards, blocks, width = math.ceil(rows / SHARD_ROWS) or 1, math.ceil(asked / BLOCK_ROWS) or 1, max(width or 0, longest or 0)

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    q = queries.select("id", "vector", dealt(blocks).alias("block"), every(shards).alias("shard"))
    v = candidates.select("id", "vector", dealt(shards).alias("shard"), every(blocks).alias("block"))

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        if not (asked.num_rows and shard.num_rows):
            found = (np.empty(0, np.int64),) * 3
        else:
            found = best_of_shard(asked["id"].to_numpy(), _matrix(asked, width), shard["id"].to_numpy(), _matrix(shard, width), k)
        query, vector, score = found
        return pa.table({"query_id": asked["id"].to_numpy()[query], "vec_id": shard["id"].to_numpy()[vector], "score": score})

    keys = ["shard", "block"]
    best = q.groupBy(*keys).cogroup(v.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, id: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """(id, vector) with every component as floor(scale * x); left out are vectors that are null or hold null or non-finite components, and rows without an id."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col(id).isNotNull() & F.col(vector).isNotNull() & usable).select(
        F.col(id).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(scale * x.cast("double"))).alias("vector")
    )


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all embeddings."""
    vectors = whole_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
    return nearest(vectors.where(F.col("id") % 20 == 0), vectors)
