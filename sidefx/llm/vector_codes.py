"""Compress vectors to one byte for each part, by codebooks that are learnt from all of them.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in the part's codebook. Components are integers, so a block of vectors
has few distinct ones in each dimension: they form the dimension's dictionary. The
squared difference of each dictionary value to all entries is worked out once, and the
distances of a part are sums of table rows, picked by the vectors' dictionary codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sidefx.llm.vectors import finite, matrix
from sidefx.session import cut_lineage, work_tables

#: Vectors whose distances to all entries are in memory at a time.
BLOCK_ROWS = 1_024
#: Components from this size on have no exact squared distances in 64 bits.
LARGEST = 1 << 27
#: Rows of a hot group are summed and joined in this many shares.
SHARES = 32


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) of each part of each row; ties go to the lower entry.

    `codebooks` has the integers of every part, entry and position within the part.
    """
    parts, entries, width = codebooks.shape
    coded = [np.unique(column, return_inverse=True) for column in vectors.T]
    reach = int(np.abs(vectors).max(initial=0)) + int(np.abs(codebooks).max(initial=0))
    kind = np.int32 if reach * reach * width < 2**31 else np.int64
    found, distances = np.empty((len(vectors), parts), np.uint8), np.empty((len(vectors), parts), np.int64)
    sums, picked = np.empty((2, min(BLOCK_ROWS, len(vectors)), entries), kind)
    for part, book in enumerate(codebooks):
        tables = [((values[:, None] - book[:, at]) ** 2).astype(kind) for at, (values, _) in enumerate(coded[part * width : (part + 1) * width])]
        for i in range(0, len(vectors), BLOCK_ROWS):
            n = min(BLOCK_ROWS, len(vectors) - i)
            total, row = sums[:n], picked[:n]
            total[:] = 0
            for table, (_, codes) in zip(tables, coded[part * width : (part + 1) * width], strict=True):
                total += np.take(table, codes[i : i + n], axis=0, out=row, mode="clip")
            found[i : i + n, part] = best = total.argmin(axis=1)
            distances[i : i + n, part] = total[np.arange(n), best]
    return found, distances


def _sums_by_entry(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(place, total, n): what each position of each entry would be the mean of; place counts through `codebooks`."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            rows = matrix(batch.column(0), parts * width, np.int64)
            if not len(rows):
                continue
            found, _ = nearest_entries(rows, codebooks)
            for part in range(parts):
                order = np.argsort(found[:, part], kind="stable")
                used, first = np.unique(found[order, part], return_index=True)
                totals[part * entries + used.astype(np.int64)] += np.add.reduceat(rows[order, part * width : (part + 1) * width], first, axis=0)
            counts += np.bincount((found + np.arange(parts) * entries).ravel(), minlength=parts * entries)
        places = np.flatnonzero(np.repeat(counts > 0, width))
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals.ravel()[places]), pa.array(np.repeat(counts, width)[places])], ["place", "total", "n"])

    partial = vectors.select("vector").mapInArrow(add_up, "place long, total long, n long")
    return partial.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))


def learn_codebooks(vectors: DataFrame, key: str, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (part, entry, position) that fit the integer vectors in column `vector`.

    They start as the vectors with the smallest keys, null keys last. Each round
    gives every part of every vector to the nearest entry and moves the entry to
    the floored mean of its parts; an entry without parts stays. All vectors
    count in each round; only sums by entry reach the driver, and their number
    depends on the codebooks alone.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook has 1 to 256 entries")
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // parts)
    first = vectors.select("vector").orderBy(F.asc_nulls_last(f"`{key}`"), "vector").limit(entries).toArrow()
    codebooks = np.ascontiguousarray(matrix(first["vector"], parts * width, np.int64).reshape(first.num_rows, parts, width).transpose(1, 0, 2))
    for _ in range(rounds if codebooks.size else 0):
        flat = codebooks.reshape(-1).copy()
        for place, total, n in _sums_by_entry(vectors, codebooks).collect():
            flat[place] = int(total) // n
        codebooks = flat.reshape(codebooks.shape)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """`vectors` with `code`, one byte for each part, and `error`, the squared distance to the entries that it names."""
    parts, _, width = codebooks.shape
    kept = vectors.drop("code", "error")
    names = [*kept.columns, "code", "error"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), parts * width, np.int64)
            if codebooks.size:
                found, distances = nearest_entries(rows, codebooks)
            else:  # vectors without components
                found, distances = np.zeros((len(rows), parts), np.uint8), np.zeros((len(rows), 1), np.int64)
            ends = pa.py_buffer((np.arange(len(rows) + 1) * parts).astype(np.int32))
            code = pa.Array.from_buffers(pa.binary(), len(rows), [None, ends, pa.py_buffer(found.tobytes())])
            yield pa.RecordBatch.from_arrays([*batch.columns, code, pa.array(distances.sum(axis=1))], names)

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())]))


def with_group_total(rows: DataFrame, group: str, value: str, total: str) -> DataFrame:
    """`rows` with the sum of `value` over all rows of the same group, nulls being one group.

    A group may hold most rows: it is summed in shares, and its rows meet the sum in as many tasks.
    """
    share = F.pmod(F.xxhash64(*[c for c in rows.columns if c != group]), F.lit(SHARES).cast("long"))
    dealt = rows.withColumn("share", share)
    sums = dealt.groupBy(group, "share").agg(F.sum(value).alias(total)).groupBy(group).agg(F.sum(total).alias(total))
    every = sums.select(F.col(group).alias("its_group"), total, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))).alias("its_share"))
    same = dealt[group].eqNullSafe(every["its_group"]) & (dealt["share"] == every["its_share"])
    return dealt.join(every, same).drop("share", "its_group", "its_share")


def integer_vectors(embeddings: DataFrame, vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """`embeddings` with `vector`: every component as floor(scale * x).

    Left out are rows whose vector is null, or holds null, non-finite or huge
    components (scale * x from `LARGEST` on).
    """
    whole = F.transform(f"`{vector}`", lambda x: F.floor(scale * x.cast("double")))
    return embeddings.where(finite(f"`{vector}`", LARGEST / scale)).withColumn("vector", whole)


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """The code of every embedding, its error, the error of all with its label, and a digest of the codebooks."""
    embeddings = spark.read.parquet(f"{base}/embeddings.parquet")
    with work_tables(spark, "vector-codes") as keep:
        vectors = keep(integer_vectors(embeddings).select("vec_id", "label", "vector"), "vectors")
        codebooks = learn_codebooks(vectors, "vec_id")
        digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
        coded = keep(encode(vectors, codebooks).drop("vector"), "codes")
        total = with_group_total(coded, "label", "error", "label_error")
        return cut_lineage(total.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
