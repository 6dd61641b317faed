"""Codes and codebooks against a search that compares every part with every entry."""

import math
import random

import pytest
from pyspark.sql import functions as F

from sidefx.llm.vector_codes import embedding_codes, encode, integer_vectors, learn_codebooks, with_group_total


def direct(vectors: list[list[int]], parts: int, entries: int, rounds: int):
    """(codebooks, [(code, error)]) for vectors in the order of their keys."""
    width = len(vectors[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for v in vectors]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            chosen = [nearest(v[p], book)[1] for v in cut]
            for i in range(len(book)):
                members = [v[p] for v, c in zip(cut, chosen) if c == i]
                if members:
                    book[i] = [sum(x) // len(members) for x in zip(*members)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    return books, [(bytes(i for _, i in f), sum(d for d, _ in f)) for f in found]


@pytest.mark.parametrize("size", [20, 100_000])  # differences that fit 32 bits, and those that do not
def test_matches_comparing_all_entries(spark, size):
    draw = random.Random(size)
    vectors = [[draw.randint(-size, size) for _ in range(12)] for _ in range(160)]
    vectors += [vectors[7]] * 30 + [[0] * 12]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "id long, vector array<long>, code string")
    books = learn_codebooks(rows.repartition(5), "id", entries=9, rounds=3)
    expected_books, expected = direct(vectors, 4, 9, 3)
    assert books.tolist() == expected_books
    found = encode(rows, books).orderBy("id").collect()
    assert [(bytes(r.code), r.error) for r in found] == expected


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<double>, vector string"
    odd = [(1, None), (2, [1.0, None]), (3, [float("nan")]), (4, [float("-inf"), 1.0]), (5, [1e300]), (6, [0.5, -0.0001, 2.0]), (None, [1.0]), (7, [])]
    whole = integer_vectors(spark.createDataFrame([(*r, "x") for r in odd], schema))
    assert {r.vec_id: list(r.vector) for r in whole.collect()} == {6: [512, -1, 2048], None: [1024], 7: []}
    books = learn_codebooks(whole, "vec_id")  # fewer vectors than entries, of other lengths
    assert books.shape == (4, 3, 1)
    assert {r.error for r in encode(whole, books).collect()} == {0}
    nothing = whole.where("vec_id = 7")
    assert [bytes(r.code) for r in encode(nothing, learn_codebooks(nothing, "vec_id")).collect()] == [bytes(4)]


def test_totals_of_groups(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, F.lit(None)).otherwise(F.col("id") % 2).alias("label"), F.lit(2).cast("long").alias("error"))
    total = with_group_total(rows, "label", "error", "all")
    assert {(r.label, r["all"], r.n) for r in total.groupBy("label", "all").agg(F.count("*").alias("n")).collect()} == {(None, 4000, 2000), (0, 1000, 500), (1, 1000, 500)}


def test_codes_of_all_embeddings(spark, small_dir, odd_dir, scratch):
    for folder in (small_dir, odd_dir):
        table = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
        kept = sorted((r.vec_id, r.label, [math.floor(1024 * x) for x in r.embedding]) for r in table if r.embedding and None not in r.embedding and all(map(math.isfinite, r.embedding)))
        found = {r.vec_id: r for r in embedding_codes(spark, folder).collect()}
        assert found.keys() == {i for i, _, _ in kept}
        books = learn_codebooks(integer_vectors(spark.createDataFrame(table, spark.read.parquet(f"{folder}/embeddings.parquet").schema)), "vec_id")
        width = books.shape[2]
        totals = {}
        for i, label, vector in kept:
            code = bytes.fromhex(found[i].code)
            distance = sum((x - int(books[at // width, code[at // width], at % width])) ** 2 for at, x in enumerate(vector))
            assert found[i].error == distance
            totals[label] = totals.get(label, 0) + distance
        assert all(found[i].label_error == totals[label] for i, label, _ in kept)
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    assert embedding_codes(spark, scratch).collect() == []
