"""Shards of near equal bytes, numbered without gaps."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from sidefx.llm.sharding import deal_into_shards, document_shards


def dealt(spark, rows, shards):
    df = spark.createDataFrame(rows, "id long, size long, group long").withColumns({"shard": F.lit("x"), "k0": F.lit(1), "node": F.lit(2)})
    out = deal_into_shards(df, shards, ["size", "group"])
    assert set(out.columns) == set(df.columns) | {"slot"}
    return out.collect()


def test_bytes_are_near_equal_and_slots_have_no_gaps(spark):
    draw = random.Random(2)
    # A third of all rows are copies of one text.
    rows = [(i, 700, 42) if i % 3 == 0 else (i, draw.choice([8, 300, 2000, 9000]), draw.randrange(2**32)) for i in range(6000)]
    found = dealt(spark, rows, 7)
    assert sorted((r.id, r.size, r.group) for r in found) == sorted(rows)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in found:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(sizes) == list(range(7))
    mean = sum(sizes.values()) / 7
    assert max(abs(s - mean) for s in sizes.values()) < 9000 + 0.01 * mean
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_rows_stay_together(spark):
    rows = [(i, 100, i // 4 * 1000) for i in range(2000)]
    homes = defaultdict(set)
    for r in dealt(spark, rows, 5):
        homes[r.group].add(r.shard)
    assert all(len(s) == 1 for s in homes.values())


def test_few_rows(spark):
    assert dealt(spark, [], 4) == []
    found = dealt(spark, [(1, 8, 0), (2, 8, 0)], 4)
    assert len(found) == 2 and all(0 <= r.shard < 4 and r.slot >= 0 for r in found)


def test_rows_without_an_id_and_repeated_rows_all_stay(spark):
    rows = [(None, 50, 1)] * 500 + [(7, 50, 1)] * 500 + [(i, 50, 1) for i in range(500)]
    found = dealt(spark, rows, 3)
    assert len(found) == 1500 and len({(r.shard, r.slot) for r in found}) == 1500
    assert max(sum(r.shard == k for r in found) for k in range(3)) <= 505


def test_equal_texts_stay_together(spark, data_dir):
    """Groups are split only if they hold more than a fiftieth of a shard."""
    found = document_shards(spark, f"{data_dir}/sf0.1")
    groups = found.groupBy("text_crc32", "size").agg(F.countDistinct("shard").alias("shards"), F.sum("size").alias("bytes")).where("shards > 1").collect()
    sizes = [r.bytes for r in found.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    mean = sum(sizes) / len(sizes)
    assert len(sizes) == 24 and 0.98 * mean < min(sizes) and max(sizes) < 1.02 * mean
    assert all(g.bytes > 0.02 * mean for g in groups)
