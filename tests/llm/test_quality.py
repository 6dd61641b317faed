"""Quality scores on held-out labels, and the share of sites worked out by hand; small rows are made up for the test."""

import os

import numpy as np
from pyspark.sql import functions as F

from sidefx.llm.quality import TextClassifier, fit, judge_quality, quality_report, train


def test_held_out_accuracy(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    rows = spark.read.parquet(f"{base}/documents.parquet").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where("quality is not null")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = judge_quality(rows.where(held), fit(rows.where(~held)), F.col("source"), F.col("lang"))
    by_label = {r.quality: r.right for r in found.join(rows, "doc_id").groupBy("quality").agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int")).alias("right")).collect()}
    assert by_label[1] > 0.98 and by_label[0] > 0.95


def test_sites_move_unclear_texts(spark):
    """A text that says nothing by itself is judged by its site; a new site by all documents."""
    clear, unclear = "a" * 4_000, "b" * 4_000
    weights = train([b"a" * 50, b"c" * 50], np.array([True, False]))
    assert weights.logits(np.frombuffer(b"ac" * 9, np.uint8), np.array([0, 18])).shape == (1,)
    ac = TextClassifier(weights.pairs * 0, 0.0, 0.0)
    from sidefx.llm.quality import _pair_codes

    for text, value in ((b"aa", 5.0), (b"cc", -5.0)):
        ac.pairs[_pair_codes(np.frombuffer(text, np.uint8))] = value
    rows = [(i, clear, "good", "x") for i in range(50)] + [(100 + i, "c" * 4_000, "bad", "x") for i in range(50)]
    odd = [(200, unclear, "good", "x"), (201, unclear, "bad", "y"), (202, unclear, None, None), (203, None, "good", "x"), (204, "", "bad", None), (None, clear, "new", "z"), (0, clear, "good", "x")]
    df = spark.createDataFrame([(*r, 1.0) for r in rows + odd], "doc_id long, text string, host string, path string, p double")
    found = judge_quality(df, ac, F.col("host"), F.col("path")).collect()
    assert len(found) == len(rows) + len(odd)
    score = {r.doc_id: r for r in found}
    assert score[200].score > 0.9 and score[201].score < 0.1 and 0.3 < score[202].score < 0.7
    assert score[203].score == score[204].score == 0
    assert all(0 <= r.site_score <= 1 for r in found)


def test_empty_table(spark):
    model = TextClassifier(np.zeros(1 << 12), 0.0, 0.0)
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert judge_quality(empty, model, F.col("source"), F.lit(None)).collect() == []


def test_tables_without_rows_or_labels(spark, scratch):
    docs = spark.createDataFrame([(1, "Some words.", "en", "a"), (2, None, None, None)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for name, table in (("unlabelled", docs), ("empty", docs.limit(0))):
        table.write.parquet(f"{scratch}/{name}/documents.parquet")
        labels.write.parquet(f"{scratch}/{name}/labels.parquet")
    assert {r.doc_id: round(r.score, 6) for r in quality_report(spark, f"{scratch}/unlabelled").collect()} == {1: 0.5, 2: 0.0}
    assert quality_report(spark, f"{scratch}/empty").collect() == []
