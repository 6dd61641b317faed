"""The language network on texts that it has not learned from."""

from pyspark.sql import functions as F

from sidefx.llm.language import UNDETERMINED, fit, held_out, keep_known_languages, language_report, tell_languages


def test_held_out_accuracy_and_odd_rows(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    net = fit(documents)
    judged = tell_languages(documents.where(held_out() & F.col("lang").isNotNull()), net)
    right, n = judged.where(F.col("lang_pred") != UNDETERMINED).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1))).first()
    assert n > 100 and right > 0.95

    long = documents.where("lang = 'de'").agg(F.max_by("text", F.length("text"))).first()[0]
    rows = [(1, None), (1, None), (2, ""), (3, "12 .. 7"), (4, "é"), (None, " ".join([long] * 20))]
    odd = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"score": F.lit("x"), "lang": F.lit(None).cast("string")})
    found = [(r.doc_id, r.lang_pred, r.score) for r in tell_languages(odd, net).collect()]
    assert found[:4] == [(1, UNDETERMINED, 0.0)] * 2 + [(2, UNDETERMINED, 0.0), (3, UNDETERMINED, 0.0)]
    assert found[4][1] in net.languages and found[5][:2] == (None, "de") and all(0 <= r[2] <= 1 for r in found)
    assert tell_languages(odd.limit(0), net).collect() == []


def test_nothing_to_learn_from(spark, scratch):
    rows = [(i, t, None, "x", 1) for i, t in enumerate(["Some words.", "", None, "12"])]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    unlabelled = spark.createDataFrame(rows, schema)
    unlabelled.write.parquet(f"{scratch}/unlabelled/documents.parquet")
    unlabelled.limit(0).write.parquet(f"{scratch}/empty/documents.parquet")
    found = language_report(spark, f"{scratch}/unlabelled")
    assert sorted((r.doc_id, r.lang_pred, r.score) for r in found.collect()) == [(i, UNDETERMINED, 0.0) for i in range(4)]
    assert [r.doc_id for r in keep_known_languages(unlabelled).collect()] == [0]
    empty = language_report(spark, f"{scratch}/empty")
    assert empty.columns == ["doc_id", "held_out", "lang_pred", "score"] and empty.collect() == []
