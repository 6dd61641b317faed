"""Every stage of the corpus pipeline on rows with nulls, repeats, ties and clashing columns; texts are made up for the test."""

import random

import corpus_pipeline
from sidefx.llm.near_duplicates import drop_near_duplicates


def made_up(lang: str, seed: int, n: int) -> str:
    draw = random.Random(seed)
    words = {"en": "the of river and town in old house with many people who walked there", "de": "der die und nicht auf einem Hügel stand ein großes Haus mit vielen Leuten"}[lang].split()
    return " ".join(draw.choice(words) + draw.choice(["", "", ",", str(draw.randint(0, 99))]) for _ in range(n))


COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
EXTRA = ", own int, hits string, spans string, kept string, score string, row string, id string, n_removed int"


def rows():
    base = [(i, made_up(lang, i, 150), lang) for i in range(40) for lang in [("en", "de")[i % 2]]]
    passage = made_up("en", 500, 80)
    odd = [(50, base[0][1], "en"), (50, base[0][1], "en"), (None, base[2][1], "en"), (None, made_up("en", 77, 90), "en"), (51, None, None), (52, "", "en"), (53, "123 ...", None)]
    odd += [(60, f"{made_up('en', 61, 60)} {passage}", "en"), (61, f"{passage} {made_up('en', 62, 60)}", None), (62, "ein und nicht " * 30_000, "de")]
    return [(i, t, lang, None, len(t or "")) for i, t, lang in base + odd]


def test_stages_on_odd_rows(spark, small_dir):
    docs = spark.createDataFrame([(*r, 1, "h", "s", "k", "x", "r", "i", 2) for r in rows()], COLUMNS + EXTRA).repartition(4)
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, small_dir)
        assert stage(spark, docs.limit(0), small_dir).collect() == []
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.dtypes == docs.dtypes
        docs = spark.createDataFrame(out.collect(), out.schema)
        kept.append({(r.doc_id, getattr(r, "text", None)) for r in docs.collect()})
    first, single, cut, clean, pieces = kept
    assert not {51, 52, 53} & {i for i, _ in first} and len({i for i, _ in first}) >= 44
    assert 50 not in {i for i, _ in single} and sum(i is None for i, _ in single) == 1 and {0, 60, 61} <= {i for i, _ in single}
    assert len(dict(cut)[61].split()) == 60 and len(dict(cut)[60].split()) == 140
    assert {i for i, _ in clean} == {i for i, _ in pieces}


def test_repeated_rows_leave_one(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c d"), (None, None), (None, None), (2, None), (3, "")], "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.text) for r in drop_near_duplicates(df).collect()), key=str)
    assert found == sorted([(1, "a b"), (1, "c d"), (0, None), (2, None), (3, "")], key=str)


def test_empty_tables_run_through(spark, small_dir, scratch):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
