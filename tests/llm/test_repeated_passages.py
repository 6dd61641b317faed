"""Repeated passages against a direct search for every window; all texts are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from sidefx.llm.repeated_passages import remove_repeats


def direct(rows, window):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - window + 1) if i is not None else ():
            run = tuple(w[k : k + window])
            first[run] = min(i, first.get(run, i))
    out = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - window + 1) if i is not None else ():
            if first[tuple(w[k : k + window])] < i:
                gone |= set(range(k, k + window))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def made_up_rows():
    draw = random.Random(3)
    word = lambda: draw.choice("ab cd é Œx y z1 Z1 ,, q".split())
    passages = [[word() for _ in range(draw.randint(15, 70))] for _ in range(8)]
    rows = []
    for i in range(120):
        parts = [draw.choice(passages)[draw.randint(0, 5) :] if draw.random() < 0.5 else [word() for _ in range(draw.randint(0, 30))] for _ in range(draw.randint(0, 5))]
        rows.append((i * 3 - 50, draw.choice([" ", "\n", " \t "]).join(x for p in parts for x in p)))
    same = "one two three " * 40
    return rows + [(900, None), (901, ""), (902, " \n "), (903, same), (904, same), (904, same), (904, "x " + same), (None, same), (905, "é x y " * 30 + "end")]


def test_matches_direct_search(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"row": F.lit("extra"), "spans": F.lit(1), "id": F.lit(None)})
    found = [tuple(r) for r in remove_repeats(df.repartition(5), window=20).select("doc_id", "n_words", "n_removed", "kept").collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(found, key=order) == sorted(direct(rows, 20), key=order)
    assert sum(r[2] for r in found) > 500


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
