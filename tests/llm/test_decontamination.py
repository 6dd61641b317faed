"""Benchmark passages in documents against a direct comparison of all windows; all texts are made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from sidefx.llm import decontamination
from sidefx.llm.decontamination import find_benchmark


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def direct(documents, items, window):
    out = []
    for i, text in documents:
        w, hit, found = words(text), set(), set()
        for item, known in items:
            p = words(known)
            size = min(window, len(p))
            runs = {tuple(p[k : k + size]) for k in range(len(p) - size + 1)} if size else set()
            for k in range(len(w) - size + 1) if size else ():
                if tuple(w[k : k + size]) in runs:
                    hit |= set(range(k, k + size))
                    found.add(item)
        out.append((i, len(w), sorted(hit), sorted(found)))
    return out


@pytest.mark.parametrize("pass_bytes", [decontamination.PASS_BYTES, 900])
def test_matches_direct_search(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    draw = random.Random(5)
    word = lambda: draw.choice("if A train é leaves at ten Œ how far ß1 2".split())
    items = [(f"q{i}", " ".join(word() for _ in range(draw.choice([1, 2, 7, 10, 11, 30])) if i > 1)) for i in range(25)]
    items = [(i, t) for i, t in items if len(words(t)) != 1] + [("null", None), ("rare", "zebra"), ("twin", items[9][1])]
    documents = []
    for i in range(150):
        parts = []
        for _ in range(draw.randint(0, 5)):
            known = draw.choice(items)[1] or ""
            parts.append(re.sub("[a-z]", lambda m: m[0].upper(), known) if draw.random() < 0.4 else " ".join(word() for _ in range(draw.randint(1, 25))))
        documents.append((i, draw.choice([", ", "\n", " - "]).join(parts)))
    documents += [(500, None), (501, ""), (502, "... !"), (503, "a zebra's"), (503, "a zebra's"), (None, items[5][1]), (504, "train leaves " * 20_000)]
    docs = spark.createDataFrame(documents, "doc_id long, text string").withColumns({"hits": F.lit("x"), "items": F.lit(1)})
    found = find_benchmark(docs.repartition(3), spark.createDataFrame(items, "item_id string, text string"), window=10)
    got = [(r.doc_id, r.n_words, sorted(r.hits), sorted(r["items"])) for r in found.collect()]
    order = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(got, key=order) == sorted(direct(documents, items, 10), key=order)
    assert sum(bool(r[2]) for r in got) > 40


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text here")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    assert [(r.n_words, r.hits, r["items"]) for r in find_benchmark(docs, items).collect()] == [(3, [], [])]
    assert find_benchmark(docs.limit(0), items).collect() == []
