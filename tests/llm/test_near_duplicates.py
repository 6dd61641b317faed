"""Near-duplicate groups against a comparison of all pairs; all texts are made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from sidefx.llm.near_duplicates import group_near_duplicates


def direct(rows, size, percent):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((top(i), top(j)))
                group[y] = x
    return sorted((i, len(s), top(i)) for i, s in sets.items())


def made_up_rows():
    draw = random.Random(8)
    word = lambda: draw.choice("river Town é old house Many walk ß , x1".split()) + str(draw.randint(0, 30))
    bases = [[word() for _ in range(draw.choice([3, 6, 30, 80, 200]))] for _ in range(25)]
    rows = []
    for i in range(260):
        text = list(draw.choice(bases))
        # From exact copies to texts just below and above the threshold.
        for _ in range(draw.randint(0, max(1, len(text) // 30))):
            text[draw.randrange(len(text))] = word()
        rows.append((i * 2 + 5, draw.choice([" ", "\n\t"]).join(text)))
    chain = [str(k) for k in range(400)]
    rows += [(1000 + i, " ".join(chain[i * 8 : i * 8 + 120])) for i in range(30)]  # each like its neighbours only
    return rows + [(1, None), (2, ""), (3, " \n"), (4, "one"), (700, "ONE"), (701, "one two"), (702, "two one"), (703, "É one"), (704, "é one")]


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_matches_comparison_of_all_pairs(spark, size, percent):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"id": F.lit("x"), "gram": F.lit(1), "class": F.lit(None)})
    found = sorted(tuple(r) for r in group_near_duplicates(df.repartition(5), words=size, percent=percent).collect())
    expected = direct(rows, size, percent)
    assert found == expected
    assert 20 < len({r[2] for r in expected}) < len(rows) - 50
