"""Column helpers: normalisation, slugs, dates, exact rounding and percent text."""

from __future__ import annotations

import datetime as dt

import numpy as np

from sidefx.functions import clean_label, clean_words, norm, parse_yyyymmdd, percent_text, ratio_half_up, slug, to_double, to_int
from sidefx.functions.text import url_decode_lenient


def test_norm_trims_upper_cases_and_nulls_empty(spark):
    df = spark.createDataFrame([(" Nausea ",), ("",), ("   ",), (None,), ("dry  mouth",)], "s string")
    got = [r[0] for r in df.select(norm("s")).collect()]
    assert got == ["NAUSEA", None, None, None, "DRY  MOUTH"]


def test_clean_words_folds_punctuation_and_marks(spark):
    rows = [("Zoravin®",), ("zoravin tablet",), ("ZORAVIN 10 MG",), ("X (X)",), ("a b.",), ("5 MG/ML",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(clean_words("s")).collect()]
    assert got == ["ZORAVIN", "ZORAVIN TABLET", "ZORAVIN 10 MG", "X X", "A B", "5 MG ML"]


def test_clean_label_collapses_white_space(spark):
    rows = [("dry  mouth",), (" Nausea ",), ("A\tB",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(clean_label("s")).collect()]
    assert got == ["DRY MOUTH", "NAUSEA", "A B"]


def test_slug(spark):
    rows = [("CROHN'S DISEASE",), ("ATTENTION DEFICIT/HYPERACTIVITY DISORDER",), ("NON-SMALL CELL LUNG CANCER",), ("'X'",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(slug("s")).collect()]
    assert got == ["crohn_s_disease", "attention_deficit_hyperactivity_disorder", "non_small_cell_lung_cancer", "x"]


def test_parse_yyyymmdd_only_real_eight_digit_dates(spark):
    rows = [("20140131",), ("20140231",), ("201407",), ("",), (None,), ("2014013a",), ("20000229",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_yyyymmdd("s")).collect()]
    assert got == [dt.date(2014, 1, 31), None, None, None, None, None, dt.date(2000, 2, 29)]


def test_number_parsing(spark):
    rows = [("54",), ("70.5",), ("n/a",), ("",), ("NaN",), ("UNK",), ("2",)]
    df = spark.createDataFrame(rows, "s string")
    assert [r[0] for r in df.select(to_double("s")).collect()] == [54.0, 70.5, None, None, None, None, 2.0]
    assert [r[0] for r in df.select(to_int("s")).collect()] == [54, None, None, None, None, None, 2]


def test_ratio_half_up_matches_integer_rule_everywhere(spark):
    pairs = [(c, n) for n in range(1, 161) for c in range(0, n + 1)] + [(57, 800), (1, 0), (5, None), (12, 7)]
    df = spark.createDataFrame(pairs, "c long, n long")
    got = {(r.c, r.n): r.p for r in df.select("c", "n", ratio_half_up("c", "n").alias("p")).collect()}
    for (c, n), p in got.items():
        if not n:
            assert p is None
        else:
            assert p == ((20000 * c + n) // (2 * n)) / 10000
    assert got[(57, 800)] == 0.0713


def test_percent_text_half_even_like_numpy(spark):
    values = [round(i / 10000, 4) for i in range(0, 10001)]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = [r[0] for r in df.select(percent_text("p")).collect()]
    expected = [str(float(np.round(v * 100, 1))) for v in values]
    assert got == expected
    small = spark.createDataFrame([(0.0685,), (0.0715,), (0.0225,), (0.5,), (0.0,)], "p double")
    assert [r[0] for r in small.select(percent_text("p")).collect()] == ["6.8", "7.2", "2.2", "50.0", "0.0"]


def test_url_decode_keeps_stray_percent(spark):
    rows = [("CROHN%27S+DISEASE",), ("100%",), ("x%zz",), ("caf%C3%A9",), ("a%20b",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(url_decode_lenient("s")).collect()]
    assert got == ["CROHN'S DISEASE", "100%", "x%zz", "café", "a b"]


def test_global_rank_equals_a_sorted_numbering(spark):
    from pyspark.sql import functions as F

    from sidefx.functions import global_rank

    df = spark.range(5000).select(((F.col("id") * 7919) % 5003).alias("k"), F.col("id")).repartition(9)
    ranked = global_rank(df, [F.col("k").desc(), F.col("id").asc()]).collect()
    expected = sorted(((r.k, r.id) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    got = sorted(((r.rank, r.k, r.id) for r in ranked))
    assert [(k, i) for _, k, i in got] == expected
    assert [r for r, _, _ in got] == list(range(1, 5001))
