"""Sampled segmentations: exact round trips, distinct paths and frequencies against their probabilities."""

import math
import os
from collections import Counter
from hashlib import md5

import numpy as np
import pytest

from sidefx.llm.sampled_pieces import Lattices, Vocabulary, decode_pieces, read_model, sample_pieces

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary folder")
# Made up for the test.
TEXTS = ["hello world", "a", "", None, " ", "  x  ", "▁ é ① \x00 \n\t 🎉", "x" * 300, " " * 100 + "y", "word " * 20_000, "hello world"]


def test_round_trip_and_distinct(spark):
    rows = list(enumerate(TEXTS)) + [(None, "no id"), (20, "again"), (20, "again")]
    df = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, pieces string").repartition(3)
    model = read_model()
    found = sample_pieces(df, model, samples=3)
    found = found.withColumn("decoded", decode_pieces(found["pieces"], model)).collect()
    texts = {i: t or "" for i, t in rows}
    assert all(r.decoded == texts[r.doc_id] for r in found)
    assert all(r.lossless and r.decoded_md5 == md5(texts[r.doc_id].encode()).hexdigest() for r in found)
    once = [r for r in found if r.doc_id != 20]
    assert len({(r.doc_id, tuple(r.pieces)) for r in once}) == len(once)
    samples = Counter(r.doc_id for r in found)
    assert samples[0] == samples[7] == samples[9] == 3 and samples[1] == 2 and samples[2] == samples[3] == 1
    by_row = lambda got: sorted((r.doc_id or -1, r.sample, tuple(r.pieces), r.log_prob) for r in got)
    assert by_row(sample_pieces(df.coalesce(1), model, samples=3).collect()) == by_row(found)


def test_frequencies(spark):
    n = 20_000
    found = sample_pieces(spark.range(n).selectExpr("id as doc_id", "'then' as text"), read_model(), samples=2).collect()
    chance = {tuple(r.pieces): math.exp(r.log_prob) for r in found}
    first = Counter(tuple(r.pieces) for r in found if r.sample == 0)
    weighted = Counter()
    for r in found:
        weighted[tuple(r.pieces)] += math.exp(r.log_prob - r.log_inclusion)
    for pieces, p in chance.items():
        assert abs(first[pieces] / n - p) < 0.015
        assert abs(weighted[pieces] / n - p) < 0.015


def test_pieces_across_long_runs(spark):
    """Any piece of the vocabulary can stand anywhere in a long word, and chances are those of all segmentations."""
    from sentencepiece import SentencePieceProcessor

    model = read_model()
    vocabulary = Vocabulary(model)
    text = "internationalization"
    sp = SentencePieceProcessor(model_proto=model)
    ization = sp.piece_to_id("ization")
    found = sample_pieces(spark.range(3_000).selectExpr("id as doc_id", f"'{text}' as text"), model, samples=1).collect()
    assert any(ization in r.pieces for r in found)
    weights = {sp.id_to_piece(int(i)).replace("▁", " "): vocabulary.weight[i] for i in np.flatnonzero(vocabulary.weight)}
    spelt = f" {text}"
    total = [1.0]  # over all segmentations of the first n characters
    for n in range(1, len(spelt) + 1):
        total.append(sum(total[k] * weights.get(spelt[k:n], 0) for k in range(n)))
    for r in found[:100]:
        assert math.isclose(r.log_prob, sum(math.log(vocabulary.weight[i]) for i in r.pieces) - math.log(total[-1]), abs_tol=1e-6)


def test_runs_end_only_between_pieces():
    vocabulary = Vocabulary(read_model())
    assert vocabulary.run.findall(" one\ntwo  " + "long" * 5_000) == [" one", "\n", "two", "  " + "long" * 5_000]
    lattices = Lattices(vocabulary, ["long" * 5_000, "=" * 5_000])
    assert np.isfinite(lattices.share).all() and lattices.share.min() > 0


def test_empty_table(spark):
    assert sample_pieces(spark.createDataFrame([], "doc_id long, text string"), read_model()).collect() == []
