"""Rearranged texts against a plain version that joins lines one by one."""

import hashlib
import random
import re

import numpy as np

from sidefx.llm.fill_in_middle import SkipLists, fill_in_middle, rearranged_texts, restored


def direct(key, text, percent=100, suffix_first=50):
    """(n, form, prefix_chars, middle_chars, output) by joining the lines before each cut."""
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    a, b = sorted([h[0] % (n + 1), h[1] % (n + 1)])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_texts() -> list:
    draw = random.Random(3)
    alphabet = ["a", "é", "語", "😀", "\n", "\n", " ", "<", "S", ">", "\r", " "]
    texts = ["".join(draw.choice(alphabet) for _ in range(draw.randrange(60))) for _ in range(300)]
    return texts + [None, "", "\n", "\n\n\n", "no end", "a\n", "x <P> y\nz", "<S", "é\n" * 40_000, "one very long line " * 20_000]


def test_matches_joined_lines(spark):
    rows = [(i, t) for i, t in enumerate(odd_texts())] + [(None, "a\nb\nc\n"), (3, "again\nand again\n"), (3, "again\nand again\n")]
    docs = spark.createDataFrame([(i, t, "x", -1) for i, t in rows], "doc_id long, text string, form string, `odd.name` int")
    for percent in (100, 40):
        out = fill_in_middle(docs, percent=percent)
        assert out.columns == ["doc_id", "text", "odd.name", "n", "form", "prefix_chars", "middle_chars", "output"]
        found = out.withColumn("again", restored(out.output, out.form)).collect()
        assert len(found) == len(rows)
        for r in found:
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == direct(r.doc_id, r.text, percent)
            assert r.again == (r.text or "")


def test_every_rank_is_reached():
    draw = np.random.default_rng(1)
    counts = np.array([0, 1, 700, 0, 3, 90])
    points = draw.integers(1, 50, counts.sum())
    lists = SkipLists(points, counts, seed=5)
    assert len(lists.lanes) > 3
    first = np.concatenate([[0], np.cumsum(counts)])
    for text, n in enumerate(counts):
        ranks = np.arange(n + 1)
        expected = np.concatenate([[0], np.cumsum(points[first[text] : first[text + 1]])])
        assert (lists.points_before(np.full(n + 1, text), ranks) == expected).all()


def test_documents_can_be_rebuilt(spark, small_dir, scratch):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = rearranged_texts(spark, small_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc_id] or ""
        assert r.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.output_sha256 == hashlib.sha256(direct(r.doc_id, text)[-1].encode()).hexdigest()
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert rearranged_texts(spark, scratch).collect() == []
