"""Find passages of benchmark items in documents with Wu-Manber multi-pattern search over words.

The patterns are runs of `window` words. A shift table over pairs of words says
how far a search may jump ahead, since most pairs end no pattern or stand early
in one. Where the jump is zero, the last pair selects the few patterns that end
with it, and comparing all their words confirms an occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidefx.llm.texts import Words, add_columns, find_words, lists, mixed, packed, text_buffer, unpacked

#: ASCII apart from letters and digits separates words; every other character is part of one.
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
WINDOW = 10
#: Benchmark text searched for in one pass over the documents; more text takes more passes.
PASS_BYTES = 16_000_000
FOUND = "n_words long, hits array<int>, items array<string>"

_LANE = 512  # words that one lane of the search walks over
_PAIR = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Patterns:
    """Distinct runs of words of one length, sorted by their last pair, and the items that hold each."""

    words: np.ndarray
    last: np.ndarray
    shift: np.ndarray
    owner_first: np.ndarray
    owners: np.ndarray

    @property
    def size(self) -> int:
        return self.words.shape[1]


def _pair(codes: np.ndarray, ends: np.ndarray, block: int) -> np.ndarray:
    """A code for the last `block` words that end at `ends`."""
    return mixed(codes[ends] if block == 1 else codes[ends - 1] * _PAIR + codes[ends])


def build_patterns(items: list[str], texts: list[str | None], window: int = WINDOW) -> tuple[list[str], list[Patterns]]:
    """The windows of all items, by length: an item with fewer words than `window` is one pattern."""
    names = sorted(set(items))
    number = {x: i for i, x in enumerate(names)}
    w = find_words(*text_buffer(pa.array(texts, pa.string())), SEPARATORS, lower=True)
    by_size: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for item, a, b in zip(items, w.first[:-1], w.first[1:], strict=True):
        size = min(window, int(b - a))
        for i in range(a, b - size + 1) if size else ():
            by_size.setdefault(size, []).append((tuple(w.codes[i : i + size].tolist()), number[item]))
    out = []
    for size, found in sorted(by_size.items()):
        owners: dict[tuple[int, ...], set[int]] = {}
        for words, item in found:
            owners.setdefault(words, set()).add(item)
        block = min(2, size)
        words = np.array(list(owners), np.uint64)
        last = _pair(words.ravel(), np.arange(len(words)) * size + size - 1, block)
        order = np.argsort(last)
        # How many words the search may move on after seeing a pair of words.
        shift = np.full(1 << 16, size - block + 1, np.int64)
        for end in range(block - 1, size):
            seen = _pair(words.ravel(), np.arange(len(words)) * size + end, block) >> np.uint64(48)
            np.minimum.at(shift, seen.astype(np.int64), size - 1 - end)
        held = [sorted(owners[k]) for k in owners]
        held = [held[i] for i in order]
        out.append(Patterns(words[order], last[order], shift, np.cumsum([0, *map(len, held)]), np.array([i for h in held for i in h], np.int64)))
    return names, out


def occurrences(w: Words, p: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """(first word, pattern) of every occurrence of a pattern within a text."""
    m, block = p.size, min(2, p.size)
    # Lanes of positions at which a window can end, walked side by side.
    lo, hi = w.first[:-1] + m - 1, w.first[1:]
    lo, hi = lo[lo < hi], hi[lo < hi]
    lanes = -(-(hi - lo) // _LANE)
    step = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    at = np.repeat(lo, lanes) + step * _LANE
    stop = np.minimum(at + _LANE, np.repeat(hi, lanes))
    ends = []
    while len(at):
        jump = p.shift[(_pair(w.codes, at, block) >> np.uint64(48)).astype(np.int64)]
        ends.append(at[jump == 0])
        at = at + np.maximum(jump, 1)
        at, stop = at[at < stop], stop[at < stop]
    ends = np.concatenate(ends) if ends else np.empty(0, np.int64)
    last = _pair(w.codes, ends, block)
    bucket, past = np.searchsorted(p.last, last), np.searchsorted(p.last, last, "right")
    starts, found = [], []
    while len(ends := ends[live := bucket < past]):
        bucket, past = bucket[live], past[live]
        same = (w.codes[ends[:, None] + np.arange(1 - m, 1)] == p.words[bucket]).all(axis=1)
        starts.append(ends[same] - m + 1)
        found.append(bucket[same])
        bucket = bucket + 1
    return (np.concatenate(starts), np.concatenate(found)) if starts else (np.empty(0, np.int64),) * 2


def _search(names: list[str], patterns: list[Patterns], data: np.ndarray, offsets: np.ndarray) -> dict:
    w = find_words(data, offsets, SEPARATORS, lower=True)
    cover = np.zeros(len(w.codes) + 1, np.int64)
    rows, items = [], []
    for p in patterns:
        starts, found = occurrences(w, p)
        np.add.at(cover, starts, 1)
        np.add.at(cover, starts + p.size, -1)
        held = np.diff(p.owner_first)[found]
        which = np.repeat(p.owner_first[found], held) + np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
        rows.append(np.repeat(w.rows[starts], held))
        items.append(p.owners[which])
    hit = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
    pairs = np.unique(np.concatenate([r * len(names) + i for r, i in zip(rows, items, strict=True)])) if rows else np.empty(0, np.int64)
    texts, width = len(offsets) - 1, max(1, len(names))
    return {
        "n_words": w.counts,
        "hits": lists((hit - w.first[w.rows[hit]]).astype(np.int32), np.bincount(w.rows[hit], minlength=texts)),
        "items": lists(np.array(names, object)[pairs % width] if len(pairs) else np.empty(0, "U1"), np.bincount(pairs // width, minlength=texts)),
    }


def find_benchmark(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", window: int = WINDOW) -> DataFrame:
    """Documents with `n_words`, `hits` (the places of words inside benchmark windows) and `items` (whose windows occur).

    A to Z are lower-cased. A null or empty text has no words and no hits; so
    has every document if the benchmark is empty. Rows of one item count
    together, and items without an id are left out. Input columns named like
    the three results are replaced.

    No document is shuffled. The benchmark is a curated set; its size is
    checked, and beyond PASS_BYTES it is searched for part by part.
    """
    named = benchmark.where(F.col(item).isNotNull()).select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    out = None
    for k in range(passes):
        part = named.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == k).collect()
        built = build_patterns([r.item for r in part], [r.text for r in part], window)
        before = documents if out is None else out.withColumnsRenamed({"hits": "_hits", "items": "_items"})
        out = add_columns(before, text, lambda d, o, built=built: _search(*built, d, o), FOUND)
        if k:
            out = out.withColumns({c: F.array_union(c, f"_{c}") for c in ("hits", "items")}).drop("_hits", "_items")
    return out


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    return find_benchmark(packed(documents, "text"), benchmark).where(F.size("hits") == 0).select(*unpacked(documents.columns, "text"))


def contamination_report(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document stands in the benchmark, and a digest of the items found."""
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = find_benchmark(documents, spark.read.parquet(f"{base}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
