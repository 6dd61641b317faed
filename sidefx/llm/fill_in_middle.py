"""Rearrange texts so that a model learns to fill in a missing middle.

Each text is cut before two of its lines, and prefix, middle and suffix are written
with markers in another order. Lines are the nodes of an indexable skip list: every
link knows how many lines and how many code points it passes. Descending from the
highest lane to the lowest, the sums of both reach a cut at any line number, and with
it the place to cut, without a walk over all lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sidefx.llm.texts import map_slices, text_buffer

#: Marks of prefix, suffix and middle. A text that holds one of them is left as it is.
MARKS = ("<P>", "<S>", "<M>")
#: A link from the last node of a text passes more lines than any text has.
_NO_LINK = 1 << 40
#: One node in four is also on the next lane.
_THINNING = 0.25

ADDED = T.StructType().add("n", "long").add("form", "string").add("prefix_chars", "long").add("middle_chars", "long").add("output", "string")


@dataclass
class Lane:
    """The nodes of one lane, text after text: what the link to the next node passes, and where the node is one lane below."""

    units: np.ndarray
    points: np.ndarray
    below: np.ndarray


class SkipLists:
    """One indexable skip list for each of some texts, built and searched together.

    `points` are the code points of all lines, and `counts` says how many lines
    each text has. Node r of a text stands after its first r lines; node 0 is
    on every lane.
    """

    def __init__(self, points: np.ndarray, counts: np.ndarray, seed: int = 0):
        heads = np.cumsum(counts + 1) - counts - 1
        last = heads + counts
        units = np.ones(len(points) + len(counts), np.int64)
        units[last] = _NO_LINK
        passed = np.zeros(len(units), np.int64)
        passed[units == 1] = points
        self.lanes = [Lane(units, passed, np.arange(len(units)))]
        heights = np.random.default_rng(seed).geometric(1 - _THINNING, len(units))
        heights[heads] = np.iinfo(heights.dtype).max
        while len(self.lanes[-1].units) > len(counts):
            lane = self.lanes[-1]
            up = np.flatnonzero(heights > len(self.lanes))
            heights = heights[up]
            self.lanes.append(Lane(np.add.reduceat(lane.units, up), np.add.reduceat(lane.points, up), up))

    def points_before(self, texts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """How many code points the first ranks[i] lines of text texts[i] have."""
        at, left, points = texts.copy(), ranks.astype(np.int64), np.zeros(len(texts), np.int64)
        for lane in reversed(self.lanes):
            going = np.flatnonzero(lane.units[at] <= left)
            while len(going):
                node = at[going]
                left[going] -= lane.units[node]
                points[going] += lane.points[node]
                at[going] += 1
                going = going[lane.units[node + 1] <= left[going]]
            at = lane.below[at]
        return points


def line_lengths(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(code points of every line, lines of every text); a line ends after its line feed or with the text."""
    after = np.flatnonzero(data == 10) + 1
    starts = np.union1d(offsets[:-1][offsets[:-1] < offsets[1:]], after[after < len(data)])
    first_bytes = (data & 0xC0) != 0x80
    points = np.add.reduceat(first_bytes, starts, dtype=np.int64) if len(starts) else np.empty(0, np.int64)
    return points, np.diff(np.searchsorted(starts, offsets))


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2 ** 32 that depend on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """`docs` with each text rearranged as `output`, and how that was done.

    n: lines of the text; form: `psm` (prefix, suffix, middle), `spm` (suffix
    first) or `plain` (the text itself); prefix_chars and middle_chars: code
    points, null for plain texts. A text stays plain if it is null or empty,
    holds one of the `MARKS`, or is not among the `percent` that are drawn.
    Draws depend on the seed and the key alone, so repeated keys share them, and
    null keys too. Input columns named like a new one are replaced; if `text`
    or `key` is, its values are used first.
    """
    kept = [c for c in docs.columns if c not in ADDED.names]
    draws = F.array(*_draws(F.col(f"`{key}`"), seed))
    packed = docs.select(F.struct(F.lit(True).alias("packed"), *[F.col(f"`{c}`") for c in kept]).alias("own"), F.col(f"`{text}`").alias("text"), draws.alias("draws"))
    prefix_mark, suffix_mark, middle_mark = MARKS
    marks = re.compile("|".join(map(re.escape, MARKS)))

    def rearrange(found: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for rows in found:
            points, n = line_lengths(*text_buffer(rows.column("text")))
            draws = rows.column("draws").flatten().to_numpy().reshape(-1, 4)
            cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
            every = np.arange(len(n))
            lists = SkipLists(points, n)
            first, second = lists.points_before(every, cuts[:, 0]), lists.points_before(every, cuts[:, 1])
            forms, outputs = [], []
            for i, whole in enumerate(rows.column("text").to_pylist()):
                whole = whole or ""
                if not whole or draws[i, 2] % 100 >= percent or marks.search(whole):
                    forms.append("plain")
                    outputs.append(whole)
                    continue
                prefix, middle, suffix = whole[: first[i]], whole[first[i] : second[i]], whole[second[i] :]
                if draws[i, 3] % 100 < suffix_first_percent:
                    forms.append("spm")
                    outputs.append(f"{suffix_mark}{suffix}{prefix_mark}{prefix}{middle_mark}{middle}")
                else:
                    forms.append("psm")
                    outputs.append(f"{prefix_mark}{prefix}{suffix_mark}{suffix}{middle_mark}{middle}")
            plain = np.array([f == "plain" for f in forms], bool)
            yield {
                "own": rows.column("own"),
                "n": n.astype(np.int64),
                "form": forms,
                "prefix_chars": pa.array(first, mask=plain),
                "middle_chars": pa.array(second - first, mask=plain),
                "output": pa.array(outputs, pa.string()),
            }

    out = map_slices(packed, "text", rearrange, T.StructType([packed.schema["own"], *ADDED.fields]))
    return out.select(*[F.col(f"own.`{c}`").alias(c) for c in kept], *ADDED.names)


def restored(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` has rearranged, from its output and form alone."""
    part = F.split(output, "|".join(MARKS), -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )


def rearranged_texts(spark: SparkSession, base: str) -> DataFrame:
    """How each document was rearranged, with digests of the result and of the text rebuilt from it."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    # The text itself is no longer needed: what is rebuilt comes from the output.
    found = fill_in_middle(docs).select("doc_id", *ADDED.names)
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    )
