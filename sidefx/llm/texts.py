"""Whole texts as NumPy arrays, straight from the UTF-8 buffers that Arrow hands to a task.

A task gets its rows in Arrow batches. `add_columns` walks a batch in slices of
about a quarter of a megabyte, so memory does not grow with the batch, and lets a function
compute new columns for each slice. `find_words` finds the words of all texts of
a slice at once and gives each a 64-bit code; equal words have equal codes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 18
#: Spark's setting for the size of Arrow batches, and the size that suits whole texts: several batches of
#: each task are in memory at a time, on both sides of the pipe. A smaller setting is left alone.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20

_SEEDED = np.random.default_rng(20)
_BYTE_CODES = _SEEDED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP_CODES = _SEEDED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit codes with every input bit spread over every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        steps = np.full(1 << max(16, (n - 1).bit_length()), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base][:n]


def span_codes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = SLICE_BYTES) -> np.ndarray:
    """A 64-bit code for each span [start, end) of `codes`, equal for equal content wherever it stands.

    Polynomial hashes from running sums. `starts` must ascend; the sums cover
    one block of spans at a time, so a very long text needs no more memory.
    """
    out = np.empty(len(starts), np.uint64)
    inverse = pow(_BASE, -1, 1 << 64)
    i = 0
    while i < len(starts):
        at = int(starts[i])
        j = max(i + 1, int(np.searchsorted(starts, at + block)))
        top = int(ends[i:j].max())
        sums = np.zeros(top - at + 1, np.uint64)
        np.cumsum(codes[at:top] * _powers(_BASE, top - at), out=sums[1:])
        s = starts[i:j] - at
        out[i:j] = (sums[ends[i:j] - at] - sums[s]) * _powers(inverse, top - at + 1)[s]
        i = j
    return mixed(out)


@dataclass
class Words:
    """The words of some texts in order: where each stands, its text's row and its code."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    codes: np.ndarray
    first: np.ndarray  # per text, its first word; one more entry closes the last text

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, code) of each run of `size` words that lies within one text."""
        n = len(self.codes) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        at = np.flatnonzero(self.rows[:n] == self.rows[size - 1 :])
        return at, mixed(_runs(self.codes, size)[at])


def _runs(codes: np.ndarray, size: int) -> np.ndarray:
    """A code for the `size` codes from each position on, joined from runs of half the length."""
    if size == 1:
        return codes
    half = size // 2
    left, right = _runs(codes, half), _runs(codes, size - half)
    n = len(codes) - size + 1
    return left[:n] * _STEP_CODES[2 * size % 256] + right[half : half + n] * _STEP_CODES[(2 * size + 1) % 256]


def find_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE, lower: bool = False) -> Words:
    """Words are the longest runs of bytes that are no `separators`; with `lower`, A-Z count as a-z."""
    inside, codes = np.ones(256, bool), _BYTE_CODES.copy()
    inside[list(separators)] = False
    if lower:
        codes[65:91] = codes[97:123]
    # A text begins with a boundary, whatever the byte before it.
    word = inside[data]
    starts = word.copy()
    starts[1:] &= ~word[:-1]
    begin = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[begin] = word[begin]
    ends = word.copy()
    ends[:-1] &= ~word[1:] if len(word) else True
    ends[begin[1:] - 1] = word[begin[1:] - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    first = np.searchsorted(starts, offsets)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(starts, ends, rows, span_codes(codes[data], starts, ends), first)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offsets of its texts; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts hold at most `most` bytes together; a longer text comes alone."""
    _, offsets = text_buffer(batch.column(text))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def _bytes(size: str) -> int:
    """A size as Spark's settings give it, such as 64m."""
    number, unit = size.lower().rstrip("b"), 1
    if number[-1:] in "kmg" and number:
        number, unit = number[:-1], 1 << 10 * ("kmg".index(number[-1]) + 1)
    return int(number) * unit


def map_slices(df: DataFrame, text: str, compute: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str | T.StructType, most: int = SLICE_BYTES) -> DataFrame:
    """Rows of `schema` that `compute` makes, column by column, from the slices of each partition."""
    names = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in compute(s for b in batches for s in slices(b, text, most)):
            yield pa.RecordBatch.from_arrays([found[n] if isinstance(found[n], pa.Array) else pa.array(found[n]) for n in names], names)

    conf = df.sparkSession.conf
    if _bytes(conf.get(BATCH_SETTING)) > BATCH_BYTES:
        conf.set(BATCH_SETTING, f"{BATCH_BYTES}b")
    return df.mapInArrow(run, schema)


def add_columns(df: DataFrame, text: str, compute: Callable[[np.ndarray, np.ndarray], dict], schema: str) -> DataFrame:
    """`df` with the columns of `schema` that `compute(bytes, offsets)` finds for each text.

    An input column that has the name of a new one is replaced. Nothing is
    shuffled, and null texts count as empty.
    """
    new = T.StructType.fromDDL(schema)
    kept = df.select(*[f"`{c}`" for c in df.columns if c not in new.names or c == text])

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for s in found:
            yield dict(zip(s.schema.names, s.columns, strict=True)) | compute(*text_buffer(s.column(text)))

    out = T.StructType([f for f in kept.schema if f.name not in new.names] + new.fields)
    return map_slices(kept, text, run, out)


def packed(df: DataFrame, text: str) -> DataFrame:
    """`df` as two columns: `text`, and all others within `own`, so that no new column can clash with them."""
    others = [F.col(f"`{c}`") for c in df.columns if c != text]
    return df.select(F.struct(F.lit(True).alias("packed"), *others).alias("own"), F.col(f"`{text}`").alias("text"))


def unpacked(columns: list[str], text: str) -> list[Column]:
    """The columns that `packed` has put away, in their order."""
    return [F.col("text" if c == text else f"own.`{c}`").alias(c) for c in columns]


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """An array of lists: the first has counts[0] of `values`, and so on."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(values))
