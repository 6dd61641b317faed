"""Remove passages that an earlier document already has, by parsing documents relative to indexed blocks.

As in relative Lempel-Ziv parsing, each document is cut into factors that are
copies of indexed reference text. The rarest-looking run of ANCHOR words in each
window names a block: the stretch of text whose windows all choose that run.
Equal passages choose equal runs, so they are cut into equal blocks wherever they
stand. Every distinct block is indexed with the first document that has it, and
consecutive blocks known from earlier documents form a factor. Only where a factor
ends, at blocks that share their run of words but differ around it, are single
windows looked up, which finds passages that begin or end within a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sidefx.llm.texts import Words, find_words, map_slices, packed, span_codes, text_buffer, unpacked
from sidefx.session import cut_lineage, work_tables

WINDOW = 50
ANCHOR = 10


def _smallest(codes: np.ndarray, size: int) -> np.ndarray:
    """Where the smallest of the `size` codes from each position on stands, the first if several are equal."""
    at, least, done = np.arange(len(codes)), codes, 1
    while done < size:
        step = min(done, size - done)
        n = len(least) - step
        lower = least[step:] < least[:n]
        at, least = np.where(lower, at[step:], at[:n]), np.where(lower, least[step:], least[:n])
        done += step
    return at


def _blocks(w: Words, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(row, anchor code, block code, first window, last window) of every block; windows are counted within their text."""
    at, _ = w.grams(window)
    if not len(at):
        return (np.empty(0, np.int64),) * 5
    places, codes = w.grams(anchor)
    # Codes of runs that cross into the next text are no part of any window.
    everywhere = np.full(len(w.codes) - anchor + 1, np.iinfo(np.uint64).max)
    everywhere[places] = codes
    chosen = _smallest(everywhere, window - anchor + 1)[at]
    new = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (w.rows[at[1:]] != w.rows[at[:-1]])])
    begin = np.flatnonzero(new)
    first, last = at[begin], at[np.append(begin[1:], len(at)) - 1]
    rows = w.rows[first]
    block = span_codes(w.codes, first, last + window)
    return rows, everywhere[chosen[begin]].astype(np.int64), block.astype(np.int64), first - w.first[rows], last - w.first[rows]


def _index_blocks(window: int, anchor: int):
    def run(found: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for s in found:
            rows, code, block, first, last = _blocks(find_words(*text_buffer(s.column("text"))), window, anchor)
            own = {c: s.column(c).take(pa.array(rows)) for c in ("id", "row")}
            yield own | {"anchor": code, "block": block, "first": first.astype(np.int32), "last": last.astype(np.int32)}

    return run


def _flat(s: pa.RecordBatch, column: str) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The row of each struct in a list column, and the structs' fields."""
    values = s.column(column).flatten()
    rows = np.repeat(np.arange(s.num_rows), pc.fill_null(pc.list_value_length(s.column(column)), 0).to_numpy(zero_copy_only=False))
    return rows, {f.name: values.field(i).to_numpy(zero_copy_only=False) for i, f in enumerate(values.type)}


def _index_windows(window: int):
    """One row for each window of the blocks listed in the column `open`."""

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for s in found:
            w = find_words(*text_buffer(s.column("text")))
            rows, b = _flat(s, "open")
            held = b["last"].astype(np.int64) - b["first"] + 1
            place = np.repeat(b["first"], held) + np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
            rows = np.repeat(rows, held)
            at, codes = w.grams(window)
            code = codes[np.searchsorted(at, w.first[rows] + place)].astype(np.int64)
            yield {c: s.column(c).take(pa.array(rows)) for c in ("id", "row")} | {"anchor": np.repeat(b["anchor"], held), "code": code, "first": place.astype(np.int32)}

    return run


def _joined(data: np.ndarray, w: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    starts, rows = w.starts[kept], w.rows[kept]
    sizes = w.ends[kept] - starts + 1
    sizes[np.flatnonzero(np.append(rows[1:] != rows[:-1], True)) if len(rows) else []] -= 1  # no space after a text's last word
    ends = np.cumsum(sizes)
    chars = np.append(data, np.uint8(0))[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]
    chars[(ends - 1)[sizes > w.ends[kept] - starts]] = 0x20
    offsets = np.concatenate([[0], ends])[np.searchsorted(rows, np.arange(len(w.first)))].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(chars))


def _remove(found: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for s in found:
        data, offsets = text_buffer(s.column("text"))
        w = find_words(data, offsets)
        rows, spans = _flat(s, "spans")
        cover = np.zeros(len(w.codes) + 1, np.int64)
        np.add.at(cover, w.first[rows] + spans["start"], 1)
        np.add.at(cover, w.first[rows] + spans["stop"], -1)
        gone = np.cumsum(cover[:-1]) > 0
        removed = np.bincount(w.rows[gone], minlength=s.num_rows)
        yield {"own": s.column("own"), "text": s.column("text"), "n_words": w.counts, "n_removed": removed, "kept": _joined(data, w, np.flatnonzero(~gone))}


def find_repeats(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """(id, row, spans) for documents (id, row, text) that repeat earlier ones; spans are ranges of words [start, stop)."""
    kind = documents.schema["id"].dataType
    own = f"id {kind.simpleString()}, row long"
    with work_tables(documents.sparkSession, "repeated-passages") as keep:
        blocks = keep(map_slices(documents, "text", _index_blocks(window, anchor), f"{own}, anchor long, block long, first int, last int"), "blocks")
        index = blocks.groupBy("anchor", "block").agg(F.min("id").alias("holder"), F.count(F.lit(1)).alias("held"))
        shared = index.groupBy("anchor").agg(F.sum("held").alias("held"), F.count(F.lit(1)).alias("kinds")).where("held > 1")
        known = index.drop("held").join(shared.select("anchor", "kinds"), "anchor")
        marks = keep(blocks.join(known, ["anchor", "block"]).where("id > holder or kinds > 1"), "marks")
        factors = marks.where("id > holder").select("id", "row", F.col("first").alias("start"), (F.col("last") + window).alias("stop"))

        ends = marks.where("id = holder and kinds > 1").groupBy("id", "row").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("open"))
        windows = keep(map_slices(documents.join(ends, ["id", "row"]), "text", _index_windows(window), f"{own}, anchor long, code long, first int"), "windows")
        holders = windows.groupBy("anchor", "code").agg(F.min("id").alias("holder"), F.max("id").alias("last")).where("last > holder").drop("last")
        single = windows.join(holders, ["anchor", "code"]).where("id > holder").select("id", "row", F.col("first").alias("start"), (F.col("first") + window).alias("stop"))
        return cut_lineage(factors.unionByName(single).groupBy("id", "row").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))


def remove_repeats(documents: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """`documents` with `n_words`, `n_removed` and `kept`: their words without passages that a document with a smaller id has.

    Words are parted by ASCII white space and compared unchanged. A word goes if
    it lies in a run of `window` words that some document with a smaller id has
    too; `kept` holds the other words, joined by one space. All documents are
    judged as they came in. A null text has no words. Rows without an id lose
    nothing and take nothing from others, and rows with equal ids leave each other
    alone. Input columns named like the three results are replaced.
    """
    named = packed(documents, text).withColumns({"id": F.col(f"own.`{id}`"), "row": F.xxhash64(f"own.`{id}`", "text")})
    spans = find_repeats(named.where("id is not null").select("id", "row", "text"), window)
    rows = named.join(spans, ["id", "row"], "left").select("own", "text", "spans")
    new = T.StructType.fromDDL("n_words long, n_removed long, kept string")
    out = map_slices(rows, "text", _remove, T.StructType([*rows.schema.fields[:2], *new.fields]))
    return out.select(*unpacked([c for c in documents.columns if c not in new.names], text), *new.names)


def drop_repeats(documents: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """`documents` with repeated passages cut out of their texts; texts without any stay as they are, and those with nothing left go."""
    rows = packed(documents, text).withColumn("id", F.col(f"own.`{id}`")).withColumnRenamed("own", "document")
    found = remove_repeats(rows, "id", "text", window)
    cut = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return found.where("n_removed = 0 or n_removed < n_words").select(*[(cut if c == text else F.col(f"document.`{c}`")).alias(c) for c in documents.columns])


def passage_report(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document an earlier one already has, and a digest of the rest."""
    kept = remove_repeats(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
