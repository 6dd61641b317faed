"""Group documents whose sets of word n-grams overlap: an exact Jaccard join with rare-first prefixes.

Two sets that are similar enough share a gram among the rarest of each, so only
these prefixes are joined. Length, positional and suffix filters drop most of
the pairs found, and the rest are compared once.

Thousands of near copies would make millions of pairs. Each gram therefore first
pairs its documents with one of them, the hub, which joins near copies into
components. Only documents that share a gram but not a component are then paired
with each other, which loses no link between components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sidefx.functions.graphs import connected_components
from sidefx.llm.texts import find_words, map_slices, mixed, packed, text_buffer, unpacked
from sidefx.session import cut_lineage, work_tables

#: Grams are counted in this many buckets. A gram held by more than a few in ten thousand documents
#: stands out from its bucket's other grams however large the input is.
BUCKETS = 1 << 18
#: Ranges of gram codes whose counts the suffix filter compares.
RANGES = 32
#: Up to so many ids are broadcast to pick out documents; more are joined.
BROADCAST_IDS = 1_000_000


def _gram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct gram codes of each text, ascending. A text with fewer words than `size` is one gram."""
    w = find_words(*text_buffer(texts), lower=True)
    at, codes = w.grams(size)
    first = np.searchsorted(at, w.first)
    for row, n in enumerate(w.counts):
        if n >= size:
            found = np.sort(codes[first[row] : first[row + 1]])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif n:
            own = w.codes[w.first[row] : w.first[row + 1]]
            yield mixed((own * np.arange(3, 3 + 2 * n, 2, dtype=np.uint64)).sum(keepdims=True) + np.uint64(n))
        else:
            yield np.empty(0, np.uint64)


def _profiles(size: int, id_type: pa.DataType):
    """Per document the set's size, a digest of the set and its counts by range; per partition the bucket counts."""

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        seen = np.zeros(BUCKETS, np.int64)
        for s in found:
            rows = []
            for codes in _gram_sets(s.column("text"), size):
                np.add.at(seen, (codes % BUCKETS).astype(np.int64), 1)
                ranges = np.bincount((codes >> np.uint64(59)).astype(np.int64), minlength=RANGES).astype(np.int32)
                rows.append((len(codes), mixed(codes).sum().astype(np.int64), mixed(codes + np.uint64(1)).sum().astype(np.int64), ranges))
            n, a, b, ranges = zip(*rows, strict=True)
            yield {
                "id": s.column("id"),
                "n": np.array(n, np.int32),
                "digest_a": np.array(a),
                "digest_b": np.array(b),
                "ranges": pa.array(list(ranges), pa.list_(pa.int32())),
                "bucket": pa.nulls(len(n), pa.int32()),
                "seen": pa.nulls(len(n), pa.int64()),
            }
        used = np.flatnonzero(seen)
        kinds = {"id": id_type, "n": pa.int32(), "digest_a": pa.int64(), "digest_b": pa.int64(), "ranges": pa.list_(pa.int32())}
        yield {"bucket": used.astype(np.int32), "seen": seen[used]} | {k: pa.nulls(len(used), t) for k, t in kinds.items()}

    return run


def _prefixes(size: int, percent: int, seen: np.ndarray):
    """The rarest grams of each set, as many as must hold one that any similar set has too."""

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for s in found:
            grams, counts, sizes = [], [], []
            for codes in _gram_sets(s.column("text"), size):
                keep = len(codes) + (percent * len(codes) // -100) + 1 if len(codes) else 0
                order = np.argsort(seen[(codes % BUCKETS).astype(np.int64)], kind="stable")
                grams.append(codes[order[:keep]].astype(np.int64))
                counts.append(keep)
                sizes.append(len(codes))
            yield {
                "gram": np.concatenate(grams),
                "id": s.column("id").take(pa.array(np.repeat(np.arange(len(counts)), counts))),
                "n": np.repeat(np.array(sizes, np.int32), counts),
                "place": np.concatenate([np.arange(k, dtype=np.int32) for k in counts]),
            }

    return run


def _overlaps(size: int):
    """How many grams the two texts of each row share."""

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for s in found:
            pairs = zip(_gram_sets(s.column("text"), size), _gram_sets(s.column("other_text"), size), strict=True)
            both = [(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)) for a, b in pairs]
            shared, a, b = np.array(both, np.int64).T
            yield {"src": s.column("src"), "dst": s.column("dst"), "shared": shared, "united": a + b - shared}

    return run


def _alike(n: Column, other: Column, most_shared: Column, percent: int) -> Column:
    """Whether sets of these sizes that share at most so many grams can be similar enough."""
    return (100 * F.least(n, other) >= percent * F.greatest(n, other)) & ((100 + percent) * most_shared >= percent * (n + other))


class _Join:
    """One run over a set of documents (id, text); `keep` writes an intermediate table and reads it back."""

    def __init__(self, documents: DataFrame, size: int, percent: int, keep):
        self.documents, self.size, self.percent, self.keep = documents, size, percent, keep
        self.id_type = documents.schema["id"].dataType.simpleString()

    def profiles(self) -> tuple[DataFrame, np.ndarray]:
        """(id, n, ranges, class) of every document, where class is the smallest id with the same set; the bucket counts."""
        schema = f"id {self.id_type}, n int, digest_a long, digest_b long, ranges array<int>, bucket int, seen long"
        stored = self.keep(map_slices(self.documents, "text", _profiles(self.size, to_arrow_type(self.documents.schema["id"].dataType)), schema), "profiles")
        totals = stored.where(F.col("bucket").isNotNull()).groupBy("bucket").agg(F.sum("seen").alias("seen")).toPandas()
        seen = np.zeros(BUCKETS, np.int64)
        seen[totals["bucket"].to_numpy(int)] = totals["seen"].to_numpy(int)
        sets = stored.where(F.col("bucket").isNull()).drop("bucket", "seen")
        digest = ["n", "digest_a", "digest_b"]
        classes = sets.where(F.col("n") > 0).groupBy(*digest).agg(F.min("id").alias("class"))
        return self.keep(sets.join(classes, digest, "left").drop("digest_a", "digest_b"), "classes"), seen

    def similar(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """The pairs (src, dst) whose sets are similar enough: the suffix filter, then the comparison."""
        for end in ("src", "dst"):
            pairs = pairs.join(sets.select(F.col("id").alias(end), F.col("n").alias(f"{end}_n"), F.col("ranges").alias(f"{end}_ranges")), end)
        shared = F.aggregate(F.zip_with("src_ranges", "dst_ranges", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
        pairs = self.keep(pairs.where(_alike(F.col("src_n"), F.col("dst_n"), shared, self.percent)).select("src", "dst"), "pairs")
        ids = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        few = pairs.count() * 2 <= BROADCAST_IDS
        texts = self.documents.join(F.broadcast(ids) if few else ids, "id", "left_semi")
        both = pairs.join(texts.select(F.col("id").alias("src"), "text"), "src").join(texts.select(F.col("id").alias("dst"), F.col("text").alias("other_text")), "dst")
        compared = map_slices(both, "text", _overlaps(self.size), f"src {self.id_type}, dst {self.id_type}, shared long, united long")
        return self.keep(compared.where(100 * F.col("shared") >= self.percent * F.col("united")).select("src", "dst"), "links")

    def components(self) -> DataFrame:
        sets, seen = self.profiles()
        schema = f"gram long, id {self.id_type}, n int, place int"
        postings = self.keep(map_slices(self.documents, "text", _prefixes(self.size, self.percent, seen), schema), "postings")
        # The hub is the document with the fewest rarer grams: of near copies, the one with the fewest changes.
        hubs = postings.groupBy("gram").agg(F.min(F.struct("place", "id", "n")).alias("hub"), F.count(F.lit(1)).alias("held")).where("held > 1")
        classes = sets.select("id", "class")
        shared = self.keep(postings.join(hubs.drop("held"), "gram").join(classes, "id"), "shared")
        most = F.least("place", "hub.place") + F.least(F.col("n") - F.col("place"), F.col("hub.n") - F.col("hub.place"))
        near = shared.where((F.col("id") != F.col("hub.id")) & _alike(F.col("n"), F.col("hub.n"), most, self.percent))
        near = near.select("class", F.col("hub.id").alias("id")).distinct().join(classes.withColumnRenamed("class", "hub_class"), "id")
        tried = near.where("class != hub_class").select(F.least("class", "hub_class").alias("src"), F.greatest("class", "hub_class").alias("dst")).distinct()
        links = self.similar(tried, sets)
        found = connected_components(links)

        held = shared.select("gram", "class", "n", "place").distinct()
        held = held.join(found.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
        held = self.keep(held, "held")
        # Per gram, all but its largest component meet everything outside their own.
        by_component = held.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("k"))
        largest = by_component.groupBy("gram").agg(F.max(F.struct("k", "component")).alias("top"), F.count(F.lit(1)).alias("parts"))
        mixed_grams = largest.where("parts > 1").select("gram", F.col("top.component").alias("largest"))
        rest = held.join(mixed_grams, "gram").where(F.col("component") != F.col("largest")).drop("largest")
        a, b = rest.alias("a"), held.alias("b")
        most = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
        crossing = a.join(
            b,
            (F.col("a.gram") == F.col("b.gram")) & (F.col("a.component") != F.col("b.component")) & _alike(F.col("a.n"), F.col("b.n"), most, self.percent),
        ).select(F.least("a.class", "b.class").alias("src"), F.greatest("a.class", "b.class").alias("dst"))
        more = self.similar(crossing.distinct().join(tried, ["src", "dst"], "left_anti"), sets)
        found = connected_components(links.unionByName(more)).withColumnRenamed("node", "class")
        named = sets.join(found, "class", "left")
        return cut_lineage(named.select("id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "class", "id").alias("component_id")))


def group_near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) of every document.

    Two documents are linked when the Jaccard similarity of their sets of
    `words`-word shingles is at least `percent` / 100; component_id is the
    smallest id that links lead to. A to Z are lower-cased and words are parted
    by ASCII white space. A shorter text is one shingle. A null text, or one
    without words, has no shingles and no links. Rows with equal ids count as one
    document, and a row without an id is linked with equal sets only; other columns are ignored.
    """
    with work_tables(documents.sparkSession, "near-duplicates") as keep:
        join = _Join(documents.select(F.col(id).alias("id"), F.col(text).alias("text")), words, percent, keep)
        return join.components().withColumnRenamed("id", id)


def drop_near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """`documents` with only one of each group of near duplicates: that with the smallest id, or one without an id if no other is left.

    Ids may be null or repeated here. Of rows with equal ids and texts one stays.
    """
    rows = packed(documents, text).withColumns({"id": F.col(f"own.`{id}`"), "row": F.xxhash64(f"own.`{id}`", "text")})
    groups = group_near_duplicates(rows, "row", "text", words, percent).select("row", "component_id")
    order = F.struct(F.col("id").isNull(), "id", "row")
    first = rows.select("id", "row").join(groups, "row").groupBy("component_id").agg(F.min(order).alias("first")).select("first.row")
    # The rows of a key lie together after the join.
    nth = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    return rows.drop("id").join(first, "row").withColumn("nth", nth).where("nth = 1").select(*unpacked(documents.columns, text))


def near_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 % alike."""
    return group_near_duplicates(spark.read.parquet(f"{base}/documents.parquet"), words=4, percent=85)
