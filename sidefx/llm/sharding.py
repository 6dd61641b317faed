"""Deal rows into shards of near equal bytes with a k-d tree over their metadata.

The tree splits the rows along the dimension in which they spread widest, at the
weighted median that divides their bytes as the shards of both sides need it,
until each leaf is one shard. All nodes of a level are split together: a few
aggregates count bytes in ever narrower ranges around each median.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sidefx.session import cut_lineage

#: Ranges counted at a time around a median.
BINS = 4_096
#: A median is found when the range around it holds less than this share of a shard's bytes.
TOLERANCE = 0.001
#: Rows that agree in every dimension are parted only if they hold more than this share of a shard's bytes.
WHOLE_GROUP = 0.02
#: Rows numbered in one task.
SLOT_ROWS = 50_000
_TOP = 2**32 - 1


@dataclass
class _Node:
    """A part of the rows that becomes the shards [first, first + shards)."""

    first: int
    shards: int
    total: int = 0
    keys: list[int] = field(default_factory=list)  # the order of its rows: the widest dimension, then the others, the hashes of the id and of the row last
    fixed: list[int] = field(default_factory=list)  # values of the leading keys at the median
    low: int = 0
    high: int = _TOP
    before: int = 0  # bytes that come before the range
    done: bool = False

    @property
    def left(self) -> int:
        return self.shards // 2

    def narrow(self, start: int, stop: int, before: int, weight: int) -> None:
        """Go on in the values [start, stop] that hold the median, or settle for one of their ends."""
        share = self.total / self.shards
        goal = self.total * self.left / self.shards
        self.before, self.low, self.high = before, start, stop
        level = len(self.fixed) + 1
        group = start == stop and level == len(self.keys) - 2 and weight <= WHOLE_GROUP * share
        if group or weight <= TOLERANCE * share or start == stop and level == len(self.keys):
            self.low = start if goal - before <= before + weight - goal else stop + 1
            self.done = True
        elif start == stop:
            self.fixed.append(start)
            self.low, self.high = 0, _TOP


def _pick(nodes: list[_Node], value) -> Column:
    """A literal for each row's node."""
    return F.element_at(F.create_map(*[F.lit(x) for n in nodes for x in (n.first, value(n))]), F.col("node"))


def _by_node(nodes: list[_Node], value) -> Column:
    """An expression for each row's node."""
    out = None
    for n in nodes:
        out = F.when(F.col("node") == n.first, value(n)) if out is None else out.when(F.col("node") == n.first, value(n))
    return out


def _comes_before(n: _Node) -> Column:
    """Whether a row stands left of the node's median."""
    out = F.col(f"k{n.keys[len(n.fixed)]}") < n.low
    for key, value in reversed(list(zip(n.keys, n.fixed, strict=False))):
        out = (F.col(f"k{key}") < value) | (F.col(f"k{key}") == value) & out
    return out


def _split(rows: DataFrame, nodes: list[_Node], dimensions: int, spans: list[int]) -> None:
    """Find the median of every node."""
    ends = [f(f"k{d}").alias(f"{name}{d}") for d in range(dimensions) for name, f in (("low", F.min), ("high", F.max))]
    by_first = {n.first: n for n in nodes}
    inner = rows.where(F.col("node").isin(list(by_first)))
    for r in inner.groupBy("node").agg(F.sum("size").alias("total"), *ends).collect():
        width = [(r[f"high{d}"] - r[f"low{d}"]) / spans[d] for d in range(dimensions)]
        widest = max(range(dimensions), key=lambda d: width[d])
        n = by_first[r.node]
        n.total, n.keys = r.total, [widest, *(d for d in range(dimensions + 2) if d != widest)]
        n.low, n.high = r[f"low{widest}"], r[f"high{widest}"]
    open_nodes = [n for n in nodes if n.total]
    while open_nodes:
        key = _by_node(open_nodes, lambda n: F.col(f"k{n.keys[len(n.fixed)]}"))
        within = _by_node(
            open_nodes, lambda n: F.lit(True) if not n.fixed else _all([F.col(f"k{k}") == v for k, v in zip(n.keys, n.fixed, strict=False)])
        )
        step = _pick(open_nodes, lambda n: -(-(n.high - n.low + 1) // BINS))
        low, high = _pick(open_nodes, lambda n: n.low), _pick(open_nodes, lambda n: n.high)
        ranges = (
            rows.where(F.col("node").isin([n.first for n in open_nodes]))
            .where(within & key.between(low, high))
            .groupBy("node", F.floor((key - low) / step).alias("bin"))
            .agg(F.sum("size").alias("weight"))
        )
        # At most BINS ranges for each node, so one node's fit into a task.
        running = F.sum("weight").over(Window.partitionBy("node").orderBy("bin"))
        goal = _pick(open_nodes, lambda n: n.total * n.left / n.shards - n.before)
        crossed = ranges.withColumn("upto", running).where((F.col("upto") >= goal) & (F.col("upto") - F.col("weight") < goal)).collect()
        for r in crossed:
            n = by_first[r.node]
            size = -(-(n.high - n.low + 1) // BINS)
            start = n.low + r.bin * size
            n.narrow(start, min(n.high, start + size - 1), n.before + r.upto - r.weight, r.weight)
        for n in {n.first for n in open_nodes} - {r.node for r in crossed}:
            by_first[n].done = True  # the median is the end of the range
        open_nodes = [n for n in open_nodes if not n.done]


def _all(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def deal_into_shards(rows: DataFrame, shards: int, dimensions: list[str], id: str = "id", size: str = "size") -> DataFrame:
    """`rows` with `shard` (from 0) and `slot` (its place in the shard, from 0 without gaps).

    `dimensions` name columns of whole numbers from 0 to 2**32 - 1 without
    nulls. The shards' sums of `size` are near equal. Rows that agree in every
    dimension stay together, unless they hold more than `WHOLE_GROUP` of a shard's
    bytes; then a hash of the id parts them. Ids may be null or repeated; every row gets its
    own slot. Columns named shard or slot are replaced.
    """
    count = len(dimensions)
    # Rows are told apart by a number, which has to be written before it is used twice.
    numbered = cut_lineage(rows.select(F.struct(*[f"`{c}`" for c in rows.columns]).alias("own"), F.monotonically_increasing_id().alias("row")))
    keys = [F.col(f"own.`{d}`").cast("long") for d in dimensions] + [F.xxhash64(x).bitwiseAND(_TOP) for x in (f"own.`{id}`", "row")]
    table = cut_lineage(numbered.select("row", F.col(f"own.`{size}`").alias("size"), *[c.alias(f"k{i}") for i, c in enumerate(keys)]))
    whole = table.agg(*[(F.max(f"k{d}") - F.min(f"k{d}")).alias(f"k{d}") for d in range(count)], F.count(F.lit(1)).alias("n")).first()
    spans = [max(1, whole[f"k{d}"] or 0) for d in range(count)]
    dealt = table.withColumn("node", F.lit(0))
    nodes = [_Node(0, shards)]
    while inner := [n for n in nodes if n.shards > 1]:
        _split(dealt, inner, count, spans)
        cut = [n for n in inner if n.keys]
        if cut:
            moved = _by_node(cut, lambda n: F.when(_comes_before(n), n.first).otherwise(n.first + n.left))
            # Written once for each level, so that no node's conditions pile up in the next plan.
            dealt = cut_lineage(dealt.withColumn("node", F.coalesce(moved, F.col("node"))))
        nodes = [m for n in nodes for m in ([n] if n.shards == 1 else [_Node(n.first, n.left), _Node(n.first + n.left, n.shards - n.left)])]
    slots = _slots(dealt.select("row", F.col("node").alias("shard")), shards, whole["n"])
    kept = [F.col(f"own.`{c}`").alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return numbered.join(slots, "row").select(*kept, "shard", "slot")


def _slots(dealt: DataFrame, shards: int, n: int) -> DataFrame:
    """Number each shard's rows in parts, each part after the ones before it."""
    parts = max(16, -(-n // (shards * SLOT_ROWS)))
    parted = dealt.withColumn("part", F.pmod(F.xxhash64("row", F.lit("slot")), F.lit(parts)))
    sizes = parted.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    placed = parted.withColumn("place", place).join(sizes.select("shard", "part", before.alias("before")), ["shard", "part"])
    return placed.select("row", "shard", (F.col("before") + F.col("place")).alias("slot"))


def document_shards(spark: SparkSession, base: str, shards: int = 24) -> DataFrame:
    """Every document's shard: texts of similar length and equal texts lie together, and all shards have near equal bytes."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = deal_into_shards(documents, shards, ["size", "text_crc32"], id="doc_id")
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
