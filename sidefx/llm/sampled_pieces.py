"""Sample distinct segmentations of texts into SentencePiece pieces, and decode them.

Every way to cut a text into vocabulary pieces is a path through a lattice. A
path's probability is the product of its pieces' shares, and a perturbed A* search
draws paths without replacement: a path's score is its log probability plus Gumbel
noise, passed down from the start of the lattice so that the best path ahead of any
node is known before it is walked. The search takes the best open branch, walks
one path to its end and leaves the branches that it did not take open.

Texts are cut only where no piece of the vocabulary can reach across, as at the
start of a word, so every segmentation stays possible. These runs are lattices of
their own, built once for a slice of texts and then walked side by side.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import md5
from itertools import accumulate, chain
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sidefx.llm.texts import map_slices, mixed

SAMPLES = 2
#: Texts are searched in slices of about so many bytes, whose words share their lattices.
SLICE_BYTES = 1 << 20
MODEL = "piece_bpe_32k.model"


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the 32k vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


def _runs_of(pieces: list[str]) -> re.Pattern:
    """Finds the runs of a text between which none of the `pieces` can stand."""
    joined = "".join(re.escape(c) for c in sorted(set("".join(pieces)) - {" "})) or r"^\s\S"
    if any(" " in x.lstrip(" ") for x in pieces):
        return re.compile(rf"[ {joined}]+|.", re.S)
    return re.compile(rf" *[{joined}]+| +|.", re.S)


class Vocabulary:
    """The pieces of a model as a trie, whose arcs are (node, character) pairs in a hash table of flat arrays."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = sp = SentencePieceProcessor(model_proto=model)
        normal = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_byte(i) or sp.is_unknown(i) or sp.is_unused(i))]
        normal.sort(key=lambda i: (-sp.get_score(i), i))
        # The vocabulary has ranks, not probabilities; these follow Zipf's law.
        shares = 1 / (np.arange(len(normal)) + 3)
        self.weight = np.zeros(sp.get_piece_size())
        self.weight[normal] = shares / shares.sum()
        self.bytes = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        spelling = {i: sp.id_to_piece(i).replace("▁", " ") for i in normal}
        self.run = _runs_of([x for x in spelling.values() if len(x) > 1])
        arcs: dict[int, int] = {}
        pieces = [-1]
        for i, piece in spelling.items():
            node = 0
            for c in piece:
                target = arcs.setdefault(node << 21 | ord(c), len(pieces))
                if target == len(pieces):
                    pieces.append(-1)
                node = target
            pieces[node] = i
        self.piece = np.array(pieces)
        # Arcs stand in a table at a hash of theirs, or in the next free slot after it.
        self.slots, self.target = np.full(1 << (4 * len(arcs)).bit_length(), -1), np.zeros(1 << (4 * len(arcs)).bit_length(), np.int64)
        keys, targets = np.fromiter(arcs, np.int64, len(arcs)), np.fromiter(arcs.values(), np.int64, len(arcs))
        at = self._slot(keys)
        while len(keys):
            self.slots[at] = np.where(self.slots[at] < 0, keys, self.slots[at])
            held = self.slots[at] == keys
            self.target[at[held]] = targets[held]
            keys, targets, at = keys[~held], targets[~held], at[~held] + 1 & len(self.slots) - 1

    def _slot(self, arc: np.ndarray) -> np.ndarray:
        return (arc * 0x9E3779B97F4A7C1 >> 24) & len(self.slots) - 1

    def step(self, node: np.ndarray, char: np.ndarray) -> np.ndarray:
        """The node that a character leads to from each node, or 0."""
        arc = node << 21 | char
        at = self._slot(arc)
        found = self.slots[at]
        out = np.where(found == arc, self.target[at], 0)
        other = np.flatnonzero((found != arc) & (found >= 0))
        while len(other):
            at[other] = at[other] + 1 & len(self.slots) - 1
            found = self.slots[at[other]]
            out[other] = np.where(found == arc[other], self.target[at[other]], 0)
            other = other[(found != arc[other]) & (found >= 0)]
        return out

    def spelt(self, pieces: np.ndarray) -> np.ndarray:
        """Piece ids, with characters that have no piece of their own (-1 - code point) spelt in bytes."""
        spelling = {p: self.bytes[list(chr(-1 - p).encode())] for p in set(pieces[pieces < 0].tolist())}
        if not spelling:
            return pieces
        sizes = np.ones(len(pieces), np.int64)
        for p, ids in spelling.items():
            sizes[pieces == p] = len(ids)
        out = np.repeat(pieces, sizes)
        for p, ids in spelling.items():
            at = np.flatnonzero(out == p)
            out[at] = np.tile(ids, len(at) // len(ids))
        return out


class Lattices:
    """The lattices of some words, as flat arrays of edges in the order of the nodes that they leave.

    Where no edge passes over a place in a word, all paths meet, and a lattice of
    its own begins there: word w has those that start at the nodes
    `starts[parts[w]:parts[w + 1]]`. Nodes are numbered by how many characters follow. Edge e leaves its node with
    probability `share[e]`, and `upto[e]` adds the node's shares up to it.
    """

    def __init__(self, v: Vocabulary, words: list[str]):
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(sizes)
        left = np.repeat(ends, sizes) - np.arange(len(chars))
        held = np.zeros(len(chars), np.int64)
        reach = np.arange(1, len(chars) + 1)
        found = []
        at, node, size = np.arange(len(chars)), np.zeros(len(chars), np.int64), 1
        while len(at):
            node = v.step(node, chars[at + size - 1])
            known = node > 0
            piece = np.where(known, v.piece[node], -1)
            weight = v.weight[piece]
            if size == 1:
                piece, weight = np.where(piece < 0, -1 - chars, piece), np.where(piece < 0, 1e-6, weight)
                hit = np.full(len(at), True)
            else:
                hit = piece >= 0
            found.append((at[hit], held[at[hit]], piece[hit], weight[hit], size))
            held[at[hit]] += 1
            reach[at[hit]] = at[hit] + size
            known &= left[at] > size
            at, node, size = at[known], node[known], size + 1
        words_end = ends
        ends = np.flatnonzero(np.maximum.accumulate(reach) == np.arange(1, len(chars) + 1)) + 1
        self.parts = np.concatenate([[0], np.searchsorted(ends, words_end, "right")])
        sizes = np.diff(ends, prepend=0)
        left = np.repeat(ends, sizes) - np.arange(len(chars))
        order = np.argsort(left.astype(np.min_scalar_type(left.max(initial=0))), kind="stable")
        number = np.empty(len(chars) + 1, np.int64)
        number[order] = np.arange(len(chars))
        self.first = np.concatenate([[0], np.cumsum(held[order])])
        edges = self.first[-1]
        self.piece, self.next, self.share = np.empty(edges, np.int64), np.empty(edges, np.int64), np.empty(edges)
        for at, nth, piece, weight, size in found:
            # Long pieces, which are likely, come first.
            e = self.first[number[at]] + held[at] - 1 - nth
            self.piece[e], self.share[e] = piece, weight
            self.next[e] = np.where(left[at] > size, number[at + size], -1)
        # Logarithms, since the paths of a long run are too unlikely for a float.
        log = np.log(self.share)
        mass = np.zeros(len(chars) + 1)  # of all paths from a node on; the last entry stands for the end
        levels = np.searchsorted(left[order], np.arange(1, left.max(initial=0) + 2)).tolist()
        bounds = self.first[levels].tolist()
        for a, b, start, end in zip(levels[:-1], levels[1:], bounds[:-1], bounds[1:], strict=True):
            own, firsts = log[start:end], self.first[a:b] - start
            own += mass[self.next[start:end]]
            top = np.maximum.reduceat(own, firsts)
            mass[a:b] = top + np.log(np.add.reduceat(np.exp(own - np.repeat(top, held[order[a:b]])), firsts))
        self.share = np.exp(log - np.repeat(mass[:-1], held[order]))
        sums = np.cumsum(self.share)
        self.upto = sums - np.repeat(np.concatenate([[0.0], sums])[self.first[:-1]], held[order])
        self.upto[self.first[1:] - 1] = 1.0
        self.starts = number[ends - sizes]

    def draw(self, node: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """An edge out of each node."""
        e = self.first[node]
        open_ = np.flatnonzero(self.upto[e] <= chance)
        while len(open_):
            e[open_] += 1
            open_ = open_[self.upto[e[open_]] <= chance[open_]]
        return e


def _uniform(seed: np.ndarray, *counters) -> np.ndarray:
    """Numbers from 0 to 1, both excluded, that depend on nothing but the arguments."""
    for c in counters:
        seed = mixed(seed + np.asarray(c, np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
    return (seed >> np.uint64(12)).astype(np.float64) * 2.0**-52 * (1 - 1e-9) + 1e-17


def _gumbel(u):
    return -np.log(-np.log(u))


class _Search:
    """The search over the texts of one slice. Round r walks the r-th path of every text."""

    def __init__(self, vocabulary: Vocabulary, texts: list[str | None], seeds: np.ndarray):
        units = [vocabulary.run.findall(f" {t}") if t else [] for t in texts]
        bounds = np.cumsum([0, *map(len, units)])
        units = list(chain.from_iterable(units))
        words = {w: i for i, w in enumerate(dict.fromkeys(units))}
        self.vocabulary, self.lattices = vocabulary, Lattices(vocabulary, list(words))
        word = np.fromiter(map(words.__getitem__, units), np.int64, len(units))
        # A unit is a lattice; those of a word follow each other.
        begin, counts = self.lattices.parts[word], np.diff(self.lattices.parts)[word]
        before = np.concatenate([[0], np.cumsum(counts)])
        self.first = before[bounds]
        self.starts = self.lattices.starts[np.repeat(begin - before[:-1], counts) + np.arange(before[-1])]
        self.seeds = seeds
        share = np.minimum(self.lattices.share, 1)
        self.log = np.log(share)
        with np.errstate(divide="ignore"):
            self.log_rest = np.log1p(-share)

    def walk(self, round: int, text: np.ndarray, unit: np.ndarray, node: np.ndarray, before: np.ndarray, best: np.ndarray):
        """Walk from `node` to the end of each unit. Per text: its edges, units, log probabilities before each edge, and the best open branch at each.

        `before` and `best` are, per text, the log probability so far and the path's own score.
        """
        lane, edges, lanes, noise, step = np.arange(len(node)), [], [], [], 0
        while len(lane):
            seed = self.seeds[text[lane]]
            place = unit[lane] - self.first[text[lane]]
            e = self.lattices.draw(node, _uniform(seed, round, place, step))
            edges.append(e)
            lanes.append(lane)
            noise.append(_uniform(seed, round, place, step, 1))
            node, step = self.lattices.next[e], step + 1
            lane, node = lane[node >= 0], node[node >= 0]
        if not edges:
            return [(np.empty(0, np.int64),) * 2 + (np.empty(0),) * 2] * len(self.seeds)
        order = np.argsort(lanes := np.concatenate(lanes), kind="stable")
        e, lanes, noise = np.concatenate(edges)[order], lanes[order], np.concatenate(noise)[order]
        of = text[lanes]
        cut = np.searchsorted(of, np.arange(len(self.seeds) + 1))
        sums = np.concatenate([[0.0], np.cumsum(self.log[e])])
        upto = sums[:-1] - sums[cut[of]] + before[of]
        rest = -np.logaddexp(-best[of], -(upto + self.log_rest[e] + _gumbel(noise)))
        u = unit[lanes]
        return [(e[a:b], u[a:b], upto[a:b], rest[a:b]) for a, b in zip(cut[:-1], cut[1:], strict=True)]

    def run(self, samples: int) -> Iterator[tuple[int, int, np.ndarray, float, float]]:
        """(text, sample, piece ids, log probability, log inclusion probability)."""
        n = len(self.seeds)
        best = _gumbel(_uniform(self.seeds, 99))
        every = np.repeat(np.arange(n), np.diff(self.first))
        walked = self.walk(0, every, np.arange(len(every)), self.starts, np.zeros(n), best)
        # Per text and path: all its edges, how many of them it took over, and its own units, sums and open branches.
        paths = [[(e, 0, u, upto, rest)] for e, u, upto, rest in walked]
        taken: list[dict[tuple[int, int], list[int]]] = [{} for _ in range(n)]
        for round in range(1, samples):
            texts, units, nodes, heads = [], [], [], {}
            before = np.zeros(n)
            chances, noises = _uniform(self.seeds, round, 77, 0).tolist(), _gumbel(_uniform(self.seeds, round, 77, 1)).tolist()
            for t in range(n):
                if (top := self._best_open(paths[t])) is None:
                    continue
                k, at = top
                e, own, u, upto, rest = paths[t][k]
                best[t] = rest[at]
                edge = self._branch(taken[t].setdefault((k, at), [int(e[own + at])]), chances[t], noises[t], best[t], upto[at], rest, at)
                before[t] = upto[at] + self.log[edge]
                heads[t] = np.append(e[: own + at], edge)
                go_on = [x for x in self.lattices.next[edge : edge + 1] if x >= 0]
                from_unit = u[at] + 1 - len(go_on)
                units.append(np.arange(from_unit, self.first[t + 1]))
                nodes.append(np.concatenate([go_on, self.starts[u[at] + 1 : self.first[t + 1]]]).astype(np.int64))
                texts.append(np.full(len(nodes[-1]), t))
            if not heads:
                break
            walked = self.walk(round, np.concatenate(texts), np.concatenate(units), np.concatenate(nodes), before, best)
            for t, head in heads.items():
                e, u, upto, rest = walked[t]
                paths[t].append((np.concatenate([head, e]), len(head), u, upto, rest))
        for t, found in enumerate(paths):
            top = self._best_open(found)
            floor = found[top[0]][4][top[1]] if top else -np.inf
            for k, (e, *_) in enumerate(found):
                log_prob = float(self.log[e].sum())
                over = log_prob - floor
                yield t, k, self.vocabulary.spelt(self.lattices.piece[e]), log_prob, float(over if over < -30 else np.log(-np.expm1(-np.exp(min(over, 700.0)))))

    @staticmethod
    def _best_open(paths: list[tuple]) -> tuple[int, int] | None:
        tops = [(rest[at], k, at) for k, (*_, rest) in enumerate(paths) if len(rest) for at in [int(rest.argmax())]]
        top = max(tops, default=(-np.inf,))
        return top[1:] if top[0] > -np.inf else None

    def _branch(self, used: list[int], chance: float, noise: float, best: float, upto: float, rest: np.ndarray, at: int) -> int:
        """Draw an edge that was not taken yet at this node, and leave the others open."""
        node = int(np.searchsorted(self.lattices.first, used[0], "right"))
        free = [e for e in range(self.lattices.first[node - 1], self.lattices.first[node]) if e not in used]
        shares = self.lattices.share[free].tolist()
        upto_each = list(accumulate(shares))
        nth = min(bisect_right(upto_each, chance * upto_each[-1]), len(free) - 1)
        edge = free[nth]
        used.append(edge)
        left = sum(x for i, x in enumerate(shares) if i != nth)
        rest[at] = -np.logaddexp(-best, -(upto + log(left) + noise)) if left else -np.inf
        return edge


def sample_pieces(documents: DataFrame, model: bytes, id: str = "doc_id", text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """(id, sample, pieces, log_prob, log_inclusion, decoded_md5, lossless): up to `samples` different segmentations of every text.

    `log_prob` is the segmentation's log probability among all of its text, and
    `log_inclusion` that of being drawn at all, given the best one left out. A
    text has fewer rows only if it has fewer segmentations; a null or empty one
    has a single row without pieces. Equal ids and texts give equal samples, however
    the rows are partitioned. Other columns are ignored.

    All pieces are decoded again: `decoded_md5` is the digest of the text that they
    give, as Spark's md5 has it, and `lossless` whether it equals the input (null counts as empty).
    """
    named = documents.select(F.col(id).alias("id"), F.xxhash64(id).alias("seed"), F.col(text).alias("text"))
    kind = named.schema["id"].dataType
    scores = ("log_prob", "log_inclusion")

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        vocabulary = Vocabulary(model)
        for s in found:
            seeds = s.column("seed").to_numpy().astype(np.uint64)
            texts = s.column("text").to_pylist()
            rows, nth, pieces, *both = zip(*_Search(vocabulary, texts, seeds).run(samples), strict=True)
            digests, lossless = [], []
            for row, ids in zip(rows, pieces, strict=True):
                decoded = vocabulary.processor.decode(ids.tolist()) if len(ids) else ""
                digests.append(md5(decoded.encode(), usedforsecurity=False).hexdigest())
                lossless.append(decoded == (texts[row] or ""))
            offsets = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
            yield {
                "id": s.column("id").take(pa.array(rows)),
                "sample": np.array(nth, np.int32),
                "pieces": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(pieces).astype(np.int32))),
                "decoded_md5": digests,
                "lossless": lossless,
            } | {k: np.array(v, float) for k, v in zip(scores, both, strict=True)}

    out = map_slices(named, "text", run, f"id {kind.simpleString()}, sample int, pieces array<int>, log_prob double, log_inclusion double, decoded_md5 string, lossless boolean", SLICE_BYTES)
    return out.withColumnRenamed("id", id)


def decode_pieces(pieces: Column, model: bytes) -> Column:
    """The text that lists of piece ids stand for; null stays null."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        for b in batches:
            yield b.map(lambda ids: None if ids is None else sp.decode(ids.tolist()))

    return decoded(pieces)


def sampled_segmentations(spark: SparkSession, base: str) -> DataFrame:
    """Two different segmentations of every document, and whether they decode to it."""
    return sample_pieces(spark.read.parquet(f"{base}/documents.parquet"), read_model())
