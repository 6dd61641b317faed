"""Score the quality of documents from their own text and from the site they come from.

A linear classifier reads pairs of neighbouring bytes and how often words repeat.
Sites then add what their other documents look like: the mean evidence of a host,
shrunk towards all documents, and of a path on it, shrunk towards the host. How
far a sparse site is shrunk follows from how much sites differ beyond chance, an
empirical Bayes estimate made from grouped sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sidefx.llm.language import sample_texts
from sidefx.llm.texts import find_words, map_slices, text_buffer
from sidefx.session import cut_lineage

PAIRS = 1 << 12
#: At most about so many labelled texts of either quality are sent to the driver, and one excerpt of each.
SAMPLE_TEXTS = 1500
STEPS = 400
#: A text of so many bytes gives half the evidence of a long one.
SURE_BYTES = 32


@dataclass
class TextClassifier:
    """Weights of byte pairs by their hash, of the share of repeated words, and the bias."""

    pairs: np.ndarray
    repeats: float
    bias: float

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        weights = np.concatenate([[0.0], np.cumsum(self.pairs[_pair_codes(data)])])
        last = np.maximum(offsets[1:] - 1, offsets[:-1])
        means = (weights[last] - weights[offsets[:-1]]) / np.maximum(last - offsets[:-1], 1)
        sizes = np.diff(offsets)
        return (means + self.repeats * _repeated(data, offsets) + self.bias) * sizes / (sizes + SURE_BYTES)


def _pair_codes(data: np.ndarray) -> np.ndarray:
    """A bucket for each byte and the one after it."""
    return (data[:-1].astype(np.uint32) * np.uint32(257) + data[1:]) * np.uint32(2654435761) >> np.uint32(20)


def _repeated(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The share of each text's words that equal the word before."""
    w = find_words(data, offsets)
    again = np.flatnonzero((w.codes[1:] == w.codes[:-1]) & (w.rows[1:] == w.rows[:-1]))
    return np.bincount(w.rows[again], minlength=len(offsets) - 1) / np.maximum(w.counts, 1)


def train(texts: list[bytes], good: np.ndarray, steps: int = STEPS) -> TextClassifier:
    """Logistic regression by gradient descent, both classes weighted alike; without texts, all score alike."""
    if not texts:
        return TextClassifier(np.zeros(PAIRS), 0.0, 0.0)
    x = np.zeros((len(texts), PAIRS + 2), np.float32)
    for row, text in zip(x, texts, strict=True):
        data = np.frombuffer(text, np.uint8)
        row[:PAIRS] = np.bincount(_pair_codes(data), minlength=PAIRS) / max(len(data) - 1, 1)
        row[PAIRS] = _repeated(data, np.array([0, len(data)]))[0]
        row[PAIRS + 1] = 1
    scale = x.std(axis=0) + 1e-3  # rare pairs stay small
    scale[-2:] = scale[-2] / 5, 1  # few texts repeat words, so that this weight has to learn faster
    x /= scale
    share = np.where(good, 0.5 / max(good.sum(), 1), 0.5 / max((~good).sum(), 1)).astype(np.float32)
    w, pace = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for _ in range(steps):
        miss = (1 / (1 + np.exp(-(x @ w))) - good) * share
        pace = 0.9 * pace - 0.02 * (miss @ x + 1e-4 * w)
        w += pace
    w /= scale
    return TextClassifier(w[:PAIRS].astype(np.float64), float(w[PAIRS]), float(w[PAIRS + 1]))


def fit(labelled: DataFrame, id: str = "doc_id", text: str = "text", quality: str = "quality") -> TextClassifier:
    """Learn from labelled documents, whose `quality` is 1 if good and 0 if not."""
    rows = labelled.select(id, text, F.col(quality).cast("int").cast("string").alias("quality"))
    texts, labels = sample_texts(rows, id, text, "quality", SAMPLE_TEXTS)
    return train(texts, np.array(labels) == "1")


def sample_labels(labels: DataFrame, id: str = "doc_id", quality: str = "quality", most: int = SAMPLE_TEXTS) -> DataFrame:
    """About `most` labels of either quality, chosen by a hash of the id; few enough to broadcast."""
    counts = labels.agg(F.count_if(F.col(quality) == 1).alias("good"), F.count_if(F.col(quality) == 0).alias("bad")).first()
    chance = F.pmod(F.xxhash64(F.col(id), F.lit("label")), F.lit(1_000_000)) / 1_000_000
    return labels.where(((F.col(quality) == 1) & (chance < most / max(counts.good, 1))) | ((F.col(quality) == 0) & (chance < most / max(counts.bad, 1))))


def _spread(groups: DataFrame, parents: DataFrame) -> Column:
    """How many documents a parent's mean weighs when it is mixed with that of a group.

    The ratio of the variance within groups to that between groups of one parent;
    if groups differ no more than by chance, only the parent counts.
    """
    g = groups.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"), F.sum("s2").alias("s2"), F.sum(F.col("s") ** 2 / F.col("n")).alias("m2")).first()
    p = parents.agg(F.count(F.lit(1)).alias("k"), F.sum(F.col("s") ** 2 / F.col("n")).alias("m2"), F.sum(F.col("n2") / F.col("n")).alias("n2")).first()
    if not g.n or g.n <= g.k:
        return F.lit(1.0)
    within = max((g.s2 - g.m2) / (g.n - g.k), 1e-12)
    between = (g.m2 - p.m2 - (g.k - p.k) * within) / max(g.n - p.n2, 1e-9)
    return F.lit(min(within / max(between, 1e-12), 1e9))


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def judge_quality(documents: DataFrame, classifier: TextClassifier, host: Column, path: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, text_score, site_score, score): the text's own evidence, what its site adds, and both together, from 0 to 1.

    A document's site is judged by its other documents. A null host or path
    counts as one of its own. A null or empty text is no evidence about its
    site and scores 0. Other columns are ignored, and repeated rows count as often as they occur.
    """
    named = documents.select(F.col(id).alias("id"), F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(path.cast("string"), F.lit("")).alias("path"), F.col(text).alias("text"))
    kind = named.schema["id"].dataType.simpleString()

    def read(found: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for s in found:
            data, offsets = text_buffer(s.column("text"))
            own = {c: s.column(c) for c in ("id", "host", "path")}
            p = 1 / (1 + np.exp(-np.clip(classifier.logits(data, offsets), -30, 30)))
            yield own | {"p": pa.array(p, mask=offsets[1:] == offsets[:-1])}

    told = cut_lineage(map_slices(named, "text", read, f"id {kind}, host string, path string, p double"))
    sums = [F.count("p").alias("n"), F.sum("p").alias("s"), F.sum(F.col("p") ** 2).alias("s2")]
    paths = cut_lineage(told.where("p is not null").groupBy("host", "path").agg(*sums))
    above = [F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("s2").alias("s2")]
    hosts = paths.groupBy("host").agg(*above, F.sum(F.col("n") ** 2).alias("n2"))
    whole = hosts.agg(*above[:2], F.sum(F.col("n") ** 2).alias("n2"))
    host_prior, path_prior = _spread(hosts, whole), _spread(paths, hosts)
    n, s, _ = whole.first()
    mean = F.lit(s / n if n else 0.5)

    sites = paths.drop("s2").join(hosts.select("host", F.col("n").alias("host_n"), F.col("s").alias("host_s")), "host")
    own = F.coalesce("p", F.lit(0.0))
    one = F.col("p").isNotNull().cast("int")
    of_host = (F.coalesce("host_s", F.lit(0.0)) - own + host_prior * mean) / (F.coalesce("host_n", F.lit(0)) - one + host_prior)
    site = (F.coalesce("s", F.lit(0.0)) - own + path_prior * of_host) / (F.coalesce("n", F.lit(0)) - one + path_prior)
    # Both qualities weigh alike in training, so the text's score is evidence alone and the site's the prior.
    both = 1 / (1 + F.exp(-(_logit(F.col("p")) + _logit(site))))
    out = told.join(sites, ["host", "path"], "left")
    return out.select(F.col("id").alias(id), F.coalesce("p", F.lit(0.0)).alias("text_score"), site.alias("site_score"), F.when(F.col("p").isNotNull(), both).otherwise(0.0).alias("score"))


def quality_report(spark: SparkSession, base: str, least: float = 0.5) -> DataFrame:
    """Every document's quality and whether it is kept; its source is the host, and its language the path there."""
    documents = spark.read.parquet(f"{base}/documents.parquet")
    labels = spark.read.parquet(f"{base}/labels.parquet").where("quality is not null").select("doc_id", "quality")
    classifier = fit(documents.select("doc_id", "text").join(F.broadcast(sample_labels(labels)), "doc_id"))
    return judge_quality(documents, classifier, F.col("source"), F.col("lang")).withColumn("keep", F.col("score") >= least)
