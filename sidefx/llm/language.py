"""Tell the language of whole texts with a small convolutional network over bytes.

Filters of several widths slide over windows of bytes, each keeps its strongest
response in a window, and a softmax turns the responses into languages. The
network is trained with NumPy on the driver, from windows of a bounded sample of
labelled texts, and applied to all windows of every text where the text lies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sidefx.llm.texts import add_columns, packed, unpacked

WINDOW = 256
WIDTHS = (2, 3, 5)
FILTERS = 16
DEPTH = 8  # numbers that stand for one byte
#: At most about so many labelled texts of each language are sent to the driver, and one excerpt of each.
SAMPLE_TEXTS = 1500
EXCERPT_CHARS = 600
STEPS, BATCH, RATE = 700, 64, 0.01
UNDETERMINED = "und"
_WINDOWS_AT_ONCE = 256


@dataclass
class ByteNetwork:
    """The trained weights; `languages` names the outputs."""

    languages: list[str]
    bytes: np.ndarray  # 257 x DEPTH; byte 256 fills up short windows
    filters: list[np.ndarray]  # per width: width * DEPTH x FILTERS
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.bytes, *self.filters, self.bias, self.out, self.out_bias]

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each window, and where it begins."""
        n, length = windows.shape
        x = self.bytes[windows]
        best, at = [], []
        for width, weights in zip(WIDTHS, self.filters, strict=True):
            places = length - width + 1
            found = x[:, :places].reshape(-1, DEPTH) @ weights[:DEPTH]
            for i in range(1, width):
                found += x[:, i : i + places].reshape(-1, DEPTH) @ weights[i * DEPTH : (i + 1) * DEPTH]
            found = found.reshape(n, places, FILTERS)
            at.append(found.argmax(axis=1))
            best.append(np.take_along_axis(found, at[-1][:, None], 1)[:, 0])
        return np.concatenate(best, axis=1), np.concatenate(at, axis=1)

    def strongest(self, windows: np.ndarray) -> np.ndarray:
        """As `responses`, without the places."""
        n, length = windows.shape
        x = self.bytes[windows]
        best = []
        for width, weights in zip(WIDTHS, self.filters, strict=True):
            places = length - width + 1
            found = x[:, :places].reshape(-1, DEPTH) @ weights[:DEPTH]
            for i in range(1, width):
                found += x[:, i : i + places].reshape(-1, DEPTH) @ weights[i * DEPTH : (i + 1) * DEPTH]
            best.append(found.reshape(n, places, FILTERS).max(axis=1))
        return np.concatenate(best, axis=1)

    def probabilities(self, strongest: np.ndarray) -> np.ndarray:
        z = np.maximum(strongest + self.bias, 0) @ self.out + self.out_bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def train(texts: list[bytes], labels: list[str], steps: int = STEPS, seed: int = 7) -> ByteNetwork:
    """Fit the network to random windows of the texts, every language as often as any other.

    Without texts it knows no languages.
    """
    draw = np.random.default_rng(seed)
    languages = sorted(set(labels))
    by_language = [[t for t, x in zip(texts, labels, strict=True) if x == lang and t] for lang in languages]
    net = ByteNetwork(
        languages,
        draw.normal(0, 0.5, (257, DEPTH)).astype(np.float32),
        [draw.normal(0, (2 / (w * DEPTH)) ** 0.5, (w * DEPTH, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(FILTERS * len(WIDTHS), np.float32),
        draw.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    parts = net.parts()
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1 if languages else 1):
        truth = draw.integers(0, len(languages), BATCH)
        windows = np.full((BATCH, WINDOW), 256)
        for row, k in enumerate(truth):
            text = by_language[k][draw.integers(len(by_language[k]))] if by_language[k] else b""
            # Short windows too, so that short texts are no surprise.
            length = min(len(text), WINDOW if draw.random() < 0.5 else int(draw.integers(6, WINDOW)))
            start = int(draw.integers(0, len(text) - length + 1))
            windows[row, :length] = np.frombuffer(text[start : start + length], np.uint8)
        gradients = _gradients(net, windows, truth)
        rate = RATE * (1 - 0.9 * step / steps)
        for p, m, v, g in zip(parts, mean, square, gradients, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def _gradients(net: ByteNetwork, windows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
    """Of the mean cross entropy, in the order of `ByteNetwork.parts`. Only the winning places of each filter count."""
    best, at = net.responses(windows)
    hidden = np.maximum(best + net.bias, 0)
    error = net.probabilities(best)
    error[np.arange(len(truth)), truth] -= 1
    error /= len(truth)
    back = (error @ net.out.T) * (hidden > 0)
    of_bytes, of_filters = np.zeros_like(net.bytes), []
    for k, (width, weights) in enumerate(zip(WIDTHS, net.filters, strict=True)):
        own = slice(k * FILTERS, (k + 1) * FILTERS)
        seen = np.take_along_axis(windows[:, :, None], at[:, None, own] + np.arange(width)[None, :, None], 1)
        values = net.bytes[seen]  # window, offset, filter, depth
        of_filters.append(np.einsum("nf,nwfd->wdf", back[:, own], values).reshape(weights.shape))
        np.add.at(of_bytes, seen, np.einsum("nf,wdf->nwfd", back[:, own], weights.reshape(width, DEPTH, FILTERS)))
    return [of_bytes, *of_filters, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]


def _judge(net: ByteNetwork, data: np.ndarray, offsets: np.ndarray) -> dict:
    """Each text's language: the mean over its windows, weighted by their bytes."""
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    rows = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    # The last window of a longer text reaches back, so that it is full as well.
    start = offsets[rows] + np.minimum(nth * WINDOW, np.maximum(lengths[rows] - WINDOW, 0))
    held = np.minimum(lengths[rows], WINDOW)
    fresh = np.minimum(lengths[rows] - nth * WINDOW, WINDOW)
    total = np.zeros((len(lengths), len(net.languages)))
    for i in range(0, len(rows), _WINDOWS_AT_ONCE):
        s = slice(i, i + _WINDOWS_AT_ONCE)
        places = start[s, None] + np.arange(WINDOW)
        windows = np.where(np.arange(WINDOW) < held[s, None], data[np.minimum(places, len(data) - 1)], 256)
        np.add.at(total, rows[s], net.probabilities(net.strongest(windows)) * fresh[s, None])
    total /= np.maximum(lengths, 1)[:, None]
    names = np.array(net.languages, object)
    return {"lang_pred": pa.array(names[total.argmax(axis=1)], pa.string()), "score": np.clip(total.max(axis=1), 0, 1)}


def sample_texts(labelled: DataFrame, id: str, text: str, lang: str, most: int = SAMPLE_TEXTS) -> tuple[list[bytes], list[str]]:
    """An excerpt of about `most` texts of each language, chosen and cut by a hash of the id; none if no text is labelled."""
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in usable.groupBy(lang).count().collect()}
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, most / n))])[F.col(lang)]
    chance = F.pmod(F.xxhash64(F.col(id), F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    start = F.pmod(F.xxhash64(F.col(id), F.lit("start")), F.greatest(F.length(text) - EXCERPT_CHARS, F.lit(1))).cast("int") + 1
    rows = usable.where(chance < share).select(F.col(id).cast("string").alias("id"), F.substring(text, start, F.lit(EXCERPT_CHARS)).alias("text"), F.col(lang).alias("lang"))
    found = sorted(rows.collect())
    return [r.text.encode() for r in found], [r.lang for r in found]


def tell_languages(documents: DataFrame, net: ByteNetwork, text: str = "text") -> DataFrame:
    """`documents` with `lang_pred` and its `score` from 0 to 1, replacing columns of these names.

    A text that is null or has no letter is `und` with score 0, and so is every
    text if the network knows no languages.
    """
    if not net.languages:
        kept = [f"`{c}`" for c in documents.columns if c not in ("lang_pred", "score")]
        return documents.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    judged = add_columns(documents, text, lambda data, offsets: _judge(net, data, offsets), "lang_pred string, score double")
    known = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return judged.withColumns({"lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED), "score": F.when(known, F.col("score")).otherwise(0.0)})


def held_out(id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of the id, from which nothing is learned."""
    return F.crc32(F.col(id).cast("string")) % 4 == 2


def fit(documents: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang") -> ByteNetwork:
    """The network for the languages that label the documents outside the held-out quarter."""
    return train(*sample_texts(documents.where(~held_out(id)), id, text, lang))


def keep_known_languages(documents: DataFrame, least_score: float = 0.3) -> DataFrame:
    """The documents whose language can be told; text without letters or with no clear language goes.

    If no document is labelled, languages can't be learned, and all texts with letters stay.
    """
    net = fit(documents)
    if not net.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    judged = tell_languages(packed(documents, "text"), net)
    return judged.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score)).select(*unpacked(documents.columns, "text"))


def language_report(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, and whether the network could have learned from it."""
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang")
    judged = tell_languages(documents.select("doc_id", "text"), fit(documents))
    return judged.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
