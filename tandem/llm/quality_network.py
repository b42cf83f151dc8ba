"""A byte-level convolutional network that scores the quality of documents.

A text is cut into overlapping chunks that cover all of it.  Learned filters slide over the bytes of each
chunk; the strongest response of each filter, over the whole text and on average over its chunks, is
combined into one probability.  The network is plain numpy: it is fitted once to a bounded sample of
labelled texts, and Spark scores the documents in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.session import materialize

#: Bytes in a chunk (shorter texts are padded to one), width and number of the filters.
CHUNK = 320
WIDTH = 5
FILTERS = 8
#: Chunks that are looked at together.
TOGETHER = 256
#: Labelled texts that the network is fitted to, at most, and passes over them.
TRAIN_ROWS = 600
EPOCHS = 25
#: Longer texts are scored like all others, but not learned from, so that the sample fits on the Spark driver.
TRAIN_BYTES = 100_000


def chunks(text: bytes) -> np.ndarray:
    """The text's chunks as rows of bytes; neighbours share ``WIDTH - 1`` bytes, the last ends the text."""
    data = np.frombuffer(text.ljust(CHUNK, b"\0"), np.uint8)
    starts = np.append(np.arange(0, len(data) - CHUNK, CHUNK - WIDTH + 1), len(data) - CHUNK)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[starts]


@dataclass
class Network:
    """``filters[k, byte, f]`` is what a byte at place k adds to filter f; ``weights`` join the pooled responses."""

    filters: np.ndarray
    weights: np.ndarray
    bias: float
    training: bool = False

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter in each chunk, and while training where it starts."""
        places = CHUNK - WIDTH + 1
        found, at = [], []
        for i in range(0, len(rows), TOGETHER):
            part = rows[i : i + TOGETHER]
            out = self.filters[0][part[:, :places]]
            for k in range(1, WIDTH):
                out += self.filters[k][part[:, k : k + places]]
            found.append(out.max(axis=1))
            at.append(out.argmax(axis=1) if self.training else None)
        return np.concatenate(found), np.concatenate(at) if self.training else None

    def probability(self, text: bytes | None) -> float:
        top, _ = self.responses(chunks(text or b""))
        pooled = np.concatenate([top.max(axis=0), top.mean(axis=0)])
        return float(1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -30, 30))))


def fit(texts: list[bytes], good: list[int], seed: int = 0) -> Network:
    """Learn to tell ``good`` (1) texts from others (0) by gradient descent; both classes weigh the same.

    Without texts of both classes the network gives every text the same probability.
    """
    rng = np.random.default_rng(seed)
    y = np.array(good, np.float32)
    net = Network(rng.normal(0, 0.05, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(2 * FILTERS), 0.0, training=True)
    if len(set(good)) < 2:
        return Network(net.filters, net.weights, 3.0 if not good or good[0] else -3.0)
    rows = [chunks(t) for t in texts]
    for f in range(FILTERS):  # start from runs of bytes that stand in the texts of either class
        row = rows[rng.choice(np.nonzero(y == f % 2)[0])]
        start = rng.integers(CHUNK - WIDTH)
        for k, byte in enumerate(row[rng.integers(len(row)), start : start + WIDTH]):
            net.filters[k, byte, f] += 0.5
    share = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    parameters = [net.filters, net.weights, np.zeros(1)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(y)), max(1, len(y) // 32)):
            slopes = [np.zeros_like(p) for p in parameters]
            sizes = [len(rows[i]) for i in batch]
            joined = np.concatenate([rows[i] for i in batch])
            tops, ats = net.responses(joined)
            first = 0
            for i, size in zip(batch, sizes):
                top, at, own = tops[first : first + size], ats[first : first + size], joined[first : first + size]
                first += size
                pooled = np.concatenate([top.max(axis=0), top.mean(axis=0)])
                p = 1 / (1 + np.exp(-np.clip(pooled @ parameters[1] + parameters[2][0], -30, 30)))
                error = (p - y[i]) * share[i] / len(batch)
                slopes[1] += error * pooled
                slopes[2] += error
                best = top.argmax(axis=0)
                for f in range(FILTERS):
                    back = np.full(size, error * parameters[1][FILTERS + f] / size, np.float32)
                    back[best[f]] += error * parameters[1][f]
                    for k in range(WIDTH):
                        np.add.at(slopes[0][k, :, f], own[np.arange(size), at[:, f] + k], back)
            step += 1
            for p, slope, (m, v) in zip(parameters, slopes, moments):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                p -= (0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)).astype(p.dtype)
    return Network(net.filters, parameters[1].astype(np.float32), float(parameters[2][0]))


def training_texts(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> DataFrame:
    """``doc_id, quality, text`` of at most ``rows`` labelled documents, half of them of either class.

    Documents are chosen by a hash of their ids among texts of up to ``TRAIN_BYTES`` bytes, null ones included.  Only
    ids and labels are joined and sorted; texts are read in a second scan, for the chosen ids alone.  Labels other than 0 and 1,
    or without a document, are ignored.  Where rows share an id, the smallest text stands for all.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    short = docs.where(size <= TRAIN_BYTES).select("doc_id").distinct()
    known = short.join(labels.where("quality in (0, 1)").select("doc_id", "quality").distinct(), "doc_id")
    order = F.xxhash64("doc_id"), F.col("doc_id")
    halves = [known.where(F.col("quality") == value).orderBy(*order).limit(rows // 2) for value in (0, 1)]
    chosen = materialize(halves[0].unionByName(halves[1]), "training-ids")
    texts = docs.where(size <= TRAIN_BYTES).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> Network:
    """Fit to the ``training_texts`` of ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, quality``)."""
    found = training_texts(docs, labels, rows).orderBy(F.xxhash64("doc_id"), "doc_id", "quality").collect()
    return fit([(r["text"] or "").encode() for r in found], [int(r["quality"]) for r in found])


def score(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: the probability that the text is good.

    Whole texts are scored; a null text counts as empty.  Repeated rows get the same score.
    """

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series([network.probability(t) for t in texts], dtype=float)

    return docs.select("doc_id", probability(F.col("text").cast("binary")).alias("score"))
