"""Quality rules for documents: countable faults, and a calibrated model of labelled quality.

The model is a logistic regression over hashed n-grams of words and characters.  Its weights come from
labelled documents and its probabilities are calibrated on labelled documents that it was not fitted
to.  Documents are scored in Arrow batches, whole texts one at a time, and judged by fixed thresholds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from zlib import compress, crc32, decompress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.llm.words import unused_name

#: Buckets of hashed features: half for characters, half for words.
BUCKETS = 1 << 13
#: Labelled documents that the model is fitted to, at most.
TRAIN_ROWS = 3000
#: Bytes whose n-grams are hashed at once.
CHUNK = 1 << 20

#: Fixed thresholds: fewest words, highest share of words in repeated runs, least model probability.
MIN_WORDS = 50
MAX_REPEATED = 0.5
MIN_PROBABILITY = 0.3

SYMBOLS = list(b"#*$%&|<>")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a run of three that the text has twice or more."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    seen, total, until = Counter(runs), 0, 0
    for start, run in enumerate(runs):
        if seen[run] > 1:
            total += start + 3 - max(start, until)
            until = start + 3
    return total


def text_counts(text: bytes, words: list[bytes]) -> tuple[int, ...]:
    """The values of ``COUNTS`` for a UTF-8 text and its words."""
    of = np.zeros(256, np.int64)
    for i in range(0, len(text), CHUNK):
        of += np.bincount(np.frombuffer(text, np.uint8, min(CHUNK, len(text) - i), i), minlength=256)
    code_points = len(text) - of[0x80:0xC0].sum()
    lines = [line for line in text.split(b"\n") if line.strip()]
    blank = of[9:14].sum() + of[32]
    return len(words), int(code_points - blank), int(of[SYMBOLS].sum()), len(lines) - len(set(lines)), repeated_words(words)


def features(text: bytes, words: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of the text's character 4-grams (in chunks) and of its single words and word pairs."""
    half = BUCKETS // 2
    chars = []
    for i in range(0, max(len(text) - 3, 0), CHUNK):
        part = np.frombuffer(text, np.uint8, min(CHUNK + 3, len(text) - i), i).astype(np.uint32)
        grams = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24
        chars.append((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - half.bit_length() + 1))
    single = np.fromiter(map(crc32, words), np.uint32, len(words))
    pairs = single[:-1] * np.uint32(31) + single[1:]
    return chars, (np.concatenate([single, pairs]) * np.uint32(0x85EBCA6B) >> np.uint32(32 - half.bit_length() + 1)) + half


def vector(text: bytes) -> np.ndarray:
    """Feature shares of a text: each half sums to 1, or to 0 where the text has none of its kind."""
    chars, words = features(text, text.split())
    out = np.zeros(BUCKETS)
    for part in [*chars, words]:
        out += np.bincount(part, minlength=BUCKETS)
    for half in (out[: BUCKETS // 2], out[BUCKETS // 2 :]):
        half /= max(half.sum(), 1)
    return out.astype(np.float32)


@dataclass
class Model:
    """Weights per bucket and the line that turns a raw score into calibrated log-odds."""

    weights: np.ndarray
    slope: float = 0.0
    offset: float = 0.0

    def probability(self, text: bytes, words: list[bytes]) -> float:
        chars, of_words = features(text, words)
        n = sum(map(len, chars))
        score = sum(self.weights[part].sum() for part in chars) / max(n, 1)
        score += self.weights[of_words].mean() if len(of_words) else 0.0
        return float(1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -30, 30))))


def _logistic(x: np.ndarray, y: np.ndarray, steps: int, rate: float, decay: float) -> tuple[np.ndarray, float]:
    """Weights and intercept by gradient descent with momentum."""
    w, b, v, u = np.zeros(x.shape[1], np.float32), 0.0, np.zeros(x.shape[1], np.float32), 0.0
    for _ in range(steps):
        error = (1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30))) - y).astype(np.float32)
        v = 0.9 * v - rate * (x.T @ error / len(y) + decay * w)
        u = 0.9 * u - rate * error.mean()
        w, b = w + v, b + u
    return w, b


def fit(vectors: Iterable[np.ndarray], good: list[int]) -> Model:
    """A model of ``good`` (1 or 0), calibrated on every fourth vector; without both labels, a constant."""
    y = np.array(good, np.float32)
    if len(set(good)) < 2:
        return Model(np.zeros(BUCKETS, np.float32), 0.0, 5.0 if not len(y) or y[0] else -5.0)
    x = np.fromiter(vectors, np.dtype((np.float32, BUCKETS)), len(good))
    scale = np.sqrt(np.einsum("ij,ij->j", x, x) / len(x)) + np.float32(1e-4)
    x /= scale
    aside = np.arange(len(y)) % 4 == 3
    if len(set(y[aside])) < 2 or len(set(y[~aside])) < 2:
        aside[:] = False
    w, _ = _logistic(x[~aside], y[~aside], steps=150, rate=0.02, decay=1e-3)
    check = aside if aside.any() else ~aside
    raw = x[check] @ w
    spread = float(raw.std()) or 1.0
    slope, offset = _logistic((raw[:, None] - raw.mean()) / spread, y[check], steps=500, rate=0.1, decay=1e-3)
    return Model((w / scale).astype(np.float32), float(slope[0]) / spread, float(offset - slope[0] * raw.mean() / spread))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> Model:
    """Fit to at most ``rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id, quality``; rows with a null in either are ignored.  Tasks turn the texts into
    vectors, so that the Spark driver holds no text, however long.
    """

    @F.pandas_udf("binary")
    def vectors(texts: pd.Series) -> pd.Series:
        return pd.Series([compress(vector(t or b"").tobytes(), 1) for t in texts], dtype=object)

    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "quality").limit(rows)
    known = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    found = known.orderBy(F.xxhash64("doc_id"), "quality").limit(rows).select(vectors("text").alias("vector"), "quality").collect()
    return fit((np.frombuffer(decompress(r["vector"]), np.float32) for r in found), [int(r["quality"]) for r in found])


def judge(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS, name: str = "verdict") -> DataFrame:
    """``docs``, all rows and columns, with a struct column ``name`` of counts, probability and verdict.

    The struct holds ``COUNTS``, ``probability`` (that the document is good), ``failed`` (too few words,
    or too many in repeated runs) and ``kept`` (not failed and probable enough).  A null text counts as
    empty and fails.  Without labels of both kinds only the counts decide.
    """
    model = train(docs, labels, train_rows)

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", probability double")
    def measure(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            text = text or b""
            words = text.split()
            rows.append((*text_counts(text, words), model.probability(text, words)))
        return pd.DataFrame(rows, columns=[*COUNTS, "probability"])

    judged = docs.withColumn(name, measure(F.col("text").cast("binary")))
    found = F.col(name)
    failed = (found["n_words"] < MIN_WORDS) | (found["n_repeat_words"] > MAX_REPEATED * found["n_words"])
    kept = ~failed & (found["probability"] >= MIN_PROBABILITY)
    return judged.withColumn(name, found.withField("failed", failed).withField("kept", kept))


def remove_low_quality(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns."""
    name = unused_name(docs, "verdict")
    return judge(docs, labels, train_rows, name).where(F.col(name)["kept"]).drop(name)
