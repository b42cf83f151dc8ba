"""Language identification with bit-sliced Bloom filters of character n-grams.

One filter serves all languages: each slot holds a bit per language, so a look-up of an n-gram answers
with the set of languages that use it.  A text's language is the one with the most of its n-grams, after
each count is corrected for the matches that the filter's fill gives by chance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tandem.llm.words import bounded, unused_name
from tandem.session import materialize

UNKNOWN = "und"
#: Characters in an n-gram, slots of the filter, and look-ups for one n-gram.
N = 4
SLOTS = 1 << 17
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: A language's filter takes n-grams that are at least this share of its text.
LEAST_SHARE = 1 / 20_000
#: Texts that are learned from, at most, for each language.
TRAIN_ROWS = 500
#: Longer texts are not learned from, so that the sample fits on the Spark driver.
TRAIN_BYTES = 20_000
#: Characters read at once.
CHUNK = 1 << 18


def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str, letters: np.ndarray) -> list[np.ndarray]:
    """Hashes of the n-grams of each stretch of ``text``, with all but letters as one separator."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    out = []
    for i in range(0, len(codes), CHUNK):
        part = codes[max(i - N + 1, 0) : i + CHUNK]
        known = letters[part]
        keep = known.copy()
        keep[1:] |= known[:-1]  # of a run of other characters only the first
        part = np.where(known, part, 0)[keep].astype(np.uint64)
        if len(part) >= N:
            key = part[: len(part) - N + 1].copy()
            for k in range(1, N):
                key = key * np.uint64(0x100000001B3) + part[k : len(part) - N + 1 + k]
            out.append(key)
    return out


@dataclass
class Filters:
    """``masks`` has a row of language bits for each slot."""

    languages: list[str]
    masks: np.ndarray

    def slots(self, keys: np.ndarray) -> list[np.ndarray]:
        shift = np.uint64(64 - SLOTS.bit_length() + 1)
        return [(keys * np.uint64(m)) >> shift for m in MULTIPLIERS]

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """How many of the n-grams each language has."""
        first, *rest = self.slots(keys)
        found = self.masks[first]
        for slots in rest:
            found &= self.masks[slots]
        return np.unpackbits(found, axis=1, count=len(self.languages)).sum(axis=0, dtype=np.int64)

    def by_chance(self) -> np.ndarray:
        """Each language's share of absent n-grams that the filter reports all the same."""
        fill = np.unpackbits(self.masks, axis=1, count=len(self.languages)).mean(axis=0)
        return fill ** len(MULTIPLIERS)


def learn(texts: dict[str, list[str]]) -> Filters:
    """Filters of the frequent n-grams in the texts of each language."""
    languages, letters = sorted(texts), _letters()
    filters = Filters(languages, np.zeros((SLOTS, max(1, -(-len(languages) // 8))), np.uint8))
    for i, language in enumerate(languages):
        parts = [part for text in texts[language] for part in ngrams(text, letters)]
        if parts:
            keys, n = np.unique(np.concatenate(parts), return_counts=True)
            for slots in filters.slots(keys[n >= max(2, LEAST_SHARE * n.sum())]):
                filters.masks[slots, i // 8] |= np.uint8(128 >> i % 8)
    return filters


def _decide(text: str | None, filters: Filters, letters: np.ndarray, by_chance: np.ndarray) -> tuple[str, float]:
    if not text or not filters.languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    total, n = np.zeros(len(filters.languages)), 0
    for keys in ngrams(text, letters):
        total += filters.counts(keys)
        n += len(keys)
    true = np.clip((total - n * by_chance) / (1 - np.minimum(by_chance, 0.99)), 0, None)
    best = int(true.argmax())
    return filters.languages[best], float(true[best] / true.sum()) if true.sum() else 0.0


def training_texts(docs: DataFrame, rows: int = TRAIN_ROWS) -> dict[str, list[str]]:
    """Up to ``rows`` texts of each language in ``docs`` (``doc_id, text, lang``), chosen by a hash of their ids.

    Texts of more than ``TRAIN_BYTES`` bytes, null texts and rows without id or language are not learned from.  Only ids are
    ranked; texts are read in a second scan, for the chosen ids alone.  Where rows share an id, the smallest text stands for all.
    """
    able = docs.where((F.octet_length("text") <= TRAIN_BYTES) & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = able.select("doc_id", "lang").withColumn("at", F.row_number().over(order)).where(F.col("at") <= rows)
    ids = materialize(ids.select("doc_id", "lang").distinct(), "training-ids")
    chosen = able.select("doc_id", "lang", "text").join(bounded(ids), ["doc_id", "lang"])
    found: dict[str, list[str]] = {}
    for row in chosen.groupBy("lang", "doc_id").agg(F.min("text").alias("text")).orderBy("lang", "doc_id").collect():
        found.setdefault(row["lang"], []).append(row["text"])
    return found


def identify(docs: DataFrame, filters: Filters, name: str = "language") -> DataFrame:
    """``docs``, all rows and columns, with a struct ``name`` of ``lang`` and ``score``.

    ``score`` is the language's share, from 0 to 1, of the evidence for any language.  Null texts and texts
    without letters are ``und`` with score 0.  A text whose n-grams no language has gets the first
    language with score 0.  On ties the first language in alphabetical order wins.
    """
    by_chance = filters.by_chance() if filters.languages else np.zeros(0)

    @F.pandas_udf("lang string, score double")
    def decide(texts: pd.Series) -> pd.DataFrame:
        letters = _letters()
        return pd.DataFrame([_decide(t, filters, letters, by_chance) for t in texts], columns=["lang", "score"])

    return docs.withColumn(unused_name(docs, name), decide("text"))
