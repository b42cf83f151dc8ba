"""Resampling documents towards a target distribution by hashed n-gram importance.

Runs of one and two words are counted in buckets, over the documents and over a target such as a
benchmark.  A bucket's gain is the log ratio of its share in the target to its share in the documents; a
document weighs as much as its n-grams gain on average.  Gumbel noise from a hash of the id turns the
highest weights into a sample without replacement that reruns repeat.

N-grams are interned in a table with open addressing, all in numpy: the xxhash64 of an n-gram is its
key, and bytes are compared before two n-grams share a slot.  Each slot holds a bucket and a count, so the
checksum that names the bucket is worked out once for each different n-gram, and occurrences look up what
they need by their slot.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.operators.ranking import with_rank
from tandem.session import materialize

#: Gains are whole thousandths.
UNIT = 1000
#: Text bytes that are interned together, about; a longer text is interned in several steps.
PIECE = 1 << 19

_SPACE = 0x20
#: Each byte as it counts in words: A-Z in lower case, and a space for ASCII characters other than letters and digits.
_FOLDED = np.array([b if b >= 0x80 or chr(b).isalnum() else _SPACE for b in range(256)], np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 0x20


@dataclass
class Interned:
    """``slots`` says in which slot each n-gram lies; ``buckets`` and ``counts`` belong to slots."""

    slots: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


def same_bytes(text: bytes, lanes: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether ``size`` bytes of ``text`` from ``a`` on equal those from ``b`` on; ``lanes[i]`` is the 8 bytes at i."""
    equal = np.ones(len(a), bool)
    rows = np.arange(len(a))
    for k in range(0, 64, 8):
        rows = rows[size[rows] > k]
        if not len(rows):
            return equal
        beyond = np.maximum(8 - (size[rows] - k), 0).astype(np.uint64) * np.uint64(8)
        equal[rows] &= (lanes[a[rows] + k] ^ lanes[b[rows] + k]) << beyond == 0
    for i in rows[size[rows] > 64]:
        equal[i] &= text[a[i] : a[i] + size[i]] == text[b[i] : b[i] + size[i]]
    return equal


def intern(text: bytes, starts: np.ndarray, ends: np.ndarray, buckets: int) -> Interned:
    """Put the n-grams ``text[start:end]`` into a table."""

    def each(function: Callable[[bytes], int], rows: np.ndarray | slice) -> np.ndarray:
        pieces = map(text.__getitem__, map(slice, starts[rows].tolist(), ends[rows].tolist()))
        return np.fromiter(map(function, pieces), np.uint64)

    keys = each(xxhash.xxh64_intdigest, slice(None))
    lanes = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,)).copy()
    last = (1 << max(2 * len(keys), 1).bit_length()) - 1
    slots = (keys & np.uint64(last)).astype(np.int64)
    holder = np.full(last + 1, -1)
    rows, size = np.arange(len(keys)), ends - starts
    while len(rows):  # equal n-grams try the same slots in the same rounds
        at = slots[rows]
        free = holder[at] < 0
        holder[at[free]] = rows[free]
        held = holder[at]
        match = (keys[held] == keys[rows]) & (size[held] == size[rows])
        some = np.nonzero(match & (held != rows))[0]
        match[some] = same_bytes(text, lanes, starts[held[some]], starts[rows[some]], size[rows[some]])
        rows = rows[~match]
        slots[rows] = (slots[rows] + 1) & last
    used = np.nonzero(holder >= 0)[0]
    number = np.zeros(last + 1, np.int64)
    number[used] = np.arange(len(used))
    names = each(zlib.crc32, holder[used]) % np.uint64(buckets)
    slots = number[slots]
    return Interned(slots, names.astype(np.int64), np.bincount(slots, minlength=len(used)))


def interned(texts: list[bytes | None], most: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, Interned]]:
    """All runs of 1 to ``most`` words of ``texts``, in pieces: word counts by text, each n-gram's text, and the table."""
    sizes = np.array([len(t or b"") + 1 for t in texts], np.int64)
    groups = np.cumsum(sizes) // PIECE
    for group in np.unique(groups):
        rows = np.nonzero(groups == group)[0]
        folded = _FOLDED[np.frombuffer(b" ".join([*(texts[i] or b"" for i in rows), b""]), np.uint8)]
        inside = np.append(folded != _SPACE, False)
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        owner = rows[np.searchsorted(np.cumsum(sizes[rows]), edges[::2], side="right")]
        # Words stand one space apart, so that a run of words is a run of bytes.
        kept = folded[inside[:-1] | np.append(False, inside[:-2])].tobytes()
        ends = np.cumsum(edges[1::2] - edges[::2] + 1) - 1
        starts = np.append(0, ends + 1)[: len(ends)]
        words = np.bincount(owner, minlength=len(texts))
        step = max(1, int(PIECE * len(ends) / max(len(kept), 1)))
        for i in range(0, len(ends), step):
            own, a, b, who = slice(i, i + step), [], [], []
            for n in range(most):  # runs that start in this step; the last ones may end behind it
                first, end = starts[own], ends[i + n : i + step + n]
                whole = owner[own][: len(end)] == owner[i + n : i + step + n]
                a.append(first[: len(end)][whole])
                b.append(end[whole])
                who.append(owner[own][: len(end)][whole])
            a, b = np.concatenate(a), np.concatenate(b)
            yield words, np.concatenate(who), intern(kept[starts[i] : b.max()], a - starts[i], b - starts[i], buckets)
            words = np.zeros_like(words)


def bucket_counts(texts: DataFrame, most: int = 2, buckets: int = 10_000) -> DataFrame:
    """``bucket, count``: how many runs of 1 to ``most`` words of all ``texts`` (``text``) fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, table in interned(batch["text"].tolist(), most, buckets):
                np.add.at(total, table.buckets, table.counts)
        used = np.nonzero(total)[0]
        yield pd.DataFrame({"bucket": used, "count": total[used]})

    rows = texts.select(F.col("text").cast("binary").alias("text")).where("text is not null")
    return rows.mapInPandas(count, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count"))


def gains(docs: DataFrame, target: DataFrame, most: int = 2, buckets: int = 10_000) -> np.ndarray:
    """What an n-gram of each bucket speaks for ``target`` and against ``docs``, in thousandths of a nat, rounded down.

    Every count is raised by one, so that no bucket is empty.
    """
    shares = []
    for texts in (target, docs):
        counts = np.ones(buckets)
        for row in bucket_counts(texts, most, buckets).collect():  # a row for each bucket at most
            counts[row["bucket"]] += row["count"]
        shares.append((counts, counts.sum()))
    (t, all_t), (s, all_s) = shares
    return np.floor(UNIT * np.log(t * all_s / (s * all_t))).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, most: int = 2) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` for every row of ``docs``: the mean gain of its n-grams, rounded down.

    A text without words, or null, has no n-grams and weight 0.
    """

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weights(texts: pd.Series) -> pd.DataFrame:
        words, features, total = np.zeros((3, len(texts)), np.int64)
        for more, owner, table in interned(texts.tolist(), most, len(gain)):
            words += more
            features += np.bincount(owner, minlength=len(texts))
            np.add.at(total, owner, gain[table.buckets][table.slots])
        return pd.DataFrame({"n_words": words, "n_features": features, "weight": total // np.maximum(features, 1)})

    return docs.select("doc_id", weights(F.col("text").cast("binary")).alias("w")).select("doc_id", "w.*")


def resample(docs: DataFrame, target: DataFrame, share: int = 25, least_words: int = 20, seed: int = 7, most: int = 2) -> DataFrame:
    """Draw ``share`` percent of the documents of at least ``least_words`` words, in proportion to their likeness to ``target``.

    Returns ``doc_id, n_words, n_features, weight, score, rank`` for every row of ``docs`` (``doc_id, text``).  ``score``
    is the weight plus noise that depends on ``seed`` and ``doc_id`` alone; the highest scores are drawn and ranked from 1,
    ties by the smaller doc_id, and ``rank`` is null for the others.  Repeated rows are drawn one by one.  Rows without an id
    share their noise and come last among equals.  ``target`` needs a column ``text`` only; without any, all buckets gain alike.
    """
    named = F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string"))
    chance = (F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-float(UNIT) * F.log(-F.log(chance))).cast("long")
    weighed = weigh(docs, gains(docs, target, most), most)
    weighed = materialize(weighed.withColumn("score", F.col("weight") + noise), "importance")
    able = weighed.where(F.col("n_words") >= least_words)
    drawn = share * able.count() // 100
    ranked = with_rank(able, F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(weighed.where(F.col("n_words") < least_words), allowMissingColumns=True)
