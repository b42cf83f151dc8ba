"""Approximate statistics of pairs and scores.

Global distinct counts use HyperLogLog++ (``approx_count_distinct``), whose
per-task buffer has a fixed size, so the aggregation ships a few kilobytes per
task however large the input.  Quantiles use Spark's Greenwald-Khanna sketch
(``percentile_approx``) with a rank error of ``1 / accuracy``.

Per-group distinct counts and heavy-hitter counts are computed exactly: the
distinct (key, value) rows they need are the same partially aggregated shuffle
that pair counting performs, while a per-group HyperLogLog buffer costs
kilobytes for every group.  Exact counts meet any error bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.operators.association import pair_counts, total_of


def approx_distinct_pairs(pairs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: estimated distinct ``(source, target)`` and distinct tokens.

    Both come from one scan and one aggregation: each pair row is exploded to
    its two tokens and keeps its pair, which does not change the number of
    distinct pairs.
    """
    tokens = pairs.select(
        F.struct("source", "target").alias("pair"), F.explode(F.array("source", "target")).alias("token")
    )
    return tokens.agg(
        F.approx_count_distinct("pair", rsd).cast("double").alias("distinct_pairs"),
        F.approx_count_distinct("token", rsd).cast("double").alias("distinct_tokens"),
    )


def heavy_pairs(pairs: DataFrame, phi: float = 0.001) -> DataFrame:
    """Pairs holding at least a ``phi`` share of all pairs, with their counts."""
    counts = pair_counts(pairs)
    total = total_of(counts)
    return counts.where(F.col("pair_count").cast("double") >= F.lit(float(phi)) * total.cast("double")).select(
        "source", "target", F.col("pair_count").alias("est_count")
    )


def score_quantiles(scored: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """``q, score``: approximate quantiles of ``score``; null scores when empty."""
    probs = [float(q) for q in qs]
    agg = scored.agg(F.percentile_approx("score", probs, accuracy).alias("_s"))
    zipped = F.arrays_zip(F.array(*[F.lit(q) for q in probs]).alias("q"), F.col("_s").alias("score"))
    filled = F.when(F.col("_s").isNull(), F.arrays_zip(
        F.array(*[F.lit(q) for q in probs]).alias("q"),
        F.array(*[F.lit(None).cast("double") for _ in probs]).alias("score"),
    )).otherwise(zipped)
    return agg.select(F.inline(filled)).select(F.col("q").cast("double"), F.col("score").cast("double"))


def distinct_neighbors(pairs: DataFrame, word: str = "word", neighbor: str = "neighbor") -> DataFrame:
    """``word, distinct_neighbors``: number of different neighbours per word."""
    distinct = pairs.groupBy(word, neighbor).agg(F.count(F.lit(1)).alias("_n"))
    return distinct.groupBy(word).agg(F.count(F.lit(1)).cast("double").alias("distinct_neighbors"))
