"""Collocations: ordered pairs ranked by relative frequency or by G2.

``frequency_collocations`` gives every distinct pair its share of all pair
occurrences.  ``g2_collocations`` scores pairs by Dunning's log-likelihood
ratio with marginals from all pairs, keeps pairs with ``pair_count >=
min_support`` and rounded ``score >= min_llr``.  G2 has no sign: pairs that
avoid each other score high too, which ``avoiding_pairs`` makes visible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tandem.functions.scoring import relative_frequency
from tandem.operators.association import add_cells, g2_of_cells, pair_counts, total_of, with_marginals



def frequency_collocations(pairs: DataFrame, source: str = "source", target: str = "target") -> DataFrame:
    """``source, target, score``: each distinct pair's unrounded share of N."""
    counts = pair_counts(pairs, source, target)
    total = total_of(counts)
    return counts.select(
        F.col(source).alias("source"),
        F.col(target).alias("target"),
        relative_frequency("pair_count", total).alias("score"),
    )


def scored_pairs(
    pairs: DataFrame,
    *,
    min_support: int = 2,
    min_llr: float = 1.0,
    source: str = "source",
    target: str = "target",
    by: Sequence[str] = (),
    split_hot: bool = False,
) -> DataFrame:
    """Kept pairs with all intermediate columns: counts, marginals, cells, score."""
    counts = pair_counts(pairs, source, target, by=by)
    wide = add_cells(
        with_marginals(counts, min_support=min_support, source=source, target=target, by=by, split_hot=split_hot)
    )
    scored = wide.withColumn("score", g2_of_cells(wide))
    return scored.where(F.col("score") >= F.lit(float(min_llr)))


def g2_collocations(
    pairs: DataFrame,
    *,
    min_support: int = 2,
    min_llr: float = 1.0,
    source: str = "source",
    target: str = "target",
    by: Sequence[str] = (),
    split_hot: bool = False,
) -> DataFrame:
    """``*by, source, target, score``: G2 collocations with support and score thresholds."""
    scored = scored_pairs(
        pairs, min_support=min_support, min_llr=min_llr, source=source, target=target, by=by, split_hot=split_hot
    )
    return scored.select(*by, F.col(source).alias("source"), F.col(target).alias("target"), "score")


def collocations(pairs: DataFrame, algo: str, *, min_support: int = 2, min_llr: float = 1.0) -> DataFrame:
    """``source, target, score`` by algorithm name: ``"g_2"`` or ``"freq"``.

    The thresholds apply to G2 only; relative frequency keeps every pair.
    """
    if algo == "g_2":
        return g2_collocations(pairs, min_support=min_support, min_llr=min_llr, split_hot=True)
    if algo == "freq":
        return frequency_collocations(pairs)
    raise ValueError(f"unknown algorithm {algo!r}; expected 'g_2' or 'freq'")


def top_targets(scored: DataFrame, top: int = 5) -> DataFrame:
    """Per source, its ``top`` targets by score, ties by target; ``rank`` from 1."""
    w = Window.partitionBy("source").orderBy(F.desc("score"), F.asc("target"))
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .withColumn("rank", F.col("rank").cast("bigint"))
    )


def avoiding_pairs(pairs: DataFrame, *, min_support: int = 2, min_llr: float = 1.0) -> DataFrame:
    """Kept G2 pairs seen less often than independence expects (``k*N < h*t``).

    The comparison is exact in 38-digit decimals, so it holds for totals whose
    products overflow 64 bits.
    """
    scored = scored_pairs(pairs, min_support=min_support, min_llr=min_llr, split_hot=True)
    exact = "decimal(38,0)"
    below = F.col("pair_count").cast(exact) * F.col("total").cast(exact) < F.col("head_count").cast(
        exact
    ) * F.col("tail_count").cast(exact)
    expected = F.col("head_count").cast("double") * F.col("tail_count").cast("double") / F.col("total").cast("double")
    return scored.where(below).select("source", "target", "pair_count", expected.alias("expected"), "score")


def sort_by_score(df: DataFrame) -> DataFrame:
    """Score descending, ties by source then target (a global range sort)."""
    return df.orderBy(F.desc("score"), F.asc("source"), F.asc("target"))
