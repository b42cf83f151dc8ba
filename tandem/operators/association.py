"""Counting ordered pairs and building their 2x2 contingency tables.

Input is any DataFrame of ordered pairs with two string (or other) key
columns; ``(a, b)`` and ``(b, a)`` are different pairs.  Every occurrence
counts, repeated rows included.  All counts are exact and computed with
partial (map-side) aggregation, so a hot pair or token costs one row per map
task in the shuffle, however often it occurs.

Marginals and the total always come from *all* pairs, before any support
threshold, and are attached with equi-joins and a one-row scalar subquery for
the total.  Nothing is collected to the Spark driver.  Adaptive execution can
split a join where one token has very many partners only if both sides come
straight from a shuffle; ``split_hot`` writes counts and marginals first so that
they do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tandem.functions.scoring import contingency_cells, g2_score, relative_frequency
from tandem.session import materialize


def valid_pairs(pairs: DataFrame, source: str = "source", target: str = "target") -> DataFrame:
    """Pairs with no blank side: neither token is empty or exactly one space.

    Tokens made only of tabs or no-break spaces are not blank and stay.
    """
    blank = ["", " "]
    return pairs.where(
        F.col(source).isNotNull()
        & F.col(target).isNotNull()
        & ~F.col(source).isin(blank)
        & ~F.col(target).isin(blank)
    )


def pair_counts(
    pairs: DataFrame, source: str = "source", target: str = "target", by: Sequence[str] = ()
) -> DataFrame:
    """``*by, source, target, pair_count``: occurrences of every distinct ordered pair."""
    return (
        pairs.where(F.col(source).isNotNull() & F.col(target).isNotNull())
        .groupBy(*by, source, target)
        .agg(F.count(F.lit(1)).alias("pair_count"))
    )


def total_of(counts: DataFrame, count: str = "pair_count") -> Column:
    """The total N of pair occurrences as a scalar-subquery column."""
    return counts.agg(F.coalesce(F.sum(count), F.lit(0)).cast("bigint")).scalar()


def pair_total(counts: DataFrame, count: str = "pair_count") -> DataFrame:
    """One row: ``total`` occurrences and ``distinct_pairs``."""
    return counts.agg(
        F.coalesce(F.sum(count), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_pairs"),
    )


def head_marginals(
    counts: DataFrame, source: str = "source", count: str = "pair_count", by: Sequence[str] = ()
) -> DataFrame:
    """``*by, source, head_count``: occurrences of each token in first position."""
    return counts.groupBy(*by, source).agg(F.sum(count).cast("bigint").alias("head_count"))


def tail_marginals(
    counts: DataFrame, target: str = "target", count: str = "pair_count", by: Sequence[str] = ()
) -> DataFrame:
    """``*by, target, tail_count``: occurrences of each token in second position."""
    return counts.groupBy(*by, target).agg(F.sum(count).cast("bigint").alias("tail_count"))


def marginals(counts: DataFrame, side: str = "head", by: Sequence[str] = ()) -> DataFrame:
    """Head (first-position) or tail (second-position) marginal counts.

    ``side="head"`` gives ``source, head_count``; ``side="tail"`` gives
    ``target, tail_count``.
    """
    if side == "head":
        return head_marginals(counts, by=by)
    if side == "tail":
        return tail_marginals(counts, by=by)
    raise ValueError(f"side must be 'head' or 'tail', not {side!r}")


def with_marginals(
    counts: DataFrame,
    *,
    min_support: int | None = None,
    source: str = "source",
    target: str = "target",
    by: Sequence[str] = (),
    split_hot: bool = False,
) -> DataFrame:
    """Counts with ``head_count``, ``tail_count`` and ``total`` attached.

    Marginals and the total are taken from all of ``counts``; ``min_support``
    then prunes the pair branch only, before the joins, so that rare pairs
    never travel through them.  With ``by`` columns (a day, say) every
    marginal and total is taken within each group alone.  With ``split_hot``
    the counts and marginals are written to the shared folder first, which lets
    tokens with very many partners be joined by several tasks.
    """
    by = list(by)
    if split_hot:
        counts = materialize(counts, "pair-counts")
    heads = head_marginals(counts, source, by=by)
    tails = tail_marginals(counts, target, by=by)
    if split_hot:
        heads, tails = materialize(heads, "head-marginals"), materialize(tails, "tail-marginals")
    kept = counts if min_support is None else counts.where(F.col("pair_count") >= min_support)
    joined = kept.join(heads, [*by, source]).join(tails, [*by, target])
    if by:
        totals = counts.groupBy(*by).agg(F.sum("pair_count").cast("bigint").alias("total"))
        joined = joined.join(totals, by)
        total = F.col("total")
    else:
        total = total_of(counts)
    return joined.select(*by, source, target, "pair_count", "head_count", "tail_count", total.alias("total"))


def add_cells(df: DataFrame) -> DataFrame:
    """Add ``k11, k12, k21, k22`` from ``pair_count, head_count, tail_count, total``."""
    k11, k12, k21, k22 = contingency_cells("pair_count", "head_count", "tail_count", "total")
    return df.withColumns({"k11": k11, "k12": k12, "k21": k21, "k22": k22})


def contingency_table(
    counts: DataFrame, source: str = "source", target: str = "target", split_hot: bool = False
) -> DataFrame:
    """``source, target, k11, k12, k21, k22`` for every distinct pair."""
    return add_cells(with_marginals(counts, source=source, target=target, split_hot=split_hot)).select(
        source, target, "k11", "k12", "k21", "k22"
    )


def g2_of_cells(df: DataFrame) -> Column:
    """G2, rounded to 8 decimals, of a frame that carries the four cells."""
    return g2_score("k11", "k12", "k21", "k22")


def association_table(
    counts: DataFrame, source: str = "source", target: str = "target", split_hot: bool = False
) -> DataFrame:
    """Every pair with its counts, marginals, total, frequency and G2; no thresholds."""
    wide = add_cells(with_marginals(counts, source=source, target=target, split_hot=split_hot))
    return wide.select(
        source,
        target,
        "pair_count",
        "head_count",
        "tail_count",
        "total",
        relative_frequency("pair_count", "total").alias("frequency"),
        g2_of_cells(wide).alias("g2"),
    )


def score_cell_table(
    cells: DataFrame, k11: str = "k11", k12: str = "k12", k21: str = "k21", k22: str = "k22"
) -> Column:
    """G2 of stored cell counts; null when a cell is null or negative."""
    ks = [F.col(c) for c in (k11, k12, k21, k22)]
    bad = ks[0].isNull() | ks[1].isNull() | ks[2].isNull() | ks[3].isNull()
    for k in ks:
        bad = bad | (k < 0)
    return F.when(~bad, g2_score(*ks))
