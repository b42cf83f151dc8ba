"""Table reports: per-row sentences, previews and group-count leaderboards.

Group counts treat every key value exactly as stored: case, trailing spaces
and the empty string make separate groups, and null forms one group of its
own.  Leaderboards sort by count descending with ties broken by key ascending
(null first), so the cut at ``limit`` is deterministic; Spark plans the sort
with its limit as a single top-k per task followed by a merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_counts(df: DataFrame, key: str) -> DataFrame:
    """``key, count``: rows per distinct key value, null included."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def leaderboard(df: DataFrame, key: str, limit: int | None = 20) -> DataFrame:
    """The first ``limit`` groups by count descending, ties by key (null first)."""
    ranked = group_counts(df, key).orderBy(F.desc("count"), F.asc_nulls_first(key))
    return ranked if limit is None else ranked.limit(int(limit))


def render_rows(template: str, *columns: str | Column) -> Column:
    """One sentence per row from a ``%s``-style template; a null prints ``null``."""
    args = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("null")) for c in columns]
    return F.format_string(template, *args)


DEFENDED_TEMPLATE = "Battle Number %s was defended by %s."


def defended_sentences(battles: DataFrame, key: str = "battle_id") -> DataFrame:
    """``battle_id, sentence`` naming each battle's defender."""
    return battles.select(
        key, render_rows(DEFENDED_TEMPLATE, "battle_number", "defender_king").alias("sentence")
    )


def preview(df: DataFrame, order: Sequence[str], limit: int = 20) -> DataFrame:
    """The first ``limit`` rows by ``order``, every column as read."""
    return df.orderBy(*[F.asc(c) for c in order]).limit(int(limit))


def role_counts(df: DataFrame, roles: dict[str, str], key_name: str = "king") -> DataFrame:
    """``role, <key_name>, count`` for each role column, in one scan and one shuffle."""
    tagged = F.array(*[F.struct(F.lit(r).alias("role"), F.col(c).alias(key_name)) for r, c in roles.items()])
    return (
        df.select(F.inline(tagged))
        .groupBy("role", key_name)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def king_battle_counts(battles: DataFrame) -> DataFrame:
    """``king, attacks, defences`` for every king on either side, null included.

    Each battle contributes one tagged row per side, so one scan and one
    partially aggregated shuffle give both columns; a king attacking itself
    counts once in each.
    """
    sides = F.array(
        F.struct(F.col("attacker_king").alias("king"), F.lit(1).alias("a"), F.lit(0).alias("d")),
        F.struct(F.col("defender_king").alias("king"), F.lit(0).alias("a"), F.lit(1).alias("d")),
    )
    return (
        battles.select(F.inline(sides))
        .groupBy("king")
        .agg(F.sum("a").cast("bigint").alias("attacks"), F.sum("d").cast("bigint").alias("defences"))
    )
