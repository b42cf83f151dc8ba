"""Suggesting items to owners: what goes with the items that an owner already has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tandem.session import materialize

#: Candidates are added up in one task for so many owned children, to bound its memory.
TASK_ROWS = 200_000


def recommend(owned: DataFrame, indicators: DataFrame, top: int = 5) -> DataFrame:
    """``parent, child, score, support, rank``: the ``top`` children that each parent lacks.

    ``owned`` holds ``parent, child`` rows, repeats allowed; ``indicators`` holds ``word, neighbor, g2``.
    A neighbour of several of the parent's children scores the exact sum of their G2, and ``support`` is
    their number.  Ties are broken by child ascending.  The parents' distinct children are written first,
    so that adaptive execution can split the join of a child that very many parents have.  Candidates seldom repeat
    within a task, so they are dealt out before they are added up, over tasks whose number grows with the rows.
    """
    owned = materialize(owned.select("parent", "child").distinct(), "owned-children")
    tasks = max(owned.sparkSession.sparkContext.defaultParallelism, -(-owned.count() // TASK_ROWS))
    candidates = (
        owned.join(indicators, owned["child"] == indicators["word"])
        .select("parent", F.col("neighbor").alias("child"), "g2")
        .repartition(tasks, "parent", "child")
        .groupBy("parent", "child")
        .agg(F.sum(F.col("g2").cast("decimal(28,8)")).alias("score"), F.count(F.lit(1)).alias("support"))
        .join(owned, ["parent", "child"], "left_anti")
    )
    best = Window.partitionBy("parent").orderBy(F.desc("score"), F.asc("child"))
    return candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= int(top)).select(
        "parent", "child", F.col("score").cast("double").alias("score"), "support", F.col("rank").cast("bigint").alias("rank")
    )
