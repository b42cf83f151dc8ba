"""Pairs that are written far more often on a day than in the days before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tandem.functions.scoring import g2_score
from tandem.operators.association import pair_counts


def trending_pairs(
    pairs: DataFrame, *, days: int = 7, min_support: int = 2, min_llr: float = 1.0, top: int = 20
) -> DataFrame:
    """``day, source, target, day_count, before_count, score, rank``: each day's ``top`` surging pairs.

    ``pairs`` holds ``day, source, target``.  A pair's share of the day is compared with its share of the
    ``days`` calendar days before by G2; only pairs whose share grew are kept.  A day with nothing written
    in the days before it gives no rows.
    """
    counts = pair_counts(pairs, by=["day"])
    number = F.unix_date("day")
    earlier = Window.partitionBy("source", "target").orderBy(number).rangeBetween(-days, -1)
    wide = counts.select(
        "day", "source", "target", F.col("pair_count").alias("a"),
        F.coalesce(F.sum("pair_count").over(earlier), F.lit(0)).alias("b"),
    )
    totals = pairs.groupBy("day").agg(F.count(F.lit(1)).alias("day_total"))
    later = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))).alias("day")
    before = totals.select(later, F.col("day_total").alias("n")).groupBy("day").agg(F.sum("n").alias("before_total"))
    # At most one row per calendar day, however many pairs there are.
    per_day = F.broadcast(totals.join(before, "day"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "b", "day_total", "before_total")}
    scored = (
        wide.where(F.col("a") >= min_support)
        .join(per_day, "day")
        .where(exact["a"] * exact["before_total"] > exact["b"] * exact["day_total"])
        .withColumn("score", g2_score("a", F.col("day_total") - F.col("a"), "b", F.col("before_total") - F.col("b")))
        .where(F.col("score") >= float(min_llr))
    )
    best = Window.partitionBy("day").orderBy(F.desc("score"), F.asc("source"), F.asc("target"))
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= int(top)).select(
        "day", "source", "target", F.col("a").alias("day_count"), F.col("b").alias("before_count"), "score",
        F.col("rank").cast("bigint").alias("rank"),
    )
