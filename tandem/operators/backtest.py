"""How well neighbours learned from earlier lists foresee the next item of later ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.operators.adjacency import adjacent_pairs
from tandem.operators.cooccurrence import llr_indicators, neighbor_counts, top_neighbors_of_counts
from tandem.session import materialize


def backtest_neighbors(training: DataFrame, test: DataFrame, windows: Sequence[int] = (1, 2, 5)) -> DataFrame:
    """``neighbors, ranking, trials, hits, hit_rate`` for each window and for rankings by ``count`` and by ``g2``.

    Both inputs have a list in each row as ``children``.  Each child of ``test`` that has a next one is a trial, and a hit if the
    next one is among the child's top neighbours in ``training``.  Without trials the rate is null.
    """
    trials = adjacent_pairs(test, "children").groupBy(F.col("source").alias("word"), F.col("target").alias("neighbor"))
    trials = materialize(trials.agg(F.count("*").alias("trials")), "backtest-trials")
    learned = None
    # The narrower windows lie within the widest one, so one pass over the lists counts for all.
    wide = materialize(neighbor_counts(training, n=windows), "backtest-counts")
    for n in windows:
        counts = wide.select("word", "neighbor", F.col(f"score_{n}").alias("score")).where("score > 0")
        for ranking, top in (("count", top_neighbors_of_counts(counts)), ("g2", llr_indicators(counts, split_hot=True))):
            rows = top.select("word", "neighbor", F.lit(n).alias("neighbors"), F.lit(ranking).alias("ranking"))
            learned = rows if learned is None else learned.unionByName(rows)
    hits = trials.join(learned, ["word", "neighbor"]).groupBy("neighbors", "ranking").agg(F.sum("trials").alias("hits"))
    settings = training.sparkSession.createDataFrame([(n, r) for n in windows for r in ("count", "g2")], "neighbors int, ranking string")
    total = trials.agg(F.coalesce(F.sum("trials"), F.lit(0))).scalar()
    found = settings.join(hits, ["neighbors", "ranking"], "left").select(
        "neighbors", "ranking", total.alias("trials"), F.coalesce("hits", F.lit(0)).alias("hits")
    )
    return found.withColumn("hit_rate", F.col("hits") / F.nullif(F.col("trials"), F.lit(0)))
