"""How far G2 scores can be trusted: false discoveries among many tests, and intervals by resampling."""

from __future__ import annotations

import math
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tandem.operators.ranking import over_parts, sorted_parts
from tandem.session import materialize

#: Times that the input is drawn anew for each interval; a limit's own error is then about 3 % of the interval's width.
DRAWS = 400
#: Pairs that are drawn together.
TOGETHER = 500


@F.pandas_udf(DoubleType())
def _p_value(scores: pd.Series) -> pd.Series:
    """The probability that chance alone gives a G2 of this size or more: the upper tail of chi-squared, one degree of freedom."""
    p = scores.map(lambda score: math.erfc(math.sqrt(score / 2)))
    return p.where(p >= 1e-300, 0.0)


def with_q_values(scored: DataFrame) -> DataFrame:
    """``scored`` with ``p_value`` and ``q_value`` for its column ``score``, a G2 for each tested pair.

    Keeping all pairs with ``q_value`` up to x leaves an expected share x of false discoveries among them
    (Benjamini and Hochberg).  Only the different scores are ranked, in range partitions with running totals, so no
    task sorts the whole table.  Rows without a score are dropped.
    """
    levels = scored.where("score is not null").groupBy("score").agg(F.count("*").alias("tested"))
    parts = sorted_parts(levels.withColumn("p_value", _p_value("score")), F.desc("score"))
    total = parts.agg(F.sum("tested")).first()[0] or 0
    down, up = (Window.partitionBy("part").orderBy(order) for order in (F.asc("at"), F.desc("at")))
    rank = F.col("others") + F.sum("tested").over(down)
    rates = parts.join(over_parts(parts, F.sum("tested"), add, 0), "part").withColumn("rate", total * F.col("p_value") / rank)
    rates = materialize(rates.drop("others"), "discovery-rates")
    least = F.least("others", F.min("rate").over(up))
    levels = rates.join(over_parts(rates, F.min("rate"), min, math.inf, backwards=True), "part").select("score", "p_value", least.alias("q_value"))
    return scored.join(materialize(levels, "q-values"), "score")


def _g2(cells: np.ndarray) -> np.ndarray:
    """G2 of 2x2 tables; the last axis holds k11, k12, k21, k22."""
    a, b, c, d = np.moveaxis(cells.astype(float), -1, 0)
    n = a + b + c + d
    score = 0.0
    with np.errstate(divide="ignore", invalid="ignore"):
        for cell, row, column in ((a, a + b, a + c), (b, a + b, b + d), (c, c + d, a + c), (d, c + d, b + d)):
            score = score + np.where(cell > 0, cell * np.log(cell * n / (row * column)), 0.0)
    return np.maximum(2 * score, 0.0)


def with_score_intervals(scored: DataFrame, source: str = "source", target: str = "target", seed: int = 1) -> DataFrame:
    """``scored`` with ``score_low`` and ``score_high``, a 95 % interval of each pair's G2 under resampling.

    ``scored`` carries the cells ``k11, k12, k21, k22`` of each pair.  Drawing as many input rows as there are, with
    replacement, gives a pair's four cells a multinomial distribution.  So they can be drawn directly for each pair, and the input
    is neither read again nor shuffled.  Draws depend on ``seed`` and the pair alone, so reruns agree.
    """

    @F.pandas_udf("score_low double, score_high double")
    def interval(key: pd.Series, k11: pd.Series, k12: pd.Series, k21: pd.Series, k22: pd.Series) -> pd.DataFrame:
        cells = np.stack([k11, k12, k21, k22], axis=1)
        limits = [np.zeros((0, 2))]
        for i in range(0, len(cells), TOGETHER):
            some = cells[i : i + TOGETHER]
            drawn = [
                np.random.default_rng([seed, name]).multinomial(table.sum(), table / table.sum(), DRAWS)
                for name, table in zip(key[i : i + TOGETHER].to_numpy().view(np.uint64).tolist(), some)
            ]
            limits.append(np.quantile(_g2(np.stack(drawn)), [0.025, 0.975], axis=1).T)
        return pd.DataFrame(np.concatenate(limits), columns=["score_low", "score_high"])

    drawn = scored.withColumn("_interval", interval(F.xxhash64(source, target), "k11", "k12", "k21", "k22"))
    return drawn.withColumns({c: F.col("_interval")[c] for c in ("score_low", "score_high")}).drop("_interval")
