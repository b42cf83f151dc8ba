"""Strengths of opponents from who beat whom, with an advantage for the side that attacks."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.operators.ranking import with_rank
from tandem.session import materialize


def strengths(contests: DataFrame) -> DataFrame:
    """``name, contests, wins, odds`` for everyone in ``contests`` (``attacker, defender, won``: 1 if the attacker won, else 0).

    The attacker wins with odds of ``exp(c + s(attacker) - s(defender))``.  The strengths s and the advantage c make the actual
    outcomes most likely, less half the sum of their squares, so that few contests do not make anyone unbeatable.  ``odds`` is
    ``exp(s)``.  Contests without two different opponents, or without outcome, are left out.

    Contests are summed up per pair first.  The Spark driver holds one number per opponent.
    """
    known = contests.where("attacker != defender and won in (0, 1)").groupBy("attacker", "defender", "won").agg(F.count("*").alias("n"))
    known = materialize(known, "contests")
    results = (("attacker", F.col("won")), ("defender", 1 - F.col("won")))
    sides = F.array(*(F.struct(F.col(side).alias("name"), win.alias("win")) for side, win in results))
    records = known.select("n", F.inline(sides)).groupBy("name").agg(F.sum("n").alias("contests"), F.sum(F.col("n") * F.col("win")).cast("long").alias("wins"))
    names = materialize(with_rank(records, "name", name="place"), "opponents")
    size, total = names.count(), known.agg(F.sum("n")).first()[0]
    if not size:
        return names.select("name", "contests", "wins", F.lit(None).cast("double").alias("odds"))

    @F.udf(VectorUDT())
    def features(attacker: int, defender: int, sign: int):
        return Vectors.sparse(size + 1, {0: float(sign), attacker: float(sign), defender: -float(sign)})

    places = [names.select(F.col("name").alias(side), F.col("place").alias(f"{side}_place")) for side in ("attacker", "defender")]
    # Each contest also counts from the other side, which changes nothing in the sum, but lets the advantage be an ordinary feature.
    both = known.join(places[0], "attacker").join(places[1], "defender").withColumn("sign", F.explode(F.array(F.lit(1), F.lit(-1))))
    rows = both.select(
        features("attacker_place", "defender_place", "sign").alias("features"),
        F.when(F.col("sign") == 1, F.col("won")).otherwise(1 - F.col("won")).cast("double").alias("label"),
        (F.col("n") / 2).alias("weight"),
    )
    model = LogisticRegression(
        weightCol="weight", fitIntercept=False, standardization=False, regParam=1 / total, tol=1e-14, maxIter=1000
    ).fit(materialize(rows, "contest-features"))
    found = [(place, float(s)) for place, s in enumerate(model.coefficients.toArray()) if place]
    fitted = names.sparkSession.createDataFrame(found, "place long, s double")
    return names.join(fitted, "place").select("name", "contests", "wins", F.exp("s").alias("odds"))
