"""False discovery rates and score intervals against brute force, and ranks over range partitions."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tandem.operators.ranking import with_rank
from tandem.operators.significance import with_q_values
from tandem.plans import pair_lines


def q_values(scores):
    """``score: (p, q)`` by the definition, from a list of all tested scores."""
    p = {s: math.erfc(math.sqrt(s / 2)) for s in scores}
    p = {s: 0.0 if v < 1e-300 else v for s, v in p.items()}
    ranked = sorted(p[s] for s in scores)
    rate = {v: len(scores) * v / np.searchsorted(ranked, v, side="right") for v in ranked}
    found, least = {}, math.inf
    for v in sorted(rate, reverse=True):
        least = min(least, rate[v])
        found[v] = least
    return {s: (v, found[v]) for s, v in p.items()}


def test_q_values_match_brute_force(spark):
    rng = random.Random(3)
    scores = [round(rng.expovariate(0.4), 1) for _ in range(500)] + [0.0, 3.8, 3000.0, 2999.0, 1370.0] + [7.7] * 300
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(scores)] + [(-1, None)], "pair int, score double")
    found = with_q_values(rows).collect()
    expected = q_values(scores)
    assert len(found) == len(scores)
    assert all((r.p_value, r.q_value) == pytest.approx(expected[r.score], rel=1e-12, abs=0) for r in found)
    assert with_q_values(rows.limit(0)).count() == 0


def test_no_task_ranks_all_scores(spark, data_dir):
    found = pair_lines.significant_collocations(spark, os.path.join(data_dir, "sf0.001"))
    assert "Exchange SinglePartition" not in found._jdf.queryExecution().toString()


def g2(k, h, t, n):
    score = np.zeros(len(k))
    for cell, row, column in ((k, h, t), (h - k, h, n - t), (t - k, n - h, t), (n - h - t + k, n - h, n - t)):
        with np.errstate(divide="ignore", invalid="ignore"):
            score += np.where(cell > 0, cell * np.log(cell * n / (row * column)), 0)
    return 2 * np.maximum(score, 0)


def test_ranks_over_range_partitions(spark):
    values = [random.Random(8).randint(0, 50) for _ in range(3000)]
    rows = spark.createDataFrame(list(enumerate(values)), "id long, v int").repartition(7)
    found = {r.id: r.rank for r in with_rank(rows, F.desc("v"), "id").collect()}
    assert found == {i: rank for rank, i in enumerate(sorted(range(3000), key=lambda i: (-values[i], i)), 1)}
    assert with_rank(rows.limit(0), "id").count() == 0
