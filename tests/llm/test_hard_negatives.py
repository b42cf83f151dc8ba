"""Hard negatives against a brute-force version."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tandem.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank string"


def rows(n, seed=0, size=20):
    """Coarse vectors, so that many scores are equal, with a label that holds a third of all rows."""
    rng = random.Random(seed)
    return [(i, [rng.randint(-4, 6) / 8 for _ in range(size)], max(0, rng.randint(-3, 6)), "a", "b") for i in range(n)]


def expected(table, every):
    """Sorts all rows anew for each anchor."""
    table = [r for r in table if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[1])]
    table = list({(i, label, *vector): (i, np.floor(256 * np.array(vector)), label) for i, vector, label, *_ in table}.values())
    found = []
    for anchor, vector, label in table:
        if anchor % every == 0:
            ranked = sorted((-int(vector @ v), i, other) for i, v, other in table if i != anchor)
            for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
                fits = [(s, i) for s, i, other in ranked if other != label and 80 * -p <= 100 * -s <= 100 * -p]
                found += [(anchor, positive, k, i, -p, -s) for k, (s, i) in enumerate(fits[:5], 1)]
    return sorted(found)


@pytest.mark.parametrize("anchors", [3, 10_000])
def test_negatives_match_brute_force(spark, monkeypatch, anchors):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "BLOCK", 50)
    table = rows(400)
    table += [table[0], table[17], (401, None, 1, "", ""), (402, [1.0] * 20, None, "", ""), (None, [1.0] * 20, 1, "", "")]
    table += [(500, [float("nan")] * 20, 1, "", ""), (600, [float("inf")] * 20, 1, "", ""), (700, [None] * 20, 1, "", ""), (800, [0.0] * 20, 1, "", "")]
    found = hard_negatives.mine(spark.createDataFrame(table, SCHEMA).repartition(5), F.col("vec_id") % 40 == 0)
    assert sorted(map(tuple, found.collect())) == expected(table, 40)


def test_few_or_no_rows(spark):
    for table in ([], rows(1), rows(2), [(0, [], 1, "", ""), (1, [1.0], 1, "", ""), (2, [], 2, "", "")]):
        found = hard_negatives.mine(spark.createDataFrame(table, SCHEMA), F.col("vec_id") % 40 == 0)
        assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        assert found.count() == (1 if len(table) == 3 else 0)
