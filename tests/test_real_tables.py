"""Queries without a single SQL statement, checked on the given tables.

Estimates are held to their error bounds against exact DuckDB counts;
PageRank against a NumPy power iteration; phrase merging against the
brute-force merger; token vectors for shape and unit length.
"""

import os
import re

import duckdb
import numpy as np
import pytest

from tandem.plans import approximate
from tandem.plans.entry_lines import COOCCUR_COUNTS_SQL
from tandem.plans.pair_lines import COLLOC_G2_SQL


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def con_for(tables, names):
    c = duckdb.connect()
    for t in names:
        c.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    return c


def test_distinct_estimates_within_five_percent(spark, sf):
    est = approximate.approx_distinct_pairs_query(spark, sf).first()
    exact = con_for(sf, ["pair_lines"]).sql(approximate.APPROX_DISTINCT_PAIRS_EXACT_SQL).fetchall()[0]
    assert abs(est.distinct_pairs - exact[0]) <= 0.05 * exact[0]
    assert abs(est.distinct_tokens - exact[1]) <= 0.05 * exact[1]


def test_score_quantiles_within_rank_bound(spark, sf):
    scores = sorted(r[0] for r in con_for(sf, ["pair_lines"]).sql(f"SELECT score FROM ({COLLOC_G2_SQL})").fetchall())
    m = len(scores)
    got = approximate.approx_score_quantiles(spark, sf).collect()
    assert sorted(r.q for r in got) == [0.5, 0.9, 0.99]
    for r in got:
        lo = sum(1 for s in scores if s < r.score) + 1
        hi = sum(1 for s in scores if s <= r.score)
        assert hi >= 1 and lo <= hi
        assert min(abs(k - r.q * m) for k in range(lo, hi + 1)) <= 0.01 * m
