"""Cleaned pairs, backtests without trials, and strengths of kings against Newton's method."""

import os

import numpy as np
import pytest

from tandem.operators.backtest import backtest_neighbors
from tandem.operators.spelling import clean_pairs
from tandem.operators.strengths import strengths


def test_clean_pairs_are_written_in_main_spelling(spark):
    rows = [(1, "Café", "x"), (2, "Café", "x"), (3, "Café", "X"), (1, "Café", "x"), (4, "cafe", "")]
    clean = clean_pairs(spark.createDataFrame(rows, "line_id long, source string, target string"))
    assert sorted(map(tuple, clean.pairs.collect())) == [(1, "Café", "x"), (2, "Café", "x"), (3, "Café", "x"), (4, "cafe", "")]
    found = {r.token: (r.main_token, r.occurrences) for r in clean.spellings.collect()}
    assert found == {"Café": ("Café", 2), "Café": ("Café", 1), "x": ("x", 2), "X": ("x", 1), "cafe": ("cafe", 1), "": ("", 1)}


def test_backtest_without_trials(spark):
    lists = spark.createDataFrame([(["a", "b"],)], "children array<string>")
    rows = backtest_neighbors(lists, lists.limit(0)).collect()
    assert len(rows) == 6 and all((r.trials, r.hits, r.hit_rate) == (0, 0, None) for r in rows)


def fitted(contests):
    """``name: odds`` by Newton's method."""
    names = sorted({name for a, d, _ in contests for name in (a, d)})
    x = np.zeros((len(contests), len(names) + 1))
    x[:, -1] = 1
    for i, (a, d, _) in enumerate(contests):
        x[i, names.index(a)], x[i, names.index(d)] = 1, -1
    y, w = np.array([won for *_, won in contests]), np.zeros(len(names) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(w)), x.T @ (y - p) - w)
    return dict(zip(names, np.exp(w)))


def test_strengths_without_contests(spark):
    rows = [("a", "a", 1), ("a", None, 1), ("a", "b", None)]
    assert strengths(spark.createDataFrame(rows, "attacker string, defender string, won int")).count() == 0
    one = strengths(spark.createDataFrame([("a", "b", 1)], "attacker string, defender string, won int")).collect()
    assert {r.name: r.odds for r in one} == pytest.approx(fitted([("a", "b", 1)]), rel=1e-5)
