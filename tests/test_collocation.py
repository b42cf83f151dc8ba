"""Collocation scores on a small hand-checked pair file and on edge cases."""

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tandem.functions.scoring import g2_score
from tandem.operators.association import (
    association_table,
    contingency_table,
    pair_counts,
    valid_pairs,
)
from tandem.operators.collocation import (
    avoiding_pairs,
    frequency_collocations,
    g2_collocations,
    scored_pairs,
)
from tandem.sources.lines import malformed_pairs, parse_pairs

PAIR_FILE = ["rain falls", "falls on", "on roofs", "rain stops", "rain falls", "roofs leak", "rain stops", "stops at", "at dusk"]


def expected(lines):
    """Cells, frequency and G2 of each pair of two-token lines, worked out by hand."""
    pairs = Counter(tuple(line.split()[:2]) for line in lines)
    n, out = len(lines), {}
    for (a, b), k in pairs.items():
        row = sum(v for (x, _), v in pairs.items() if x == a)
        column = sum(v for (_, y), v in pairs.items() if y == b)
        cells = (k, row - k, column - k, n - row - column + k)
        sums = (row * column, row * (n - column), (n - row) * column, (n - row) * (n - column))
        g2 = 2 * sum(c * math.log(c * n / rc) for c, rc in zip(cells, sums) if c)
        out[(a, b)] = (*cells, k / n, round(g2, 8))
    return out


EXPECTED = expected(PAIR_FILE)


def lines_df(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


def test_frequency_and_cells(spark):
    pairs = parse_pairs(lines_df(spark, PAIR_FILE))
    freq = {(r.source, r.target): r.score for r in frequency_collocations(pairs).collect()}
    cells = {(r.source, r.target): (r.k11, r.k12, r.k21, r.k22) for r in contingency_table(pair_counts(pairs)).collect()}
    assert set(freq) == set(EXPECTED)
    for key, exp in EXPECTED.items():
        assert cells[key] == exp[:4]
        assert freq[key] == exp[4]
    assert math.isclose(sum(freq.values()), 1.0)


def test_g2_support_one_and_defaults(spark):
    pairs = parse_pairs(lines_df(spark, PAIR_FILE))
    loose = {(r.source, r.target): r.score for r in g2_collocations(pairs, min_support=1).collect()}
    assert loose == {k: v[5] for k, v in EXPECTED.items()}
    # Marginals come from all pairs, so the survivors keep their scores.
    strict = {(r.source, r.target): r.score for r in g2_collocations(pairs).collect()}
    assert strict == {pair: EXPECTED[pair][5] for pair in [("rain", "falls"), ("rain", "stops")]}


def test_first_two_tokens_of_list_lines(spark):
    lines = ["k1 red blue", "k2 pink grey white", "k3 blue", "k4 green red red", "k5 black white"]
    scores = {(r.source, r.target): r.score for r in g2_collocations(parse_pairs(lines_df(spark, lines)), min_support=1).collect()}
    assert scores == {pair: values[5] for pair, values in expected(lines).items()}


@pytest.mark.parametrize(
    "cells, expected",
    [
        ((1, 1, 1, 1), 0.0),
        ((5, 0, 0, 0), 0.0),
        ((1, 0, 0, 1), 2.77258872),
        ((10, 0, 0, 10), 27.72588722),
        ((1, 9, 9, 1), 14.72256829),
        ((110, 2442, 111, 29114), 270.72187694),
        ((0, 0, 0, 0), 0.0),
    ],
)
def test_g2_of_tables(spark, cells, expected):
    df = spark.createDataFrame([cells], "a long, b long, c long, d long")
    assert df.select(g2_score("a", "b", "c", "d")).first()[0] == expected


def test_g2_of_huge_tables_does_not_overflow(spark):
    # Row and column sums near 5e11: their products exceed 64 bits.
    df = spark.createDataFrame([(10**11, 2 * 10**11, 10**11, 10**11)], "a long, b long, c long, d long")
    value = df.select(g2_score("a", "b", "c", "d")).first()[0]
    assert value is not None and value > 0


@pytest.mark.parametrize(
    "line, pair",
    [
        ("a b c", ("a", "b")),
        ("a  b", ("a", "")),
        (" a b", ("", "a")),
        ("a\tb c", ("a\tb", "c")),
        ("a b   ", ("a", "b")),
        ("a\u00a0b c", ("a\u00a0b", "c")),
    ],
)
def test_pair_line_split(spark, line, pair):
    rows = parse_pairs(lines_df(spark, [line])).collect()
    assert [(r.source, r.target) for r in rows] == [pair]


@pytest.mark.parametrize("line, fields", [("a", 1), ("a ", 1), ("a\tb", 1), (" ", 0), ("", 0), ("a\u00a0b", 1)])
def test_malformed_pair_lines(spark, line, fields):
    df = lines_df(spark, [line])
    assert parse_pairs(df).count() == 0
    assert [r.fields for r in malformed_pairs(df, ["line_id"]).collect()] == [fields]


def test_valid_pairs_drop_blank_sides(spark):
    df = parse_pairs(lines_df(spark, ["a  b", " a b", "a b", "\t b", "a \u00a0"]))
    kept = sorted((r.source, r.target) for r in valid_pairs(df).collect())
    assert kept == [("\t", "b"), ("a", "b"), ("a", "\u00a0")]


def test_repeated_lines_count_every_time(spark):
    pairs = parse_pairs(lines_df(spark, ["x y", "x y", "x y", "y x"]))
    counts = {(r.source, r.target): r.pair_count for r in pair_counts(pairs).collect()}
    assert counts == {("x", "y"): 3, ("y", "x"): 1}


def test_avoiding_pairs_are_below_expectation(spark):
    lines = ["a b"] * 2 + ["a c"] * 40 + ["d b"] * 40 + ["d c"] * 2
    out = avoiding_pairs(parse_pairs(lines_df(spark, lines))).collect()
    got = {(r.source, r.target) for r in out}
    assert got == {("a", "b"), ("d", "c")}
    for r in out:
        assert r.pair_count < r.expected


def brute_force_g2(lines, min_support, min_llr):
    pairs = []
    for v in lines:
        f = v.rstrip(" ").split(" ")
        if v.rstrip(" ") != "" and len(f) >= 2:
            pairs.append((f[0], f[1]))
    n = len(pairs)
    k = Counter(pairs)
    h = Counter(p[0] for p in pairs)
    t = Counter(p[1] for p in pairs)
    out = {}
    for (s, g), kk in k.items():
        cells = [kk, h[s] - kk, t[g] - kk, n - h[s] - t[g] + kk]
        r = [cells[0] + cells[1], cells[0] + cells[1], cells[2] + cells[3], cells[2] + cells[3]]
        c = [cells[0] + cells[2], cells[1] + cells[3], cells[0] + cells[2], cells[1] + cells[3]]
        total = sum(x * math.log(x * n / (rr * cc)) for x, rr, cc in zip(cells, r, c) if x)
        score = max(2 * total, 0.0)
        if kk >= min_support and round(score, 8) >= min_llr:
            out[(s, g)] = score
    return out


tokens = st.sampled_from(["a", "b", "c", "", "A", "é", "a\tb"])
lines = st.lists(
    st.builds(lambda xs, tail: " ".join(xs) + tail, st.lists(tokens, min_size=0, max_size=3), st.sampled_from(["", " ", "  "])),
    min_size=0,
    max_size=25,
)


@settings(max_examples=15, deadline=None)
@given(values=lines, min_support=st.integers(1, 3))
def test_g2_matches_brute_force(spark, values, min_support):
    got = {(r.source, r.target): r.score for r in g2_collocations(parse_pairs(lines_df(spark, values)), min_support=min_support, min_llr=0.0).collect()}
    exp = brute_force_g2(values, min_support, 0.0)
    assert set(got) == set(exp)
    for key, score in exp.items():
        assert abs(got[key] - score) < 1e-7


def test_raising_support_keeps_scores(spark):
    values = ["a b", "a b", "a c", "b c", "b c", "b c", "c a", "a b", "c b"]
    pairs = parse_pairs(lines_df(spark, values))
    one = {(r.source, r.target): r.score for r in g2_collocations(pairs, min_support=1, min_llr=0.0).collect()}
    two = {(r.source, r.target): r.score for r in g2_collocations(pairs, min_support=2, min_llr=0.0).collect()}
    assert set(two) <= set(one)
    assert all(one[k] == v for k, v in two.items())


def test_association_table_laws(spark):
    pairs = parse_pairs(lines_df(spark, PAIR_FILE + ["on rain", "rain on"]))
    rows = association_table(pair_counts(pairs)).collect()
    assert math.isclose(sum(r.frequency for r in rows), 1.0)
    for r in rows:
        cells = [r.pair_count, r.head_count - r.pair_count, r.tail_count - r.pair_count,
                 r.total - r.head_count - r.tail_count + r.pair_count]
        assert min(cells) >= 0 and sum(cells) == r.total
        assert r.g2 >= 0


def test_scored_pairs_per_group(spark):
    df = spark.createDataFrame(
        [(d, s, t) for d in ("x", "y") for s, t in [(p.split()[0], p.split()[1]) for p in PAIR_FILE]],
        "day string, source string, target string",
    )
    per_day = scored_pairs(df, min_support=1, min_llr=0.0, by=["day"]).where(F.col("day") == "x").collect()
    assert {(r.source, r.target): r.score for r in per_day} == {k: v[5] for k, v in EXPECTED.items()}


@settings(max_examples=20, deadline=None)
@given(cells=st.tuples(*[st.integers(0, 10**6)] * 4))
def test_g2_unchanged_by_transposition(spark, cells):
    a, b, c, d = cells
    df = spark.createDataFrame([(a, b, c, d)], "a long, b long, c long, d long")
    one, two = df.select(g2_score("a", "b", "c", "d"), g2_score("a", "c", "b", "d")).first()
    assert one >= 0 and abs(one - two) <= 1e-6 * max(1.0, one)


def test_results_do_not_depend_on_partitioning(spark):
    import random

    rng = random.Random(1)
    values = [f"t{rng.randrange(30)} t{rng.randrange(30)}" for _ in range(3000)]
    base = lines_df(spark, values)
    results = []
    for parts in (1, 3, 17):
        pairs = parse_pairs(base.repartition(parts))
        results.append(sorted(tuple(r) for r in g2_collocations(pairs, min_support=2, min_llr=0.0).collect()))
    assert results[0] == results[1] == results[2]


def test_marginals_and_algorithm_choice(spark):
    from tandem.operators.association import marginals
    from tandem.operators.collocation import collocations

    pairs = parse_pairs(lines_df(spark, PAIR_FILE))
    counts = pair_counts(pairs)
    heads = {r.source: r.head_count for r in marginals(counts, "head").collect()}
    tails = {r.target: r.tail_count for r in marginals(counts, "tail").collect()}
    assert heads == {"rain": 4, "falls": 1, "on": 1, "roofs": 1, "stops": 1, "at": 1}
    assert tails == {"falls": 2, "on": 1, "roofs": 1, "stops": 2, "leak": 1, "at": 1, "dusk": 1}
    with pytest.raises(ValueError):
        marginals(counts, "middle")
    assert collocations(pairs, "freq").count() == 7
    assert collocations(pairs, "g_2").count() == 2
    with pytest.raises(ValueError):
        collocations(pairs, "pmi")
