"""Cleaning, suggestions, surging pairs and comparisons of saved results, over small made-up tables."""

import datetime as dt

import pytest

from tandem.operators import recommendations
from tandem.operators.cleaning import merge_repeats, unify_spellings
from tandem.operators.recommendations import recommend
from tandem.operators.trends import trending_pairs
from tandem.sources.scored import parse_scored_pairs


def test_names_take_their_most_frequent_spelling(spark):
    rows = [(1, "Ann", " ann "), (2, "ann", "BOB"), (3, "", None), (4, "Bob", "  ")]
    clean = unify_spellings(spark.createDataFrame(rows, "id int, a string, b string"), ["a", "b"])
    assert sorted(map(tuple, clean.collect())) == [(1, "ann", "ann"), (2, "ann", "BOB"), (3, None, None), (4, "BOB", None)]


def test_repeated_records_merge_and_name_their_replacement(spark):
    rows = [(5, "x", None), (2, "x", None), (9, "x", 1), (7, "x", None), (1, None, None)]
    merged = merge_repeats(spark.createDataFrame(rows, "id int, a string, b int"), "id")
    assert sorted(map(tuple, merged.records.select("id", "copies").collect())) == [(1, 1), (2, 3), (9, 1)]
    assert sorted(map(tuple, merged.replaced.collect())) == [(5, 2), (7, 2)]


def test_suggestions_leave_out_what_the_parent_has(spark):
    owned = spark.createDataFrame([("p", "a"), ("p", "a"), ("p", "b"), ("q", "z")], "parent string, child string")
    indicators = spark.createDataFrame(
        [("a", "b", 9.0), ("a", "c", 1.5), ("b", "c", 2.25), ("b", "d", 3.75), ("c", "e", 8.0)],
        "word string, neighbor string, g2 double",
    )
    got = recommend(owned, indicators, top=5).orderBy("rank").collect()
    assert list(map(tuple, got)) == [("p", "c", 3.75, 2, 1), ("p", "d", 3.75, 1, 2)]
    assert recommend(owned, indicators, top=1).count() == 1


def test_suggestions_are_added_up_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "TASK_ROWS", 10, raising=False)
    owned = spark.createDataFrame([(f"p{i % 90}", f"c{i}") for i in range(900)], "parent string, child string")
    indicators = spark.createDataFrame([(f"c{i}", "new", 1.0) for i in range(900)], "word string, neighbor string, g2 double")
    found = recommend(owned, indicators)
    assert "REPARTITION_BY_NUM" in (plan := found._jdf.queryExecution().executedPlan().toString()) and ", 90)" in plan
    assert sorted((r.parent, r.child, r.score, r.support) for r in found.collect()) == sorted((f"p{i}", "new", 10.0, 10) for i in range(90))


def test_only_pairs_whose_share_grew_are_trending(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [(day(1), "old", "x")] * 50 + [(day(8), "old", "x")] * 10 + [(day(8), "new", "x")] * 10 + [(day(20), "new", "x")] * 9
    got = trending_pairs(spark.createDataFrame(rows, "day date, source string, target string")).collect()
    assert [(r.day, r.source, r.day_count, r.before_count, r["rank"]) for r in got] == [(day(8), "new", 10, 0, 1)]


def test_strict_reading_shows_the_malformed_line(spark):
    lines = spark.createDataFrame([(1, "a,b,1.5"), (2, "a,b,none")], "line_id long, value string")
    with pytest.raises(Exception, match="a,b,none"):
        parse_scored_pairs(lines, strict=True).parsed.collect()
