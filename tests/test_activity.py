"""Daily activity summaries against exact counts, and their upkeep from day to day."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tandem.operators.activity import PRECISION, add_days, read_summaries, rolling_activity


def test_new_days_do_not_read_earlier_lines(spark, scratch):
    at = lambda day, hour: dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)
    schema = "source string, target string, arrived_at timestamp"
    table = os.path.join(scratch, "activity")
    add_days(spark.createDataFrame([("a", "b", at(1, 5)), ("", "b", at(1, 6)), ("a", "b", at(2, 1)), ("x", "y", None)], schema), table, stored=False)
    # The lines of the first day are gone; those of the second day have grown since it was summarised.
    add_days(spark.createDataFrame([("lost", "lost", at(1, 7)), ("a", "b", at(2, 1)), ("c", "b", at(2, 9)), ("a", "d", at(4, 0))], schema), table)
    rows = rolling_activity(read_summaries(spark, table), days=(1, 3)).collect()
    found = {(r.day.day, r.days): (r.lines, round(r.distinct_pairs), round(r.distinct_tokens)) for r in rows}
    assert found == {(1, 1): (2, 2, 3), (1, 3): (2, 2, 3), (2, 1): (2, 2, 3), (2, 3): (4, 3, 4), (4, 1): (1, 1, 2), (4, 3): (3, 3, 4)}


def test_summaries_have_a_fixed_size(spark, scratch):
    rows = spark.range(300_000).select(F.col("id").cast("string").alias("source"), F.lit("t").alias("target"), F.lit(dt.datetime(2026, 3, 1)).alias("arrived_at"))
    add_days(rows, scratch + "/activity", stored=False)
    sizes = read_summaries(spark, scratch + "/activity").select(F.octet_length("pairs"), F.octet_length("tokens")).first()
    assert max(sizes) <= 2**PRECISION + 1000
