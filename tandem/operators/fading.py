"""Counts that fade with time: an occurrence weighs 1 when it arrives and half as much after each day.

A count that has faded below ``FORGOTTEN`` is dropped, and starts anew with the next occurrence.  A fresh occurrence
takes six and a half days to fade that far, so nothing is forgotten between two occurrences on one day.
That is why a day's occurrences can be summed up first, in any order, and only one entry per day has to be taken in turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FORGOTTEN = 0.01
_DAY = 86_400_000_000.0


def _halved(count: Column, since: Column, until: Column) -> Column:
    return count * F.pow(F.lit(2.0), (since - until) / _DAY)


def day_entries(rows: DataFrame, at: str) -> DataFrame:
    """``source, target, first, last, count`` for each pair and UTC day: its count faded to ``last``, its newest time in microseconds."""
    micros = F.unix_micros(at)
    start = micros - F.pmod(micros, F.lit(int(_DAY)))
    rows = rows.select("source", "target", micros.alias("at"), start.alias("day"))
    grown = F.sum(F.pow(F.lit(2.0), (F.col("at") - F.col("day")) / _DAY))
    days = rows.groupBy("source", "target", "day").agg(F.min("at").alias("first"), F.max("at").alias("last"), grown.alias("count"))
    return days.withColumn("count", _halved(F.col("count"), F.col("day"), F.col("last"))).drop("day")


def faded_counts(entries: DataFrame) -> DataFrame:
    """``source, target, last, count`` from the entries of each pair, taken in order of time.

    A pair has one entry for each day at most, and one for its earlier count.
    """
    start = F.struct(F.lit(0).cast("long").alias("last"), F.lit(0.0).alias("count"))

    def add(so_far: Column, entry: Column) -> Column:
        kept = _halved(so_far["count"], so_far["last"], entry["first"]) >= FORGOTTEN
        last = F.greatest(so_far["last"], entry["last"])
        before = F.when(kept, _halved(so_far["count"], so_far["last"], last)).otherwise(0.0)
        return F.struct(last.alias("last"), (before + _halved(entry["count"], entry["last"], last)).alias("count"))

    ordered = F.array_sort(F.collect_list(F.struct("first", "last", "count")))
    folded = entries.groupBy("source", "target").agg(ordered.alias("entries"))
    return folded.select("source", "target", F.aggregate("entries", start, add).alias("sum")).select("source", "target", "sum.*")


def still_counted(counts: DataFrame, now: Column) -> Column:
    """What is left of each ``count`` at ``now`` (microseconds), or null if it is forgotten."""
    left = _halved(F.col("count"), F.col("last"), now)
    return F.when(left >= FORGOTTEN, left)
