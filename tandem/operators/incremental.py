"""Keeping a stored table of pair counts current, one arrival day at a time.

Each day's counts are a version of their own, so merging a day writes that day
only, and merging it again replaces it: nothing is counted twice.  A stopped run
resumes at the first day that is missing.  So that readers need not add up every
day there ever was, all but the newest days are folded into one table now and
then.  Folding writes a new table and names the day it reaches; readers add the
days after it.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.functions.timeparts import utc_date
from tandem.operators.association import pair_counts
from tandem.session import new_path
from tandem.sources.versioned import read_version, read_versions, versions, write_version

#: Days that readers add up before they are folded.
FOLD_AFTER = 7
_COUNTS = ["source", "target", "pair_count"]
# Versions of the folded table: its number, then the last day in it as YYYYMMDD.
_DAY_DIGITS = 10**8


def _day_number(day: dt.date) -> int:
    return int(day.strftime("%Y%m%d"))


def _days_table(table: str) -> str:
    return posixpath.join(table, "days")


def _folded_table(table: str) -> str:
    return posixpath.join(table, "folded")


def _last_fold(spark: SparkSession, table: str) -> tuple[int, int]:
    """The number of the newest folded table and the last day in it; zeros if there is none."""
    found = versions(spark, _folded_table(table))
    return divmod(found[-1], _DAY_DIGITS) if found else (0, 0)


def _counts_upto(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """Stored counts of all days to ``upto`` (default all), from the folded table if it reaches no further."""
    number, folded = _last_fold(spark, table)
    if upto is not None and folded > upto:
        folded = 0
    days = [v for v in versions(spark, _days_table(table)) if v > folded and (upto is None or v <= upto)]
    counts = spark.createDataFrame([], "source string, target string, pair_count bigint")
    if days:
        counts = read_versions(spark, _days_table(table), days).select(*_COUNTS)
    if folded:
        counts = counts.unionByName(read_version(spark, _folded_table(table), number * _DAY_DIGITS + folded))
    return counts.groupBy("source", "target").agg(F.sum("pair_count").alias("pair_count"))


def fold_days(spark: SparkSession, table: str, upto: int) -> None:
    """Write one table with the counts of all days to ``upto`` (YYYYMMDD; 0 for none)."""
    number, _ = _last_fold(spark, table)
    write_version(_counts_upto(spark, table, upto), _folded_table(table), (number + 1) * _DAY_DIGITS + upto)


def day_pairs(pairs: DataFrame, day: dt.date) -> DataFrame:
    """The pairs that arrived on UTC ``day`` (a range filter the scan can push down)."""
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return pairs.where((F.col("arrived_at") >= F.lit(start)) & (F.col("arrived_at") < F.lit(end)))


def merge_day(spark: SparkSession, pairs: DataFrame, table: str, day: dt.date, delta: DataFrame | None = None) -> None:
    """Store the counts of the pairs that arrived on UTC ``day``, in place of any stored before.

    ``delta`` may carry that day's counts precomputed; otherwise they are
    counted from ``pairs``.
    """
    number = _day_number(day)
    if delta is None:
        delta = pair_counts(day_pairs(pairs, day))
    if number <= _last_fold(spark, table)[1]:
        # Readers take this day from the folded table: first let that end before the day.
        fold_days(spark, table, max((v for v in versions(spark, _days_table(table)) if v < number), default=0))
    write_version(delta.select(*_COUNTS), _days_table(table), number)


def pending_days(spark: SparkSession, pairs: DataFrame, table: str) -> list[dt.date]:
    """Arrival days to merge, oldest first: those not stored, and those that gained rows since."""
    counts = pairs.groupBy(utc_date("arrived_at").alias("d")).count().where("d is not null").orderBy("d").collect()
    done, stored = versions(spark, _days_table(table)), {}
    if done:
        days = read_versions(spark, _days_table(table), done)
        stored = dict(days.groupBy("version").agg(F.sum("pair_count")).collect())
    return [day for day, n in counts if stored.get(_day_number(day)) != n]


def run_incremental(spark: SparkSession, pairs: DataFrame, table: str) -> DataFrame:
    """Merge every pending day in order and return the current counts.

    The pending days' counts are taken in one scan, written partitioned by
    day, and each merge then reads only its own day's partition.
    """
    days = pending_days(spark, pairs, table)
    if days:
        first = dt.datetime.combine(days[0], dt.time(), dt.timezone.utc)
        pending = pairs.where(F.col("arrived_at") >= F.lit(first)).withColumn("day", utc_date("arrived_at"))
        deltas_path = new_path(spark, "daily-deltas")
        pair_counts(pending.where(F.col("day").isin(days)), by=["day"]).write.partitionBy("day").parquet(deltas_path)
        deltas = spark.read.parquet(deltas_path)
        for day in days:
            merge_day(spark, pairs, table, day, deltas.where(F.col("day") == F.lit(day)))
    _, folded = _last_fold(spark, table)
    recent = [v for v in versions(spark, _days_table(table)) if v > folded]
    if len(recent) > FOLD_AFTER:
        fold_days(spark, table, recent[-2])  # the newest day may not be over yet
    return _counts_upto(spark, table)


def stored_table_path(base: str) -> str:
    return posixpath.join(base, "pair_counts")
