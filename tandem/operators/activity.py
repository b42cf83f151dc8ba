"""How many different pairs and tokens were active in any range of days, from small daily summaries.

A day's summary holds its number of lines and two HyperLogLog sketches of at most ``2 ** PRECISION`` bytes each, however
many lines the day has.  Sketches of several days merge into that of the range, so a pair that is active on several days
counts once, and no line is read again to answer a question.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.functions.timeparts import utc_date
from tandem.sources.versioned import read_changelog, write_changelog

#: The standard error of an estimate is 1.04 / sqrt(2 ** PRECISION), here 0.8 %.
PRECISION = 14
_VALUES = ["lines", "pairs", "tokens"]


def day_summaries(pairs: DataFrame, at: str = "arrived_at") -> DataFrame:
    """``day, lines, pairs, tokens``: one summary for each UTC day of ``at``; rows without a time are left out."""
    # Hashes, because sketches skip empty strings.
    source, target, pair = (F.hll_sketch_agg(F.xxhash64(*c), PRECISION) for c in (["source"], ["target"], ["source", "target"]))
    return pairs.where(F.col(at).isNotNull()).groupBy(utc_date(at).alias("day")).agg(
        F.count("*").alias("lines"), pair.alias("pairs"), F.hll_union(source, target).alias("tokens")
    )


def read_summaries(spark: SparkSession, table: str) -> DataFrame:
    """The stored summaries, the latest one of each day."""
    return read_changelog(spark, table, ["day"], _VALUES)


def add_days(pairs: DataFrame, table: str, at: str = "arrived_at", stored: bool = True) -> None:
    """Summarise the days of ``pairs`` that ``table`` lacks.

    Days before the newest stored one are complete and not read again; that one may have been summarised before it was
    over, so it is summarised anew.  Pass ``stored=False`` for a new table.
    """
    number = 0
    if stored:
        last = pairs.sparkSession.read.parquet(table).agg(F.max("day").alias("day"), F.max("batch_id").alias("number")).first()
        number = last["number"] + 1
        pairs = pairs.where(F.col(at) >= F.lit(dt.datetime.combine(last["day"], dt.time(), dt.timezone.utc)))
    write_changelog(day_summaries(pairs, at), table, number)


def rolling_activity(summaries: DataFrame, days: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """``day, days, lines, distinct_pairs, distinct_tokens`` for each summarised day and the ranges of ``days`` days that end with it.

    ``lines`` is exact, the others are estimates.
    """
    ranges = F.explode(F.array(*(F.lit(int(n)) for n in days)))
    reached = summaries.select("*", ranges.alias("days")).withColumn("end", F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))))
    merged = reached.groupBy(F.col("end").alias("day"), "days").agg(
        F.sum("lines").alias("lines"), F.hll_union_agg("pairs").alias("pairs"), F.hll_union_agg("tokens").alias("tokens")
    )
    estimates = (F.hll_sketch_estimate(c).cast("double").alias(f"distinct_{c}") for c in ("pairs", "tokens"))
    return merged.join(summaries.select("day"), "day", "left_semi").select("day", "days", "lines", *estimates)
