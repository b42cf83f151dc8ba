"""Ranks over a whole table, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tandem.session import materialize

#: ``monotonically_increasing_id`` counts the rows of a partition in its lower 33 bits.
_ROW_BITS = 33


def sorted_parts(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df`` sorted by ``order`` and written, with each row's range ``part`` and its place ``at`` in it, from 0.

    All rows of a part come before those of the next one.  ``order`` should tell rows apart, so that
    many equal rows do not end up in one part.
    """
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    rows = rows.withColumns({"part": F.shiftright("_id", _ROW_BITS), "at": F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1)})
    return materialize(rows.drop("_id"), "sorted-parts")


def over_parts(parts: DataFrame, value: Column, combine: Callable, initial: int | float, backwards: bool = False) -> DataFrame:
    """``part, others``: ``value``, an aggregate of each part, combined over all parts before it (after it if ``backwards``).

    One value per part passes through the Spark driver.
    """
    rows = parts.groupBy("part").agg(value.alias("value")).orderBy("part").collect()
    rows = rows[::-1] if backwards else rows
    others = accumulate((row["value"] for row in rows), combine, initial=initial)
    schema = f"part long, others {'long' if isinstance(initial, int) else 'double'}"
    return F.broadcast(parts.sparkSession.createDataFrame([(row["part"], other) for row, other in zip(rows, others)], schema))


def with_rank(df: DataFrame, *order: Column | str, name: str = "rank") -> DataFrame:
    """``df`` with each row's place in ``order`` over the whole table, from 1, as the long column ``name``.

    ``df`` has no columns ``part``, ``at`` and ``others``.
    """
    rows = sorted_parts(df, *order)
    ranked = rows.join(over_parts(rows, F.count("*"), add, 0), "part").withColumn(name, F.col("others") + F.col("at") + 1)
    return ranked.drop("part", "at", "others")
