"""Cleaning a table of records: one spelling per name, and records entered twice merged."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.session import materialize


class Merged(NamedTuple):
    """``records``: one row per distinct record with its number of ``copies``.

    ``replaced``: ``<id>, replaced_by`` for every row that another one stands for.
    """

    records: DataFrame
    replaced: DataFrame


def unify_spellings(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` with the names in ``columns`` trimmed of spaces and spelled one way each.

    Names equal in lower case are one name.  It takes the spelling found most often over all of
    ``columns``, ties going to the smallest.  An empty name becomes null.
    """
    trimmed = rows.withColumns({c: F.nullif(F.trim(c), F.lit("")) for c in columns})
    names = trimmed.select(F.explode(F.array(*columns)).alias("name")).where("name is not null")
    spellings = names.groupBy("name").count().groupBy(F.lower("name").alias("_key")).agg(
        F.min(F.struct(-F.col("count"), "name"))["name"].alias("_spelling")
    )
    spellings = materialize(spellings, "spellings")
    for c in columns:
        trimmed = (
            trimmed.join(spellings, F.lower(c) == F.col("_key"), "left")
            .withColumn(c, F.col("_spelling"))
            .drop("_key", "_spelling")
        )
    return trimmed


def merge_repeats(rows: DataFrame, key: str) -> Merged:
    """Merge rows that are equal in every column but ``key``, null being equal to null.

    The smallest key stands for the others.  Both results are written tables.
    """
    rows = materialize(rows, "records")
    others = [c for c in rows.columns if c != key]
    merged = rows.groupBy(*others).agg(F.min(key).alias(key), F.count(F.lit(1)).alias("copies"))
    records = materialize(merged.select(key, "copies", *others), "merged-records")
    # As fields of one struct, nulls are equal to each other.
    kept = records.where("copies > 1").select(F.col(key).alias("replaced_by"), F.struct(*others).alias("record"))
    same = (F.struct(*others) == F.col("record")) & (F.col(key) != F.col("replaced_by"))
    return Merged(records, materialize(rows.join(kept, same).select(key, "replaced_by"), "replaced-records"))
