"""Word expressions and row keys that the corpus operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: all ASCII characters but digits and lower-case letters.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    Texts without other letters take Spark's byte-wise ``lower``, which gives the same result sooner.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def tokens_of(text: Column) -> Column:
    """What ASCII white space separates in ``text``, as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def words_of(text: Column) -> Column:
    """The lower-case words of ``text`` as an array; a null text has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BREAK), "")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once.

    A lambda works out all it refers to again for each element, but not its own arguments.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def keyed_texts(docs: DataFrame, *also: str) -> DataFrame:
    """``doc_id, text_key, text`` and ``also``; ``text_key`` tells rows of one doc_id apart."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text", *also)


def same_rows(left: DataFrame, right: DataFrame, how: str, *also: str) -> DataFrame:
    """Join on ``doc_id`` (null equals null), ``text_key`` and the columns ``also``, keeping the left's."""
    keys = ["doc_id", "text_key", *also]
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    on = left["doc_id"].eqNullSafe(right["_doc_id"])
    for k in keys[1:]:
        on = on & (left[k] == right[f"_{k}"])
    return left.join(right, on, how).drop(*(f"_{k}" for k in keys))


def matching_rows(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose ``doc_id, text_key`` is in ``rows`` or, with
    ``how`` as ``left_anti``, is not.
    """
    rows = bounded(rows.select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key")))
    on = docs["doc_id"].eqNullSafe(rows["_doc_id"]) & (F.xxhash64(docs["text"]) == rows["_text_key"])
    return docs.join(rows, on, how)


def bounded(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows (short ones, some 100 bytes each).

    A larger table is left to an ordinary join.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
