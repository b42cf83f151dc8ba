"""Readers for saved results: ``source,target,score`` and ``word,neighbor,count`` lines.

Saved results are plain comma-separated text without quoting, so a token that
itself holds a comma cannot be told apart from a field separator.  The readers
split at every comma, drop trailing empty fields, ignore extra fields and keep
only lines whose third field is a number of the expected kind.  Everything
else is set aside with its ``line_id`` and ``value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tandem.sources.lines import ParsedLines

# A decimal with optional sign, fraction and exponent, or one of the JVM's
# spellings of the special doubles.
_DOUBLE_TEXT = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)\z"
# An optional sign followed by digits only.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def comma_fields(value: str | Column = "value") -> Column:
    """Fields of a line split at every comma, trailing empty fields dropped."""
    v = F.col(value) if isinstance(value, str) else value
    return F.split(F.regexp_replace(v, ",+\\z", ""), ",")


def _score_text(fields: Column) -> Column:
    return F.when(F.size(fields) >= 3, F.get(fields, 2))


def scored_pair_score(value: str | Column = "value") -> Column:
    """The score of a saved collocation line, or null when the line is malformed."""
    text = F.trim(_score_text(comma_fields(value)))
    return F.when(text.rlike(_DOUBLE_TEXT), text.try_cast("double"))


def scored_neighbor_count(value: str | Column = "value") -> Column:
    """The count of a saved neighbour line, or null when malformed or out of range."""
    text = _score_text(comma_fields(value))
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def _parse(lines: DataFrame, names: tuple[str, str, str], number: Column, keep: list[str], strict: bool) -> ParsedLines:
    if strict:
        kind = "double" if names[0] == "source" else "bigint"
        wrong = F.concat(F.lit("malformed result line: "), F.coalesce("value", F.lit("null")))
        number = F.coalesce(number, F.raise_error(wrong).cast(kind))
    fields = comma_fields("value")
    staged = lines.select(
        *keep, "value", F.get(fields, 0).alias("_a"), F.get(fields, 1).alias("_b"), number.alias("_n")
    )
    ok = F.col("_n").isNotNull()
    parsed = staged.where(ok).select(
        *keep, F.col("_a").alias(names[0]), F.col("_b").alias(names[1]), F.col("_n").alias(names[2])
    )
    malformed = staged.where(~ok).select(*keep, "value")
    return ParsedLines(parsed, malformed)


def parse_scored_pairs(lines: DataFrame, keep: list[str] | None = None, strict: bool = False) -> ParsedLines:
    """Saved collocation lines as ``source, target, score double``; ``strict`` fails on a malformed one."""
    keep = keep if keep is not None else ["line_id"]
    return _parse(lines, ("source", "target", "score"), scored_pair_score("value"), keep, strict)


def parse_scored_neighbors(lines: DataFrame, keep: list[str] | None = None, strict: bool = False) -> ParsedLines:
    """Saved neighbour lines as ``word, neighbor, score bigint``; ``strict`` fails on a malformed one."""
    keep = keep if keep is not None else ["line_id"]
    return _parse(lines, ("word", "neighbor", "score"), scored_neighbor_count("value"), keep, strict)


def read_scored_pair_files(spark, path: str) -> ParsedLines:
    """Saved collocation text files (a folder or glob) as ``file_name, source, target, score``."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), "value")
    return parse_scored_pairs(lines, keep=["file_name"])


def read_scored_neighbor_files(spark, path: str) -> ParsedLines:
    """Saved neighbour text files (a folder or glob) as ``file_name, word, neighbor, score``."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), "value")
    return parse_scored_neighbors(lines, keep=["file_name"])
