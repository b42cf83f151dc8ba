"""Parsers for raw pair lines and parent/children lines.

Both take a DataFrame with a ``value`` string column (plus whatever id
columns it carries) and return DataFrames, so they work on text files read with
``spark.read.text`` as well as on landed line tables.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.functions.text import entry_line_fields, pair_line_field_count, pair_line_fields, strip_trailing_spaces


class ParsedLines(NamedTuple):
    """Well-formed rows and the malformed rows set aside for quarantine."""

    parsed: DataFrame
    malformed: DataFrame


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file, folder or glob: ``file_name, value``."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value")
    )


def is_well_formed_pair(value: str | Column = "value") -> Column:
    """True when the line splits into at least two fields at single spaces."""
    return F.size(pair_line_fields(value)) >= 2


def parse_pairs(lines: DataFrame, keep: list[str] | None = None, value: str = "value") -> DataFrame:
    """Well-formed pair lines as ``source, target`` plus the ``keep`` columns.

    The line has its trailing spaces removed and is split at each single
    space; field 1 is the source, field 2 the target and the rest is ignored.
    Tabs and no-break spaces stay inside tokens and empty fields are tokens.
    Repeated lines are kept: every line counts.
    """
    keep = [c for c in (keep or []) if c != value]
    # A line has two fields exactly when a space is left in it, which is cheaper to test than to split.
    # The split never yields null tokens; saying so lets every branch of a plan share one scan and exchange.
    token = lambda i: F.coalesce(F.get("_f", i), F.lit(""))
    return (
        lines.where(strip_trailing_spaces(value).contains(" "))
        .select(*keep, pair_line_fields(value).alias("_f"))
        .select(*keep, token(0).alias("source"), token(1).alias("target"))
    )


def malformed_pairs(lines: DataFrame, keep: list[str] | None = None, value: str = "value") -> DataFrame:
    """Lines that do not split into a pair, with their field count (0 or 1)."""
    keep = [c for c in (keep or []) if c != value]
    return lines.where(
        F.col(value).isNull() | (F.size(pair_line_fields(value)) < 2)
    ).select(*keep, F.col(value), F.coalesce(pair_line_field_count(value), F.lit(0)).alias("fields"))


def split_pair_lines(
    lines: DataFrame, keep: list[str] | None = None, quarantine: list[str] | None = None
) -> ParsedLines:
    """Parsed pairs and the malformed lines, both lazy views of ``lines``."""
    return ParsedLines(
        parse_pairs(lines, keep),
        malformed_pairs(lines, quarantine if quarantine is not None else keep),
    )


def strict_pairs(lines: DataFrame, keep: list[str] | None = None, value: str = "value") -> DataFrame:
    """Like :func:`parse_pairs` but the job fails on the first malformed line."""
    keep = [c for c in (keep or []) if c != value]
    fields = pair_line_fields(value)
    checked = F.when(
        F.col(value).isNull() | (F.size(fields) < 2),
        F.raise_error(F.concat(F.lit("malformed pair line: "), F.coalesce(F.col(value), F.lit("null")))),
    ).otherwise(fields)
    return lines.select(*keep, checked.alias("_f")).select(
        *keep, F.get("_f", 0).alias("source"), F.get("_f", 1).alias("target")
    ).where(F.col("source").isNotNull() & F.col("target").isNotNull())


def parse_entries(lines: DataFrame, keep: list[str] | None = None, value: str = "value") -> DataFrame:
    """Parent/children lines as ``parent string, children array<string>``.

    Trailing white space is removed and the line is split at runs of white
    space.  The first field is the parent (empty when the line starts with
    white space); the rest, in order and with repeats, are the children.  Lines
    without children are dropped.
    """
    keep = [c for c in (keep or []) if c != value]
    fields = entry_line_fields(value)
    return (
        lines.select(*keep, fields.alias("_f"))
        .where(F.size("_f") >= 2)
        .select(
            *keep,
            F.get("_f", 0).alias("parent"),
            F.slice("_f", 2, F.size("_f") - 1).alias("children"),
        )
    )


def entry_children(value: str | Column = "value") -> Column:
    """The ordered children of an entry line (empty when it has none)."""
    fields = entry_line_fields(value)
    return F.when(F.size(fields) >= 2, F.slice(fields, 2, F.size(fields) - 1)).otherwise(
        F.array().cast("array<string>")
    )
