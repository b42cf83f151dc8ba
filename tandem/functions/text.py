"""Splitting raw lines and text into tokens with built-in Spark expressions.

All tokens are compared exactly: no case folding, no Unicode normalisation and
no punctuation stripping.  The white-space class is the ASCII one used by the
JVM's ``\\s``; a no-break space (U+00A0) is *not* white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, line feed, vertical tab,
# form feed, carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_spaces(value: str | Column) -> Column:
    """Remove trailing U+0020 spaces only (tabs and no-break spaces stay)."""
    return F.rtrim(_col(value))


def pair_line_fields(value: str | Column) -> Column:
    """Fields of a pair line: trailing spaces removed, split at each single space.

    Returns an array of at most three elements; the third, when present, holds
    the unsplit rest of the line, which a pair ignores.  A line is a
    well-formed pair exactly when the array has two or more elements.  Empty
    fields (from a doubled or leading space) are kept as empty-string tokens.
    """
    return F.split(strip_trailing_spaces(value), " ", 3)


def pair_line_field_count(value: str | Column) -> Column:
    """Number of fields of a pair line (0 for an empty or all-space value)."""
    trimmed = strip_trailing_spaces(value)
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, " ")))


def entry_line_fields(value: str | Column) -> Column:
    """Fields of a parent/children line.

    Trailing white space is removed and the rest is split at runs of white
    space.  The first field is the parent; it is the empty string when the line
    starts with white space.  An empty or all-white-space line gives ``[""]``.
    """
    trimmed = F.regexp_replace(_col(value), WHITESPACE_CLASS + "+\\z", "")
    return F.split(trimmed, WHITESPACE_CLASS + "+")


def tokenize(text: str | Column) -> Column:
    """Tokens of running text: maximal runs of non-white-space characters.

    A null text yields an empty array, so it contributes no tokens or pairs.
    Splitting at runs of white space leaves an empty field only at either
    end, which the filter drops.
    """
    fields = F.split(_col(text), WHITESPACE_CLASS + "+")
    return F.coalesce(F.filter(fields, lambda x: x != ""), F.array().cast("array<string>"))
