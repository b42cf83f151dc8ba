"""Text sinks for scored results: one ``a,b,score`` line per row.

The format has no header and no quoting, as downstream readers expect.  A
token holding a comma therefore cannot be read back unambiguously; callers
that need an exact round trip should write parquet instead.  Output goes
through Spark's save modes, so an existing folder is refused unless the caller
asks for ``mode="overwrite"``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scored_line(columns: Sequence[str]) -> Column:
    """``a,b,score`` with the score in the JVM's round-trip text form."""
    return F.concat_ws(",", *[F.col(c).cast("string") for c in columns]).alias("value")


def write_scored_lines(df: DataFrame, columns: Sequence[str], path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as text lines of ``columns`` joined by commas.

    The row order of ``df`` is kept: a globally sorted frame gives part files
    whose concatenation is in sort order.
    """
    df.select(scored_line(columns)).write.mode(mode).text(path)


def write_scored_csv(df: DataFrame, columns: Sequence[str], path: str, mode: str = "errorifexists") -> None:
    """Write ``columns`` as quoted CSV, which tokens holding commas survive."""
    df.select(*columns).write.mode(mode).option("quoteAll", "true").option("escape", '"').csv(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """Write ``df`` as a table in ``fmt`` with a Spark save mode."""
    df.write.mode(mode).format(fmt).save(path)
