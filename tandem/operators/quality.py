"""Validation reports of landed line files, one row per landing file.

Both reports aggregate twice: first per (file, line id), then per file.  The
repeat count then falls out of the second level (rows minus line ids), so no
distinct aggregate is needed and Spark need not duplicate every row to plan
one; both levels aggregate map-side, so a line re-delivered many times or a
very large file does not concentrate rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.functions.text import WHITESPACE_CLASS, entry_line_fields, pair_line_fields
from tandem.functions.timeparts import utc_date


def _n(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def pair_lines_quality(lines: DataFrame) -> DataFrame:
    """Per file: lines, well_formed, malformed, blank_side, repeats, null_logged.

    ``repeats`` is rows minus distinct ``line_id`` values, since a re-delivered
    line repeats its whole row in the same file.
    """
    fields = pair_line_fields("value")
    staged = lines.select(
        "file_name",
        "line_id",
        "logged_at",
        (F.coalesce(F.size(fields), F.lit(0)) >= 2).alias("_ok"),
        F.get(fields, 0).alias("_s"),
        F.get(fields, 1).alias("_t"),
    )
    per_line = staged.groupBy("file_name", "line_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        _n(F.col("_ok")).alias("_ok"),
        _n(F.col("_ok") & ((F.col("_s") == "") | (F.col("_t") == ""))).alias("_blank"),
        _n(F.col("logged_at").isNull()).alias("_null"),
    )
    return per_line.groupBy("file_name").agg(
        F.sum("_rows").cast("bigint").alias("lines"),
        F.sum("_ok").cast("bigint").alias("well_formed"),
        (F.sum("_rows") - F.sum("_ok")).cast("bigint").alias("malformed"),
        F.sum("_blank").cast("bigint").alias("blank_side"),
        (F.sum("_rows") - F.count("line_id")).cast("bigint").alias("repeats"),
        F.sum("_null").cast("bigint").alias("null_logged"),
    )


def entry_lines_quality(lines: DataFrame) -> DataFrame:
    """Per file: lines, with_children, lead_space, repeats, max_children."""
    fields = entry_line_fields("value")
    n_children = F.greatest(F.coalesce(F.size(fields), F.lit(1)) - 1, F.lit(0))
    staged = lines.select(
        "file_name",
        "entry_id",
        n_children.alias("_k"),
        F.col("value").rlike("^" + WHITESPACE_CLASS).alias("_lead"),
    )
    per_line = staged.groupBy("file_name", "entry_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        _n(F.col("_k") > 0).alias("_with"),
        _n(F.col("_lead")).alias("_lead"),
        F.max("_k").alias("_max"),
    )
    return per_line.groupBy("file_name").agg(
        F.sum("_rows").cast("bigint").alias("lines"),
        F.sum("_with").cast("bigint").alias("with_children"),
        F.sum("_lead").cast("bigint").alias("lead_space"),
        (F.sum("_rows") - F.count("entry_id")).cast("bigint").alias("repeats"),
        F.coalesce(F.max("_max"), F.lit(0)).cast("bigint").alias("max_children"),
    )


def lateness_report(lines: DataFrame, written: str = "logged_at", arrived: str = "arrived_at") -> DataFrame:
    """Per UTC arrival day: how late lines arrive after they were written.

    ``late_1h`` and ``late_1d`` count lines arriving more than an hour or a
    day after they were written, ``ahead`` those written after they arrived,
    ``null_written`` those with no writing time; ``max_late_hours`` is the
    largest delay.  It shows which lateness limit a windowed stream needs.
    """
    delay = (F.unix_micros(arrived) - F.unix_micros(written)) / F.lit(3_600_000_000.0)
    staged = lines.select(utc_date(arrived).alias("day"), F.col(written).isNull().alias("_null"), delay.alias("_d"))
    return staged.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        _n(F.col("_null")).alias("null_written"),
        _n(F.col("_d") < 0).alias("ahead"),
        _n(F.col("_d") > 1.0).alias("late_1h"),
        _n(F.col("_d") > 24.0).alias("late_1d"),
        F.max("_d").alias("max_late_hours"),
    )
