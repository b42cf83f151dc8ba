"""The file-to-file jobs on plain text files, one line of a landed table per text line.

The line tables are first exported as text, which is how other systems deliver and expect them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tandem.plans.entry_lines import COOCCUR_TOP_SQL
from tandem.plans.jobs import run_collocation, run_cooccurrence
from tandem.plans.pair_lines import COLLOC_G2_SQL
from tandem.session import new_path
from tandem.sources.tables import table_path


def land_as_text(spark: SparkSession, tables_dir: str, table: str) -> str:
    """Write the ``value`` column of a line table as text files; return the folder."""
    path = new_path(spark, f"{table}-text")
    spark.read.parquet(table_path(tables_dir, table)).select("value").write.text(path)
    return path


def colloc_g2_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """G2 collocation job reading pair lines from text files."""
    src = land_as_text(spark, tables_dir, "pair_lines")
    return run_collocation(spark, src, new_path(spark, "colloc-g2-text"), algo="g_2", fmt="text")


def cooccur_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-occurrence job reading entry lines from text files."""
    src = land_as_text(spark, tables_dir, "entry_lines")
    return run_cooccurrence(spark, src, new_path(spark, "cooccur-text"), fmt="text")


COLLOC_G2_TEXT_JOB_SQL = COLLOC_G2_SQL
COOCCUR_TEXT_JOB_SQL = COOCCUR_TOP_SQL
