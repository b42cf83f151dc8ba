"""Result tables updated by repeated runs or streaming micro-batches.

Two layouts, both safe when a run or a micro-batch is repeated, and neither
ever deletes anything:

* a *changelog* table: each batch writes the rows whose value changed into
  ``batch_id=<n>/attempt=<id>``; the current table is the latest row per key.
  A repeated batch adds an identical attempt, which reads the same;
* a *versioned* table: each run writes a complete new version into
  ``version=<n>/attempt=<id>``; readers take one complete attempt of the
  newest complete version.

Spark commits a write only when every task has finished, so a failed attempt
leaves no data files behind, only its ``_temporary`` folder, which readers skip.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def attempt_path(base: str) -> str:
    """A new ``attempt=`` folder under ``base`` (the id always reads as text)."""
    return posixpath.join(base, f"attempt=r{uuid.uuid4().hex[:16]}")


def write_changelog(batch: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows under partition ``batch_id``."""
    batch.write.parquet(attempt_path(posixpath.join(table, f"batch_id={batch_id}")))


def read_changelog(
    spark: SparkSession,
    table: str,
    keys: Sequence[str],
    values: Sequence[str],
    base: str | None = None,
) -> DataFrame:
    """The current table: for each key, its values from the latest batch.

    With ``base``, a table written by :func:`compact_changelog`, only the
    batches after the ones folded into it are read (the ``batch_id``
    partition filter prunes the older folders).
    """
    log = spark.read.parquet(table)
    if base is not None:
        folded = spark.read.parquet(base)
        last = folded.agg(F.max("batch_id")).first()[0]
        if last is not None:
            log = log.where(F.col("batch_id") > F.lit(last))
        log = folded.unionByName(log.select(*folded.columns))
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def compact_changelog(
    spark: SparkSession, table: str, keys: Sequence[str], values: Sequence[str], into: str
) -> int | None:
    """Write the latest row per key of a changelog to the new table ``into``.

    Each row keeps the ``batch_id`` it came from, so later batches still win
    when ``into`` is passed as ``base`` to :func:`read_changelog`.  Returns
    the last batch folded in.  Nothing is deleted: old batch folders are
    skipped by later reads, and their removal is left to the table's owner.
    """
    log = spark.read.parquet(table)
    last = log.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    upto = log.where(F.col("batch_id") <= F.lit(last))
    latest = upto.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("_v"))
    latest.select(*keys, *[F.col("_v")[v].alias(v) for v in [*values, "batch_id"]]).write.parquet(into)
    return last


def _complete_attempts(spark: SparkSession, folder) -> list[str]:
    """Folders of complete attempts, oldest first."""
    fs, _ = _fs(spark, folder.toString())
    path_cls = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    done = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("attempt=") and fs.exists(path_cls(status.getPath(), "_SUCCESS")):
            done.append((status.getModificationTime(), status.getPath().toString()))
    return [path for _, path in sorted(done)]


def versions(spark: SparkSession, table: str) -> list[int]:
    """Versions with at least one complete attempt, oldest first."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("version=") and _complete_attempts(spark, status.getPath()):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def write_version(df: DataFrame, table: str, version: int) -> None:
    """Write a complete version as a new attempt; a repeat adds another attempt."""
    df.write.parquet(attempt_path(posixpath.join(table, f"version={version}")))


def read_version(spark: SparkSession, table: str, version: int | None = None, schema=None) -> DataFrame | None:
    """The newest complete attempt of ``version`` (default the newest), or None."""
    if version is None:
        found = versions(spark, table)
        if not found:
            return None
        version = found[-1]
    _, folder = _fs(spark, posixpath.join(table, f"version={version}"))
    attempts = _complete_attempts(spark, folder)
    if not attempts:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(attempts[-1])


def read_versions(spark: SparkSession, table: str, numbers: Sequence[int]) -> DataFrame:
    """The newest complete attempts of several versions as one table, with the column ``version``."""
    folders = (_fs(spark, posixpath.join(table, f"version={n}"))[1] for n in numbers)
    paths = [_complete_attempts(spark, folder)[-1] for folder in folders]
    return spark.read.option("basePath", table).parquet(*paths).drop("attempt")


def previous_version(spark: SparkSession, table: str, before: int) -> int | None:
    """The newest complete version older than ``before``."""
    older = [v for v in versions(spark, table) if v < before]
    return older[-1] if older else None
