"""Streaming readers of landed line files and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tandem.sources.tables import ENTRY_LINES_SCHEMA, PAIR_LINES_SCHEMA


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str = "*.parquet",
    fmt: str = "parquet",
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Files landing in ``folder`` as a stream, oldest file first.

    ``max_files_per_trigger`` bounds each micro-batch, so a backlog is worked
    off in steps whose size does not grow with the backlog.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType, batch_bytes: int = 1 << 30) -> DataFrame:
    """The table ``<name>.parquet`` in ``tables_dir``, a single file or a folder of part files, as a stream.

    ``batch_bytes`` bounds each micro-batch by size, so many small files make few batches.
    """
    reader = spark.readStream.format("parquet").schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # As a pattern the path may name a file; a plain path has to be a folder.
    return reader.load(f"{tables_dir}/{name}.parque[t]")


def pair_line_stream(spark: SparkSession, folder: str, glob: str = "pair_lines*.parquet", **kw) -> DataFrame:
    """Landed pair-line files as a stream."""
    return file_stream(spark, folder, PAIR_LINES_SCHEMA, glob, **kw)


def entry_line_stream(spark: SparkSession, folder: str, glob: str = "entry_lines*.parquet", **kw) -> DataFrame:
    """Landed entry-line files as a stream."""
    return file_stream(spark, folder, ENTRY_LINES_SCHEMA, glob, **kw)
