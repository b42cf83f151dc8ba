"""Scans of whole tables in any format Spark can read.

``read_table`` is the whole-table connector scan: the schema comes from the
source's own catalog (parquet footers, a CSV header with a declared schema, or
an external catalog such as Cassandra's).  ``typed_scan`` projects and casts a
fixed set of named columns, the typed-row read of the battle report.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAIR_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

ENTRY_LINES_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

SCORED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

# The typed battle row of the table report: four nullable fields.
BATTLE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("battle_number", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("attacker_king", T.StringType()),
        T.StructField("defender_king", T.StringType()),
    ]
)

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return posixpath.join(tables_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    schema: T.StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Whole-table scan of any Spark data source.

    With ``schema=None`` the source supplies its own schema.  For Cassandra pass
    ``fmt=CASSANDRA_FORMAT, keyspace=..., table=...`` and no path; the
    connector must be on the classpath.
    """
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def read_named_table(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Parquet table ``name`` from a folder of ``<name>.parquet`` tables."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def typed_scan(df: DataFrame, schema: T.StructType = BATTLE_ROW_SCHEMA) -> DataFrame:
    """Project the schema's columns by name and cast each to its declared type.

    Only the named columns are read, so a columnar source prunes the rest.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
