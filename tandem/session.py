"""Where jobs keep intermediate and output tables.

Intermediate tables go to the shared folder the cluster names in
``spark.checkpoint.dir``.  On a local session without that setting a fresh
temporary folder is used; on a cluster a missing setting is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    It is ``spark.checkpoint.dir`` (or the folder set with
    ``SparkContext.setCheckpointDir``).  A local session with neither gets a
    fresh temporary folder as its checkpoint folder; elsewhere that is an error.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tandem-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder."""
    return posixpath.join(shared_dir(spark), "tandem", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` once as a parquet table and return a reader over it.

    This cuts the lineage: later actions on the result read the written table
    instead of recomputing the plan, and a lost executor costs a re-read, not a
    recomputation from the raw input.
    """
    spark = df.sparkSession
    target = path or new_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
