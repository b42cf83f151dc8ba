"""Prepare a text corpus for training: filter, deduplicate, decontaminate, redact and mix.

``run(spark, tables_dir)`` takes the ``documents`` table through ``STAGES``, each written as Parquet and
read again as the next one's input, and returns the mixed training blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tandem.llm import decontamination, mixing, near_duplicates, quality_rules, secrets
from tandem.session import materialize


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.remove_low_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each_group(docs, length=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), length=10)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    return secrets.redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shards of training blocks in which the sources weigh 3, 1, 2 in turn."""
    return mixing.with_texts(mixing.mix(docs, weights=(3, 1, 2), share=1.5, most=2), docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("secret redaction", redact),
    ("source mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training blocks (``shard, slot, source, doc_id, text``) made of the ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
