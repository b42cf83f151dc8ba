"""Physical-plan shape: shared scans, pushed-down pruning, no Python in the hot path."""

import os

import pytest

from tandem.plans import entry_lines, pair_lines


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def final_only(text):
    """The executed plan without the initial plans that adaptive execution keeps."""
    out, skip = [], None
    for line in text.splitlines():
        stripped = line.lstrip(" :|+-")
        col = len(line) - len(stripped)
        if skip is not None:
            if col >= skip and stripped:
                continue
            skip = None
        if "== Initial Plan ==" in line:
            skip = col
            continue
        out.append(line)
    return "\n".join(out)


def executed(df):
    df.collect()
    return final_only(df._jdf.queryExecution().executedPlan().toString())


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_g2_reads_the_input_once(spark, tables):
    from tandem.operators.collocation import g2_collocations

    df = g2_collocations(pair_lines.pairs_of(spark, tables))
    text = executed(df)
    assert text.count("FileScan parquet") == 1
    assert text.count("ReusedExchange") >= 3
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scan_reads_only_the_value_column(spark, tables):
    df = pair_lines.pair_counts_query(spark, tables)
    text = plan(df)
    assert "ReadSchema: struct<value:string>" in df._jdf.queryExecution().executedPlan().toString() or \
        "value:string" in text
    assert "logged_at" not in text.split("ReadSchema")[1].split("\n")[0]


def test_top_k_uses_group_limit(spark, tables):
    text = executed(entry_lines.cooccur_top(spark, tables))
    assert "WindowGroupLimit" in text


def test_no_unpartitioned_window(spark, tables):
    text = plan(entry_lines.cooccur_top(spark, tables))
    assert "SinglePartition" not in text


def test_hot_tokens_are_joined_by_several_tasks(spark):
    from pyspark.sql import functions as F

    from tandem.operators.association import pair_counts, with_marginals

    # Half of all pairs, each different, start with one token.
    token = F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.concat(F.lit("s"), F.col("id") % 5000))
    pairs = spark.range(200_000).select(token.alias("source"), F.concat(F.lit("t"), "id").alias("target"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, setting in settings.items():
            spark.conf.set(key, setting)
        assert "skew=true" in executed(with_marginals(pair_counts(pairs), split_hot=True))
    finally:
        for key, setting in before.items():
            spark.conf.unset(key) if setting is None else spark.conf.set(key, setting)


def test_pair_lines_are_split_once(spark, tables):
    text = executed(pair_lines.pairs_of(spark, tables))
    assert text.count("split(") == 1
