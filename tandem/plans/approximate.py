"""Approximate and incremental statistics of pair lines and entry lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tandem.operators.activity import add_days, read_summaries, rolling_activity
from tandem.operators.collocation import g2_collocations
from tandem.operators.cooccurrence import window_pairs
from tandem.operators.incremental import run_incremental, stored_table_path
from tandem.operators.sketches import approx_distinct_pairs, distinct_neighbors, heavy_pairs, score_quantiles
from tandem.plans.entry_lines import ENTRIES_SQL, entries_of
from tandem.plans.pair_lines import PAIRS_SQL, pairs_of
from tandem.session import new_path

APPROX_DISTINCT_PAIRS_EXACT_SQL = PAIRS_SQL + """
SELECT count(DISTINCT (source, target))::DOUBLE AS distinct_pairs,
       (SELECT count(DISTINCT t) FROM (SELECT source AS t FROM pairs UNION SELECT target FROM pairs))::DOUBLE
         AS distinct_tokens
FROM pairs"""


def approx_distinct_pairs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct pairs and distinct tokens of pair lines (HyperLogLog++)."""
    return approx_distinct_pairs(pairs_of(spark, tables_dir))


APPROX_HEAVY_PAIRS_SQL = PAIRS_SQL + """
SELECT source, target, count(*) AS est_count FROM pairs GROUP BY ALL
HAVING count(*) >= 0.001 * (SELECT count(*) FROM pairs)"""


def approx_heavy_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs holding at least a thousandth of all pair lines."""
    return heavy_pairs(pairs_of(spark, tables_dir), phi=0.001)


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of kept G2 scores."""
    return score_quantiles(g2_collocations(pairs_of(spark, tables_dir), split_hot=True), (0.5, 0.9, 0.99))


APPROX_DISTINCT_NEIGHBORS_SQL = ENTRIES_SQL + """
SELECT word, count(DISTINCT neighbor)::DOUBLE AS distinct_neighbors FROM emitted GROUP BY word"""


def approx_distinct_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of different neighbours of each child token."""
    return distinct_neighbors(window_pairs(entries_of(spark, tables_dir), n=1))


INCREMENTAL_PAIR_COUNTS_SQL = PAIRS_SQL + """
SELECT source, target, count(*) AS pair_count FROM pairs GROUP BY ALL"""


def incremental_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pair counts built by merging one arrival day at a time."""
    table = stored_table_path(new_path(spark, "incremental"))
    return run_incremental(spark, pairs_of(spark, tables_dir, ["arrived_at"]), table)


# The exact numbers, which the query estimates.
ROLLING_DISTINCT_PAIRS_EXACT_SQL = PAIRS_SQL + """,
dated AS (SELECT timezone('UTC', arrived_at)::DATE AS day, source, target FROM pairs),
ranges AS (SELECT day, unnest([1, 7, 28])::INTEGER AS days FROM (SELECT DISTINCT day FROM dated))
SELECT r.day, r.days, count(*) AS lines, count(DISTINCT (source, target)) AS distinct_pairs,
       len(list_distinct(list_concat(list(DISTINCT source), list(DISTINCT target)))) AS distinct_tokens
FROM ranges r JOIN dated d ON d.day <= r.day AND d.day > r.day - r.days GROUP BY ALL"""


def rolling_distinct_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many different pairs and tokens were active in the last day, week and four weeks, from stored daily summaries."""
    table = new_path(spark, "daily-activity")
    add_days(pairs_of(spark, tables_dir, ["arrived_at"]), table, stored=False)
    return rolling_activity(read_summaries(spark, table))
