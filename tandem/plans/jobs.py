"""File-to-file jobs: collocation, co-occurrence, battle report, round trips.

Each ``run_*`` function is a complete job a scheduler can call: it reads its
input with a declared schema, writes its outputs with Spark save modes (an
existing folder is refused unless ``overwrite=True``) and returns the result
as a DataFrame over a table written once under the shared folder, so callers
can inspect it without recomputing the job.
"""

from __future__ import annotations

import logging
import posixpath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.operators.association import valid_pairs
from tandem.operators.collocation import collocations, g2_collocations, sort_by_score
from tandem.operators.cooccurrence import top_neighbors
from tandem.operators.reports import defended_sentences, leaderboard, preview
from tandem.plans.entry_lines import ENTRIES_SQL
from tandem.plans.pair_lines import SCORED_SQL
from tandem.session import materialize, new_path, path_exists
from tandem.sources.lines import malformed_pairs, parse_entries, parse_pairs, strict_pairs
from tandem.sources.scored import parse_scored_neighbors, parse_scored_pairs
from tandem.sources.sinks import write_scored_csv, write_scored_lines
from tandem.sources.tables import (
    BATTLE_ROW_SCHEMA,
    ENTRY_LINES_SCHEMA,
    PAIR_LINES_SCHEMA,
    read_named_table,
    read_table,
    table_path,
)

log = logging.getLogger(__name__)

# The collocation algorithms: G2 log-likelihood ratio and relative frequency.
COLLOCATION_ALGORITHMS = ("g_2", "freq")


def _check_output(spark: SparkSession, path: str, overwrite: bool) -> str:
    if not overwrite and path_exists(spark, path):
        raise FileExistsError(f"output folder {path} exists; pass overwrite=True to replace it")
    return "overwrite" if overwrite else "errorifexists"


def _read_lines(spark: SparkSession, path: str, fmt: str, schema) -> DataFrame:
    if fmt == "text":
        return spark.read.schema("value string").text(path).withColumn("line_id", F.lit(None).cast("bigint"))
    return read_table(spark, path, fmt, schema)


def run_collocation(
    spark: SparkSession,
    input_path: str,
    output: str,
    *,
    algo: str,
    min_support: int = 2,
    min_llr: float = 1.0,
    fmt: str = "parquet",
    quarantine: str | None = None,
    strict: bool = False,
    drop_blank: bool = False,
    quoted: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Score ordered pairs of pair lines and write ``source,target,score`` lines.

    ``algo`` is ``"g_2"`` (G2 with ``min_support`` and ``min_llr``) or
    ``"freq"`` (relative frequency, no thresholds); any other name fails before
    anything is read.  Malformed lines go to ``quarantine`` (by default a
    sibling folder ``<output>.quarantine``) with their ``line_id`` and
    ``value``; with ``strict=True`` the job fails on the first one instead.
    An existing output or quarantine folder is refused before anything is written.
    ``drop_blank=True`` leaves out pairs with an empty or single-space side.
    Lines are written score descending, ties by source then target, as plain
    text or, with ``quoted=True``, as quoted CSV that commas in tokens survive.
    """
    if algo not in COLLOCATION_ALGORITHMS:
        raise ValueError(f"unknown algorithm {algo!r}; expected one of {COLLOCATION_ALGORITHMS}")
    mode = _check_output(spark, output, overwrite)
    quarantine = quarantine or output.rstrip("/") + ".quarantine"
    if not strict:
        _check_output(spark, quarantine, overwrite)
    lines = _read_lines(spark, input_path, fmt, PAIR_LINES_SCHEMA).select("line_id", "value")
    if strict:
        pairs = strict_pairs(lines)
    else:
        pairs = parse_pairs(lines)
    if drop_blank:
        pairs = valid_pairs(pairs)
    scored = collocations(pairs, algo, min_support=min_support, min_llr=min_llr)
    result = materialize(scored, "collocations")
    write = write_scored_csv if quoted else write_scored_lines
    write(sort_by_score(result), ["source", "target", "score"], output, mode)
    if not strict:
        # After the output: a run that stops before it leaves nothing that would refuse the next one.
        malformed_pairs(lines, ["line_id"]).select("line_id", "value").write.mode(mode).parquet(quarantine)
    return result


def run_cooccurrence(
    spark: SparkSession,
    input_path: str,
    output: str,
    *,
    neighbors: int = 1,
    min_count: int = 1,
    top: int = 5,
    fmt: str = "parquet",
    overwrite: bool = False,
) -> DataFrame:
    """Each word's top neighbours in parent/children lines, as ``word,neighbor,score`` lines.

    Lines are written with each word's rows together in rank order.
    """
    mode = _check_output(spark, output, overwrite)
    lines = _read_lines(spark, input_path, fmt, ENTRY_LINES_SCHEMA).select("value")
    ranked = top_neighbors(parse_entries(lines), n=neighbors, min_count=min_count, top=top)
    result = materialize(ranked.select("word", "neighbor", "score", "rank"), "neighbors")
    write_scored_lines(result.orderBy("word", "rank"), ["word", "neighbor", "score"], output, mode)
    return result


class BattleReport(NamedTuple):
    """The four parts of the battle report."""

    sentences: DataFrame
    preview: DataFrame
    attackers: DataFrame
    defenders: DataFrame


def battle_report(battles: DataFrame, limit: int = 20) -> BattleReport:
    """Sentences per battle, a preview and the attacker and defender leaderboards."""
    typed = battles.withColumns(
        {f.name: F.col(f.name).cast(f.dataType) for f in BATTLE_ROW_SCHEMA.fields}
    )
    return BattleReport(
        defended_sentences(typed),
        preview(typed, ["battle_id"], limit),
        leaderboard(typed, "attacker_king", limit),
        leaderboard(typed, "defender_king", limit),
    )


def run_battle_report(spark: SparkSession, input_path: str, output: str, *, fmt: str = "parquet",
                      overwrite: bool = False, **options: str) -> BattleReport:
    """Read the battle table with its own schema and write the four report parts.

    For a Cassandra table pass ``fmt="org.apache.spark.sql.cassandra"`` with
    ``keyspace`` and ``table`` options and ``input_path=None``.
    """
    mode = _check_output(spark, output, overwrite)
    report = battle_report(read_table(spark, input_path, fmt, None, **options))
    for name, df in report._asdict().items():
        df.write.mode(mode).parquet(posixpath.join(output, name))
    return BattleReport(*[spark.read.parquet(posixpath.join(output, n)) for n in report._fields])


# Jobs over a folder of tables.


def colloc_g2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """G2 collocation job over ``pair_lines`` (support 2, score 1.0)."""
    return run_collocation(spark, table_path(tables_dir, "pair_lines"), new_path(spark, "colloc-g2"), algo="g_2")


def colloc_g2_demo_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """G2 collocation job with support 1, as the shipped demo runs it."""
    return run_collocation(
        spark, table_path(tables_dir, "pair_lines"), new_path(spark, "colloc-g2-demo"), algo="g_2", min_support=1
    )


def colloc_freq_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative-frequency collocation job over ``pair_lines``."""
    return run_collocation(spark, table_path(tables_dir, "pair_lines"), new_path(spark, "colloc-freq"), algo="freq")


def cooccur_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-occurrence job over ``entry_lines`` (window 1, count > 1, top 5)."""
    return run_cooccurrence(spark, table_path(tables_dir, "entry_lines"), new_path(spark, "cooccur"))


def battle_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The battle report over ``battles``; returns the per-battle sentences."""
    report = run_battle_report(spark, table_path(tables_dir, "battles"), new_path(spark, "battle-report"))
    return report.sentences


# Saved lines reloaded the way the saved-result readers split them: at every
# comma, trailing empty fields dropped, the third field parsed as the number.
_RELOAD_PAIRS_SQL = r"""
reloaded AS (
  SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM written
)
SELECT f[1] AS source, f[2] AS target, TRY_CAST(trim(f[3], ' ') AS DOUBLE) AS score FROM reloaded
WHERE len(f) >= 3 AND regexp_full_match(trim(f[3], ' '),
  '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity')"""

SCORED_PAIRS_ROUNDTRIP_SQL = SCORED_SQL + """,
written AS (
  SELECT source || ',' || target || ',' || CAST(g2 AS VARCHAR) AS line FROM scored WHERE k >= 2 AND g2 >= 1.0
),""" + _RELOAD_PAIRS_SQL

NEIGHBORS_ROUNDTRIP_SQL = ENTRIES_SQL + r""",
written AS (SELECT word || ',' || neighbor || ',' || CAST(score AS VARCHAR) AS line FROM ranked),
reloaded AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM written)
SELECT f[1] AS word, f[2] AS neighbor, TRY_CAST(f[3] AS BIGINT) AS score FROM reloaded
WHERE len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL"""


class RoundTrip(NamedTuple):
    """Rows read back from written text, and the lines that failed to parse."""

    reloaded: DataFrame
    rejected: DataFrame


def roundtrip_scored_pairs(scored: DataFrame, path: str) -> RoundTrip:
    """Write collocations as unquoted text and read them back."""
    write_scored_lines(scored, ["source", "target", "score"], path)
    back = parse_scored_pairs(scored.sparkSession.read.text(path), keep=[])
    return RoundTrip(back.parsed, back.malformed)


def roundtrip_scored_neighbors(ranked: DataFrame, path: str) -> RoundTrip:
    """Write neighbour rows as unquoted text and read them back."""
    write_scored_lines(ranked, ["word", "neighbor", "score"], path)
    back = parse_scored_neighbors(ranked.sparkSession.read.text(path), keep=[])
    return RoundTrip(back.parsed, back.malformed)


def scored_pairs_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """G2 collocations of ``pair_lines`` written as text and reloaded."""
    lines = read_named_table(spark, tables_dir, "pair_lines", PAIR_LINES_SCHEMA)
    trip = roundtrip_scored_pairs(g2_collocations(parse_pairs(lines), split_hot=True), new_path(spark, "scored-pairs-text"))
    log.warning("%d collocation lines failed to reload", trip.rejected.count())
    return trip.reloaded


def neighbors_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top neighbours of ``entry_lines`` written as text and reloaded."""
    lines = read_named_table(spark, tables_dir, "entry_lines", ENTRY_LINES_SCHEMA)
    ranked = top_neighbors(parse_entries(lines))
    trip = roundtrip_scored_neighbors(ranked, new_path(spark, "neighbors-text"))
    return trip.reloaded
