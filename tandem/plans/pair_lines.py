"""Analyses of landed pair lines (``pair_lines``): parsing, counts, scores.

A pair line is meant as ``source target``.  It is well formed when, with its
trailing spaces removed, it splits at single spaces into two or more fields;
the first two are the pair and the rest is ignored.  Malformed lines count
nowhere.  Repeated (re-delivered) lines count every time, as each occurrence
is a line the source wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.functions.timeparts import utc_date, utc_hour
from tandem.operators.association import (
    association_table,
    contingency_table,
    head_marginals,
    pair_counts,
    pair_total,
    tail_marginals,
    valid_pairs,
)
from tandem.operators.collocation import avoiding_pairs, g2_collocations, scored_pairs, top_targets
from tandem.operators.quality import lateness_report, pair_lines_quality
from tandem.operators.significance import with_q_values, with_score_intervals
from tandem.operators.spelling import clean_pairs
from tandem.operators.trends import trending_pairs
from tandem.session import materialize, new_path
from tandem.sources.lines import malformed_pairs, parse_pairs
from tandem.sources.tables import PAIR_LINES_SCHEMA, read_named_table

# Parsed well-formed pairs, shared by the SQL below.
PAIRS_SQL = """
WITH parsed AS (
  SELECT *, string_split(rtrim(value, ' '), ' ') AS f FROM pair_lines
), pairs AS (
  SELECT line_id, file_name, line_no, logged_at, arrived_at, f[1] AS source, f[2] AS target
  FROM parsed WHERE len(f) >= 2
)"""

# Scoring steps appended to any SQL prefix that defines ``pairs(source, target)``:
# counts, marginals, total and the rounded G2 of every distinct pair.
G2_CTES = """,
counts AS (SELECT source, target, count(*) AS k FROM pairs GROUP BY ALL),
heads AS (SELECT source, sum(k) AS h FROM counts GROUP BY ALL),
tails AS (SELECT target, sum(k) AS t FROM counts GROUP BY ALL),
total AS (SELECT sum(k) AS n FROM counts),
cells AS (
  SELECT c.source, c.target, c.k, h.h, t.t, total.n,
         c.k::DOUBLE AS a, (h.h - c.k)::DOUBLE AS b, (t.t - c.k)::DOUBLE AS c2,
         (total.n - h.h - t.t + c.k)::DOUBLE AS d
  FROM counts c JOIN heads h USING (source) JOIN tails t USING (target), total
), scored AS (
  SELECT *, round(greatest(2 * (
      (CASE WHEN a = 0 THEN 0 ELSE a * ln(a * n / ((a + b) * (a + c2))) END)
    + (CASE WHEN b = 0 THEN 0 ELSE b * ln(b * n / ((a + b) * (b + d))) END)
    + (CASE WHEN c2 = 0 THEN 0 ELSE c2 * ln(c2 * n / ((c2 + d) * (a + c2))) END)
    + (CASE WHEN d = 0 THEN 0 ELSE d * ln(d * n / ((c2 + d) * (b + d))) END)), 0), 8) AS g2
  FROM cells
)"""

SCORED_SQL = PAIRS_SQL + G2_CTES


def pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``pair_lines`` table read with its declared schema."""
    return read_named_table(spark, tables_dir, "pair_lines", PAIR_LINES_SCHEMA)


def pairs_of(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Well-formed ``source, target`` pairs of ``pair_lines`` plus ``keep`` columns."""
    return parse_pairs(pair_lines(spark, tables_dir), keep)


PARSE_PAIR_LINES_SQL = PAIRS_SQL + """
SELECT line_id, source, target, logged_at, arrived_at FROM pairs"""


def parse_pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse pair lines into a typed pair table and a quarantine table.

    Both are written under the shared folder; the parsed table is returned.
    """
    lines = pair_lines(spark, tables_dir)
    base = new_path(spark, "parsed-pair-lines")
    malformed_pairs(lines, ["line_id", "file_name", "line_no"]).write.parquet(base + "/quarantine")
    parsed = parse_pairs(lines, ["line_id", "logged_at", "arrived_at"])
    out = parsed.select("line_id", "source", "target", "logged_at", "arrived_at")
    return materialize(out, "pairs", base + "/pairs")


MALFORMED_PAIR_LINES_SQL = """
SELECT line_id, file_name, line_no, value,
       CASE WHEN rtrim(value, ' ') = '' THEN 0 ELSE len(string_split(rtrim(value, ' '), ' ')) END::INTEGER AS fields
FROM pair_lines WHERE len(string_split(rtrim(value, ' '), ' ')) < 2"""


def malformed_pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report: lines a one-space split cannot turn into a pair."""
    return malformed_pairs(pair_lines(spark, tables_dir), ["line_id", "file_name", "line_no"])


VALID_PAIRS_SQL = PAIRS_SQL + """
SELECT line_id, source, target FROM pairs
WHERE source NOT IN ('', ' ') AND target NOT IN ('', ' ')"""


def valid_pairs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed pairs with no blank side (empty or a single space)."""
    return valid_pairs(pairs_of(spark, tables_dir, ["line_id"])).select("line_id", "source", "target")


PAIR_COUNTS_SQL = PAIRS_SQL + """
SELECT source, target, count(*) AS pair_count FROM pairs GROUP BY ALL"""


def pair_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct ordered pair."""
    return pair_counts(pairs_of(spark, tables_dir))


PAIR_TOTAL_SQL = PAIRS_SQL + """
SELECT count(*) AS total, count(DISTINCT (source, target)) AS distinct_pairs FROM pairs"""


def pair_total_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N, the number of well-formed pair lines, and the number of distinct pairs."""
    return pair_total(pair_counts(pairs_of(spark, tables_dir)))


HEAD_MARGINALS_SQL = PAIRS_SQL + """
SELECT source, count(*) AS head_count FROM pairs GROUP BY ALL"""

TAIL_MARGINALS_SQL = PAIRS_SQL + """
SELECT target, count(*) AS tail_count FROM pairs GROUP BY ALL"""


def head_marginals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each token stands first in a pair."""
    return head_marginals(pair_counts(pairs_of(spark, tables_dir)))


def tail_marginals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each token stands second in a pair."""
    return tail_marginals(pair_counts(pairs_of(spark, tables_dir)))


CONTINGENCY_TABLE_SQL = SCORED_SQL + """
SELECT source, target, k AS k11, h - k AS k12, t - k AS k21, n - h - t + k AS k22 FROM scored"""


def contingency_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2x2 contingency table of every distinct pair."""
    return contingency_table(pair_counts(pairs_of(spark, tables_dir)), split_hot=True)


PAIR_ASSOCIATION_TABLE_SQL = SCORED_SQL + """
SELECT source, target, k AS pair_count, h AS head_count, t AS tail_count, n AS total,
       k::DOUBLE / n::DOUBLE AS frequency, g2 FROM scored"""


def pair_association_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair's counts, marginals, total, frequency and G2, unthresholded."""
    return association_table(pair_counts(pairs_of(spark, tables_dir)), split_hot=True)


COLLOC_G2_SQL = SCORED_SQL + """
SELECT source, target, g2 AS score FROM scored WHERE k >= 2 AND g2 >= 1.0"""

COLLOC_G2_DEMO_SQL = SCORED_SQL + """
SELECT source, target, g2 AS score FROM scored WHERE k >= 1 AND g2 >= 1.0"""

COLLOC_FREQ_SQL = PAIRS_SQL + """
SELECT source, target, count(*)::DOUBLE / (SELECT count(*) FROM pairs)::DOUBLE AS score FROM pairs GROUP BY ALL"""


TOP_TARGETS_PER_SOURCE_SQL = SCORED_SQL + """
SELECT source, target, k AS pair_count, g2 AS score,
       row_number() OVER (PARTITION BY source ORDER BY g2 DESC, target)::BIGINT AS rank
FROM scored WHERE k >= 2 AND g2 >= 1.0
QUALIFY rank <= 5"""


def top_targets_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each source token, its five most strongly associated targets by G2."""
    scored = scored_pairs(pairs_of(spark, tables_dir), split_hot=True)
    return top_targets(scored, 5).select("source", "target", "pair_count", "score", "rank")


AVOIDING_PAIRS_SQL = SCORED_SQL + """
SELECT source, target, k AS pair_count, h::DOUBLE * t::DOUBLE / n::DOUBLE AS expected, g2 AS score
FROM scored WHERE k >= 2 AND g2 >= 1.0 AND k::HUGEINT * n < h::HUGEINT * t"""


def avoiding_pairs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs seen less often than chance that still score high on G2."""
    return avoiding_pairs(pairs_of(spark, tables_dir))


HOURLY_PAIR_COUNTS_SQL = PAIRS_SQL + """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', logged_at))) AS hour, source, target,
       count(*) AS pair_count
FROM pairs WHERE logged_at IS NOT NULL GROUP BY ALL"""


def hourly_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair counts per UTC hour of writing time; late lines count where written."""
    pairs = pairs_of(spark, tables_dir, ["logged_at"]).where(F.col("logged_at").isNotNull())
    return pair_counts(pairs.withColumn("hour", utc_hour("logged_at")), by=["hour"])


DAILY_COLLOCATIONS_SQL = PAIRS_SQL + """,
dp AS (SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day, source, target FROM pairs WHERE logged_at IS NOT NULL),
counts AS (SELECT day, source, target, count(*) AS k FROM dp GROUP BY ALL),
heads AS (SELECT day, source, sum(k) AS h FROM counts GROUP BY ALL),
tails AS (SELECT day, target, sum(k) AS t FROM counts GROUP BY ALL),
total AS (SELECT day, sum(k) AS n FROM counts GROUP BY ALL),
cells AS (
  SELECT c.day, c.source, c.target, c.k, total.n,
         c.k::DOUBLE AS a, (h.h - c.k)::DOUBLE AS b, (t.t - c.k)::DOUBLE AS c2,
         (total.n - h.h - t.t + c.k)::DOUBLE AS d
  FROM counts c JOIN heads h USING (day, source) JOIN tails t USING (day, target) JOIN total USING (day)
), scored AS (
  SELECT *, round(greatest(2 * (
      (CASE WHEN a = 0 THEN 0 ELSE a * ln(a * n / ((a + b) * (a + c2))) END)
    + (CASE WHEN b = 0 THEN 0 ELSE b * ln(b * n / ((a + b) * (b + d))) END)
    + (CASE WHEN c2 = 0 THEN 0 ELSE c2 * ln(c2 * n / ((c2 + d) * (a + c2))) END)
    + (CASE WHEN d = 0 THEN 0 ELSE d * ln(d * n / ((c2 + d) * (b + d))) END)), 0), 8) AS g2
  FROM cells
)
SELECT day, source, target, g2 AS score FROM scored WHERE k >= 2 AND g2 >= 1.0"""


def daily_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """G2 collocations computed within each UTC day of writing time alone."""
    pairs = pairs_of(spark, tables_dir, ["logged_at"]).where(F.col("logged_at").isNotNull())
    return g2_collocations(pairs.withColumn("day", utc_date("logged_at")), by=["day"], split_hot=True)


PAIR_LINES_QUALITY_REPORT_SQL = """
SELECT file_name, count(*) AS lines,
  count(*) FILTER (WHERE len(string_split(rtrim(value, ' '), ' ')) >= 2) AS well_formed,
  count(*) FILTER (WHERE len(string_split(rtrim(value, ' '), ' ')) < 2) AS malformed,
  count(*) FILTER (WHERE len(string_split(rtrim(value, ' '), ' ')) >= 2
     AND (string_split(rtrim(value, ' '), ' ')[1] = '' OR string_split(rtrim(value, ' '), ' ')[2] = '')) AS blank_side,
  count(*) - count(DISTINCT line_id) AS repeats,
  count(*) FILTER (WHERE logged_at IS NULL) AS null_logged
FROM pair_lines GROUP BY file_name"""


def pair_lines_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: well-formed, malformed, blank-sided and repeated lines."""
    return pair_lines_quality(pair_lines(spark, tables_dir))


PAIR_LINES_LATENESS_REPORT_SQL = """
WITH d AS (
  SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day, logged_at IS NULL AS nul,
         (epoch_us(arrived_at) - epoch_us(logged_at)) / 3600000000.0 AS h
  FROM pair_lines
)
SELECT day, count(*) AS lines, count(*) FILTER (WHERE nul) AS null_written,
       count(*) FILTER (WHERE h < 0) AS ahead, count(*) FILTER (WHERE h > 1.0) AS late_1h,
       count(*) FILTER (WHERE h > 24.0) AS late_1d, max(h)::DOUBLE AS max_late_hours
FROM d GROUP BY day"""


def pair_lines_lateness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: lines arriving late, ahead of their writing time, or undated."""
    return lateness_report(pair_lines(spark, tables_dir))


DAILY_TRENDING_PAIRS_SQL = PAIRS_SQL + """,
dp AS (SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day, source, target FROM pairs WHERE logged_at IS NOT NULL),
counts AS (SELECT day, source, target, count(*) AS k FROM dp GROUP BY ALL),
total AS (SELECT day, count(*) AS n FROM dp GROUP BY ALL),
spans AS (
  SELECT t.day, t.n AS day_total, sum(p.n) AS before_total
  FROM total t JOIN total p ON p.day >= t.day - 7 AND p.day < t.day GROUP BY ALL
), both_counts AS (
  SELECT c.day, c.source, c.target, c.k AS day_count, coalesce(sum(p.k), 0)::BIGINT AS before_count
  FROM counts c LEFT JOIN counts p
    ON p.source = c.source AND p.target = c.target AND p.day >= c.day - 7 AND p.day < c.day
  WHERE c.k >= 2 GROUP BY ALL
), cells AS (
  SELECT *, day_count::DOUBLE AS a, (day_total - day_count)::DOUBLE AS b, before_count::DOUBLE AS c2,
         (before_total - before_count)::DOUBLE AS d, (day_total + before_total)::DOUBLE AS n
  FROM both_counts JOIN spans USING (day)
  WHERE day_count::HUGEINT * before_total > before_count::HUGEINT * day_total
), scored AS (
  SELECT day, source, target, day_count, before_count, round(greatest(2 * (
      (CASE WHEN a = 0 THEN 0 ELSE a * ln(a * n / ((a + b) * (a + c2))) END)
    + (CASE WHEN b = 0 THEN 0 ELSE b * ln(b * n / ((a + b) * (b + d))) END)
    + (CASE WHEN c2 = 0 THEN 0 ELSE c2 * ln(c2 * n / ((c2 + d) * (a + c2))) END)
    + (CASE WHEN d = 0 THEN 0 ELSE d * ln(d * n / ((c2 + d) * (b + d))) END)), 0), 8) AS score
  FROM cells
)
SELECT *, row_number() OVER (PARTITION BY day ORDER BY score DESC, source, target)::BIGINT AS rank
FROM scored WHERE score >= 1.0 QUALIFY rank <= 20"""


def daily_trending_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each UTC day's twenty pairs that surge most against the seven days before."""
    pairs = pairs_of(spark, tables_dir, ["logged_at"]).where(F.col("logged_at").isNotNull())
    return trending_pairs(pairs.select(utc_date("logged_at").alias("day"), "source", "target"))


def significant_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """G2 collocations of which at most 5 % are expected to be false discoveries, among all pairs seen twice or more."""
    tested = scored_pairs(pairs_of(spark, tables_dir), min_support=2, min_llr=0.0, split_hot=True)
    tested = materialize(tested.select("source", "target", "score"), "tested-pairs")
    return with_q_values(tested).where("q_value <= 0.05").select("source", "target", "score", "p_value", "q_value")


def collocation_score_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The G2 collocations with the range that their scores have when the lines are drawn anew."""
    scored = scored_pairs(pairs_of(spark, tables_dir), split_hot=True)
    return with_score_intervals(scored).select("source", "target", "score", "score_low", "score_high")


PAIR_CLEANING_SQL = PAIRS_SQL + """,
once AS (SELECT DISTINCT ON (line_id) source, target FROM pairs),
tokens AS (SELECT token, count(*) AS occurrences FROM (SELECT source AS token FROM once UNION ALL SELECT target FROM once) GROUP BY token)
SELECT token, first_value(token) OVER (PARTITION BY nfc_normalize(lower(nfc_normalize(token))) ORDER BY occurrences DESC, token) AS main_token,
       occurrences FROM tokens"""


def pair_cleaning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line once and each word in one spelling: writes the cleaned pairs, and returns the spelling of every token."""
    return clean_pairs(pairs_of(spark, tables_dir, ["line_id"])).spellings
