"""Analyses of landed parent/children lines (``entry_lines``).

An entry line is a parent token followed by its ordered children, separated by
runs of ASCII white space.  Only the children take part in co-occurrence: the
parent is dropped, and a line that starts with white space has an empty parent
so its first real token becomes a child.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.functions.timeparts import utc_date
from tandem.operators.adjacency import adjacent_pairs
from tandem.operators.backtest import backtest_neighbors
from tandem.operators.collocation import frequency_collocations, g2_collocations
from tandem.operators.cooccurrence import (
    cooccurrence_counts,
    llr_indicators,
    neighbor_counts,
    neighbor_lists,
    top_neighbors,
    window_pairs,
)
from tandem.operators.itemsets import frequent_sets
from tandem.operators.quality import entry_lines_quality
from tandem.operators.recommendations import recommend
from tandem.plans.pair_lines import G2_CTES
from tandem.session import materialize
from tandem.sources.lines import parse_entries
from tandem.sources.tables import ENTRY_LINES_SCHEMA, read_named_table

# Parsed entry lines with their children, shared by the SQL below.
ENTRIES_SQL = r"""
WITH split AS (
  SELECT *, regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS f
  FROM entry_lines
), entries AS (
  SELECT entry_id, f[1] AS parent, f[2:] AS children FROM split WHERE len(f) >= 2
), adj AS (
  SELECT entry_id, children, unnest(range(1, len(children))) AS i FROM entries WHERE len(children) >= 2
), emitted AS (
  SELECT entry_id, i AS position, children[i] AS word, i + 1 AS neighbor_position, children[i + 1] AS neighbor FROM adj
  UNION ALL
  SELECT entry_id, i + 1, children[i + 1], i, children[i] FROM adj
), counts AS (
  SELECT word, neighbor, count(*) AS score FROM emitted GROUP BY ALL
), ranked AS (
  SELECT word, neighbor, score,
         row_number() OVER (PARTITION BY word ORDER BY score DESC, neighbor)::BIGINT AS rank
  FROM counts WHERE score > 1 QUALIFY rank <= 5
)"""


def entry_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``entry_lines`` table read with its declared schema."""
    return read_named_table(spark, tables_dir, "entry_lines", ENTRY_LINES_SCHEMA)


def entries_of(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    """``parent, children`` of every entry line with children."""
    return parse_entries(entry_lines(spark, tables_dir), keep)


PARSE_ENTRY_LINES_SQL = ENTRIES_SQL + """
SELECT entry_id, parent, children FROM entries"""


def parse_entry_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse entry lines into ``entry_id, parent, children`` and write them as a table."""
    return materialize(entries_of(spark, tables_dir, ["entry_id"]), "parsed-entry-lines")


WINDOW_PAIRS_SQL = ENTRIES_SQL + """
SELECT entry_id, position::INTEGER AS position, word, neighbor_position::INTEGER AS neighbor_position, neighbor
FROM emitted"""


def window_pairs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbour pairs within one position, with their positions."""
    return window_pairs(entries_of(spark, tables_dir, ["entry_id"]), n=1, keep=["entry_id"], positions=True)


COOCCUR_COUNTS_SQL = ENTRIES_SQL + """
SELECT word, neighbor, score FROM counts"""


def cooccur_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each ordered pair of children sits side by side."""
    return cooccurrence_counts(window_pairs(entries_of(spark, tables_dir), n=1))


COOCCUR_TOP_SQL = ENTRIES_SQL + """
SELECT word, neighbor, score, rank FROM ranked"""


def cooccur_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each child's top five neighbours (window 1, count > 1)."""
    return top_neighbors(entries_of(spark, tables_dir))


NEIGHBOR_LISTS_SQL = ENTRIES_SQL + """
SELECT word, list(neighbor ORDER BY rank) AS neighbors, list(score ORDER BY rank) AS scores
FROM ranked GROUP BY word"""


def neighbor_lists_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each child's top neighbours gathered into one ordered list."""
    return neighbor_lists(top_neighbors(entries_of(spark, tables_dir)))


ENTRY_CHILDREN_G2_SQL = ENTRIES_SQL.split("), emitted AS")[0] + """),
pairs AS (SELECT children[i] AS source, children[i + 1] AS target FROM adj)""" + G2_CTES + """
SELECT source, target, g2 AS score FROM scored WHERE k >= 2 AND g2 >= 1.0"""


def entry_children_g2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """G2 collocations of each child followed directly by the next."""
    return g2_collocations(adjacent_pairs(entries_of(spark, tables_dir), "children"), split_hot=True)


COOCCUR_LLR_INDICATORS_SQL = ENTRIES_SQL + """,
h AS (SELECT word, sum(score) AS h FROM counts GROUP BY ALL),
t AS (SELECT neighbor, sum(score) AS t FROM counts GROUP BY ALL),
n AS (SELECT sum(score) AS n FROM counts),
cells AS (
  SELECT c.word, c.neighbor, c.score AS k, n.n AS n,
         c.score::DOUBLE AS a, (h.h - c.score)::DOUBLE AS b, (t.t - c.score)::DOUBLE AS c2,
         (n.n - h.h - t.t + c.score)::DOUBLE AS d
  FROM counts c JOIN h USING (word) JOIN t USING (neighbor), n
), scored AS (
  SELECT word, neighbor, k, round(greatest(2 * (
      (CASE WHEN a = 0 THEN 0 ELSE a * ln(a * n / ((a + b) * (a + c2))) END)
    + (CASE WHEN b = 0 THEN 0 ELSE b * ln(b * n / ((a + b) * (b + d))) END)
    + (CASE WHEN c2 = 0 THEN 0 ELSE c2 * ln(c2 * n / ((c2 + d) * (a + c2))) END)
    + (CASE WHEN d = 0 THEN 0 ELSE d * ln(d * n / ((c2 + d) * (b + d))) END)), 0), 8) AS g2
  FROM cells
)
SELECT word, neighbor, k AS count, g2,
       row_number() OVER (PARTITION BY word ORDER BY g2 DESC, neighbor)::BIGINT AS rank
FROM scored WHERE k >= 2 AND g2 >= 1.0 QUALIFY rank <= 5"""


def cooccur_llr_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per child, the neighbours most significant by G2 rather than by count."""
    return llr_indicators(neighbor_counts(entries_of(spark, tables_dir)), split_hot=True)


ENTRY_LINES_QUALITY_REPORT_SQL = r"""
WITH s AS (
  SELECT file_name, entry_id, value,
         regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS f
  FROM entry_lines
)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE len(f) >= 2) AS with_children,
       count(*) FILTER (WHERE regexp_matches(value, '^[ \t\n\x0B\f\r]')) AS lead_space,
       count(*) - count(DISTINCT entry_id) AS repeats,
       coalesce(max(greatest(len(f) - 1, 0)), 0)::BIGINT AS max_children
FROM s GROUP BY file_name"""


def entry_lines_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: lines with and without children, leading space, repeats."""
    return entry_lines_quality(entry_lines(spark, tables_dir))


ENTRY_CHILDREN_FREQ_SQL = ENTRIES_SQL.split("), emitted AS")[0] + """),
pairs AS (SELECT children[i] AS source, children[i + 1] AS target FROM adj)
SELECT source, target, count(*)::DOUBLE / (SELECT count(*) FROM pairs)::DOUBLE AS score FROM pairs GROUP BY ALL"""


def entry_children_freq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each child followed directly by another among all such pairs."""
    return frequency_collocations(adjacent_pairs(entries_of(spark, tables_dir), "children"))


CHILD_RECOMMENDATION_SQL = (
    "WITH indicators AS (" + COOCCUR_LLR_INDICATORS_SQL + "), parents AS (" + ENTRIES_SQL + """
SELECT parent, children FROM entries WHERE parent <> ''
), owned AS (
  SELECT DISTINCT parent, unnest(children) AS child FROM parents
), candidates AS (
  SELECT parent, neighbor AS child, sum(g2::DECIMAL(28, 8)) AS score, count(*) AS support
  FROM owned JOIN indicators ON word = child GROUP BY ALL
)
SELECT parent, child, score::DOUBLE AS score, support,
       row_number() OVER (PARTITION BY parent ORDER BY c.score DESC, child)::BIGINT AS rank
FROM candidates c ANTI JOIN owned USING (parent, child) QUALIFY rank <= 5"""
)


def child_recommendation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each parent, five children that it lacks and that go with those it has.

    Both the indicators and the suggestions are written as tables under the shared folder.
    """
    indicators = materialize(cooccur_llr_indicators(spark, tables_dir), "indicators")
    owned = entries_of(spark, tables_dir).where("parent != ''").select("parent", F.explode("children").alias("child"))
    return materialize(recommend(owned, indicators), "suggested-children")


# Sets grow by one child at a time, in ascending order, on the lines that hold them.
FREQUENT_CHILD_SETS_SQL = ENTRIES_SQL.replace("WITH split", "WITH RECURSIVE split", 1) + """,
lists AS (SELECT row_number() OVER () AS line, list_distinct(children) AS c FROM entries),
needed AS (SELECT greatest(5, ceil(count(*) * 5 / 1000)) AS n FROM lists),
items AS (
  SELECT line, unnest(c) AS child FROM lists
), common AS (
  SELECT line, child FROM items QUALIFY count(*) OVER (PARTITION BY child) >= (SELECT n FROM needed)
), sets AS (
  SELECT line, [child] AS s FROM common
  UNION ALL
  SELECT line, list_append(s, child) FROM sets JOIN common USING (line) WHERE child > s[-1]
  QUALIFY count(*) OVER (PARTITION BY s, child) >= (SELECT n FROM needed)
), frequent AS (SELECT s, count(*) AS lines FROM sets GROUP BY s),
members AS (SELECT s, lines, unnest(s) AS child FROM frequent WHERE len(s) >= 3)
SELECT m.s AS children, m.child, m.lines, m.lines::DOUBLE / o.lines AS confidence
FROM members m JOIN frequent o ON o.s = list_filter(m.s, lambda x: x <> m.child)"""


def frequent_child_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of three or more children that share at least five lines and 0.5 % of all, and how surely each follows from the others."""
    return frequent_sets(entries_of(spark, tables_dir), least=5, share=0.005)


COOCCUR_BACKTEST_SQL = ENTRIES_SQL + """,
dated AS (
  SELECT row_number() OVER () AS line, f[2:] AS c, timezone('UTC', arrived_at)::DATE > (SELECT max(timezone('UTC', arrived_at)::DATE) FROM entry_lines) - 7 AS test
  FROM split WHERE len(f) >= 2
), tok AS (SELECT line, test, unnest(c) AS word, unnest(range(len(c))) AS i FROM dated),
trials AS (SELECT a.word, b.word AS neighbor, count(*) AS trials FROM tok a JOIN tok b ON a.line = b.line AND b.i = a.i + 1 WHERE a.test GROUP BY ALL),
k AS (
  SELECT n, a.word, b.word AS neighbor, count(*) AS k
  FROM tok a JOIN tok b USING (line), (SELECT unnest([1, 2, 5])::INTEGER AS n) WHERE NOT a.test AND a.i <> b.i AND abs(a.i - b.i) <= n GROUP BY ALL
), m AS (
  SELECT *, sum(k) OVER (PARTITION BY n, word)::DOUBLE AS h, sum(k) OVER (PARTITION BY n, neighbor)::DOUBLE AS t, sum(k) OVER (PARTITION BY n)::DOUBLE AS total FROM k
), g AS (
  SELECT n, word, neighbor, k, round(greatest(2 * (k * ln(k * total / (h * t))
    + CASE WHEN h = k THEN 0 ELSE (h - k) * ln((h - k) * total / (h * (total - t))) END
    + CASE WHEN t = k THEN 0 ELSE (t - k) * ln((t - k) * total / ((total - h) * t)) END
    + CASE WHEN total - h - t + k = 0 THEN 0 ELSE (total - h - t + k) * ln((total - h - t + k) * total / ((total - h) * (total - t))) END), 0), 8) AS g2 FROM m
), learned AS (
  (SELECT n, 'count' AS ranking, word, neighbor FROM g WHERE k > 1 QUALIFY row_number() OVER (PARTITION BY n, word ORDER BY k DESC, neighbor) <= 5)
  UNION ALL
  (SELECT n, 'g2', word, neighbor FROM g WHERE k >= 2 AND g2 >= 1 QUALIFY row_number() OVER (PARTITION BY n, word ORDER BY g2 DESC, neighbor) <= 5)
), hits AS (SELECT n, ranking, sum(trials) AS hits FROM learned JOIN trials USING (word, neighbor) GROUP BY ALL),
settings AS (SELECT unnest([1, 2, 5])::INTEGER AS n, ranking FROM (VALUES ('count'), ('g2')) r(ranking)),
total AS (SELECT coalesce(sum(trials), 0)::BIGINT AS trials FROM trials)
SELECT n AS neighbors, ranking, trials, coalesce(hits, 0)::BIGINT AS hits, coalesce(hits, 0)::DOUBLE / nullif(trials, 0) AS hit_rate
FROM settings LEFT JOIN hits USING (n, ranking), total"""


def cooccur_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which window and ranking of the co-occurrence job best foresee the next child in the last week's lines."""
    day = utc_date("arrived_at")
    last = entry_lines(spark, tables_dir).agg(F.max(day)).first()[0]
    lines = entries_of(spark, tables_dir, ["arrived_at"])
    recent = day > F.date_sub(F.lit(last), 7)
    return materialize(backtest_neighbors(lines.where(~recent), lines.where(recent)), "backtest")
