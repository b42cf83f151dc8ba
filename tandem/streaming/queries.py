"""Streaming analyses of pair lines, entry lines and battle rows.

Each ``start_*`` function takes a streaming DataFrame and the folders for its
output and checkpoint, starts the query and returns the running
``StreamingQuery``.  Each ``read_*`` function returns the current result from
the output folder.  The ``stream_*`` functions over a folder of tables run a
query to the end of the available input and return its result.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tandem.functions.text import pair_line_fields
from tandem.operators.association import add_cells, g2_of_cells, with_marginals
from tandem.operators.fading import day_entries, faded_counts, still_counted
from tandem.operators.reports import role_counts
from tandem.plans.pair_lines import HOURLY_PAIR_COUNTS_SQL, PAIRS_SQL
from tandem.session import new_path, path_exists
from tandem.sources.lines import parse_entries, parse_pairs
from tandem.sources.tables import ENTRY_LINES_SCHEMA, PAIR_LINES_SCHEMA, table_path
from tandem.sources.versioned import (
    attempt_path,
    previous_version,
    read_changelog,
    read_version,
    write_changelog,
    write_version,
)
from tandem.streaming.sources import table_stream


_DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB unless the session chose a store itself.

    The default store holds all state in executor memory; RocksDB keeps it on
    local disk with only a cache in memory, which large key spaces (every
    distinct pair) need.  A query keeps the store it was started with, and the
    session's setting is put back afterwards.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, _DEFAULT_STATE_STORE)
    if before == _DEFAULT_STATE_STORE:
        spark.conf.set(key, _ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def run_until_done(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Running pair counts.


def start_pair_counts(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running count of every ordered pair, as a changelog table.

    The counts live in Spark's checkpointed state store; after each batch the
    pairs whose count changed are written to the batch's own partition.
    """
    counts = parse_pairs(lines).groupBy("source", "target").agg(F.count(F.lit(1)).alias("pair_count"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_changelog(df, output, batch_id))
    )
    return _trigger(writer, trigger).start()


def read_pair_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current ``source, target, pair_count``."""
    return read_changelog(spark, output, ["source", "target"], ["pair_count"])


# Hourly pair counts by writing time.


def start_hourly_pair_counts(
    lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Pair counts per tumbling UTC hour of ``logged_at``; late lines still count.

    No watermark is set, so no line is dropped for lateness; the state keeps
    every (hour, pair) seen.
    """
    pairs = parse_pairs(lines, ["logged_at"]).where(F.col("logged_at").isNotNull())
    counts = pairs.groupBy(F.window("logged_at", "1 hour"), "source", "target").agg(
        F.count(F.lit(1)).alias("pair_count")
    )
    flat = counts.select(F.col("window.start").alias("window_start"), "source", "target", "pair_count")
    writer = (
        flat.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_changelog(df, output, batch_id))
    )
    return _trigger(writer, trigger).start()


def read_hourly_pair_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current ``window_start, source, target, pair_count``."""
    return read_changelog(spark, output, ["window_start", "source", "target"], ["pair_count"])


# Live G2 collocations.


def start_g2_collocations(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    *,
    min_support: int = 2,
    min_llr: float = 1.0,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the G2 collocation table current; each batch writes a new version.

    Every arrival changes N and so every score, so each batch rescores all
    pairs from the complete running counts and writes them as a new version.
    """
    counts = parse_pairs(lines).groupBy("source", "target").agg(F.count(F.lit(1)).alias("pair_count"))

    def rescore(df: DataFrame, batch_id: int) -> None:
        # The counts feed four branches; they are written first, so the state is read once.
        wide = add_cells(with_marginals(df, min_support=min_support, split_hot=True))
        scored = wide.select("source", "target", g2_of_cells(wide).alias("score"))
        write_version(scored.where(F.col("score") >= float(min_llr)), output, batch_id)

    writer = (
        counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(rescore)
    )
    return _trigger(writer, trigger).start()


G2_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def read_g2_collocations(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete version of the collocation table."""
    df = read_version(spark, output)
    return df if df is not None else spark.createDataFrame([], G2_SCHEMA)


# Live top neighbours.

TOP_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("neighbor", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("rank", T.LongType()),
    ]
)


def read_cooccur_top(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete version of the top-neighbour table."""
    df = read_version(spark, output)
    return df if df is not None else spark.createDataFrame([], TOP_SCHEMA)


# Exactly-once landing of parsed pair lines.


def start_ingest_pair_lines_once(
    lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each ``line_id`` once to a parsed parquet table.

    Re-delivered copies are dropped by streaming de-duplication on
    ``line_id``, whose state lives in the checkpoint; the file sink's own log
    makes the appends exactly-once across restarts.  Malformed lines are
    landed too, with null ``source`` and ``target``.
    """
    fields = pair_line_fields("value")
    ok = F.coalesce(F.size(fields), F.lit(0)) >= 2
    parsed = lines.dropDuplicates(["line_id"]).select(
        "line_id",
        "file_name",
        "line_no",
        "logged_at",
        "arrived_at",
        "value",
        F.when(ok, F.get(fields, 0)).alias("source"),
        F.when(ok, F.get(fields, 1)).alias("target"),
    )
    writer = parsed.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start(output)


# First sighting of each pair.

def start_first_seen_pairs(
    lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Emit each ordered pair once, in the micro-batch where it first arrives.

    A streaming aggregation keeps, per pair, its earliest ``(arrived_at,
    line_id)`` and the timestamps of the first and the latest micro-batch that
    saw it (Spark fixes ``current_timestamp()`` per micro-batch and restores
    it when a batch is replayed).  The update output of a batch holds every
    pair it touched; those whose earliest arrival came in this batch are
    written, into the batch's own partition.  A pair is new the first time; if
    files come out of order, a later row with ``correction`` sets its earlier
    arrival right.
    """
    pairs = parse_pairs(lines, ["line_id", "arrived_at"]).withColumn("_batch", F.current_timestamp())
    state = pairs.groupBy("source", "target").agg(
        F.min(F.struct("arrived_at", "line_id", "_batch")).alias("first"),
        F.min("_batch").alias("_first_batch"),
        F.max("_batch").alias("_last_batch"),
    )

    def emit(df: DataFrame, batch_id: int) -> None:
        earliest = df.where(F.col("first._batch") == F.col("_last_batch")).select(
            "source",
            "target",
            F.col("first.arrived_at").alias("first_arrived_at"),
            F.col("first.line_id").alias("first_line_id"),
            (F.col("_first_batch") < F.col("_last_batch")).alias("correction"),
        )
        write_changelog(earliest, output, batch_id)

    writer = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(emit)
    return _trigger(writer, trigger).start()


def read_first_seen_pairs(spark: SparkSession, output: str) -> DataFrame:
    """``source, target, first_arrived_at, first_line_id`` of every pair seen."""
    seen = spark.read.parquet(output)
    first = seen.groupBy("source", "target").agg(F.min(F.struct("first_arrived_at", "first_line_id")).alias("f"))
    return first.select("source", "target", "f.first_arrived_at", "f.first_line_id")


# Pair counts that fade with time.


def start_fading_pair_counts(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Pair counts that halve every day without new lines, as a versioned table without forgotten pairs.

    The table is also the query's state: each batch merges its lines into the last version before it and writes the
    next one.  Pairs that have faded by the newest arrival of any line are left out of it, whether they
    occur in the batch or not.  A batch that is repeated after a failure starts from the same version, so nothing is lost or
    counted twice.  A row without pair keeps the newest arrival, malformed lines included.
    """
    fields = pair_line_fields("value")
    pair = F.when(F.size(fields) >= 2, fields)
    rows = lines.select(F.get(pair, 0).alias("source"), F.get(pair, 1).alias("target"), "arrived_at").where("arrived_at is not null")

    def merge(df: DataFrame, batch_id: int) -> None:
        entries = day_entries(df, "arrived_at")
        before = previous_version(df.sparkSession, output, batch_id)
        if before is not None:
            stored = read_version(df.sparkSession, output, before).withColumn("first", F.col("last"))
            entries = entries.unionByName(stored)
        counts = faded_counts(entries).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            now = F.lit(counts.agg(F.max("last")).first()[0])
            kept = counts.where(F.col("source").isNotNull() & still_counted(counts, now).isNotNull())
            clock = df.sparkSession.range(1).select(
                F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("target"),
                now.cast("long").alias("last"), F.lit(0.0).alias("count"),
            )
            write_version(kept.unionByName(clock), output, batch_id)
        finally:
            counts.unpersist()

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, trigger).start()


def read_fading_pair_counts(spark: SparkSession, output: str) -> DataFrame:
    """``source, target, faded_count, last_arrived_at`` of the pairs still counted at the newest arrival of any line."""
    counts = read_version(spark, output)
    if counts is None:
        return spark.createDataFrame([], "source string, target string, faded_count double, last_arrived_at timestamp")
    now = counts.agg(F.max("last")).scalar()
    pairs = counts.where("source is not null").withColumn("faded_count", still_counted(counts, now)).where("faded_count is not null")
    return pairs.select("source", "target", "faded_count", F.timestamp_micros("last").alias("last_arrived_at"))


# Takes each pair's lines one by one, in the order of arrival.
STREAM_FADING_PAIR_COUNTS_SQL = PAIRS_SQL + """,
folded AS (
  SELECT source, target, list_reduce(
    list({'t': epoch_us(arrived_at), 'c': 1.0::DOUBLE} ORDER BY arrived_at, line_id),
    lambda a, b: {'t': b.t, 'c': 1.0 + CASE WHEN a.c * pow(2.0, (a.t - b.t) / 86400000000.0) >= 0.01
                                            THEN a.c * pow(2.0, (a.t - b.t) / 86400000000.0) ELSE 0.0 END}) AS r,
    max(arrived_at) AS last_arrived_at
  FROM pairs GROUP BY source, target
), faded AS (
  SELECT source, target, r.c * pow(2.0, (r.t - (SELECT max(epoch_us(arrived_at)) FROM pair_lines)) / 86400000000.0) AS faded_count,
         last_arrived_at FROM folded
)
SELECT source, target, faded_count, last_arrived_at FROM faded WHERE faded_count >= 0.01"""


# King leaderboards over arriving battle rows.


def start_king_leaderboard(
    battles: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running battle counts per (role, king) as a changelog table."""
    counts = role_counts(battles, {"attacker": "attacker_king", "defender": "defender_king"})
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_changelog(df, output, batch_id))
    )
    return _trigger(writer, trigger).start()


def read_king_leaderboard(spark: SparkSession, output: str) -> DataFrame:
    """Current ``role, king, count``; null kings form their own group."""
    return read_changelog(spark, output, ["role", "king"], ["count"])


# Hourly G2 with a lateness limit.


def start_windowed_g2(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    *,
    lateness: str = "6 hours",
    min_support: int = 2,
    min_llr: float = 1.0,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Hourly G2 collocations, each hour scored once the watermark passes it.

    The watermark trails the newest writing time seen by ``lateness``.  A
    line within that limit is never dropped; a line whose hour has already
    been closed is.  An hour's pair counts are emitted together when it
    closes; G2 is then computed within that hour alone and the hour's rows are
    written into its own partition, replaced if the batch is re-run.
    """
    pairs = parse_pairs(lines, ["logged_at"]).where(F.col("logged_at").isNotNull())
    counts = (
        pairs.withWatermark("logged_at", lateness)
        .groupBy(F.window("logged_at", "1 hour"), "source", "target")
        .agg(F.count(F.lit(1)).alias("pair_count"))
        .select(F.col("window.start").alias("window_start"), "source", "target", "pair_count")
    )

    def score(df: DataFrame, batch_id: int) -> None:
        wide = add_cells(with_marginals(df, min_support=min_support, by=["window_start"], split_hot=True))
        scored = wide.select("window_start", "source", "target", "pair_count", g2_of_cells(wide).alias("score"))
        kept = scored.where(F.col("score") >= float(min_llr))
        kept.write.parquet(attempt_path(posixpath.join(output, f"batch_id={batch_id}")))

    writer = counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(score)
    return _trigger(writer, trigger).start()


# DuckDB SQL of the final results, over the same tables.

STREAM_HOURLY_PAIR_COUNTS_SQL = HOURLY_PAIR_COUNTS_SQL.replace(" AS hour,", " AS window_start,")

STREAM_INGEST_PAIR_LINES_ONCE_SQL = """
WITH one AS (SELECT * FROM pair_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1),
parsed AS (SELECT *, string_split(rtrim(value, ' '), ' ') AS f FROM one)
SELECT line_id, file_name, line_no, logged_at, arrived_at, value,
       CASE WHEN len(f) >= 2 THEN f[1] END AS source, CASE WHEN len(f) >= 2 THEN f[2] END AS target
FROM parsed"""

STREAM_FIRST_SEEN_PAIRS_SQL = PAIRS_SQL + """
SELECT source, target, min(arrived_at) AS first_arrived_at,
       arg_min(line_id, (arrived_at, line_id)) AS first_line_id
FROM pairs GROUP BY ALL"""

# Read as one micro-batch, the watermarked stream closes every hour that ends
# at least six hours before the newest writing time; each closed hour is
# scored alone.
STREAM_WINDOWED_G2_WATERMARK_SQL = PAIRS_SQL + """,
hp AS (
  SELECT timezone('UTC', date_trunc('hour', timezone('UTC', logged_at))) AS window_start, source, target
  FROM pairs WHERE logged_at IS NOT NULL
),
closed AS (
  SELECT * FROM hp
  WHERE window_start + INTERVAL 1 HOUR <= (SELECT max(logged_at) FROM pairs) - INTERVAL 6 HOUR
),
counts AS (SELECT window_start, source, target, count(*) AS k FROM closed GROUP BY ALL),
heads AS (SELECT window_start, source, sum(k) AS h FROM counts GROUP BY ALL),
tails AS (SELECT window_start, target, sum(k) AS t FROM counts GROUP BY ALL),
total AS (SELECT window_start, sum(k) AS n FROM counts GROUP BY ALL),
cells AS (
  SELECT c.window_start, c.source, c.target, c.k, total.n,
         c.k::DOUBLE AS a, (h.h - c.k)::DOUBLE AS b, (t.t - c.k)::DOUBLE AS c2,
         (total.n - h.h - t.t + c.k)::DOUBLE AS d
  FROM counts c JOIN heads h USING (window_start, source) JOIN tails t USING (window_start, target)
  JOIN total USING (window_start)
), scored AS (
  SELECT *, round(greatest(2 * (
      (CASE WHEN a = 0 THEN 0 ELSE a * ln(a * n / ((a + b) * (a + c2))) END)
    + (CASE WHEN b = 0 THEN 0 ELSE b * ln(b * n / ((a + b) * (b + d))) END)
    + (CASE WHEN c2 = 0 THEN 0 ELSE c2 * ln(c2 * n / ((c2 + d) * (a + c2))) END)
    + (CASE WHEN d = 0 THEN 0 ELSE d * ln(d * n / ((c2 + d) * (b + d))) END)), 0), 8) AS g2
  FROM cells
)
SELECT window_start, source, target, k AS pair_count, g2 AS score FROM scored WHERE k >= 2 AND g2 >= 1.0"""

STREAM_KING_LEADERBOARD_SQL = """
SELECT 'attacker' AS role, attacker_king AS king, count(*) AS count FROM battles GROUP BY attacker_king
UNION ALL
SELECT 'defender', defender_king, count(*) FROM battles GROUP BY defender_king"""


# Runs over a folder of tables: read the table as a stream to its end.


def _locations(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_path(spark, name)
    return posixpath.join(base, "output"), posixpath.join(base, "checkpoint")


def _run(spark: SparkSession, start: Callable[[], StreamingQuery]) -> None:
    with rocksdb_state(spark):
        query = start()
    run_until_done(query)


def stream_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running pair counts over ``pair_lines`` read as a stream."""
    out, chk = _locations(spark, "stream-pair-counts")
    _run(spark, lambda: start_pair_counts(table_stream(spark, tables_dir, "pair_lines", PAIR_LINES_SCHEMA), out, chk))
    return read_pair_counts(spark, out)


def stream_hourly_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly pair counts over ``pair_lines`` read as a stream."""
    out, chk = _locations(spark, "stream-hourly-pair-counts")
    _run(spark, lambda: start_hourly_pair_counts(table_stream(spark, tables_dir, "pair_lines", PAIR_LINES_SCHEMA), out, chk))
    return read_hourly_pair_counts(spark, out)


def stream_g2_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live G2 collocations over ``pair_lines`` read as a stream."""
    out, chk = _locations(spark, "stream-g2")
    _run(spark, lambda: start_g2_collocations(table_stream(spark, tables_dir, "pair_lines", PAIR_LINES_SCHEMA), out, chk))
    return read_g2_collocations(spark, out)


def stream_ingest_pair_lines_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed pair lines landed once per ``line_id``."""
    out, chk = _locations(spark, "stream-ingest")
    _run(spark, lambda: start_ingest_pair_lines_once(table_stream(spark, tables_dir, "pair_lines", PAIR_LINES_SCHEMA), out, chk))
    return spark.read.parquet(out)


def stream_first_seen_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's first arrival in ``pair_lines`` read as a stream."""
    out, chk = _locations(spark, "stream-first-seen")
    _run(spark, lambda: start_first_seen_pairs(table_stream(spark, tables_dir, "pair_lines", PAIR_LINES_SCHEMA), out, chk))
    return read_first_seen_pairs(spark, out)


def stream_king_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attacker and defender counts over ``battles`` read as a stream."""
    schema = spark.read.parquet(table_path(tables_dir, "battles")).schema
    out, chk = _locations(spark, "stream-kings")
    _run(spark, lambda: start_king_leaderboard(table_stream(spark, tables_dir, "battles", schema), out, chk))
    return read_king_leaderboard(spark, out)


def stream_windowed_g2_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly G2 over ``pair_lines`` with a six-hour lateness limit."""
    out, chk = _locations(spark, "stream-windowed-g2")
    _run(spark, lambda: start_windowed_g2(table_stream(spark, tables_dir, "pair_lines", PAIR_LINES_SCHEMA), out, chk))
    return read_windowed_g2(spark, out)


def read_windowed_g2(spark: SparkSession, output: str) -> DataFrame:
    """``window_start, source, target, pair_count, score`` of every closed hour."""
    if not path_exists(spark, output):
        schema = "window_start timestamp, source string, target string, pair_count bigint, score double"
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(output).select("window_start", "source", "target", "pair_count", "score")
    # An hour closes in exactly one batch; repeated attempts of it are identical.
    return rows.dropDuplicates(["window_start", "source", "target"])


def stream_fading_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pairs are active now: fading counts over ``pair_lines`` read as a stream."""
    out, chk = _locations(spark, "stream-fading-pairs")
    _run(spark, lambda: start_fading_pair_counts(table_stream(spark, tables_dir, "pair_lines", PAIR_LINES_SCHEMA), out, chk))
    return read_fading_pair_counts(spark, out)
