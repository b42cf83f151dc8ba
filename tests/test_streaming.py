"""Streaming queries: micro-batch independence and restarts from checkpoints."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tandem.operators.collocation import g2_collocations
from tandem.operators.association import pair_counts
from tandem.sources.lines import parse_pairs
from tandem.sources.tables import PAIR_LINES_SCHEMA
from tandem.streaming import queries as sq
from tandem.streaming.sources import pair_line_stream

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# Made-up landed pair lines: repeats, a malformed line, a late line and a null time.
VALUES = ["a b", "a b", "b c", "c a", "lonely", "a b", "b c", "x y", "x y", "a  b", "b a", "c a"]


def pair_rows():
    rows = []
    for i, v in enumerate(VALUES):
        logged = None if i == 3 else T0 + dt.timedelta(minutes=25 * i) - (dt.timedelta(hours=30) if i == 7 else dt.timedelta(0))
        rows.append((100 + i, f"f{i // 4}", i % 4 + 1, logged, T0 + dt.timedelta(minutes=25 * i, seconds=1), v))
    rows.append(rows[1])  # a re-delivered copy
    return rows


def land(spark, folder, rows, start):
    """Write rows as numbered landing files, four rows per file."""
    for k in range(0, len(rows), 4):
        spark.createDataFrame(rows[k:k + 4], PAIR_LINES_SCHEMA).coalesce(1).write.parquet(
            os.path.join(folder, f"batch{start + k:04d}")
        )


def moved(spark, src, folder):
    """Flatten landing subfolders into plain files named pair_lines-<n>.parquet."""
    import glob
    import shutil

    for d in sorted(glob.glob(os.path.join(src, "batch*"))):
        for f in glob.glob(os.path.join(d, "*.parquet")):
            target = os.path.join(folder, f"pair_lines-{os.path.basename(d)}.parquet")
            if not os.path.exists(target):
                shutil.copy(f, target)
                # Landing order is modification-time order, one second apart.
                stamp = 1_770_000_000 + int(os.path.basename(d)[5:])
                os.utime(target, (stamp, stamp))


def counts_of(df):
    return {(r.source, r.target): r.pair_count for r in df.collect()}


def test_pair_counts_survive_restart(spark, scratch):
    rows = pair_rows()
    staging, landing = os.path.join(scratch, "staging"), os.path.join(scratch, "landing")
    os.makedirs(landing)
    land(spark, staging, rows[:8], 0)
    moved(spark, staging, landing)
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    sq.run_until_done(sq.start_pair_counts(pair_line_stream(spark, landing), out, chk))
    first = counts_of(sq.read_pair_counts(spark, out))
    land(spark, staging, rows[8:], 8)
    moved(spark, staging, landing)
    # Restart from the same checkpoint: only new files are read.
    sq.run_until_done(sq.start_pair_counts(pair_line_stream(spark, landing), out, chk))
    sq.run_until_done(sq.start_pair_counts(pair_line_stream(spark, landing), out, chk))
    final = counts_of(sq.read_pair_counts(spark, out))
    batch = counts_of(pair_counts(parse_pairs(spark.createDataFrame(rows, PAIR_LINES_SCHEMA))))
    assert final == batch
    assert first != final


def test_g2_and_first_seen_streams(spark, scratch):
    rows = pair_rows()
    staging, landing = os.path.join(scratch, "staging"), os.path.join(scratch, "landing")
    os.makedirs(landing)
    land(spark, staging, rows, 0)
    moved(spark, staging, landing)
    lines = spark.createDataFrame(rows, PAIR_LINES_SCHEMA)
    out, chk = os.path.join(scratch, "g2"), os.path.join(scratch, "g2chk")
    sq.run_until_done(sq.start_g2_collocations(pair_line_stream(spark, landing), out, chk, min_support=1, min_llr=0.0))
    got = {(r.source, r.target): r.score for r in sq.read_g2_collocations(spark, out).collect()}
    exp = {(r.source, r.target): r.score for r in g2_collocations(parse_pairs(lines), min_support=1, min_llr=0.0).collect()}
    assert got == exp

    out, chk = os.path.join(scratch, "first"), os.path.join(scratch, "firstchk")
    sq.run_until_done(sq.start_first_seen_pairs(pair_line_stream(spark, landing), out, chk))
    sq.run_until_done(sq.start_first_seen_pairs(pair_line_stream(spark, landing), out, chk))
    seen = spark.read.parquet(out).collect()
    # Each pair is written once, in the batch where it first arrives.
    assert len(seen) == len({(r.source, r.target) for r in seen})
    assert {(r.source, r.target) for r in sq.read_first_seen_pairs(spark, out).collect()} == {
        (r.source, r.target) for r in seen
    }
    firsts = {(r.source, r.target): r.first_line_id for r in seen}
    assert firsts[("a", "b")] == 100 and firsts[("x", "y")] == 107

    out, chk = os.path.join(scratch, "once"), os.path.join(scratch, "oncechk")
    sq.run_until_done(sq.start_ingest_pair_lines_once(pair_line_stream(spark, landing), out, chk))
    landed = spark.read.parquet(out)
    assert landed.count() == len(VALUES)
    assert landed.where(F.col("value") == "lonely").first().source is None

    out, chk = os.path.join(scratch, "hourly"), os.path.join(scratch, "hourlychk")
    sq.run_until_done(sq.start_hourly_pair_counts(pair_line_stream(spark, landing), out, chk))
    assert sum(r.pair_count for r in sq.read_hourly_pair_counts(spark, out).collect()) == 11


def test_windowed_g2_closes_hours_behind_the_watermark(spark, scratch):
    from tandem.operators.collocation import g2_collocations

    hour = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
    first = [(i, "f1", i, hour + dt.timedelta(minutes=i), hour + dt.timedelta(minutes=i), v)
             for i, v in enumerate(["a b", "a b", "a b", "c d", "c d", "c d", "a d", "e f"])]
    # Three hours later: moves the watermark past 10:00-11:00 (lateness limit one hour).
    later = [(100 + i, "f2", i, hour + dt.timedelta(hours=3, minutes=i), hour + dt.timedelta(hours=3, minutes=i), "x y")
             for i in range(3)]
    # Written at 10:05; its hour is still open in the state when it arrives, so it counts.
    straggler = [(200, "f3", 1, hour + dt.timedelta(minutes=5), hour + dt.timedelta(hours=4), "c d")]
    # Arrives after the 10:00 hour was closed and written: dropped, and the hour is not rewritten.
    dropped = [(300, "f4", 1, hour + dt.timedelta(minutes=6), hour + dt.timedelta(hours=5), "a b")]
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    import glob
    import shutil

    for k, rows in enumerate([first, later, straggler, dropped]):
        path = os.path.join(scratch, f"s{k}")
        spark.createDataFrame(rows, PAIR_LINES_SCHEMA).coalesce(1).write.parquet(path)
        for f in glob.glob(os.path.join(path, "*.parquet")):
            target = os.path.join(landing, f"pair_lines-{k}.parquet")
            shutil.copy(f, target)
            os.utime(target, (1_770_000_000 + k, 1_770_000_000 + k))
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    sq.run_until_done(sq.start_windowed_g2(pair_line_stream(spark, landing), out, chk, lateness="1 hour", min_support=2, min_llr=0.0))
    got = {(r.source, r.target): r.score for r in sq.read_windowed_g2(spark, out).collect()}
    closed = spark.createDataFrame(first + straggler, PAIR_LINES_SCHEMA)
    exp = {(r.source, r.target): r.score for r in g2_collocations(parse_pairs(closed), min_support=2, min_llr=0.0).collect()}
    assert got == exp


def test_changelog_compaction(spark, scratch):
    from tandem.sources.versioned import compact_changelog, read_changelog, write_changelog

    table = os.path.join(scratch, "log")
    schema = "source string, target string, pair_count long"
    write_changelog(spark.createDataFrame([("a", "b", 1), ("b", "c", 1)], schema), table, 0)
    write_changelog(spark.createDataFrame([("a", "b", 3)], schema), table, 1)
    base = os.path.join(scratch, "base")
    assert compact_changelog(spark, table, ["source", "target"], ["pair_count"], base) == 1
    write_changelog(spark.createDataFrame([("b", "c", 5), ("c", "d", 1)], schema), table, 2)
    full = {(r.source, r.target): r.pair_count for r in read_changelog(spark, table, ["source", "target"], ["pair_count"]).collect()}
    fast = {(r.source, r.target): r.pair_count for r in read_changelog(
        spark, table, ["source", "target"], ["pair_count"], base=base).collect()}
    assert full == fast == {("a", "b"): 3, ("b", "c"): 5, ("c", "d"): 1}


def test_repeated_writes_read_once(spark, scratch):
    from tandem.sources.versioned import read_changelog, read_version, versions, write_changelog, write_version

    schema = "source string, target string, pair_count long"
    log, table = os.path.join(scratch, "log"), os.path.join(scratch, "table")
    batch = spark.createDataFrame([("a", "b", 2), ("b", "c", 1)], schema)
    # A micro-batch replayed after a failure writes the same rows again.
    write_changelog(batch, log, 4)
    write_changelog(batch, log, 4)
    got = sorted(tuple(r) for r in read_changelog(spark, log, ["source", "target"], ["pair_count"]).collect())
    assert got == [("a", "b", 2), ("b", "c", 1)]
    write_version(batch, table, 7)
    write_version(batch, table, 7)
    assert versions(spark, table) == [7]
    assert sorted(tuple(r) for r in read_version(spark, table).collect()) == [("a", "b", 2), ("b", "c", 1)]


@pytest.mark.parametrize("parts", [1, 4])
def test_tables_of_part_files_are_read_whole(spark, scratch, parts):
    rows = spark.createDataFrame(pair_rows(), PAIR_LINES_SCHEMA)
    rows.repartition(parts).write.parquet(os.path.join(scratch, "pair_lines.parquet"))
    assert counts_of(sq.stream_pair_counts(spark, scratch)) == {
        (r.source, r.target): r["count"] for r in parse_pairs(rows).groupBy("source", "target").count().collect()
    }
    assert sq.stream_first_seen_pairs(spark, scratch).count() == parse_pairs(rows).distinct().count()


def test_first_arrival_is_corrected_when_files_come_out_of_order(spark, scratch):
    landing, out, chk = (os.path.join(scratch, x) for x in ("landing", "out", "chk"))
    for hour in (5, 0, 3):  # made-up arrivals, the earliest in the second file
        row = (hour, "f", hour, None, T0 + dt.timedelta(hours=hour), "a b")
        spark.createDataFrame([row], PAIR_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        sq.run_until_done(sq.start_first_seen_pairs(pair_line_stream(spark, landing, "*.parquet"), out, chk))
    assert [r.first_line_id for r in sq.read_first_seen_pairs(spark, out).collect()] == [0]
    assert sorted((r.first_line_id, r.correction) for r in spark.read.parquet(out).collect()) == [(0, True), (5, False)]


def test_fading_counts_do_not_depend_on_batches(spark, scratch):
    """Pairs fade, are forgotten and start again, also across a restart and with a malformed line as the last one."""
    hours = {"a b": [0, 1, 2, 400, 401], "c d": [0, 158, 318], "e f": [3], "g h": [420], "lonely": [425]}
    rows = sorted((T0 + dt.timedelta(hours=h), value) for value, times in hours.items() for h in times)
    rows = [(i, "f", i, None, at, value) for i, (at, value) in enumerate(rows)]
    expected = {}
    for value in ("a b", "c d", "e f", "g h"):
        count, last = 0.0, 0
        for hour in [*hours[value], 425]:
            count *= 2 ** ((last - hour) / 24)
            count = (count if count >= 0.01 else 0.0) + (hour != 425)
            last = hour
        if count >= 0.01:
            expected[tuple(value.split())] = (pytest.approx(count, rel=1e-9), T0 + dt.timedelta(hours=hours[value][-1]))
    assert len(expected) == 3

    def result(out):
        found = sq.read_fading_pair_counts(spark, out).collect()
        return {(r.source, r.target): (r.faded_count, r.last_arrived_at.astimezone(dt.timezone.utc)) for r in found}

    staging, landing = os.path.join(scratch, "staging"), os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    for part in (rows[:8], rows[8:]):  # the second run goes on from the first one's checkpoint
        land(spark, staging, part, part[0][0])
        moved(spark, staging, landing)
        sq.run_until_done(sq.start_fading_pair_counts(pair_line_stream(spark, landing), out, chk))
    assert result(out) == expected
    stored = sq.read_version(spark, out)
    assert stored.where("source = 'e'").count() == 0  # forgotten without a line of its own
    once = os.path.join(scratch, "once")
    stream = pair_line_stream(spark, landing, max_files_per_trigger=None)
    sq.run_until_done(sq.start_fading_pair_counts(stream, once, os.path.join(scratch, "chk2")))
    assert result(once) == expected
