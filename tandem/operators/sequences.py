"""Ordered patterns of event types that many users go through, with other events in between.

Patterns grow by one type at a time from those that are frequent.  To know whether an event can follow a
pattern, it is enough to know where in the user's history the pattern can end.  Time is cut into cells as long as
the largest allowed gap, so an earlier event within reach lies in the same cell or in the one before it.  Of
all ends in a cell, the first one serves every later event of this cell, and the last one serves the next cell best.
So a pattern needs one row for each user and cell, pairs of events are never listed, and the history of a
very busy user is spread over its cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tandem.session import materialize


def frequent_patterns(events: DataFrame, *, hours: float = 6, percent: int = 10) -> DataFrame:
    """``pattern, users, share``: lists of two or more event types that ``percent`` percent of all users show, or more.

    A user (``user_id``) shows a pattern if events of these types (``event_type``) come in this order, each at most ``hours``
    after the one before it.  Events are ordered by ``ts``, then ``event_id``, ``event_type`` and the other columns.  Rows that are
    equal in every column are one event; rows without user, time or type are left out.  Patterns have no longest length.
    """
    gap = round(hours * 3_600_000_000)
    others = [c for c in events.columns if c not in ("user_id", "ts", "event_id", "event_type")]
    order = Window.partitionBy("user_id", "cell").orderBy("ts", "event_id", "event_type", *others)
    known = events.where("user_id is not null and ts is not null and event_type is not null").distinct()
    known = known.withColumn("micros", F.unix_micros(F.col("ts").cast("timestamp"))).withColumn("cell", F.expr(f"(micros - pmod(micros, {gap})) div {gap}"))
    known = known.select("user_id", "cell", "micros", "event_type", F.row_number().over(order).alias("place"))
    known = materialize(known, "event-places")
    total = known.select("user_id").distinct().count()

    def frequent(ends: DataFrame) -> DataFrame:
        users = ends.select("pattern", "user_id").distinct().groupBy("pattern").agg(F.count("*").alias("users"))
        return materialize(users.where(100 * F.col("users") >= percent * total), "frequent-patterns")

    place = F.min("place").alias("first"), F.max("micros").alias("last")
    ends = materialize(known.groupBy(F.array("event_type").alias("pattern"), "user_id", "cell").agg(*place), "pattern-ends")
    found = frequent(ends)
    known = known.join(found.select(F.col("pattern")[0].alias("event_type")), "event_type")
    result = None
    while not found.isEmpty():
        reach = F.array(
            F.struct("cell", "first", F.lit(None).cast("long").alias("last")),
            F.struct((F.col("cell") + 1).alias("cell"), F.lit(None).cast("int").alias("first"), "last"),
        )
        reached = ends.join(found.select("pattern"), "pattern").select("pattern", "user_id", F.inline(reach))
        grown = reached.join(known, ["user_id", "cell"]).where(f"place > first or micros - {gap} <= last")
        grown = grown.groupBy(F.array_append("pattern", F.col("event_type")).alias("pattern"), "user_id", "cell").agg(*place)
        ends = materialize(grown, "pattern-ends")
        found = frequent(ends)
        result = found if result is None else result.unionByName(found)
    if result is None:
        return events.sparkSession.createDataFrame([], "pattern array<string>, users long, share double")
    return result.select("pattern", "users", (F.col("users") / F.lit(total)).alias("share"))
