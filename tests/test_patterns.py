"""Frequent sets, ordered patterns and similar tokens against brute force, over small rows made up for these tests."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from tandem.operators.sequences import frequent_patterns


def patterns(events, hours, percent):
    """Follows every user's events one by one for each candidate pattern."""
    users = defaultdict(list)
    for event_id, ts, user, kind, value in set(events):
        if None not in (ts, user, kind):
            users[user].append((ts, event_id, kind, value))
    users = {user: sorted(history) for user, history in users.items()}
    kinds = sorted({e[2] for history in users.values() for e in history})
    ends = {(): {user: None for user in users}}
    found = []
    while ends:
        grown = defaultdict(dict)
        for pattern, places in ends.items():
            for kind in kinds:
                for user, before in places.items():
                    history = users[user]
                    reached = [
                        i for i, e in enumerate(history)
                        if e[2] == kind and (before is None or any(j < i and e[0] - history[j][0] <= dt.timedelta(hours=hours) for j in before))
                    ]
                    if reached:
                        grown[pattern + (kind,)][user] = reached
        ends = {p: places for p, places in grown.items() if 100 * len(places) >= percent * len(users)}
        found += [(list(p), len(places), len(places) / len(users)) for p, places in ends.items() if len(p) > 1]
    return sorted(found)


def test_event_patterns_match_brute_force(spark):
    rng = random.Random(5)
    start = dt.datetime(1969, 12, 31)  # some instants are negative
    events = []
    for user in range(12):
        for _ in range(60 if user == 0 else rng.randint(4, 14)):
            events.append((rng.randint(1, 30), start + dt.timedelta(hours=rng.randint(0, 36)), user, rng.choice("abc"), rng.random()))
    events += [events[0], events[1], (1, None, 1, "a", 0.0), (1, start, None, "a", 0.0), (1, start, 1, None, 0.0)]
    events += [(7, start, 5, "c", 1.0), (7, start, 5, "c", 2.0)]  # equal but for the last column
    rows = spark.createDataFrame(events, "event_id long, ts timestamp_ntz, user_id long, event_type string, value double")
    found = [(r.pattern, r.users, r.share) for r in frequent_patterns(rows, hours=6, percent=30).collect()]
    assert sorted(found) == patterns(events, 6, 30) and max(len(p) for p, _, _ in found) > 2
    assert frequent_patterns(rows.limit(0)).count() == 0
