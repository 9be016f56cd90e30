"""Sessionization and version picking against brute-force Python on made-up rows."""

# Rows in this module are made up for the test.

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.dedupe import earliest_per_key, latest_per_key
from tidemark.operators.sessions import sessionize


def brute_sessions(rows, gap):
    by_user = {}
    for user, t in rows:
        if user is not None and t is not None:
            by_user.setdefault(user, []).append(t)
    out = set()
    for user, times in by_user.items():
        times.sort()
        no, start, last, n = 0, None, None, 0
        for t in times:
            if last is None or (t - last).total_seconds() > gap:
                if last is not None:
                    out.add((user, no, start, last, n))
                no, start, n = no + 1, t, 0
            last, n = t, n + 1
        out.add((user, no, start, last, n))
    return out


@pytest.mark.parametrize("gap_seconds", [0, 1, 60, 1799, 1800, 86400])
def test_sessionize_matches_brute_force(spark, gap_seconds):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for _ in range(600):
        # One busy user, a few others, NULL users and times, exact repeats and gaps on the boundary.
        user = rng.choice([1, 1, 1, 1, 2, 3, None])
        t = base + dt.timedelta(seconds=rng.randrange(0, 5 * 3600))
        rows.append((user, t if rng.random() > 0.03 else None))
    rows += [(4, base), (4, base + dt.timedelta(minutes=30)), (4, base + dt.timedelta(minutes=60, microseconds=1))]
    rows += rows[:20]
    df = spark.createDataFrame(rows, "user_id bigint, t timestamp_ntz")
    got = {tuple(r) for r in sessionize(df, "user_id", "t", gap_seconds).collect()}
    assert got == brute_sessions(rows, gap_seconds)


def test_sessionize_with_weights(spark):
    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, base, 3), (1, base + dt.timedelta(hours=2), 2)], "u bigint, t timestamp_ntz, n bigint")
    got = sorted(tuple(r) for r in sessionize(df, "u", "t", 1800, weight="n").collect())
    assert [r[-1] for r in got] == [3, 2]


def test_latest_and_earliest_versions(spark):
    rows = [
        (1, 5, None, "a"), (1, 5, "", "b"), (1, 5, "x", "c"), (1, 4, "zz", "d"),
        (2, None, "p", "e"), (2, 1, None, "f"),
        (None, 9, "n", "g"), (None, 9, "n", "g"),
    ]
    df = spark.createDataFrame(rows, "id bigint, up int, props string, other string")
    latest = sorted((tuple(r) for r in latest_per_key(df, "id", ["up", "props"]).collect()), key=repr)
    assert latest == sorted([(1, 5, "x", "c"), (2, 1, None, "f"), (None, 9, "n", "g"), (None, 9, "n", "g")], key=repr)
    earliest = sorted((tuple(r) for r in earliest_per_key(df, "id", ["up", "props"]).collect()), key=repr)
    assert earliest == sorted([(1, 4, "zz", "d"), (2, None, "p", "e"), (None, 9, "n", "g"), (None, 9, "n", "g")], key=repr)


# Made-up activity: minutes since a base time for a few users, with repeats allowed.
activity = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, None]), st.one_of(st.none(), st.integers(0, 600))), max_size=40
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=activity, gap=st.sampled_from([0, 1, 7, 30, 59]))
def test_sessionize_property(spark, rows, gap):
    base = dt.datetime(2024, 3, 10, 1)
    data = [(u, None if m is None else base + dt.timedelta(minutes=m)) for u, m in rows]
    df = spark.createDataFrame(data, "user_id bigint, t timestamp_ntz")
    got = {tuple(r) for r in sessionize(df, "user_id", "t", gap * 60).collect()}
    assert got == brute_sessions(data, gap * 60)
