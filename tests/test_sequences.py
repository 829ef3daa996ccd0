"""Chunked per-key ordering operators against a plain Python reference."""

import datetime as dt
import random

from pyspark.sql import functions as F

from lodestar.operators.sequences import gaps, sessions
from lodestar.plans.feed import sessions_from


def _events(n=3000, seed=3):
    rng = random.Random(seed)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(n):
        user = 1 if rng.random() < 0.4 else rng.randint(2, 30)  # user 1 holds a large share of all events
        rows.append((i, user, base + dt.timedelta(seconds=rng.randint(0, 6 * 86400)), rng.choice(["view", "like"])))
    # Exactly one gap apart (same session), and one second more (new session), across midnight.
    rows += [(10_001, 99, dt.datetime(2024, 3, 2, 23, 45), "view"), (10_002, 99, dt.datetime(2024, 3, 3, 0, 15), "view"),
             (10_003, 99, dt.datetime(2024, 3, 3, 0, 45, 1), "view")]
    return rows


def _reference_sessions(rows, gap):
    by_user = {}
    for eid, user, t, ev in rows:
        by_user.setdefault(user, []).append((t, eid, ev))
    out = set()
    for user, evs in by_user.items():
        evs.sort()
        start, last, depth, views = None, None, 0, 0
        for t, eid, ev in evs:
            if start is None or (t - last).total_seconds() > gap:
                if start is not None:
                    out.add((user, start, last, depth, views))
                start, depth, views = t, 0, 0
            last = t
            depth += 1
            views += ev == "view"
        out.add((user, start, last, depth, views))
    return out


def test_sessions_match_reference(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp_ntz, event string").repartition(5)
    got = {(r["user_id"], r["session_start"], r["session_end"], r["depth"], r["views"])
           for r in sessions_from(df).collect()}
    assert got == _reference_sessions(rows, 1800)
    assert (99, dt.datetime(2024, 3, 2, 23, 45), dt.datetime(2024, 3, 3, 0, 15), 2, 2) in got


def test_gaps_across_chunks(spark):
    rows = _events(800, seed=5)
    df = spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp_ntz, event string")
    by_user = {}
    for _, user, t, _ in rows:
        by_user.setdefault(user, []).append(t)
    expected = sorted((user, (b - a) // dt.timedelta(microseconds=1))
                      for user, times in by_user.items() for a, b in zip(sorted(times), sorted(times)[1:]))
    assert sorted(map(tuple, gaps(df, "user_id", "ts").collect())) == expected
    assert sorted(map(tuple, gaps(df, "user_id", "ts", F.date_trunc("hour", "ts")).collect())) == expected


def test_gaps_shuffle_the_rows_once(spark):
    at = dt.datetime(2024, 3, 1, 12)
    rows = [(user, at + dt.timedelta(hours=h)) for user in (1, 2, None) for h in (0, 0, 30)] + [(1, None), (3, at)]
    found = gaps(spark.createDataFrame(rows, "user_id long, ts timestamp_ntz"), "user_id", "ts")
    found.collect()
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
    hours = sorted(((r.user_id or 0), r.gap / 3_600_000_000) for r in found.collect())
    assert hours == [(0, 0), (0, 30), (1, 0), (1, 30), (2, 0), (2, 30)]


def test_session_start_is_chunk_independent(spark):
    rows = _events(500, seed=9)
    df = spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp_ntz, event string")
    size = {"size": F.lit(1), "ids": F.col("event_id")}
    by_day = sessions(df, "user_id", "ts", 1800, size).collect()
    by_hour = sessions(df, "user_id", "ts", 1800, size, F.date_trunc("hour", "ts")).collect()
    assert sorted(map(tuple, by_day)) == sorted(map(tuple, by_hour))
    assert sum(r["size"] for r in by_day) == len(rows)


def test_events_without_time_are_a_session_of_their_own(spark):
    at = dt.datetime(2024, 3, 1, 12)
    df = spark.createDataFrame([(1, None), (1, at), (1, None), (1, at), (2, None)], "user_id long, ts timestamp_ntz")
    got = sessions(df, "user_id", "ts", 60, {"size": F.lit(1)}).collect()
    assert {tuple(r) for r in got} == {(1, None, None, 2), (1, at, at, 2), (2, None, None, 1)}
    assert [tuple(r) for r in gaps(df, "user_id", "ts").collect()] == [(1, 0)]
