import datetime as dt
import math
import random
import statistics

import pytest

from lodestar.functions.stats import holm_adjusted
from lodestar.plans.feed import ab_report_from, feed_ab_report, feed_ab_validity
from lodestar.plans.forest import first_purchase_delay_from

EVENTS = ("event_id long, user_id long, ts timestamp_ntz, received_at timestamp_ntz, event string, post_id long, "
          "test_name string, test_group string, device string")


def test_players_too_recent_for_a_horizon_are_in_neither_count(spark):
    day = dt.timedelta(days=1)
    end = dt.datetime(2023, 1, 1)
    joined = {1: end - 90 * day, 2: end - 89 * day, 3: end - 7 * day, 4: end - dt.timedelta(hours=23),
              5: dt.datetime(2021, 12, 31, 23, 59), 6: dt.datetime(2022, 1, 1)}
    accounts = spark.createDataFrame([(p, t, None) for p, t in joined.items()] + [(9, end - 50 * day, None)],
                                     "player_id long, registered_at timestamp_ntz, source string")
    players = spark.createDataFrame([(p, "elf" if p < 4 else "orc") for p in joined], "player_id long, race string")
    bought = [(1, joined[1] + day, 5.0), (1, joined[1] - day, 5.0), (2, joined[2] + 7 * day, 0.0),
              (2, joined[2] + 8 * day, 1.0), (3, joined[3] + 7 * day, 1.0), (6, joined[6], 2.0), (4, joined[4], 9.0)]
    purchases = spark.createDataFrame(2 * bought, "player_id long, ts timestamp_ntz, amount double")
    found = {(r.race, r.days): (r.players, r.buyers, r.share)
             for r in first_purchase_delay_from(accounts, players, purchases).collect()}
    assert found == {("elf", 1): (3, 1, 1 / 3), ("elf", 7): (3, 2, 2 / 3), ("elf", 30): (2, 2, 1.0), ("elf", 90): (1, 1, 1.0),
                     ("orc", 1): (1, 1, 1.0), ("orc", 7): (1, 1, 1.0), ("orc", 30): (1, 1, 1.0), ("orc", 90): (1, 1, 1.0)}


@pytest.mark.parametrize("values, want", [
    ([0.01, 0.04, 0.03, 0.005], [0.03, 0.06, 0.06, 0.02]),  # the textbook case
    ([0.02, 0.02, None, 0.9], [0.06, 0.06, None, 0.9]),
    ([0.6, 0.5], [1.0, 1.0]),
    ([None], [None]),
])
def test_holm(spark, values, want):
    rows = spark.createDataFrame(list(enumerate(values)), "k int, p double")
    found = [r.h for r in sorted(holm_adjusted(rows, "p", "h").collect())]
    assert found == pytest.approx(want)


def report(spark, rows):
    return {r.metric: r for r in ab_report_from(spark.createDataFrame(rows, EVENTS)).collect()}


def test_report_on_made_up_events(spark):
    draw = random.Random(1)
    start = dt.datetime(2024, 3, 4)
    rows, units = [], {"A": [], "B": []}
    for user in range(400):
        group, views = "AB"[user % 2], draw.randint(0, 6) + 2 * (user % 2)
        units[group].append(views)
        rows += [("open", user, group, start)] + [("view", user, group, start + dt.timedelta(days=i)) for i in range(views)]
        rows.append(("share", user, None, start - dt.timedelta(seconds=1)))  # before the test
    rows = [(i, user, ts, ts, event, 1, "recsys_v2", group, "x") for i, (event, user, group, ts) in enumerate(rows)]
    found = report(spark, rows + rows[:50])
    a, b = units["A"], units["B"]
    t = (statistics.mean(b) - statistics.mean(a)) / math.sqrt(statistics.variance(a) / 200 + statistics.variance(b) / 200)
    assert found["views"].n_a == found["views"].n_b == 200
    assert found["views"].diff == pytest.approx(statistics.mean(b) - statistics.mean(a))
    assert abs(t) > 8 and found["views"].p_value < 1e-12 and found["views"].verdict == "better"
    assert (found["sharer"].p_value, found["sharer"].p_holm, found["sharer"].verdict) == (None, None, "unclear")
    lopsided = [r for r in rows if r[1] % 2 or r[1] < 200]
    assert {r.verdict for r in report(spark, lopsided).values()} == {"invalid"}


def test_report_without_units(spark):
    found = report(spark, [])
    assert {(r.n_a, r.mean_a, r.split_ok, r.verdict) for r in found.values()} == {(0, None, False, "invalid")}
    assert set(found) == {"views", "reactions", "active_days", "sharer"}


def test_report_agrees_with_the_split_check(spark, sf001):
    ok = feed_ab_validity(spark, sf001).first().p_value >= 0.001
    assert [r.split_ok for r in feed_ab_report(spark, sf001).collect()] == [ok] * 4
