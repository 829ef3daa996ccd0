"""Jobs whose results have no single SQL statement, checked against brute force.

Inputs are taken from the raw tables with DuckDB, independently of the
library, and the answers are computed with NumPy.
"""

import datetime as dt

import numpy as np
import pytest
from lodestar.plans import feed, wells, wells_sql
from tests.oracle import duck

FEATURES = wells.FEATURES
LABEL = wells.LABEL


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def _complete_wells(con):
    cols = ", ".join(["well_id", *FEATURES, LABEL])
    nonnull = " AND ".join(f"{c} IS NOT NULL" for c in [*FEATURES, LABEL])
    return con.execute(f"SELECT {cols} FROM (SELECT DISTINCT * FROM wells) WHERE {nonnull}").fetchnumpy()


def _ols(x, y):
    design = np.column_stack([np.ones(len(y)), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    return coef


def test_ols_job_matches_least_squares(spark, sf001, con):
    rows = _complete_wells(con)
    x = np.column_stack([rows[f].astype(float) for f in FEATURES])
    want = _ols(x, rows[LABEL].astype(float))
    got = {r["term"]: r["coefficient"] for r in wells.wells_ols(spark, sf001).collect()}
    assert list(got) == ["intercept", *FEATURES]
    np.testing.assert_allclose([got[t] for t in ["intercept", *FEATURES]], want, rtol=1e-6, atol=1e-8)


def test_evaluate_job_matches_numpy_fit_and_metrics(spark, sf001, con):
    rows = _complete_wells(con)
    split = dict(con.execute(f"SELECT well_id, is_test FROM ({wells_sql.WELLS_SPLIT_SQL})").fetchall())
    is_test = np.array([split[int(i)] for i in rows["well_id"]])
    x = np.column_stack([rows[f].astype(float) for f in FEATURES])
    y = rows[LABEL].astype(float)
    coef = _ols(x[~is_test], y[~is_test])
    pred = coef[0] + x @ coef[1:]
    got = {r["set"]: r for r in wells.wells_evaluate(spark, sf001).collect()}
    for name, mask in (("train", ~is_test), ("test", is_test)):
        res = y[mask] - pred[mask]
        assert got[name]["n"] == mask.sum()
        assert got[name]["mae"] == pytest.approx(np.abs(res).mean(), rel=1e-6)
        assert got[name]["rmse"] == pytest.approx(np.sqrt((res ** 2).mean()), rel=1e-6)
        assert got[name]["r2"] == pytest.approx(1 - (res ** 2).mean() / y[mask].var(), rel=1e-6)
        nz = y[mask] != 0
        assert got[name]["mape"] == pytest.approx((np.abs(res[nz]) / np.abs(y[mask][nz])).mean(), rel=1e-6)


def test_approximate_daily_users_close_to_exact(spark, sf001, con):
    exact = {(d, dev): n for d, dev, n in con.execute(
        "SELECT CAST(ts AS DATE), device, count(DISTINCT user_id) FROM feed_events GROUP BY ALL").fetchall()}
    got = feed.feed_daily_users_approx(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        want = exact[(r["event_day"], r["device"])]
        # Relative standard error 1%: five standard errors of slack.
        assert abs(r["users_approx"] - want) <= max(2, 0.05 * want)


def test_active_users_of_periods_close_to_exact(spark, sf001, con, scratch):
    exact = {(g, p, d): n for g, p, d, n in con.execute("""
        WITH e AS (SELECT unnest(['week', 'month']) AS grain, CAST(ts AS DATE) AS day, device, user_id
                   FROM feed_events)
        SELECT grain, CAST(date_trunc(grain, day) AS DATE) AS p, device, count(DISTINCT user_id)
        FROM e GROUP BY GROUPING SETS ((grain, p, device), (grain, p))""").fetchall()}
    found = feed.feed_active_users_periods(spark, sf001, state_dir=scratch + "/daily")
    got = {tuple(r)[:3]: r.users_approx for r in found.collect()}
    assert got.keys() == exact.keys()
    errors = sorted(abs(got[k] - n) / max(1, 0.05 * n) for k, n in exact.items())
    assert errors[int(0.95 * len(errors))] <= 1 and errors[-1] <= 3
    # The first fortnight arrives again.
    feed.merge_daily_users(feed.read_table(spark, sf001, "feed_events").where("received_at < '2024-02-19'"), scratch + "/daily")
    again = feed.active_users_periods(feed.current_rows(spark, scratch + "/daily"))
    assert {tuple(r)[:3]: r.users_approx for r in again.collect()} == got
