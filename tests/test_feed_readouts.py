"""A/B readouts on the feed tables against independent computations."""

import math

import numpy as np
import pytest

from lodestar.plans.feed import feed_ab_mean_readout, feed_ab_proportion_readout, feed_ab_validity
from tests.oracle import duck

UNITS = """
WITH t AS (SELECT user_id, upper(trim(test_group)) AS g, device FROM feed_events
           WHERE test_name = 'recsys_v2' AND upper(trim(test_group)) IS NOT NULL),
u AS (SELECT user_id, bool_or(g = 'A') AS a, bool_or(g = 'B') AS b, min(device) AS device FROM t GROUP BY 1)
"""


def _t_two_sided(t, df):
    # Tail of Student's t by integrating its density (Simpson's rule on a fine grid).
    x = np.linspace(abs(t), abs(t) + 200.0, 400_001)
    logc = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    dens = np.exp(logc - (df + 1) / 2 * np.log1p(x * x / df))
    h = x[1] - x[0]
    tail = h / 3 * (dens[0] + dens[-1] + 4 * dens[1:-1:2].sum() + 2 * dens[2:-1:2].sum())
    return 2 * tail


def test_validity(spark, sf001):
    r = feed_ab_validity(spark, sf001).first()
    a, b, both = duck(sf001).execute(UNITS + "SELECT count(*) FILTER (WHERE a AND NOT b), "
                                     "count(*) FILTER (WHERE b AND NOT a), count(*) FILTER (WHERE a AND b) FROM u").fetchone()
    assert (r["users_a"], r["users_b"], r["users_both"]) == (a, b, both)
    e = (a + b) / 2
    chi2 = ((a - e) ** 2 + (b - e) ** 2) / e
    assert r["chi2"] == pytest.approx(chi2) and r["p_value"] == pytest.approx(math.erfc(math.sqrt(chi2 / 2)))


def test_proportion(spark, sf001):
    r = feed_ab_proportion_readout(spark, sf001).first()
    sql = UNITS + """, c AS (SELECT DISTINCT user_id FROM feed_events WHERE event IN ('like', 'share')
                             AND ts >= TIMESTAMP '2024-03-04')
    SELECT count(*) FILTER (WHERE a AND NOT b), count(*) FILTER (WHERE a AND NOT b AND c.user_id IS NOT NULL),
           count(*) FILTER (WHERE b AND NOT a), count(*) FILTER (WHERE b AND NOT a AND c.user_id IS NOT NULL)
    FROM u LEFT JOIN c USING (user_id)"""
    na, xa, nb, xb = duck(sf001).execute(sql).fetchone()
    assert (r["n_a"], r["x_a"], r["n_b"], r["x_b"]) == (na, xa, nb, xb)
    pa, pb = xa / na, xb / nb
    p = (xa + xb) / (na + nb)
    z = (pb - pa) / math.sqrt(p * (1 - p) * (1 / na + 1 / nb))
    assert r["z"] == pytest.approx(z) and r["p_value"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))
    half = 1.959964 * math.sqrt(pa * (1 - pa) / na + pb * (1 - pb) / nb)
    assert r["ci_low"] == pytest.approx(pb - pa - half) and r["ci_high"] == pytest.approx(pb - pa + half)


def test_welch(spark, sf001):
    rows = {r["segment"]: r for r in feed_ab_mean_readout(spark, sf001).collect()}
    sql = UNITS + """, v AS (SELECT user_id, count(*) AS y FROM (SELECT DISTINCT ON (event_id) * FROM feed_events)
                             WHERE event = 'view' AND ts >= TIMESTAMP '2024-03-04' GROUP BY 1)
    SELECT CASE WHEN a THEN 'A' ELSE 'B' END, device, coalesce(v.y, 0) FROM u LEFT JOIN v USING (user_id) WHERE a <> b"""
    data = duck(sf001).execute(sql).fetchall()
    for seg in ["all", *sorted({d for _, d, _ in data})]:
        ya = np.array([y for g, d, y in data if g == "A" and seg in ("all", d)], dtype=float)
        yb = np.array([y for g, d, y in data if g == "B" and seg in ("all", d)], dtype=float)
        va, vb = ya.var(ddof=1) / len(ya), yb.var(ddof=1) / len(yb)
        t = (yb.mean() - ya.mean()) / math.sqrt(va + vb)
        df = (va + vb) ** 2 / (va ** 2 / (len(ya) - 1) + vb ** 2 / (len(yb) - 1))
        r = rows[seg]
        assert (r["n_a"], r["n_b"]) == (len(ya), len(yb))
        assert r["t"] == pytest.approx(t) and r["df"] == pytest.approx(df)
        assert r["p_value"] == pytest.approx(_t_two_sided(t, df), rel=1e-6)
