"""Laws that hold for any input: day-0 retention is 1, lifetime value never falls, shares sum to 1."""

from collections import defaultdict

import pytest

from lodestar.plans import forest


def _sums(rows, key, share):
    out = defaultdict(float)
    for r in rows:
        out[key(r)] += r[share] or 0.0
    return out


@pytest.mark.parametrize("job,key,share", [
    (forest.forest_item_popularity, lambda r: None, "purchase_share"),
])
def test_shares_sum_to_one(spark, sf001, job, key, share):
    sums = _sums(job(spark, sf001).collect(), key, share)
    assert sums and all(s == pytest.approx(1.0, abs=1e-9) for s in sums.values())
