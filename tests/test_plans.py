"""Physical plans: filters and column selections reach the scan, and nothing is paired by a cartesian product."""

import re

import pytest

from lodestar.plans import  feed, wells


def _plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def test_top_posts_filter_reaches_the_scan_and_limits_per_group(spark, sf001):
    plan = _plan(feed.feed_top_posts(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(event,view\)", plan)
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [ feed.feed_sessions,
                                 wells.wells_standardize])
def test_no_cartesian_products(spark, sf001, job):
    assert "CartesianProduct" not in _plan(job(spark, sf001))
