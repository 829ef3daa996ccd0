"""Stored tables registered as views answer ad hoc SQL like the same SQL over the files."""

from lodestar.sources.tables import register_views
from tests.oracle import assert_same, duck

AD_HOC = """
SELECT o.city, count(*) AS rows, count(DISTINCT o.partner_id) AS partners, sum(CAST(o.amount AS DOUBLE)) AS amount,
       count(e.venue_id) AS rows_with_venue
FROM delivery_orders o LEFT JOIN eateries e ON e.venue_id = o.partner_id
WHERE o.status = 'delivered'
GROUP BY o.city"""


def test_registered_views_answer_ad_hoc_sql(spark, sf0001):
    register_views(spark, sf0001, ["delivery_orders", "eateries"])
    assert_same(spark.sql(AD_HOC), duck(sf0001), AD_HOC)
