"""Page extraction, link resolution, bill parsing, histograms, profiles and exact quantiles."""

import datetime as dt
import random

import numpy as np
import pytest
from lodestar.plans.estate import price_histogram_from

PAGES = "page_id long, url string, fetched_at timestamp_ntz, status int, html string"
BASE = "https://shop.test/catalogue/"

# Made-up product pages for the test: a script and a comment carry decoy markup and prices.
PRODUCT = ('<html><head><script>var s = "<h1>decoy</h1><p class=\\"price_color\\">£1.00</p>";</script></head><body>'
           '<ul class="breadcrumb"><li><a href="../../index.html">Home</a></li><li><a href="../category/art_1/index.html">'
           'Art &amp; Design</a></li></ul><!-- <p class="price_color">£0.00</p> -->'
           '<h1> Tom &amp; Jerry &quot;Q&quot; &#39;x&#39; &lt;b&gt; </h1>{price}<p class="instock">{stock}</p>'
           '<p class="star-rating Three"></p><table><tr><th>UPC</th><td>abc123</td></tr></table>'
           '<a href="../book-2/index.html#top">r</a><a href="/catalogue/book-9/index.html">s</a>'
           '<a href="https://other.test/x">t</a><a href="./">u</a></body></html>')


def _page(pid, url, html, status=200, day=2):
    return (pid, url, dt.datetime(2025, 10, day), status, html)


@pytest.fixture()
def pages(spark):
    rows = [
        _page(1, BASE + "book-1/index.html", PRODUCT.format(price='<p class="price_color"> £ 12.50 </p>',
                                                            stock="In stock (3 available)")),
        _page(2, BASE + "book-2/index.html", PRODUCT.format(price="", stock="Out of stock")),
        _page(3, BASE + "book-2/index.html", "old copy", day=1),
        _page(4, BASE + "book-3/index.html", "", status=404),
        _page(5, BASE + "p0/page-2.html", "<h1>All products</h1><a href='../book-1/index.html'>b</a>"),
    ]
    return spark.createDataFrame(rows, PAGES)


def test_histogram_laws(spark):
    ads = spark.createDataFrame(
        [(i, "Невоград", 1000.0 * (i % 37 + 1), 10.0) for i in range(300)] + [(1000, "село", 5000.0, 10.0)],
        "ad_id long, locality string, last_price double, total_area double")
    rows = price_histogram_from(ads).collect()
    city = [r for r in rows if r["area"] == "city"]
    assert len(city) == 20 and sum(r["count"] for r in city) == 300
    region = [r for r in rows if r["area"] == "region"]
    assert len(region) == 1 and region[0]["count"] == 1 and region[0]["lower"] == region[0]["upper"] == 500.0
