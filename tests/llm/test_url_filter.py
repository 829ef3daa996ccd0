from lodestar.llm import url_filter
from lodestar.llm.url_filter import judged_urls

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]


def test_rules_then_list(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BITS_PER_URL", 1)  # a crowded filter: the exact join must remove false hits
    urls = {
        "https://a.COM/x": ("a.com", "/x", "com/", "allow"),
        "https://a.com?x=/": ("a.com", "", None, "allow"),
        "http://m.example.com/en/1": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/1#a": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://www.Bad.org/p/?utm=1": ("www.bad.org", "/p/", None, "block"),
        "https://bad.org/q": ("bad.org", "/q", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls] * 2, "url string, host string")
    listed = spark.createDataFrame([("https://bad.org/p",), ("https://bad.org/p",), (None,)]
                                   + [(f"http://b{i}.org/",) for i in range(500)], "url string")
    rows = judged_urls(pages, RULES, listed).collect()
    assert len(rows) == 2 * len(urls)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == urls
    assert {r.verdict for r in judged_urls(pages, [], listed.limit(0)).collect()} == {"allow"}
