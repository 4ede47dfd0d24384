"""URL rules against a plain reading of them, with odd addresses."""

import re

from plateflow.llm.url_filter import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("shop.org", "", "block"), ("dup.org", "/", "allow"), ("dup.org", "/", "block")]
# Made-up addresses.
URLS = ["http://a.com/x", "HTTPS://WWW.Example.COM/en/1?q=://b", "https://example.com/en/2", "https://m.example.com/en/",
        "https://example.com", "https://example.com?x=/en/", "http://x.net/es/1#t", "http://x.net/fr/", "no scheme/en/",
        "", None, "://", "http://notexample.com/en/1", "http://a.shop.org", "http://a.shop.org/b/c", "http://dup.org/",
        "http://a.com/x", "http://com/", "http://..com//", "http://a\nb.com/\n/x", "http://x.com:80/y", "http://ÀB.com/é"]


def expected(url):
    m = re.match(r"(?s)(.*?)://([^/?#]*)([^?#]*)", url or "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in m[2]) if m else ""
    path = m[3] if m else ""
    fits = [(len(h + p), h + p, v) for h, p, v in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_rules_fit_as_written(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "kept", "old") for i, u in enumerate(URLS)],
                                  "page_id long, url string, _other string, verdict string").repartition(3)
    got = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert len(got) == len(URLS)
    for i, u in enumerate(URLS):
        r = got[i]
        assert (r.host, r.path, r.rule, r.verdict) == expected(u), u
        assert r._other == "kept"


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/"), (1, "http://a.com/")], "page_id long, url string")
    assert [(r.rule, r.verdict) for r in judge_urls(pages, none).collect()] == [(None, "allow")] * 2
    assert judge_urls(pages.limit(0), none).count() == 0


def test_long_lists_pass_the_filter(spark):
    rules = spark.range(20_000).selectExpr("concat('h', id, '.org') host", "'/' path", "'block' verdict")
    pages = spark.range(0, 40_000, 7).selectExpr("id page_id", "concat('http://w.h', id, '.org/p') url")
    got = judge_urls(pages, rules).groupBy("verdict").count().collect()
    assert {r[0]: r[1] for r in got} == {"block": len(range(0, 20_000, 7)), "allow": len(range(20_006, 40_000, 7))}
