import re

from roomflow.llm import url_filter

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("Bare.net", "", "block"), (None, "/", "block")]
URLS = [
    "http://a.example.org/es/1", "https://EXAMPLE.org/es", "http://example.org/en/15?x=/es/", "http://example.org/en/2", "http://notexample.org/es/", "x://b.com/fr/", "x://com/de/a#b",
    "x://b.com/DE/", "http://bare.net", "http://x.bare.net?q", "org/es/", "", None, "://", "http:///org/", "a://b://c.org/", "http://c.org\n/x", "http://a.org", "http://a.org:80/", "http://a.org./",
]


def by_hand(url):
    rest = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(h.lower() + p, v) for h, p, v in RULES if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    rule, verdict = max(fits, key=lambda f: (len(f[0]), f[0]), default=(None, "allow"))
    return host, path, rule, verdict


def judged(spark, urls, rules=RULES):
    pages = spark.createDataFrame([(k, u, "kept") for k, u in enumerate(urls)], "page_id long, url string, bucket string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    return url_filter.judge_urls(pages, listed)


def test_same_verdicts_as_trying_every_rule(spark):
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged(spark, URLS * 2).collect()}
    assert got == {k: by_hand(u) for k, u in enumerate(URLS * 2)}


def test_empty_tables(spark):
    assert judged(spark, []).count() == 0
    assert {r.verdict for r in judged(spark, URLS, []).collect()} == {"allow"}


def test_filter_has_no_false_misses_and_few_false_hits(spark):
    keys = spark.range(3000).selectExpr("id", "xxhash64(id) as key")
    look_up = url_filter.may_contain(spark, url_filter.build_filter(keys.where("id < 1000")))
    hits = {r.id for r in keys.where(look_up("key")).collect()}
    assert set(range(1000)) <= hits and len(hits) < 1100
